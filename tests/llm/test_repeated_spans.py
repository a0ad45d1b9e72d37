"""Removed bytes against a set of all strings in plain Python.  All texts are made up for the test."""

import random
from collections import Counter

import pytest

from riskflow.llm.repeated_spans import remove_repeated_spans
from riskflow.llm.suffix_runs import common_length, front_code, merge_runs


def removed(rows, length):
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(hash(b[k : k + length]) for b in texts for k in range(len(b) - length + 1))
    out = []
    for (doc_id, *_), b in zip(rows, texts):
        kept, spans, end = [], 0, 0
        for k in range(len(b) - length + 1):
            if seen[hash(b[k : k + length])] > 1:
                if k > end or not spans:
                    kept.append(b[end:k])
                    spans += 1
                end = k + length
        kept = b"".join([*kept, b[end:]])
        out.append((doc_id, len(b), len(b) - len(kept), spans, kept))
    return sorted(out, key=str)


def noise(r, n):
    return "".join(r.choice("abcdefghij é") for _ in range(n))


@pytest.mark.parametrize("group_limit", [1, 3, 2000])
def test_removed_bytes(spark, group_limit):
    r = random.Random(3)
    passage, edge = noise(r, 500), noise(r, 150)
    texts = [noise(r, 40) + passage + noise(r, 60) for _ in range(12)]  # one passage between different words
    texts += [passage[k : k + 170 + k] + noise(r, 90) for k in range(0, 120, 7)]  # parts of it, some just long enough
    texts += [edge[:149], edge + "x", "y" + edge, "a" * 700, "ab" * 100, noise(r, 3000), None, "", "short", "short"]
    texts += [texts[0], texts[0], noise(r, 200) * 3]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[5], "x", 1), (3, texts[3], "x", 1), (3, "other", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, first int").repartition(4)
    got = remove_repeated_spans(docs, 150, group_limit=group_limit).collect()
    assert sorted(((d, n, gone, spans, bytes(kept)) for d, n, gone, spans, kept in got), key=str) == removed(rows, 150)


def test_very_long_text(spark):
    """A text that is hashed in several parts, with a repeat across the border of two."""
    r = random.Random(4)
    long = "".join(map(str, (r.random() for _ in range(130_000))))
    docs = spark.createDataFrame([(1, long), (2, long[(1 << 20) - 250 : (1 << 20) + 250])], "doc_id long, text string")
    got = {d: (gone, spans) for d, _, gone, spans, _ in remove_repeated_spans(docs).collect()}
    assert len(long) > 2 << 20 and got == {1: (500, 1), 2: (500, 1)}


def test_nothing_to_remove(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string"), 50)


def test_merged_runs():
    r = random.Random(1)
    for _ in range(300):
        runs = [sorted(bytes(r.choice(b"ab") for _ in range(r.randint(0, 6))) for _ in range(r.randint(0, 8))) for _ in range(r.randint(0, 6))]
        merged = list(merge_runs([front_code(run) for run in runs]))
        assert [s for _, s, _, _ in merged] == sorted(s for run in runs for s in run)
        assert all(runs[run][number] == s for _, s, run, number in merged)
        assert all(n == common_length(a, b) for (_, a, _, _), (n, b, _, _) in zip(merged, merged[1:]))
