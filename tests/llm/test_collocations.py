"""Phrases against a count in plain Python.  All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from riskflow.llm.collocations import _relation, _stored, collocations


def ranked(rows, top, min_count):
    counts, words, out = {}, Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    for lang, c in counts.items():
        held = Counter()
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        for p, a in frequent.items():
            for q in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                held[q] = max(held[q], a)
        best = []
        for p, a in frequent.items():
            if 100 * held[p] < 80 * a:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, t.decode(), -a, l, r, words[lang], -s) for i, (s, a, t, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def test_collocations(spark):
    r = random.Random(5)
    rows = []
    for n in range(300):
        text = [r.choice(["red", "Blue", "blue green", "a b c d", "ÀÉ", "one\ttwo", "x x x x x", "end.", "stop,go", "\n"]) for _ in range(r.randint(0, 40))]
        rows.append((r.choice(["en", "fr", None]), " ".join(text), n, "x"))
    rows += [("en", None, 1, "x"), ("en", "", 1, "x"), ("fr", " \t. ", 1, "x"), ("en", "far away " * 20_000, 1, "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase long, piece string").repartition(5)
    for top, least in ((1000, 5), (3, 30)):
        got = collocations(docs, top=top, min_count=least)
        assert sorted(tuple(x) for x in got.collect()) == ranked([x[:2] for x in rows], top, least)


def test_nothing_to_count(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", "too few words")], "lang string, text string")).count() == 0


def test_stored_places_come_in_small_rows():
    """However long the run of documents, and without new or lost neighbours, also between rows of different runs."""
    places = np.cumsum(np.random.default_rng(3).integers(1, 4, 700_000)).astype(np.int32)
    hashes = np.arange(len(places), dtype=np.uint64)
    relation = pa.Table.from_batches([_relation(places, hashes), _relation(places + places[-1] + 1, hashes)]).combine_chunks().to_batches()[0]
    assert max(len(row) for row in relation.column(0)) < 600
    parts = list(_stored(relation))
    assert len(parts) > 2 and (np.concatenate([h for _, h in parts]) == np.tile(hashes, 2)).all()
    pairs = np.concatenate([h[1:][np.diff(p) == 1] for p, h in parts])
    assert (pairs == np.tile(hashes[1:][np.diff(places) == 1], 2)).all()
