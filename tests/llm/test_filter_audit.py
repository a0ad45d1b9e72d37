"""Outcomes of all filter orders against plain Python.  All texts are made up for the test."""

import re
from itertools import permutations

from riskflow.llm.filter_audit import audit_filters, count_failures, order_outcomes
from riskflow.session import fresh_path
from riskflow.streaming.common import stream_folder

SHAPE = "doc_id long, text string, lang string, key string, n int"  # the last two clash with names used inside
LONG = " ".join(f"w{i}" for i in range(250))
TEXTS = [LONG, LONG, LONG + " #", "A B C", "", None, "x " * 300, LONG.upper(), "é " * 30_000, "A B C", LONG]


def outcomes(rows, labels):
    least, classes = {}, []
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        w = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": re.search("[#$%&*|]", text) is not None, "E": doc_id is not None and doc_id > least[text]}
        classes.append((lang or "", {k for k, v in fails.items() if v}, *labels.get(doc_id, (False, False))))
    out = {}
    for order in map("".join, permutations("ABCDE")):
        for step, letter in enumerate(order, 1):
            for part, fails, good, toxic in classes:
                row = out.setdefault((part, order, step), [0] * 6)
                there = not fails & set(order[: step - 1])
                gone = there and letter in fails
                for i, hit in enumerate([there and not gone, gone, letter in fails and not there, fails == {letter}, gone and good, gone and toxic]):
                    row[i] += bool(hit)
    removed = {}
    for (part, order, step), row in out.items():
        removed[part, order[step - 1]] = removed.get((part, order[step - 1]), 0) + row[1]
    return {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def shown(df):
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in df.collect()}


def test_smaller_ids_that_arrive_later(spark):
    """Files come with the largest ids first, so that each copy is taken back once; a restart changes nothing."""
    rows = [(i, t, ["en", "fr", None][i % 3], "x", 1) for i, t in enumerate(TEXTS)]
    rows += [(0, LONG, "fr", "x", 1), rows[3], (None, LONG, "en", "x", 1), (None, None, None, None, None)]
    marks = [(0, 1, 0), (1, 1, 1), (1, 0, 0), (3, None, 1), (5, 1, None), (None, 1, 1), (99, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    known = {0: (True, False), 1: (True, True), 3: (False, True), 5: (True, False)}
    folder, out, checkpoint = fresh_path(spark, "arriving"), stream_folder(spark, "counters"), stream_folder(spark, "checkpoint")
    last_first = sorted(rows, key=lambda r: -1 if r[0] is None else -r[0])
    for start in range(0, len(rows), 5):
        spark.createDataFrame(last_first[start : start + 5], SHAPE).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(SHAPE).parquet(folder)
        got = shown(order_outcomes(count_failures(stream, labels, out, checkpoint)))
        assert got == outcomes(last_first[: start + 5], known)
    assert shown(order_outcomes(count_failures(spark.readStream.schema(SHAPE).parquet(folder), labels, out, checkpoint))) == got
    assert shown(audit_filters(spark, folder, labels)) == got


def test_empty_table(spark):
    folder = fresh_path(spark, "arriving")
    spark.createDataFrame([], SHAPE).write.parquet(folder)
    assert audit_filters(spark, folder, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
