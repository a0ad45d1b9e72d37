"""Raw inputs with odd shapes; all values are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from riskflow.operators import search
from riskflow.operators.graph import linked_components
from riskflow.rules import RAW_FIELDS
from riskflow.sources import csv_drop, snapshots


def test_csv_fields_may_stand_in_any_column(spark):
    header = ",".join([f"extra{i}" for i in range(20)] + list(reversed(RAW_FIELDS)))
    line = ",".join(["x"] * 20 + [f"v{i}" for i in reversed(range(9))])
    df = spark.createDataFrame([(1, "wide.csv", 1, header), (1, "wide.csv", 2, line)], "run_id long, file_name string, line_no int, line string")
    assert csv_drop.parse_csv_lines(df).select(*RAW_FIELDS).first() == tuple(f"v{i}" for i in range(9))


def records(spark, *bodies):
    df = spark.createDataFrame([(i, 1, b) for i, b in enumerate(bodies)], "snapshot_id long, run_id long, body string")
    got = snapshots.snapshot_records(snapshots.parse_bodies(df)).orderBy("snapshot_id", "position")
    return [(r.snapshot_id, r.severity, r.confidence, r.description) for r in got.collect()]


def test_snapshot_numbers_keep_their_text(spark):
    body = '\ufeff [ {"severity": 4.0, "confidence": 8.5E-01, "description": "5 of \\"7\\", -3.10"},\n {"severity": -1, "confidence": 0.850} ] '
    assert records(spark, body) == [(0, "4.0", "8.5E-01", '5 of "7", -3.10'), (0, "-1", "0.850", None)]


def test_snapshot_bodies_that_are_no_array_give_no_records(spark):
    one = '[{"severity": 1}'
    assert records(spark, one, one + "] x", one + "] []", '{"severity": 1}', "", None, one + "]") == [(6, "1", None, None)]


@pytest.mark.parametrize("n", [3, 1000])
def test_components_of_shuffled_chains(spark, n):
    nodes = list(range(n))
    random.Random(5).shuffle(nodes)
    pairs = [*zip(nodes, nodes[1:]), (n, n + 1), (n + 2, n + 2), (None, 1)]
    got = linked_components(spark.createDataFrame(pairs, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == dict.fromkeys(range(n), 0) | {n: n, n + 1: n, n + 2: n + 2}


def test_unreadable_bound_is_an_error(spark):
    events = spark.range(1).select(F.current_timestamp().alias("published_at"))
    with pytest.raises(ValueError):
        search.events_in_range(events, start="01/06/2026")
