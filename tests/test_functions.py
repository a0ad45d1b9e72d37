"""Literal cases for each standardisation rule, run through the real column functions.

The names, dates and values below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskflow import functions as RF


def apply(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_standardize_company(spark):
    cases = {
        "OSPREY TIMBER Pvt. Ltd.": "Osprey Timber",
        "Lumen Dye Works, Ltd.": "Lumen Dye Works",
        "  tidal \t orchard ": "Tidal Orchard",
        "QED maritime plc.": "QED Maritime",
        "JUNIPER RAIL YARDS": "Juniper RAIL Yards",
        "Co-op Bank": "-op Bank",
        "Costco": "Costco",
        "ACME inc.": "ACME",
        "Ltd": "",
        "Acme Co. Holdings": "Acme . Holdings",
        "Foo Bar\tPrivate  Limited,": "Foo Bar",
        None: None,
    }
    assert apply(spark, RF.standardize_company, list(cases)) == list(cases.values())


def test_description_key(spark):
    cases = {
        "  Incident TYPE-3, reported!! ": "incident type 3 reported",
        "incident type 3 reported": "incident type 3 reported",
        "Ünïcode café": "n code caf",
        "東京の事件": "",
        "": "",
        None: "",
    }
    assert apply(spark, RF.description_key, list(cases)) == list(cases.values())


def ts(*a):
    return dt.datetime(*a)


def test_standardize_timestamp(spark):
    cases = {
        "2025-11-02T23:05:09Z": ts(2025, 11, 2, 23, 5, 9),
        "2026-02-28 00:00:59": ts(2026, 2, 28, 0, 0, 59),
        "2026/03/01 07:08": ts(2026, 3, 1, 7, 8),
        "29-02-2024": ts(2024, 2, 29),
        "December 31, 2025": ts(2025, 12, 31),
        "09 Sep 2025": ts(2025, 9, 9),
        "Feb 1, 2026": ts(2026, 2, 1),
        "2026-5-6": ts(2026, 5, 6),
        "2025-12-31T23:30:00+05:30": ts(2025, 12, 31, 23, 30),
        "2025-12-31T23:30:00-0400": ts(2025, 12, 31, 23, 30),
        "  april   19,  2026 ": ts(2026, 4, 19),
        "not-a-date": None,
        "31-02-2026": None,
        "20-07-26": None,
        "2026-07-20T10:30:00.123Z": None,
        "2026-007-020": None,
        "": None,
        None: None,
    }
    assert apply(spark, RF.standardize_timestamp, list(cases)) == list(cases.values())


def test_standardize_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2026-07-20T10:30:00Z",)], "v string")
        micros = df.select(F.unix_micros(RF.standardize_timestamp(F.col("v")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2026, 7, 20, 10, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_coerce_severity(spark):
    cases = {"4": 4, "3": 3, "5.0": 5, " 4 ": 4, "5.9": 5, "3.7": 3, "5e0": 5, "0": None, "0.9": None,
             "7": None, "high": None, "4d": None, "inf": None, "NaN": None, "5,0": None, "0x1p2": None,
             "": None, None: None}
    assert apply(spark, RF.coerce_severity, list(cases)) == list(cases.values())


def test_coerce_confidence(spark):
    cases = {"0.85": 0.85, ".85": 0.85, "0.850": 0.85, "8.5e-01": 0.85, "0": 0.0, "1": 1.0, "0.5": 0.5,
             "1.4": None, "-0.2": None, "invalid": None, "nan": None, "85%": None, "inf": None, "": None,
             None: None}
    assert apply(spark, RF.coerce_confidence, list(cases)) == list(cases.values())


def test_canonical_category(spark):
    cases = {
        "cyber-SECURITY": "cybersecurity", " Cyber ": "cybersecurity", "supply  chain": "supply_chain",
        "Finance": "financial", "Leadership_Change": "leadership", "reputation": "fraud_reputation",
        "financial fraud": "financial", "illegal dumping": "legal_regulatory",
        "Fraud Reputation": "fraud_reputation", "legal_regulatory": "legal_regulatory",
        "fraud_reputation": "fraud_reputation", "Legal/Regulatory": "legal_regulatory",
        "unknown_category": None, "supplychain": None, "-": None, "   ": None, "": None, None: None,
    }
    assert apply(spark, RF.canonical_category, list(cases)) == list(cases.values())


def test_canonical_country(spark):
    cases = {
        "U.S.A.": "United States", "usa": "United States", "United  Kingdom": "United Kingdom",
        " India ": "India", "UAE": "United Arab Emirates", "GERMANY": "Germany",
        "guinea-bissau": "Guinea-Bissau", "south  africa": "South  Africa", "U.A.E.": "U.A.E.",
        "côte d'ivoire": "Côte D'Ivoire", "   ": "", "": "", None: "",
    }
    assert apply(spark, RF.canonical_country, list(cases)) == list(cases.values())


def test_fill_optional_text(spark):
    cases = {"  EVT-1 ": "EVT-1", " a  b\t": "a  b", "   ": "", None: ""}
    assert apply(spark, RF.fill_optional_text, list(cases)) == list(cases.values())


@pytest.mark.parametrize("bound,end,expected", [
    ("2026-06-01", False, dt.datetime(2026, 6, 1)),
    ("2026-06-30", True, dt.datetime(2026, 6, 30, 23, 59, 59, 999999)),
    ("2026-06-30T12:00:00Z", True, dt.datetime(2026, 6, 30, 12)),
    ("2026-06-30T12:00:00+02:00", False, dt.datetime(2026, 6, 30, 10)),
    ("yesterday", False, None),
])
def test_parse_bound(spark, bound, end, expected):
    df = spark.createDataFrame([(bound,)], "v string")
    assert df.select(RF.parse_bound(F.col("v"), end)).first()[0] == expected


def test_timestamp_offsets_can_be_applied(spark):
    df = spark.createDataFrame([("2026-07-20T01:30:00+05:30",), ("2026-07-20T10:00:00-0400",),
                                ("2026-07-20T10:00:00Z",), ("2026-07-20",)], "v string")
    got = [r[0] for r in df.select(RF.standardize_timestamp(F.col("v"), convert_offsets=True)).collect()]
    assert got == [ts(2026, 7, 19, 20, 0), ts(2026, 7, 20, 14, 0), ts(2026, 7, 20, 10, 0), ts(2026, 7, 20)]
