"""Schemas of the records that flow through the engine."""

from __future__ import annotations

from pyspark.sql import types as T

from riskflow.rules import RAW_FIELDS

RAW_RECORD = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])


PROFILE = T.StructType([
    T.StructField("company_name", T.StringType(), True),
    T.StructField("risk_score", T.DoubleType(), True),
    T.StructField("risk_level", T.StringType(), True),
    T.StructField("event_count", T.LongType(), True),
    T.StructField("top_categories", T.ArrayType(T.StringType(), True), True),
])

SCORED_EVENT = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("seq", T.LongType(), True),
    T.StructField("origin", T.StringType(), True),
    T.StructField("event_id", T.StringType(), True),
    T.StructField("company_name", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("severity", T.IntegerType(), True),
    T.StructField("confidence", T.DoubleType(), True),
    T.StructField("published_at", T.TimestampType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("recency_weight", T.DoubleType(), True),
    T.StructField("event_risk_score", T.DoubleType(), True),
])

#: A deduplicated clean event: a scored event before its weight and score.
CLEAN_EVENT = T.StructType(SCORED_EVENT.fields[:-2])

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_EVENT.fields)
RAW_COLUMNS = ("run_id", "seq", "origin") + RAW_FIELDS
PROFILE_COLUMNS = tuple(f.name for f in PROFILE.fields)
SCORED_COLUMNS = tuple(f.name for f in SCORED_EVENT.fields)
