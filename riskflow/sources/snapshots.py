"""Saved feed backups: JSON array bodies parsed into raw records.

A body may start with a byte-order mark, be pretty-printed or be truncated.
Numbers keep their JSON text, absent fields are null and extra fields are
dropped.  A body that is not a JSON array of objects yields no records and is
reported by ``snapshot_parse_report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions import utc_date
from riskflow.rules import RAW_FIELDS
from riskflow.schemas import RAW_RECORD

_RECORDS = "r array<struct<" + ", ".join(f"{f}: string" for f in RAW_FIELDS) + ">>"
# A number outside strings, after whatever stands before it.  Put in quotes, it is read as the text it is written in.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_bodies(snapshots: DataFrame) -> DataFrame:
    """Add ``records`` (array of raw-record structs, null when the body does not parse)."""
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    # Inside an object, text after the array makes the whole body invalid.
    quoted = F.concat(F.lit('{"r":'), F.regexp_replace(body, _BARE_NUMBER, '$1"$2"'), F.lit("}"))
    parsed = F.from_json(quoted, _RECORDS, {"mode": "PERMISSIVE"})["r"]
    return snapshots.withColumn("records", F.when(body.rlike(r"^\s*\[") & body.rlike(r"\]\s*$"), parsed))


def snapshot_records(parsed: DataFrame) -> DataFrame:
    """One row per element of every parsed body, ``position`` counted from 1."""
    exploded = parsed.select("snapshot_id", "run_id", F.posexplode("records").alias("_pos", "_r"))
    return exploded.select(
        "snapshot_id", "run_id", (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col("_r")[f].alias(f) for f in RAW_FIELDS],
    )


def snapshot_parse_report(parsed: DataFrame) -> DataFrame:
    """Per snapshot: whether its body parsed, and how many records it holds."""
    return parsed.select(
        "snapshot_id", "run_id", "saved_at",
        F.col("records").isNotNull().alias("parsed"),
        F.coalesce(F.size("records"), F.lit(0)).cast("long").alias("records"),
    )


def schema_drift(snapshots: DataFrame) -> DataFrame:
    """Records per month of saving, field and JSON type of its value.

    All fields of the records count, also those that ``parse_bodies`` drops;
    a raw field that a record lacks has the type 'absent'.  Bodies that do
    not parse count nowhere.
    """
    spark = snapshots.sparkSession
    parsed = parse_bodies(snapshots).filter("records IS NOT NULL").select(
        F.trunc(utc_date(F.col("saved_at")), "month").alias("month"), "saved_at",
        F.try_parse_json(F.regexp_replace("body", "^\ufeff", "")).alias("_body"))
    records = parsed.lateralJoin(spark.tvf.variant_explode(F.col("_body").outer())).select("month", "saved_at", F.col("value").alias("_record"))
    totals = records.groupBy("month", "saved_at").agg(F.count(F.lit(1)).alias("_all"))
    fields = records.lateralJoin(spark.tvf.variant_explode(F.col("_record").outer())).select(
        "month", "saved_at", F.col("key").alias("field"), F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0).alias("_type"))
    kinds = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    named = F.lit("number")
    for kind, name in kinds.items():
        named = F.when(F.col("_type") == kind, name).otherwise(named)
    present = fields.groupBy("month", "saved_at", "field", named.alias("value_type")).agg(F.count(F.lit(1)).alias("n"))
    # What a raw field lacks of all records of the snapshots saved at a time is absent.
    expected = totals.select("month", "saved_at", "_all", F.explode(F.array(*map(F.lit, RAW_FIELDS))).alias("field"))
    found = present.groupBy("month", "saved_at", "field").agg(F.sum("n").alias("_found"))
    absent = expected.join(found, ["month", "saved_at", "field"], "left").select(
        "month", "saved_at", "field", F.lit("absent").alias("value_type"), (F.col("_all") - F.coalesce("_found", F.lit(0))).alias("n")).filter("n > 0")
    return present.unionByName(absent).groupBy("month", "field", "value_type").agg(
        F.col("field").isin(*RAW_FIELDS).alias("expected"), F.sum("n").alias("records"), F.min("saved_at").alias("first_saved_at"))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The latest saved snapshot of each run (by saved_at, then snapshot_id).

    Choose first and parse afterwards: bodies are large, and a file of them may
    be read by one task.  They are dealt out by run before anything sorts or
    parses them, so that work is shared however few files there are.
    """
    latest = Window.partitionBy("run_id").orderBy(F.col("saved_at").desc(), F.col("snapshot_id").desc())
    return snapshots.repartition("run_id").withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).drop("_rn")


__all__ = ["RAW_RECORD", "parse_bodies", "snapshot_records", "snapshot_parse_report", "latest_snapshots"]
