"""Readers for the ingest's file drops: headered CSV files and JSON array backups.

These read the same inputs as the landed-table readers, but from files in a
folder, as a collector would leave them.  Every value is read as text: an
empty CSV cell is '' and a JSON number keeps its text.  A missing folder
gives an empty table.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.rules import RAW_FIELDS
from riskflow.schemas import RAW_RECORD
from riskflow.sources.published import read_json_table


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """Column names and files of every header that the folder's files have: a name per file reaches Spark's driver."""
    lines = spark.read.text(path).select(
        "value", F.monotonically_increasing_id().alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    headers = lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    found = headers.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()
    return [(next(csv.reader([r.header.lstrip("\ufeff")]), []), [unquote(f) for f in r.files]) for r in found]


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV drop files (a byte-order mark allowed) as the nine raw text fields.

    Every file is read by its own header, whatever its columns and their
    order; a field that a file lacks is '', and so is an empty cell.  The file
    name is kept in ``file_name``.  Fields inside quotes may span lines.
    """
    out = spark.createDataFrame([], RAW_RECORD).withColumn("file_name", F.lit(None).cast("string"))
    if not _exists(spark, path):
        return out
    for names, files in _files_by_header(spark, path):
        rows = (
            spark.read.schema(", ".join(f"c{i} string" for i in range(len(names) or 1))).option("header", "true")
            .option("escape", '"').option("multiLine", "true").option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(files)
        )
        cells = [F.coalesce(F.col(f"c{names.index(f)}"), F.lit("")) if f in names else F.lit("") for f in RAW_FIELDS]
        out = out.unionByName(rows.select(*[c.alias(f) for c, f in zip(cells, RAW_FIELDS)], F.input_file_name().alias("file_name")))
    return out


def read_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw records from JSON backups (one array per file, or JSON Lines).

    A backup that does not parse (a truncated file) gives no rows.
    """
    return read_json_table(spark, path, RAW_RECORD, mode="DROPMALFORMED")
