"""CSV drop files held one physical line per row.

Line 1 of a file is its header (a leading byte-order mark allowed); every
later non-empty line is one record in standard CSV quoting.  Values are kept
exactly, and an empty cell is ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.rules import RAW_FIELDS

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
STANDARD_HEADER = ",".join(RAW_FIELDS)


def _strip_bom(c):
    return F.regexp_replace(c, "^\ufeff", "")


def file_headers(csv_lines: DataFrame) -> DataFrame:
    """One row per file: file_name and, per field, its 1-based position in the header (0 if absent)."""
    names = F.split(_strip_bom(F.col("line")), ",")
    return csv_lines.filter(F.col("line_no") == 1).select(
        "file_name",
        *[F.array_position(names, f).cast("int").alias(f"_pos_{f}") for f in RAW_FIELDS],
    ).dropDuplicates(["file_name"])


def _widest_header(csv_lines: DataFrame) -> int:
    """Columns of the widest header among all files."""
    widest = csv_lines.filter(F.col("line_no") == 1).agg(F.max(F.size(F.split("line", ",")))).first()[0]
    return widest or len(RAW_FIELDS)


def record_lines(csv_lines: DataFrame) -> DataFrame:
    """The lines that hold records: after line 1 and not empty."""
    return csv_lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def parse_record_lines(records: DataFrame, csv_lines: DataFrame, keep=()) -> DataFrame:
    """Parse record lines (with their ``line``) into the nine fields, by the file's header.

    The header positions are worked out once per file; each line is parsed
    once into an array of cells, and each field picks its cell by position.
    """
    width = _widest_header(csv_lines)
    parsed = F.from_csv(F.col("line"), ", ".join(f"c{i} string" for i in range(width)), _CSV_OPTIONS)
    cells = records.select(
        "run_id", "file_name", "line_no", *keep,
        F.array(*[parsed[f"c{i}"] for i in range(width)]).alias("_cells"),
    )
    with_header = cells.join(F.broadcast(file_headers(csv_lines)), "file_name", "left")

    def field(name: str):
        pos = F.coalesce(F.col(f"_pos_{name}"), F.lit(0))
        return F.coalesce(F.when(pos > 0, F.try_element_at(F.col("_cells"), pos)), F.lit("")).alias(name)

    return with_header.select("run_id", "file_name", "line_no", *keep, *[field(f) for f in RAW_FIELDS])


def parse_csv_lines(csv_lines: DataFrame) -> DataFrame:
    """One row per record line: run_id, file_name, line_no and the nine fields."""
    return parse_record_lines(record_lines(csv_lines), csv_lines)


def audit_csv_files(csv_lines: DataFrame) -> DataFrame:
    """Per file: lines, records, empty and repeated lines and header checks.

    A repeated line is a non-empty record line equal to the line just before
    it; the previous line is found with an equi-join on (file, line_no - 1)
    rather than a window over the whole file.
    """
    lines = csv_lines.select("run_id", "file_name", "line_no", "line")
    prev = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_prev"))
    joined = lines.join(prev, ["file_name", "line_no"], "left")
    is_record = (F.col("line_no") > 1) & (F.col("line") != "")
    header = F.when(F.col("line_no") == 1, F.col("line"))
    agg = joined.groupBy("file_name").agg(
        F.min("run_id").alias("run_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(is_record, 1).otherwise(0)).alias("records"),
        F.sum(F.when(F.col("line") == "", 1).otherwise(0)).alias("empty_lines"),
        F.sum(F.when(is_record & (F.col("line") == F.col("_prev")), 1).otherwise(0)).alias("repeated_lines"),
        F.max(header).alias("_header"),
    )
    return agg.select(
        "file_name", "run_id",
        F.col("lines").cast("long"), F.col("records").cast("long"),
        F.col("empty_lines").cast("long"), F.col("repeated_lines").cast("long"),
        F.coalesce(F.col("_header").startswith("\ufeff"), F.lit(False)).alias("header_bom"),
        F.coalesce(_strip_bom(F.col("_header")) == STANDARD_HEADER, F.lit(False)).alias("header_ok"),
    )
