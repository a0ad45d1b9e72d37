"""Numbering rows in order within a group without putting the group in one task.

A run can hold a large share of all records, so a window over a whole run
would sort that share in a single task.  Instead, rows are cut into blocks of
the ordering key: totals per block are summed over the (few) earlier blocks of
the group, and the running sum inside a block only ever sees one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 16


def exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
    out_col: str,
    tie_cols: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over earlier rows of the group.

    Rows are ordered by ``order_col`` (a non-negative integer), then
    ``tie_cols``.  Each window holds at most one block of ``block_size``
    consecutive ordering values, so no task sees more than one block of a
    group however large the group is.
    """
    groups = list(group_cols)
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    totals = blocked.groupBy(*groups, "_blk").agg(F.sum(weight_col).alias("_blk_total"))
    before_block = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_blk", F.coalesce(F.sum("_blk_total").over(before_block), F.lit(0)).alias("_blk_offset")
    )
    in_block = (
        Window.partitionBy(*groups, "_blk")
        .orderBy(order_col, *tie_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = blocked.withColumn("_in_block", F.coalesce(F.sum(weight_col).over(in_block), F.lit(0)))
    return (
        within.join(offsets, [*groups, "_blk"], "inner")
        .withColumn(out_col, (F.col("_blk_offset") + F.col("_in_block")).cast("long"))
        .drop("_blk", "_blk_offset", "_in_block")
    )
