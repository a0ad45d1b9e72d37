"""Dealing documents out to shards of near equal size, equal texts together.

Groups of equal texts stand in the order of their hash and are cut into
contiguous shards.  The smallest feasible capacity is found by binary search,
each candidate checked by filling shards greedily.  The driver searches sums
over slices of the hash range, not groups; a slice that a cut falls into is
looked at more closely until every cut lies between two groups, which makes
the capacity exact while the driver holds a few thousand sums at most.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEP = 10  # bits by which a closer look divides a slice of the hash range


@dataclass(frozen=True)
class _Slice:
    """Groups whose key, shifted right by ``shift`` bits, is ``prefix``."""

    prefix: int
    shift: int
    size: int
    single: bool  # one group, which can't be divided

    @property
    def last_key(self) -> int:
        return ((self.prefix + 1) << self.shift) - 1


def _fill(slices: list[_Slice], capacity: int, shards: int) -> tuple[bool, list[int], list[_Slice]]:
    """Greedy check: feasible or not, the last key of each full shard, and the slices that had to be divided."""
    room, cuts, divided, before = capacity, [], [], None
    for s in slices:
        left = s.size
        if s.single and left > room:
            cuts.append(before.last_key if before else s.last_key)
            room = capacity
        while left > room:
            left -= room
            cuts.append(s.last_key)
            divided.append(s)
            room = capacity
            if len(cuts) >= shards:
                return False, cuts, divided
        room -= left
        before = s
        if len(cuts) >= shards:
            return False, cuts, divided
    return True, cuts, divided


def _contiguous_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Last keys of all shards but the last, for the smallest possible largest shard."""

    def looked_at(part: DataFrame, shift: int) -> list[_Slice]:
        rows = part.groupBy(F.shiftright("key", shift).alias("prefix")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        return [_Slice(r["prefix"], shift, r["size"], r["n"] == 1) for r in rows]

    slices = sorted(looked_at(groups, 64 - _STEP), key=lambda s: s.last_key)
    while slices:
        low, high = max([1, *(s.size for s in slices if s.single)]), sum(s.size for s in slices)
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if _fill(slices, middle, shards)[0] else (middle + 1, high)
        _, cuts, divided = _fill(slices, low, shards)
        if not divided:
            return cuts
        for shift in {s.shift for s in divided}:
            own = {s.prefix for s in divided if s.shift == shift}
            own |= {p + d for p in own for d in (-1, 1)}  # cuts often move to a neighbour
            own = {s.prefix for s in slices if s.shift == shift and s.prefix in own and not s.single}
            closer = looked_at(groups.filter(F.shiftright("key", shift).isin(list(own))), max(0, shift - _STEP))
            slices = [s for s in slices if s.shift != shift or s.prefix not in own] + closer
        slices.sort(key=lambda s: s.last_key)
    return []


@dataclass(frozen=True)
class ShardPlan:
    """Which shard each key belongs to: groups with a shard of their own, then contiguous ranges."""

    alone: tuple[int, ...]
    cuts: tuple[int, ...]

    def shard(self, key: Column) -> Column:
        place = F.lit(len(self.alone))
        for cut in self.cuts:
            place = place + (key > F.lit(cut)).cast("int")
        for k, own in enumerate(self.alone):
            place = F.when(key == F.lit(own), F.lit(k)).otherwise(place)
        return place.cast("int")


def text_key(text: Column) -> Column:
    """Order key of a text's group; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def plan_shards(rows: DataFrame, shards: int) -> ShardPlan:
    """Plan for rows with a ``key`` and a ``size``: the largest shard is as small as it can be.

    Rows of one key stay together.  A group larger than an equal share gets a
    shard of its own, so that it does not leave other shards empty.  Without
    rows everything goes to shard 0.
    """
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"))
    left, total = shards, rows.agg(F.sum("size")).first()[0] or 0
    alone = []
    for key, size in groups.orderBy(F.desc("size"), "key").limit(shards).collect():
        if left > 1 and size * left > total:
            alone.append(key)
            left, total = left - 1, total - size
    rest = groups.filter(~F.col("key").isin(alone)) if alone else groups
    return ShardPlan(tuple(alone), tuple(_contiguous_cuts(rest, left)))


def number_slots(rows: DataFrame, id_col: str = "doc_id", blocks: int = 1024) -> DataFrame:
    """``rows`` with a ``slot``: places from 0 without gaps in each ``shard``.

    A shard is numbered in blocks by a hash of the id, each starting where
    the blocks before it end, so no task sorts a whole shard.
    """
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int"))
    counts = blocked.groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(id_col))
    return (blocked.withColumn("_place", place).join(starts, ["shard", "_block"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_block", "_place", "_start"))


def assign_shards(docs: DataFrame, shards: int, text_col: str = "text") -> DataFrame:
    """``docs``, with all their columns, and the ``shard`` of each, from 0.

    Rows with equal texts share a shard; null texts go with empty ones.  An
    input column named ``shard`` is replaced.
    """
    plan = plan_shards(docs.select(text_key(F.col(text_col)).alias("key"), text_size(F.col(text_col)).alias("size")), shards)
    return docs.withColumn("shard", plan.shard(text_key(F.col(text_col))))
