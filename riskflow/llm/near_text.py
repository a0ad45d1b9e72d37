"""Near-duplicate texts by a grouped prefix join on word shingles.

The join is exact.  Two shingle sets of similarity t share a shingle among
the first few of each, in any order common to all sets, so only those
prefixes are joined.  Shingles that stand in unusually many texts come last
in the order, which keeps passages that everyone quotes out of the prefixes.

Texts with equal sets are one from the start, and sets with equal prefixes and
equal size join as one group.  In each bucket of groups that share a shingle,
all groups are first compared with one of them, and in each group all texts
with one of them.  Then every two texts that share a shingle of their prefixes
and are still in different components are compared, whatever their groups.
Copies in their thousands therefore cost one comparison each, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.words import mix, shingles, word_hashes
from riskflow.operators.graph import linked_components
from riskflow.session import free_shuffles, land, ship_package

#: Counters for how often shingles occur.  Shingles share counters, which affects speed only.
COUNTERS = 1 << 20
#: Counters that are added up together.
PART = 1024
#: Most ids that are sent to every executor, 8 bytes each.
BROADCAST_IDS = 1_000_000
#: Shares in which pairs are compared one after another, so that only one share's sets are shuffled at a time.
SHARES = 2


def _sets(batch_column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, words, begins in word_hashes(batch_column):
        for begin, end in zip(begins, begins[1:]):
            yield shingles(words[begin:end], size)


def _shingle_ranks(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """By counter, 0 for ordinary shingles and more for ones in ever more texts.

    Every partition counts for itself.  The counts are added up in executors,
    in parts, so what the driver gets has one size for inputs of all sizes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, "<u4")
        for batch in batches:
            for own in _sets(batch.column(0), size):
                total[own & np.uint64(COUNTERS - 1)] += 1
        parts = total.reshape(-1, PART)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums.setdefault(part, np.zeros(PART, "<i8"))[:] += np.frombuffer(counts.as_py(), "<u4")
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["part", "counts"])

    shape = "part int, counts binary"
    total = np.zeros((COUNTERS // PART, PART), np.int64)
    for part, counts in docs.select(text_col).mapInArrow(count, shape).repartition("part").mapInArrow(add, shape).collect():
        total[part] = np.frombuffer(counts, "<i8")
    total = total.reshape(-1)
    usual = np.median(total)
    return np.ceil(np.log2(1 + np.maximum(0, total - usual) / (4 * np.sqrt(usual) + 4))).astype(np.uint8)


def _prefix_size(n: int, threshold: int) -> int:
    """Shingles at the front of a set of ``n`` of which similar sets share one."""
    return n - -(-n * threshold // 100) + 1


def _describe(docs: DataFrame, id_col: str, text_col: str, threshold: int, size: int) -> DataFrame:
    """Size, identity and prefix of each document's shingle set."""
    ranks = docs.sparkSession.sparkContext.broadcast(_shingle_ranks(docs, text_col, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, identities, prefixes = [], [], []
            for own in _sets(batch.column(1), size):
                n = len(own)
                sizes.append(n)
                identities.append(np.array([own.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(own)) if n else 0], np.uint64).tobytes())
                rank = ranks.value[own & np.uint64(COUNTERS - 1)]
                order = np.argsort(rank, kind="stable") if rank.any() else slice(None)
                prefixes.append(own[order][: _prefix_size(n, threshold) if n else 0].astype(np.int64))  # a copy, so that the set can go
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(identities, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc", "n", "identity", "prefix"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(describe, "doc long, n long, identity binary, prefix array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, threshold: int, size: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``: documents) whose whole sets are similar."""
    # Sets are large: only those of documents that stand in ``a`` are sent to be joined there, and likewise for ``b``.
    sides = pairs.select(F.col("a").alias("doc"), F.lit(True).alias("in_a"), F.lit(False).alias("in_b")).union(pairs.select("b", F.lit(False), F.lit(True)))
    involved = land(sides.groupBy("doc").agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b")), "near-text-ids")
    ids = F.broadcast(involved) if involved.count() <= BROADCAST_IDS else involved

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc", "in_a", "in_b"]).columns, pa.array([s.tobytes() for s in _sets(batch.column("_text"), size)], pa.binary())],
                names=["doc", "in_a", "in_b", "shingles"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("_text")).join(ids, "doc")
    sets = land(texts.mapInArrow(whole, "doc long, in_a boolean, in_b boolean, shingles binary"), "near-text-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                similar.append(100 * shared >= threshold * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    first = sets.filter("in_a").select(F.col("doc").alias("a"), F.col("shingles").alias("_x"))
    second = sets.filter("in_b").select(F.col("doc").alias("b"), F.col("shingles").alias("_y"))
    own, found = F.pmod(F.xxhash64("b"), F.lit(SHARES)), []
    for share in range(SHARES):
        both = pairs.filter(own == share).join(first, "a").join(second.filter(own == share), "b")
        found.append(land(both.select("a", "b", "_x", "_y").mapInArrow(compare, "a long, b long"), "near-text-links"))
    return reduce(DataFrame.union, found)


def near_duplicates(docs: DataFrame, threshold: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of each document's shingle set and its component of near-duplicates.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``threshold`` per cent.  A text with fewer
    words has one shingle, all its words; texts without words and null texts
    have none and link with nothing.  Returns the id column (a whole number),
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    Every row gives a row.  Rows that repeat an id count as one document for
    links: what one of them links with, all do.  A null id stays null, and so does its component.
    """
    ship_package(docs.sparkSession)
    with free_shuffles(docs.sparkSession):
        return _components(docs, threshold, size, id_col, text_col)


def _components(docs: DataFrame, threshold: int, size: int, id_col: str, text_col: str) -> DataFrame:
    described = land(_describe(docs, id_col, text_col, threshold, size), "shingle-prefixes")
    # Equal sets: one representative each.
    rows = described.select("doc", "n", "identity")
    same = rows.filter("n > 0 AND doc IS NOT NULL").groupBy("identity", "n").agg(F.min("doc").alias("head"))
    heads = described.filter("n > 0").join(same.select("identity", F.col("head").alias("doc")), ["identity", "doc"], "left_semi").dropDuplicates(["identity", "doc"])
    # Equal prefixes and sizes: one group each.
    grouped = land(heads.withColumn("grp", F.xxhash64("n", "prefix")).select("doc", "n", "grp", "prefix"), "shingle-heads")
    groups = grouped.groupBy("grp").agg(F.min("doc").alias("doc"))
    leaders = grouped.join(groups, ["grp", "doc"], "left_semi")
    places = leaders.select("doc", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("place", "shingle"))
    shared = F.count("*").over(Window.partitionBy("shingle"))
    buckets = land(places.withColumn("_shared", shared).filter("_shared > 1").drop("_shared"), "shared-shingles")

    members = land(grouped.join(groups.withColumnRenamed("doc", "leader"), "grp").select("leader", "doc", "n"), "near-text-groups")
    # First comparison: each group with the one of its bucket that has the fewest rare shingles before the shared one.
    pivots = buckets.groupBy("shingle").agg(F.min(F.struct("place", "doc", "n")).alias("p"))
    left, right = buckets.alias("l"), pivots.alias("r")
    enough = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) * (100 + threshold) >= (F.col("x.n") + F.col("y.n")) * threshold
    stars = (left.join(right, "shingle").select(F.struct("l.doc", "l.n", "l.place").alias("x"), F.col("r.p").alias("y"))
             .filter((F.col("x.doc") != F.col("y.doc")) & enough).select(F.col("y.doc").alias("a"), F.col("x.doc").alias("b")))
    candidates = land(stars.union(members.filter("doc != leader").select("leader", "doc")).distinct(), "near-text-pairs")
    first = _verified(candidates, docs, id_col, text_col, threshold, size)
    roots = linked_components(first)

    # Second comparison: texts of a bucket or a group that are in different components still.
    labelled = land(members.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc")), "near-text-roots")
    spans = labelled.groupBy("leader").agg(F.min("root").alias("_low"), F.max("root").alias("_high"))
    led = buckets.select("shingle", "place", F.col("doc").alias("leader"))
    mixed = led.join(spans, "leader").groupBy("shingle").agg(F.min("_low").alias("_low"), F.max("_high").alias("_high")).filter("_low < _high").select("shingle")
    open_buckets = land(led.join(mixed, "shingle", "left_semi").join(labelled, "leader"), "open-buckets")
    open_groups = labelled.join(spans.filter("_low < _high").select("leader"), "leader", "left_semi")
    apart = (F.col("x.doc") < F.col("y.doc")) & (F.col("x.root") != F.col("y.root"))
    across = open_buckets.alias("x").join(open_buckets.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.leader") != F.col("y.leader")) & apart & enough)
    within = open_groups.alias("x").join(open_groups.alias("y"), (F.col("x.leader") == F.col("y.leader")) & apart)
    rest = across.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).union(within.select("x.doc", "y.doc")).distinct()
    second = _verified(land(rest, "near-text-pairs"), docs, id_col, text_col, threshold, size)

    copies = rows.filter("n > 0").join(same, ["identity", "n"])
    links = first.union(second).union(copies.select("doc", "head"))
    components = linked_components(links.toDF("a", "b"))
    return rows.join(components, rows["doc"] == components["node"], "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("root", "doc").alias("component_id"))
