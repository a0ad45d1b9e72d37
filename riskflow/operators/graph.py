"""Connected components of records linked in pairs or through shared groups.

Every step replaces links so that they point to smaller nodes, alternating
between two kinds: a node's larger neighbours are tied to its smallest
neighbour, then its smaller neighbours and itself are.  Links turn into stars
around the smallest node of each component in a number of steps that grows
with the logarithm of the longest chain.  Each step is checkpointed, so the
lineage stays short, and steps stop when no link changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tied(links: DataFrame) -> DataFrame:
    """Ties each ``b`` of a node ``a`` to the smallest node among ``a`` and its ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("_least"))
    return links.join(least, "a")


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = links.checkpoint(eager=True)
    mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return links, tuple(mark)


def linked_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, of every node in ``pairs``.

    ``pairs`` has the columns ``a`` and ``b``, of one orderable type.  Pairs
    of a node with itself keep it in the result; nulls link nothing.
    """
    pairs = pairs.select("a", "b").dropna().checkpoint(eager=True)
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    links, mark = _settled(pairs.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while mark[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _tied(both).filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        # Here every link points from a node to a smaller one.
        down = _tied(larger)
        smaller = down.select("a", F.col("_least").alias("b")).union(down.filter("b != _least").select("b", "_least")).distinct()
        links, new_mark = _settled(smaller)
        if new_mark == mark:
            break
        mark = new_mark
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def connected_components(memberships: DataFrame) -> DataFrame:
    """Least node of each node's component.

    ``memberships`` has columns ``node`` (any orderable type) and ``group``;
    nodes that share a group are linked.  A group adds one link per member,
    never one per pair.  Returns ``node`` and ``root`` for every node.
    """
    heads = memberships.groupBy("group").agg(F.min("node").alias("b"))
    return linked_components(memberships.join(heads, "group").select(F.col("node").alias("a"), "b"))
