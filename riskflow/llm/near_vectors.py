"""Near-duplicate vectors found with spherical-cap filters.

A filter is a direction; a vector falls into it when it points closely enough
the same way.  The directions form a product code: each is put together from
one random code word for the first half of the components and one for the
second, so all directions that a vector exceeds are decoded from two short
lists instead of being tried one by one.  Close vectors share a filter with
near certainty, and pairs that share one are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.operators.graph import linked_components
from riskflow.session import land, ship_package

CODE_WORDS = 1024
#: Codes, each over differently rotated components, and the mean number of filters of each that a random vector falls into.
CODES = 6
FILTERS_EACH = 8
#: Most vectors compared with each other at once.
BLOCK = 2048
#: Vectors in a task, on average; small buckets share one.
TASK_VECTORS = 20_000


@lru_cache(maxsize=32)
def _code(dims: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Rotation, code words of both halves, and the least sum of products, for halves of length 1, that a filter asks for."""
    rng = np.random.default_rng([dims, number])
    rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    one, two = (rng.standard_normal((CODE_WORDS, size)) for size in (dims - dims // 2, dims // 2))
    sums = []
    for _ in range(64):
        x, y = rng.standard_normal(one.shape[1]), rng.standard_normal(two.shape[1])
        sums.append((one @ x / np.linalg.norm(x))[:, None] + (two @ y / max(np.linalg.norm(y), 1e-300))[None, ::8])
    sums = np.concatenate(sums, axis=None)
    wanted = len(sums) * FILTERS_EACH // CODE_WORDS**2
    return rotation, one, two, float(np.partition(sums, -wanted - 1)[-wanted - 1])


def cap_filters(vectors: np.ndarray) -> list[np.ndarray]:
    """Numbers of the filters that each unit vector falls into, ascending.

    What a filter asks for scales with the lengths of the vector's halves,
    so that lists are about equally long for all vectors.
    """
    dims = vectors.shape[1]
    out: list[list[np.ndarray]] = [[] for _ in vectors]
    for number in range(CODES):
        rotation, one, two, least = _code(dims, number)
        turned = vectors @ rotation
        first, second = turned[:, : dims - dims // 2], turned[:, dims - dims // 2 :]
        wanted = least * (np.linalg.norm(first, axis=1) + np.linalg.norm(second, axis=1)) / 2
        for own, a, b, limit in zip(out, first @ one.T, second @ two.T, wanted):
            i, j = np.flatnonzero(a >= limit - b.max()), np.flatnonzero(b >= limit - a.max())
            x, y = np.nonzero(a[i][:, None] + b[j][None, :] >= limit)
            own.append(((number * CODE_WORDS + i[x]) * CODE_WORDS + j[y]).astype(np.int32))
    return [np.concatenate(own) for own in out]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect what a symmetric matrix of links connects, one for each place but the first of a component."""
    pairs, left = [], linked.any(axis=1)
    while left.any():
        start = int(left.argmax())
        reached, edge = np.zeros(len(linked), bool), np.zeros(len(linked), bool)
        reached[start] = edge[start] = True
        while edge.any():
            edge = linked[edge].any(axis=0) & ~reached
            reached |= edge
        pairs += [(start, int(k)) for k in np.flatnonzero(reached) if k != start]
        left &= ~reached
    return pairs


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links and components of near-duplicate vectors among those of one label.

    Vectors link when their cosine is at least ``threshold``.  Vectors that
    are null, empty, zero or hold a null or non-finite component, and those
    without a label, link with nothing; neither do vectors of different
    length.  Returns the id column (a whole number), ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable by
    links) and ``kept`` (whether that is the vector itself), one row per row.
    Rows that repeat an id are vectors of their own: each has the links of its
    own vector and label.
    Equal vectors are compared once for all; a cluster's links are counted,
    not listed.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    largest = F.array_max(F.transform("vector", F.abs))  # NaN is larger than infinity
    usable = (F.col("vec").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
              & (largest > 0) & (largest < float("inf")))
    twin = F.when(usable, F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256))
    keyed = land(rows.withColumn("twin", twin), "vectors")
    # Equal vectors of a label are one class.  Classes are numbered, since ids may be repeated.
    equal = keyed.filter("twin IS NOT NULL").groupBy("label", "twin").agg(F.min("vec").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    classes = land(equal.withColumn("head", F.monotonically_increasing_id()), "vector-classes")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, filters = [], []
            found = [np.asarray(v.values) for v in batch.column(3)]
            for size in {len(v) for v in found}:
                own = [k for k, v in enumerate(found) if len(v) == size]
                filters += cap_filters(_unit(np.array([found[k] for k in own])))
                heads += own
            taken = batch.take(pa.array(heads, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(filters, pa.list_(pa.int32()))], names=[*batch.schema.names, "filters"])

    shape = "head long, copies long, label string, vector array<double>, filters array<int>"
    decoded = land(classes.select("head", "copies", "label", "vector").mapInArrow(decode, shape), "vector-filters")
    buckets = decoded.select("head", "label", F.size("vector").alias("dims"), F.explode("filters").alias("filter"))
    key = ["label", "dims", "filter"]
    shared = land(buckets.withColumn("_n", F.count("*").over(Window.partitionBy(*key))).filter("_n > 1"), "vector-buckets")
    # A bucket of many vectors is cut into blocks, and every two blocks meet in a task of their own.
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("head"), blocks).cast("int")
    tasks = max(64, shared.count() // TASK_VECTORS)
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    meetings = shared.withColumn("_own", own).withColumn("_blocks", blocks).select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other")).select(
        "head", *key, "_own", low.alias("low"), high.alias("high"),
        F.when(F.col("_blocks") == 1, F.pmod(F.xxhash64(*key), F.lit(tasks))).otherwise(F.xxhash64(*key, low, high)).alias("task"))

    def compare_bucket(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        vectors = _unit(np.stack(part["vector"].to_list()).astype(np.float64))
        linked = vectors @ vectors.T >= threshold
        np.fill_diagonal(linked, False)
        if part["low"].iloc[0] != part["high"].iloc[0]:  # pairs within a block are compared in the block's own task
            blocks_of = part["_own"].to_numpy()
            linked &= blocks_of[:, None] != blocks_of[None, :]
        involved = np.flatnonzero(linked.any(axis=1))
        if not len(involved):
            return
        heads = part["head"].to_numpy()
        pairs = np.array(_forest(linked))
        yield pd.DataFrame({"a": heads[pairs[:, 0]], "b": heads[pairs[:, 1]], "links": 0})
        # A pair counts in the first filter that it shares.
        lists = [f[f < part["filter"].iloc[0]] for f in part["filters"].iloc[involved]]
        names, place = np.unique(np.concatenate(lists), return_inverse=True)
        member = np.zeros((len(involved), len(names)), np.float32)
        member[np.repeat(np.arange(len(lists)), [len(f) for f in lists]), place] = 1
        first_here = linked[np.ix_(involved, involved)] & ((member @ member.T) == 0)
        yield pd.DataFrame({"a": heads[involved], "b": heads[involved], "links": first_here @ part["copies"].to_numpy()[involved]})

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "b": [], "links": []}, dtype=np.int64)]
        for place in task.groupby([*key, "low", "high"], sort=False).indices.values():
            found += compare_bucket(task.iloc[place])
        return pd.concat(found)

    payload = decoded.select("head", "copies", "vector", "filters")
    compared = land(meetings.join(payload, "head").groupBy("task").applyInPandas(compare, "a long, b long, links long"), "vector-links")
    degrees = compared.groupBy("a").agg(F.sum("links").alias("_links")).withColumnRenamed("a", "head")
    roots = linked_components(compared.filter("a != b").select("a", "b")).withColumnRenamed("node", "head")
    told = classes.select("label", "twin", "head", "copies", "least").join(degrees, "head", "left").join(roots, "head", "left").withColumn("root", F.coalesce("root", "head"))
    least = told.groupBy("root").agg(F.min("least").alias("component"))
    found = told.join(least, "root").select("label", "twin", "component", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "vec")
    return keyed.select("vec", "label", "twin").join(found, ["label", "twin"], "left").select(
        F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec") == component).alias("kept"))
