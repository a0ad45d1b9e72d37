"""Language-model scores from a Katz backoff model of word pairs.

Counts of words and of word pairs come from every training text.  Small counts
are discounted by Good-Turing, and what a history loses goes to the words not
seen after it in proportion to their own probability, with a weight that makes
each history's probabilities sum to exactly one.

Pairs are counted between all words, whatever their number.  The model is kept
in Parquet tables: ``words`` with each word's probability and its weight as a
history, and ``pairs`` with the count of every pair.  Only the most frequent
words and pairs are sent to the tasks; the others are looked up by joins, so
none of the joined keys has many rows.

The log-probability of a text is a sum over its words, of each word's own
probability and its weight as a history, and a sum over those of its pairs that
were seen, of what the pair gains over that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from riskflow.llm.words import word_hashes
from riskflow.session import free_shuffles, land, ship_package

#: Most words that are sent to every executor, 24 bytes each; the others are looked up by a join.
BROADCAST_WORDS = 1 << 19
#: Most pairs that are sent to every executor, 16 bytes each.
BROADCAST_PAIRS = 1 << 20
#: Largest count that Good-Turing discounts.
DISCOUNTED = 5
#: Shares in which rare pairs are looked up one after another, so that only one is on disk at a time.
SHARES = 4
#: Tokens counted at once in a task.
_HELD = 1 << 22

_END = np.uint64(0x454E44)


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of some texts, an end after each text, and where each text ends."""
    for _, words, begins in word_hashes(texts):
        yield np.insert(words, begins[1:], _END), begins[1:] + np.arange(1, len(begins))


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each; an end stands before every text."""
    return np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)


def _pair(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each pair of words."""
    return (history << np.uint64(1) | history >> np.uint64(63)) ^ word


def _pair_column() -> Column:
    """``_pair`` of the columns ``history`` and ``word``."""
    return F.shiftleft("history", 1).bitwiseOR(F.shiftrightunsigned("history", 63)).bitwiseXOR(F.col("word"))


def _counted(docs: DataFrame, text_col: str, pairs: bool) -> DataFrame:
    """Total count ``n`` of every ``word``, or of every ``history`` and ``word``."""
    names = ["history", "word"] if pairs else ["word"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            words = np.concatenate(held)
            before = np.concatenate([_before(x) for x in held]) if pairs else None
            _, first, counts = np.unique(_pair(before, words) if pairs else words, return_index=True, return_counts=True)
            keys = [before[first], words[first]] if pairs else [words[first]]
            return pa.RecordBatch.from_arrays([*[pa.array(k.view(np.int64)) for k in keys], pa.array(counts, pa.int64())], names=[*names, "n"])

        for batch in batches:
            for tokens, _ in _tokens(batch.column(0)):
                held.append(tokens)
                size += len(tokens)
                if size >= _HELD:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    return docs.select(text_col).mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"])).groupBy(*names).agg(F.sum("n").alias("n"))


def _discounts(of_counts: dict[int, int]) -> np.ndarray:
    """What remains of counts 0 to ``DISCOUNTED``, from how many items have each count."""
    kept = np.ones(DISCOUNTED + 1)
    last = (DISCOUNTED + 1) * of_counts.get(DISCOUNTED + 1, 0) / max(1, of_counts.get(1, 0))
    for r in range(1, DISCOUNTED + 1):
        if of_counts.get(r) and of_counts.get(r + 1) and last < 1:
            turing = (r + 1) * of_counts[r + 1] / (r * of_counts[r])
            kept[r] = (turing - last) / (1 - last)
        # Counts of counts that do not fall off, as in tiny corpora, give no usable estimate.
        if not 0 < kept[r] < 1:
            kept[r] = r / (r + 0.5)
    return kept


def _of_counts(table: DataFrame) -> dict[int, int]:
    return {r["n"]: r["items"] for r in table.filter(F.col("n") <= DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("items")).collect()}


def _least_frequent(table: DataFrame, most: int) -> int:
    """The smallest count such that no more than ``most`` rows have it or a larger one."""
    level = F.floor(F.log2("n") * 16)
    total, least = 0, 1 << 62
    for r in sorted(table.groupBy(level.alias("level")).agg(F.count("*").alias("items"), F.min("n").alias("n")).collect(), reverse=True):
        total += r["items"]
        if total > most:
            break
        least = r["n"]
    return least


def _kept_count(kept: np.ndarray) -> Column:
    """What the discounts leave of the count ``n``."""
    factors = F.array(*[F.lit(float(x)) for x in kept])
    return F.col("n") * F.when(F.col("n") > DISCOUNTED, 1.0).otherwise(F.element_at(factors, F.least("n", F.lit(DISCOUNTED)).cast("int") + 1))


def _with_words(table: DataFrame, key: str, words: DataFrame, least: int) -> DataFrame:
    """``table`` with the columns of ``words`` for the word in ``key``.

    Words counted ``least`` times or more are broadcast; only rows of rarer ones are shuffled.
    """
    words = words.withColumnRenamed("word", key).withColumnRenamed("n", "_of_word")
    frequent = F.broadcast(words.filter(F.col("_of_word") >= least))
    common = table.join(frequent, key)
    rare = table.join(F.broadcast(words.filter(F.col("_of_word") >= least).select(key)), key, "left_anti").join(words.filter(F.col("_of_word") < least), key)
    return common.unionByName(rare).drop("_of_word")


@dataclass
class KatzModel:
    """What every task needs to score texts; the rest of the model is in its tables."""

    tokens: int
    types: int
    unseen: float  # probability of all unseen words
    least: int  # smallest count of a word in ``words``
    least_pair: int  # smallest count of a pair in ``pairs``
    pair_kept: np.ndarray
    words: np.ndarray  # hashes of the most frequent words, sorted
    counts: np.ndarray
    alone: np.ndarray  # log10 of each word's probability times its weight as a history
    pairs: np.ndarray  # hashes of the most frequent pairs, sorted
    gains: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words with these counts under additive smoothing."""
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.types + 1)))


def _gains(pairs: DataFrame, words: DataFrame, least: int, kept: np.ndarray) -> DataFrame:
    """``pair`` and ``gain``: log10 of its probability over that of backing off."""
    both = _with_words(_with_words(pairs, "word", words.select("word", "n", "own"), least), "history", words.select("word", "n", "lead"), least)
    return both.select(_pair_column().alias("pair"), (F.log10(_kept_count(kept)) + F.col("lead") - F.col("own")).alias("gain"))


def _place(sought: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in a sorted array, and whether it does."""
    if not len(among):
        return np.zeros(len(sought), np.int64), np.zeros(len(sought), bool)
    place = np.minimum(np.searchsorted(among, sought), len(among) - 1)
    return place, among[place] == sought


def _fit(docs: DataFrame, path: str, text_col: str) -> KatzModel:
    spark = docs.sparkSession
    ship_package(spark)
    counted = land(_counted(docs, text_col, pairs=False), "word-counts")
    _counted(docs, text_col, pairs=True).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    tokens, types = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    kept, pair_kept = _discounts(_of_counts(counted)), _discounts(_of_counts(pairs))
    left = 1 - (counted.agg(F.sum(_kept_count(kept))).first()[0] or 0) / max(1, tokens)
    unseen = max(left, 1 / (tokens + 1))
    # All words lose a share if their discounts leave too little for unseen ones.
    own = F.log10(_kept_count(kept) / max(1, tokens) * ((1 - unseen) / max(1 - left, 1e-300)))
    least = _least_frequent(counted, BROADCAST_WORDS)
    known = counted.withColumn("own", own)

    after = _with_words(pairs, "word", known, least).groupBy(F.col("history").alias("word")).agg(
        F.sum("n").alias("_total"), F.sum(_kept_count(pair_kept)).alias("_kept"), F.sum(F.pow(F.lit(10.0), "own")).alias("_own"))
    # A history that loses nothing is scaled, so that words not seen after it have a probability.
    scale = F.when(F.col("_kept") > (1 - 1e-6) * F.col("_total"), 1 - 1e-6).otherwise(1.0)
    backoff = F.log10((1 - scale * F.col("_kept") / F.col("_total")) / F.greatest(1 - F.col("_own"), F.lit(unseen)))
    histories = after.select("word", backoff.alias("backoff"), F.log10(scale / F.col("_total")).alias("_lead"))
    known.join(histories, "word").select("word", "n", "own", "backoff", (F.col("_lead") - F.col("backoff")).alias("lead")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")

    frequent = words.filter(F.col("n") >= least).select("word", "n", (F.col("own") + F.col("backoff")).alias("alone")).toArrow().sort_by("word")
    least_pair = _least_frequent(pairs, BROADCAST_PAIRS)
    gains = _gains(pairs.filter(F.col("n") >= least_pair), words, least, pair_kept).toArrow().sort_by("pair")
    return KatzModel(tokens, types, unseen, least, least_pair, pair_kept, *[c.to_numpy() for c in frequent.columns], *[c.to_numpy() for c in gains.columns])


def fit_katz(docs: DataFrame, path: str, text_col: str = "text") -> KatzModel:
    """Count all of ``docs``, write the model's tables under ``path`` and return what scoring needs.

    ``words`` has for each ``word`` its count ``n``, the log10 of its
    probability ``own`` and of its weight as a history ``backoff``, and
    ``lead``, which turns the discounted count of a pair with this history into
    what the pair gains.  ``pairs`` has ``history``, ``word`` and ``n``.
    A null text is empty and counts as one end of text.
    """
    with free_shuffles(docs.sparkSession):
        return _fit(docs, path, text_col)


def score_katz(docs: DataFrame, model: KatzModel, path: str, id_col: str = "doc_id", text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Scores of every whole text under a model that ``fit_katz`` wrote to ``path``.

    Returns the id column, the columns of ``keep``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``base_score`` (additive
    smoothing of single words) and ``score``, both log10 probabilities of the
    text.  A null text is empty.  Repeated ids each get their own row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = keep or {}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value

        def others(values: np.ndarray, found: np.ndarray, starts: np.ndarray) -> pa.ListArray:
            offsets = np.append(0, np.cumsum(np.add.reduceat((~found).astype(np.int64), starts)))
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[~found]))

        for batch in batches:
            row = 0
            for tokens, ends in _tokens(batch.column(0)):
                starts = np.concatenate([[0], ends[:-1]])
                words, pairs = tokens.view(np.int64), _pair(_before(tokens), tokens).view(np.int64)
                place, known = _place(words, m.words)
                score, base = np.zeros(len(tokens)), np.zeros(len(tokens))
                score[known], base[known] = m.alone[place[known]], m.base(m.counts[place[known]])
                place, seen = _place(pairs, m.pairs)
                score[seen] += m.gains[place[seen]]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(row, len(ends)).columns[1:], pa.array(ends - starts), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts)), others(words, known, starts), others(pairs, seen, starts)],
                    names=[*batch.schema.names[1:], "n_tokens", "_known", "_base", "_score", "_words", "_pairs"])
                row += len(ends)

    source = docs.select(F.col(text_col).alias("_text"), F.col(id_col), F.monotonically_increasing_id().alias("_row"), *[c.alias(k) for k, c in kept.items()])
    shape = source.drop("_text").schema
    for name, kind in (("n_tokens", "long"), ("_known", "long"), ("_base", "double"), ("_score", "double"), ("_words", ArrayType(LongType())), ("_pairs", ArrayType(LongType()))):
        shape = shape.add(name, kind)
    scored = land(source.mapInArrow(score, shape), "text-scores")
    zero = F.lit(0.0)

    # Words and pairs that are too rare for the broadcast are looked up in the tables.
    words = spark.read.parquet(f"{path}/words")
    n = F.coalesce("n", F.lit(0))
    rare = scored.select("_row", F.explode("_words").alias("word")).join(words.filter(F.col("n") < model.least), "word", "left").select(
        "_row", (n > 0).cast("long").alias("_k"), F.log10((n + 0.1) / (model.tokens + 0.1 * (model.types + 1))).alias("_b"),
        F.coalesce(F.col("own") + F.col("backoff"), F.lit(math.log10(model.unseen))).alias("_s"))
    pairs = spark.read.parquet(f"{path}/pairs").filter(F.col("n") < model.least_pair)
    sums = rare
    with free_shuffles(spark):
        for share in range(SHARES):
            gains = _gains(pairs.filter(F.pmod(_pair_column(), F.lit(SHARES)) == share), words, model.least, model.pair_kept)
            sought = scored.select("_row", F.explode("_pairs").alias("pair")).filter(F.pmod("pair", F.lit(SHARES)) == share)
            found = land(sought.join(gains, "pair").groupBy("_row").agg(F.sum("gain").alias("_s")), "pair-gains")
            sums = sums.union(found.select("_row", F.lit(0).cast("long").alias("_k"), zero.alias("_b"), "_s"))
    sums = sums.groupBy("_row").agg(F.sum("_k").alias("_k"), F.sum("_b").alias("_b"), F.sum("_s").alias("_s"))
    return scored.drop("_words", "_pairs").join(sums, "_row", "left").select(
        id_col, *kept, "n_tokens", (F.col("_known") + F.coalesce("_k", F.lit(0))).alias("n_known"),
        (F.col("_base") + F.coalesce("_b", zero)).alias("base_score"), (F.col("_score") + F.coalesce("_s", zero)).alias("score"))
