"""Phrases whose words stand together more often than apart, per language.

Frequent phrases are mined by relations, one length after the other.  The
relation of a length lists the places where a frequent phrase of that length
starts, in order; each row holds some neighbouring places.  Merging
every place with the next one gives the phrases that are one word longer;
Spark counts them, and only places of frequent ones enter the next relation,
which is stored.  The relation of single words is the text itself.  Phrases
never cross the end of a piece, since places skip a number there.

Relations name phrases by 64-bit hashes.  The frequent ones of a length reach
the tasks as a bitmap of fixed size.  When it lets an infrequent phrase
through, that costs time and changes no result: in the end, the phrases that
are left are counted by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.bitmaps import broadcast_bitmap, may_hold
from riskflow.llm.words import located_words, mix
from riskflow.session import land, ship_package

UNKNOWN = "und"
#: Bytes of text in a run of documents; phrases are counted per run before Spark adds the counts up.
_RUN_BYTES = 2_500_000
#: Places in a row of a relation, and rows merged at once.  Spark hands rows to Python by number, so they must be small.
_ROW_PLACES = 500
_ROWS = 1_000
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?\n\v\f\r"]] = True
_SPACE = _ENDS.copy()
_SPACE[[*b" \t"]] = True
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_RELATION = "places array<int>, phrases array<long>"
_COUNTS = "hash long, n long"


def _salt(lang: str | None) -> int:
    return int.from_bytes(blake2b((UNKNOWN if lang is None else lang).encode(), digest_size=8).digest())


class _Words:
    """The words of a run of documents: a place and a hash for each, and its text."""

    def __init__(self, data: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, langs: list[str | None]):
        self._data, self._starts, self._ends, self._bounds = data.tobytes().translate(_LOWER), starts, ends, bounds
        salts = {lang: _salt(lang) for lang in set(langs)}
        self.hashes = mix(hashes ^ np.repeat(np.array([salts[lang] for lang in langs], np.uint64), np.diff(bounds)))
        gap = np.zeros(len(hashes), np.int32)
        if len(hashes):
            gap[1:] = np.diff(np.cumsum(_ENDS[data])[starts]) > 0
            gap[bounds[bounds < len(hashes)]] = 1
        self.places = np.arange(len(hashes), dtype=np.int32) + np.cumsum(gap, dtype=np.int32)

    def text(self, first: int, n: int) -> str:
        return b" ".join(self._data[self._starts[i] : self._ends[i]] for i in range(first, first + n)).decode()

    def document(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, word, side="right") - 1


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[_Words, list[str | None]]]:
    langs = batch.column(0).to_pylist()
    for first, data, hashes, bounds, starts, ends in located_words(batch.column(1), _SPACE, _RUN_BYTES):
        mine = langs[first : first + len(bounds) - 1]
        yield _Words(data, hashes, bounds, starts, ends, mine), mine


def _merge_next(places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places have a neighbour, and the hash of the longer phrase that starts there."""
    there = np.flatnonzero(places[1:] == places[:-1] + 1)
    return there, mix(hashes[there] * _FACTOR + hashes[there + 1])


def _counts(hashes: np.ndarray) -> pa.RecordBatch:
    phrases, n = np.unique(hashes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(n.astype(np.int64))], names=["hash", "n"])


def _relation(places: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Rows of about ``_ROW_PLACES`` places; places that follow each other stay in one row."""
    gaps = np.flatnonzero(np.diff(places) != 1) + 1
    cuts = np.searchsorted(gaps, np.arange(_ROW_PLACES, len(places), _ROW_PLACES))
    bounds = pa.array(np.unique(np.concatenate([[0], gaps[cuts[cuts < len(gaps)]], [len(places)]])).astype(np.int32))
    columns = pa.array(places), pa.array(hashes.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(bounds, c) for c in columns], names=["places", "phrases"])


def _stored(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of a relation's rows, some rows at a time; numbered anew with a gap between rows."""
    for first in range(0, batch.num_rows, _ROWS):
        places, phrases = batch.slice(first, _ROWS).columns
        starts = places.offsets.to_numpy()[1:-1] - places.offsets[0].as_py()
        steps = np.where(np.diff(places.flatten().to_numpy()) == 1, 1, 2)
        steps[starts - 1] = 2
        yield np.concatenate([[0], np.cumsum(steps)]).astype(np.int32), phrases.flatten().to_numpy().view(np.uint64)


def _longer(source: DataFrame, shorter: Broadcast | None, shown: Callable, shape: str, keep: Broadcast | None = None) -> DataFrame:
    """Merge the places of a relation, or of the words of texts that ``shorter`` holds, with the next ones; ``keep`` filters the result."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shorter is None:
                runs = _stored(batch)
            else:
                words = (w for w, _ in _runs(batch))
                runs = ((w.places[held], w.hashes[held]) for w in words for held in [may_hold(shorter, w.hashes)])
            for places, hashes in runs:
                there, merged = _merge_next(places, hashes)
                places = places[there]
                if keep is not None:
                    held = may_hold(keep, merged)
                    places, merged = places[held], merged[held]
                if len(merged):
                    yield shown(merged) if shown is _counts else shown(places, merged)

    return source.mapInArrow(merge, shape)


_TEXTS = "lang string, text string, f long"


def _texts(words: _Words, langs: list[str | None], at: np.ndarray, hashes: np.ndarray, length: int) -> pa.RecordBatch:
    """How often each phrase of ``length`` words stands at the words ``at``, with its language and text."""
    _, first, n = np.unique(hashes, return_index=True, return_counts=True)
    first = at[first]
    found = [words.text(i, length) for i in first.tolist()]
    lang = [langs[d] for d in words.document(first).tolist()]
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(found, pa.string()), pa.array(n.astype(np.int64))], names=["lang", "text", "f"])


def _word_texts(texts: DataFrame) -> DataFrame:
    """Counts by language and text of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, langs in _runs(batch):
                yield _texts(words, langs, np.arange(len(words.hashes)), words.hashes, 1)

    return texts.mapInArrow(count, _TEXTS).groupBy("lang", "text").agg(F.sum("f").alias("f"))


def _phrase_texts(texts: DataFrame, bitmaps: list[Broadcast]) -> DataFrame:
    """Counts by language and text of all phrases that the bitmaps of their length and of all shorter lengths hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, langs in _runs(batch):
                at = np.flatnonzero(may_hold(bitmaps[0], words.hashes))
                places, hashes = words.places[at], words.hashes[at]
                for length, bitmap in enumerate(bitmaps[1:], 2):
                    there, hashes = _merge_next(places, hashes)
                    held = may_hold(bitmap, hashes)
                    there, hashes = there[held], hashes[held]
                    at, places = at[there], places[there]
                    yield _texts(words, langs, at, hashes, length)

    return texts.mapInArrow(count, _TEXTS).groupBy("lang", "text").agg(F.sum("f").alias("f"))


def frequent_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``longest`` words that occur ``min_count`` times in a language.

    Returns ``lang``, ``text`` (with spaces between the words) and ``f``, the
    occurrences, overlaps included; and the number of words ``n`` of each
    language.  Null languages are ``und``, null texts are empty, repeated rows
    count each time.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = land(_word_texts(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.filter(F.col("f") >= min_count)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, _ in _runs(batch):
                yield _counts(run.hashes)

    bitmaps = [broadcast_bitmap(frequent.select("lang", "text").mapInArrow(name, _COUNTS))]
    source, shorter = texts, bitmaps[0]
    for length in range(2, longest + 1):
        counted = _longer(source, shorter, _counts, _COUNTS).groupBy("hash").agg(F.sum("n").alias("n"))
        bitmaps.append(broadcast_bitmap(counted.filter(F.col("n") >= min_count)))
        if length < longest:
            source, shorter = land(_longer(source, shorter, _relation, _RELATION, keep=bitmaps[-1]), f"phrase-places-{length}"), None
    phrases = frequent.unionByName(_phrase_texts(texts, bitmaps).filter(F.col("f") >= min_count))
    return land(phrases, "phrases"), totals


def collocations(docs: DataFrame, top: int = 2000, longest: int = 4, min_count: int = 30, contained_percent: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words in each language, by how much they belong together.

    A phrase is cut in two after each of its words; the score of a cut is
    2,000,000 times the phrase's count ``a`` over the sum of the counts of
    both parts, ``l`` and ``r``, rounded down.  The lowest one is the phrase's
    score, the first of equal ones.  A phrase is dropped if a longer frequent
    phrase holds it and occurs at least ``contained_percent`` as often.  Equal
    scores go by count, then by the phrase; ``n`` counts the words of the
    language.  An empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, longest, min_count, lang_col, text_col)
    longer = phrases.withColumn("_words", F.split("text", " ")).filter(F.size("_words") > 1)
    size = F.size("_words")

    def part(start, n):
        return F.array_join(F.slice("_words", start, n), " ")

    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda start: part(start, n))))
    holders = longer.filter(size > 2).select("lang", F.explode(inside).alias("text"), "f").groupBy("lang", "text").agg(F.max("f").alias("_held"))

    def exact(count):
        return F.col(count).cast("decimal(19,0)")  # products may pass 64 bits

    free = longer.join(holders, ["lang", "text"], "left").filter(F.col("_held").isNull() | (exact("_held") * 100 < exact("f") * contained_percent))
    cuts = free.select("lang", F.col("text").alias("phrase"), F.col("f").alias("a"), "_words", F.explode(F.sequence(F.lit(1), size - 1)).alias("_at"))
    cuts = cuts.select("lang", "phrase", "a", "_at", part(F.lit(1), F.col("_at")).alias("_left"), part(F.col("_at") + 1, size).alias("_right"))
    cuts = cuts.join(phrases.select("lang", F.col("text").alias("_left"), F.col("f").alias("l")), ["lang", "_left"]).join(
        phrases.select("lang", F.col("text").alias("_right"), F.col("f").alias("r")), ["lang", "_right"])
    score = F.call_function("div", exact("a") * F.lit(2_000_000).cast("decimal(7,0)"), exact("l") + exact("r")).cast("long")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "_at", "l", "r")).alias("_cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")
