"""Removing long byte strings that occur more than once in a corpus.

A distributed merge sort finds the places that share long strings.  Not every
suffix is sorted: every start of a window of ``length`` bytes belongs to one
anchor, the place with the least hash among the window's first bytes.  Equal
windows have equal anchors, so it is enough to sort the suffixes that begin at
anchors, each followed by the bytes between the anchor's first start and the
anchor itself.

1. Anchors are counted by the hash of the bytes that all of their windows
   share; those that occur once are left out.
2. Each task sorts what is left of its texts into runs, cuts them at common
   borders, and sends them front-coded.
3. The task of a range merges its runs.  Neighbours that share the common
   bytes form a group.  Where all of a group is equal, all of its windows
   repeat; otherwise the windows of the group are compared one by one.  A
   group that is too large for that, or may go on in the next range, has its
   windows compared by Spark.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.bitmaps import broadcast_bitmap, may_hold
from riskflow.llm.suffix_runs import front_code, merge_runs
from riskflow.llm.words import mix
from riskflow.session import land, ship_package

#: Bytes at whose hashes the anchor is chosen, and how many places of a window compete.
_GRAM, _CHOICES = 32, 100
#: Bytes of text that are hashed at once; a longer text is taken in overlapping parts.
_CHUNK = 1 << 20
#: Strings of a run; a task starts another run after that many.
_RUN = 50_000
#: Sampled strings from which the borders of the ranges are taken.
_SAMPLE = 10_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, factor)]))


class _Hashes:
    """Hashes of any stretches of some bytes."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(_Hashes._up) <= len(data):
            _Hashes._up, _Hashes._down = _powers(_FACTOR, len(data)), _powers(_INVERSE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self._up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def _chunks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[bytes, list[tuple[bytes, int, int]]]]:
    """Texts in chunks, with (key of the text, where the part starts in the chunk, where in its text) for each part."""
    held, parts, size = [], [], 0
    for key, text in zip(*batch.columns):
        data, key = text.as_buffer(), key.as_py()
        for start in range(0, len(data) - length + 1, _CHUNK):
            part = data.slice(start, min(len(data) - start, _CHUNK + length - 1)).to_pybytes()
            if size and size + len(part) > _CHUNK:
                yield b"".join(held), parts
                held, parts, size = [], [], 0
            parts.append((key, size, start))
            held.append(part)
            size += len(part)
    if size:
        yield b"".join(held), parts


def _anchors(data: bytes, parts: list[tuple[bytes, int, int]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the windows of each anchor, the anchor, and the hash of the bytes that its windows share."""
    data = np.frombuffer(data, np.uint8)
    hashes = _Hashes(data)
    at = np.arange(len(data) - _GRAM + 1)
    # The hash in the upper half decides, then the place in the lower half.
    order = hashes(at, at + _GRAM) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    padded = np.concatenate([order, np.full(-len(order) % _CHOICES, ~np.uint64(0))]).reshape(-1, _CHOICES)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(len(data) - length + 1)
    anchors = (np.minimum(behind[starts], ahead[starts + _CHOICES - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.array([p[1] for p in parts] + [len(data)])
    part = np.searchsorted(begins, starts, side="right")
    inside = starts + length <= begins[part]
    starts, anchors = starts[inside], anchors[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(anchors) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    anchors = anchors[first]
    return starts[first], starts[last], anchors, hashes(anchors, anchors + length - _CHOICES + 1)


def _suffix(data: bytes, first: int, last: int, anchor: int, length: int) -> bytes:
    """The suffix from the anchor, the bytes before it backwards, and the suffix's length, which tells them apart."""
    return data[anchor : last + length] + data[first:anchor][::-1] + (last + length - anchor).to_bytes(4)


def _more_windows(suffix: bytes, length: int) -> int:
    """Windows of a suffix's anchor besides the first."""
    return len(suffix) - 4 - length


def _window_hashes(suffix: bytes, length: int) -> np.ndarray:
    """Hashes of all windows that belong to the anchor of a suffix."""
    split = int.from_bytes(suffix[-4:])
    context = suffix[split:-4][::-1] + suffix[:split]
    starts = np.arange(len(context) - length + 1)
    return _Hashes(np.frombuffer(context, np.uint8))(starts, starts + length)


def _repeated_anchors(texts: DataFrame, length: int) -> tuple[Broadcast, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, parts in _chunks(batch, length):
                found, n = np.unique(_anchors(data, parts, length)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.minimum(n, 2).astype(np.int8))], names=["hash", "n"])

    counts = texts.mapInArrow(count, "hash long, n tinyint").groupBy("hash").agg(F.sum("n").alias("n"))
    repeated = land(counts.filter("n > 1").select("hash"), "repeated-anchors")
    return broadcast_bitmap(repeated), repeated.count()


def _borders(texts: DataFrame, repeated: Broadcast, n: int, length: int, ranges: int) -> list[bytes]:
    """Suffixes that cut the sorted order into about equal ranges, from a sample of about ``_SAMPLE`` of the ``n`` anchors."""
    every = np.uint64(max(1, n // _SAMPLE))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, parts in _chunks(batch, length):
                first, last, anchors, shared = _anchors(data, parts, length)
                chosen = np.flatnonzero(may_hold(repeated, shared) & (mix(shared + (anchors - first).astype(np.uint64)) % every == 0))
                found = {_suffix(data, *place, length) for place in zip(first[chosen].tolist(), last[chosen].tolist(), anchors[chosen].tolist())}
                yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.binary())], names=["suffix"])

    found = texts.mapInArrow(sample, "suffix binary").distinct().withColumn("_order", F.xxhash64("suffix")).orderBy("_order").limit(_SAMPLE)
    found = sorted(bytes(r.suffix) for r in found.collect())
    return sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []


_RUNS = "range int, shared array<int>, rests array<binary>, keys array<binary>, firsts array<long>, found_keys array<binary>, found_firsts array<long>, found_lasts array<long>"
_WINDOWS = "key binary, first long, last long, hash long, n int"


def _sorted_runs(texts: DataFrame, repeated: Broadcast, borders: Broadcast, length: int) -> DataFrame:
    """Front-coded runs, cut at the borders.

    A string that stands once in the run comes with the key of its text and
    its first start.  One that stands more often comes without, as all of its
    windows are found already (``found_keys`` and so on); so a string has one
    place per run at most, however common it is.
    """
    kinds = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64()),
             pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def cut(held: dict[bytes, list[tuple[bytes, int]]]) -> Iterator[pa.RecordBatch]:
        strings = sorted(held)
        ranges = [bisect_right(borders.value, s) for s in strings]
        begin = 0
        while begin < len(strings):
            end = bisect_right(ranges, ranges[begin])
            mine = strings[begin:end]
            single = [held[s][0] if len(held[s]) == 1 else (None, None) for s in mine]
            found = [(key, first, first + _more_windows(s, length)) for s in mine if len(held[s]) > 1 for key, first in held[s]]
            row = [ranges[begin], *front_code(mine), [k for k, _ in single], [f for _, f in single], *map(list, zip(*found))] + [[]] * (0 if found else 3)
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in _RUNS.split(", ")])
            begin = end

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list[tuple[bytes, int]]] = {}
        for batch in batches:
            for data, parts in _chunks(batch, length):
                first, last, anchors, shared = _anchors(data, parts, length)
                chosen = may_hold(repeated, shared)
                first, last, anchors = first[chosen], last[chosen], anchors[chosen]
                part = np.searchsorted([p[1] for p in parts], first, side="right") - 1
                for f, l, a, p in zip(first.tolist(), last.tolist(), anchors.tolist(), part.tolist()):
                    key, begin, offset = parts[p]
                    held.setdefault(_suffix(data, f, l, a, length), []).append((key, f - begin + offset))
                if len(held) >= _RUN:
                    yield from cut(held)
                    held = {}
        yield from cut(held)

    return texts.mapInArrow(sort, _RUNS)


def _windows(keys: list, firsts, lasts, hashes, n: int | None) -> pa.RecordBatch:
    size = len(keys)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(firsts, pa.int64()), pa.array(lasts, pa.int64()),
         pa.nulls(size, pa.int64()) if hashes is None else pa.array(hashes.view(np.int64)), pa.array([n] * size, pa.int32())],
        names=["key", "first", "last", "hash", "n"])


def _settle(group: list[tuple[bytes, int, list[tuple[bytes, int]]]], whole: bool, length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of a group: suffixes with how often they stand (2: or more) and the places that are open.

    Windows of a group that is not ``whole`` are left to Spark, with their hashes.
    """
    found = []
    if not whole or len(group) > 1:
        hashes = [_window_hashes(suffix, length) for suffix, _, _ in group]
    if whole and len(group) > 1:
        every, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        again = np.bincount(inverse, minlength=len(every))[inverse] > 1
        ends = np.cumsum([len(h) for h in hashes])
    for i, (suffix, n, places) in enumerate(group):
        more = _more_windows(suffix, length)
        if n > 1:
            found += [(key, first, first + more) for key, first in places]
            if not whole:
                yield _windows([None] * (more + 1), np.arange(more + 1), np.arange(more + 1), hashes[i], 2)
            continue
        key, first = places[0]
        if not whole:
            at = np.arange(first, first + more + 1)
            yield _windows([key] * len(at), at, at, hashes[i], 1)
        elif len(group) > 1:
            edges = np.diff(np.concatenate([[False], again[ends[i] - more - 1 : ends[i]], [False]]).astype(np.int8))
            found += [(key, first + a, first + b - 1) for a, b in zip(np.flatnonzero(edges > 0).tolist(), np.flatnonzero(edges < 0).tolist())]
    if found:
        yield _windows(*zip(*found), None, None)


def _merged_windows(runs: DataFrame, length: int, group_limit: int) -> DataFrame:
    """Repeated windows by key of their text and first and last start; windows that Spark has to compare have a hash."""
    common = length - _CHOICES + 1

    def merge_range(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        group: list[tuple[bytes, int, list]] = []
        whole = False  # the first group may have begun in the range before
        last = b""
        for shared, suffix, run, number in merge_runs([(r[0], r[1]) for r in rows]):
            key, first = rows[run][2][number], rows[run][3][number]
            n, places = (2, []) if key is None else (1, [(key, first)])
            if group and suffix == last:
                held = group[-1][2]
                held.extend(places)
                group[-1] = (suffix, group[-1][1] + n, held)
                continue
            if group and shared < common:
                yield from _settle(group, whole, length)
                group, whole = [], True
            elif len(group) >= group_limit:
                yield from _settle(group, False, length)
                group, whole = [], False
            group.append((suffix, n, places))
            last = suffix
        if group:
            yield from _settle(group, False, length)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, rows = None, []
        for batch in batches:
            for number, shared, rests, keys, firsts, *found in zip(*map(pa.Array.to_pylist, batch.columns)):
                if found[0]:
                    yield _windows(*found, None, None)
                if number != mine and rows:
                    yield from merge_range(rows)
                    rows = []
                mine = number
                rows.append((shared, rests, keys, firsts))
        if rows:
            yield from merge_range(rows)

    return runs.mapInArrow(merge, _WINDOWS)


def repeated_windows(texts: DataFrame, length: int, group_limit: int = 2000) -> DataFrame:
    """Windows of ``length`` bytes that occur again, as ranges of their starts: ``key``, ``first`` and ``last``.

    ``texts`` has a ``key`` of 16 bytes and the binary ``text``.  A key may
    return; its texts are then equal.  Ranges may repeat.
    """
    spark = texts.sparkSession
    ship_package(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repeated, n = _repeated_anchors(texts, length)
    borders = spark.sparkContext.broadcast(_borders(texts, repeated, n, length, ranges))
    runs = _sorted_runs(texts, repeated, borders, length).repartition(ranges, "range").sortWithinPartitions("range")
    found = land(_merged_windows(runs, length, group_limit), "repeated-windows")
    compared = found.filter("hash IS NOT NULL")
    again = compared.groupBy("hash").agg(F.sum("n").alias("_n")).filter("_n > 1").select("hash")
    more = compared.filter("key IS NOT NULL").join(again, "hash", "left_semi")
    return found.filter("hash IS NULL").select("key", "first", "last").unionByName(more.select("key", "first", "last"))


def remove_repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                          shown: Callable[[Column], Column] = lambda kept: kept, group_limit: int = 2000) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else in the table.

    Texts count as UTF-8 bytes; a null text is empty.  Strings never cross
    documents, may overlap, and are judged on the input.  Returns per row
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (longest removed
    stretches) and ``kept``: ``shown``, such as a digest, of the bytes that
    stay, in order.  They may end within a character.  Rows with equal texts,
    whatever their ids, lose all of it if it is long enough.  ``length`` is
    132 at least.
    """
    if length < _CHOICES + _GRAM:
        raise ValueError(f"length must be {_CHOICES + _GRAM} at least")
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.md5(data)).alias("key"), data.alias("text"))
    texts = keyed.filter(F.octet_length("text") >= length).select("key", "text")
    windows = repeated_windows(texts, length, group_limit)
    starts = windows.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, found in zip(batch["text"], batch["windows"]):
                text, pieces, end, n = text.as_py(), [], 0, 0
                for first, last in sorted((w["first"], w["last"]) for w in found.as_py()):
                    if first > end or not n:
                        pieces.append(text[end:first])
                        n += 1
                    end = max(end, last + length)
                pieces.append(text[end:])
                kept.append(b"".join(pieces))
                removed.append(len(text) - len(kept[-1]))
                spans.append(n)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                             names=["key", "n_removed", "n_spans", "kept"])

    # Equal texts are cut once, before rows with many copies are looked at.
    once = texts.groupBy("key").agg(F.first("text").alias("text")).join(starts, "key")
    cuts = once.mapInArrow(cut, "key binary, n_removed long, n_spans long, kept binary").select("key", "n_removed", "n_spans", shown(F.col("kept")).alias("_kept"))
    sized = keyed.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), shown(F.col("text")).alias("_text"))
    zero = F.lit(0).cast("long")
    return sized.join(cuts, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("_kept", "_text").alias("kept"))
