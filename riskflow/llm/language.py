"""Language identification by cross-parsing entropy.

Each language has a suffix automaton of a bounded sample of labelled text.  A
text is parsed greedily into the longest phrases that occur in the sample; a
language in which it takes fewer phrases describes it with fewer bits.  The
phrase count is normalised by the cost of a phrase (the logarithm of the
sample's length), and the cheapest language wins.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.session import ship_package

#: Predicted for texts without a letter.
UNKNOWN = "und"
#: Characters parsed in one go; phrases end there, so a long text is parsed in many places at once.
SEGMENT = 1024
#: Columns of an automaton's table: one for each of a language's most frequent characters, the last for all others.
_COLUMNS = 32
_OTHER = _COLUMNS - 1


def language_samples(labelled: DataFrame, docs_per_language: int = 300, chars_per_language: int = 60_000,
                     id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """A bounded sample of text for each language, for ``identify_language``.

    Rows with a null text or language teach nothing.  Of the others, those
    with the smallest hash of the id are taken, ``docs_per_language`` at most,
    each with an equal share of ``chars_per_language`` characters at least.
    These two bounds are all that is ever collected; ties are broken by id,
    and of a language's rows that repeat an id the smallest text is taken.
    """
    known = labelled.filter(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"), F.xxhash64(id_col).alias("_key"))
    ranked = known.withColumn("_rank", F.row_number().over(Window.partitionBy("_lang").orderBy("_key", "_id")))
    chosen = [r[0] for r in ranked.filter(F.col("_rank") <= docs_per_language).select("_id").collect()]
    rows = (labelled.filter(F.col(id_col).isin(chosen) & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
            .groupBy(lang_col, id_col).agg(F.min(F.substring(text_col, 1, chars_per_language))).collect())
    texts: dict[str, list[str]] = {}
    for lang, _, text in sorted(rows, key=lambda r: (r[0], str(r[1]))):
        texts.setdefault(lang, []).append(text)
    return {lang: _level(own, chars_per_language) for lang, own in texts.items()}


def _level(texts: list[str], room: int) -> str:
    """The texts joined, the longest cut so that all fit in ``room``."""
    out = []
    for place, text in enumerate(sorted(texts, key=len)):
        out.append(text[: max(0, room // (len(texts) - place))])
        room -= len(out[-1])
    return "\n".join(out)


class _Symbols:
    """Small numbers for characters: 0 for what is no letter, 1 for letters outside the samples, and one for each letter in them."""

    def __init__(self, samples: list[str]):
        letters = sorted(c for c in set("".join(samples).lower()) if c.isalpha())
        self.count = len(letters) + 2
        self._table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.min_scalar_type(self.count), 0x110000)
        self._table[[ord(c) for c in letters]] = range(2, self.count)

    def of(self, text: str) -> np.ndarray:
        return self._table[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]


class _SuffixAutomaton:
    """All substrings of a sample, as transitions between states.

    The most frequent symbols have a column each in a table.  The transitions
    of all others, thousands in Chinese, are few for each state and stand in a
    sorted list.  Where a match ends, the transition is the complement of the
    state that the next phrase starts in.
    """

    def __init__(self, symbols: np.ndarray, count: int):
        often = np.bincount(symbols, minlength=count)
        frequent = [int(s) for s in np.argsort(-often, kind="stable")[:_OTHER] if often[s]]
        self.columns = np.full(count, _OTHER, np.uint8)
        self.columns[frequent] = range(len(frequent))
        table = array("i", bytes(8 * _COLUMNS * (len(symbols) + 1)))  # no transition leads to state 0
        rare: dict[int, dict[int, int]] = {}

        def target(state: int, column: int, symbol: int) -> int:
            return rare.get(state, {}).get(symbol, 0) if column == _OTHER else table[state * _COLUMNS + column]

        def lead(state: int, column: int, symbol: int, to: int) -> None:
            if column == _OTHER:
                rare.setdefault(state, {})[symbol] = to
            else:
                table[state * _COLUMNS + column] = to

        link, length, last = [-1], [0], 0
        for symbol, column in zip(symbols.tolist(), self.columns[symbols].tolist()):
            state = len(link)
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and not target(p, column, symbol):
                lead(p, column, symbol, state)
                p = link[p]
            if p >= 0:
                q = target(p, column, symbol)
                if length[q] == length[p] + 1:
                    link[state] = q
                else:
                    clone = len(link)
                    table[clone * _COLUMNS : (clone + 1) * _COLUMNS] = table[q * _COLUMNS : (q + 1) * _COLUMNS]
                    if q in rare:
                        rare[clone] = dict(rare[q])
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and target(p, column, symbol) == q:
                        lead(p, column, symbol, clone)
                        p = link[p]
                    link[q] = link[state] = clone
            last = state
        moves = np.frombuffer(table, np.int32)[: len(link) * _COLUMNS].reshape(-1, _COLUMNS)
        self._table = np.where(moves == 0, ~moves[0], moves).reshape(-1)
        self._count = count
        self._first = np.zeros(count, np.int32)
        self._first[list(rare.get(0, ()))] = list(rare.get(0, {}).values())
        listed = sorted((state * count + symbol, to) for state, own in rare.items() for symbol, to in own.items())
        self._keys, self._targets = np.array([*listed, (np.iinfo(np.int64).max, 0)], np.int64).T.copy()

    def step(self, state: np.ndarray, symbols: np.ndarray, columns: np.ndarray, others: bool) -> np.ndarray:
        """Where each state goes with its symbol; ``others`` tells whether any symbol has no column of its own."""
        to = self._table[state * _COLUMNS + columns]
        if others:
            at = np.flatnonzero(columns == _OTHER)
            keys = state[at] * np.int64(self._count) + symbols[at]
            place = np.searchsorted(self._keys, keys)
            to[at] = np.where(self._keys[place] == keys, self._targets[place], ~self._first[symbols[at]])
        return to


class LanguageModel:
    """Phrase counts of texts in every sampled language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        self._symbols = _Symbols([text for _, text in samples])
        self._automata = [_SuffixAutomaton(self._symbols.of(text), self._symbols.count) for _, text in samples]
        self._bits = np.array([math.log(len(text) + 2) for _, text in samples])

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by text and language, and whether each text has a letter."""
        coded = [self._symbols.of(t) for t in texts]
        lettered = np.array([bool(c.any()) for c in coded], bool)
        owner = np.repeat(np.arange(len(texts)), [-(-len(c) // SEGMENT) for c in coded])
        segments = [c[k : k + SEGMENT] for c in coded for k in range(0, len(c), SEGMENT)]
        sizes = np.array([len(s) for s in segments], np.int64)
        order = np.argsort(-sizes, kind="stable")
        grid = np.zeros((SEGMENT, len(segments)), coded[0].dtype if coded else np.uint8)
        for column, k in enumerate(order):
            grid[: sizes[k], column] = segments[k]
        active = np.searchsorted(-sizes[order], -np.arange(SEGMENT), side="left")  # segments longer than each place
        counts = np.zeros((len(texts), len(self.languages)))
        for lang, automaton in enumerate(self._automata):
            columns = automaton.columns[grid]
            others = (columns == _OTHER).any(axis=1)
            state = np.zeros(len(segments), np.int32)
            found = np.ones(len(segments), np.int32)  # the phrase under way
            for place in range(SEGMENT):
                n = active[place]
                if not n:
                    break
                to = automaton.step(state[:n], grid[place, :n], columns[place, :n], others[place])
                ended = to >> 31  # -1 where the phrase ended before this character
                found[:n] -= ended
                state[:n] = to ^ ended
            counts[:, lang] = np.bincount(owner[order], found, len(texts))
        return counts, lettered

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of each text and the share of belief that it takes."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        counts, lettered = self.phrases(texts)
        cost = counts * self._bits
        best = cost.argmin(axis=1)
        belief = 1 / np.exp(np.maximum(cost.min(axis=1, keepdims=True) - cost, -700)).sum(axis=1)
        return [(self.languages[b], float(s)) if has else (UNKNOWN, 0.0) for b, s, has in zip(best, belief, lettered)]


@lru_cache(maxsize=1)
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel(samples)


def identify_language(docs: DataFrame, samples: dict[str, str], text_col: str = "text",
                      lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """``docs`` with the predicted language and a score from 0 to 1.

    Whole texts are parsed, and nothing but the text is looked at.  A text
    that is null or has no letter gets ``und`` and 0, and so does every text
    if there are no samples.  Equal costs go to the language first in the
    alphabet.  Input columns named like the outputs are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(tuple(sorted(samples.items())))
    kept = [c for c in docs.columns if c not in (lang_out, score_out)]
    out = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add(lang_out, "string").add(score_out, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(kept.index(text_col))
            start = 0
            while start < batch.num_rows:  # about two million characters at a time
                end, room = start, 2_000_000
                while end < batch.num_rows and (end == start or room > 0):
                    room -= len(column[end].as_py() or "")
                    end += 1
                found = _model(model.value).predict([t or "" for t in column.slice(start, end - start).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, end - start).columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                    names=[*kept, lang_out, score_out])
                start = end
        _model.cache_clear()  # the worker may live on for other jobs

    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, out)


