"""Word hashes of whole batches of texts, without a Python step per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A to Z in lower case.  Equal words have equal
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer text is hashed by itself.
_CHUNK = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_ONE = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits, one to one."""
    x = x ^ x >> np.uint64(30)
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


class _Powers:
    """Powers of the factor and of its inverse, as many as the longest chunk so far needs."""

    def __init__(self) -> None:
        self.up = self.down = _ONE

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up = np.multiply.accumulate(np.concatenate([_ONE, np.full(n - 1, _FACTOR)]))
            self.down = np.multiply.accumulate(np.concatenate([_ONE, np.full(n - 1, _INVERSE)]))


_POWERS = _Powers()


def _hashed(data: np.ndarray, offsets: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    _POWERS.reach(len(data) + 1)
    solid = ~space[data]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]  # words end with their text
    starts[borders] = solid[borders]
    ends[borders - 1] = solid[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.cumsum(_BYTE[data] * _POWERS.up[: len(data)])
    total = sums[ends] - np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix(total * _POWERS.down[starts]), np.searchsorted(starts, offsets), starts, ends + 1


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of the texts, in chunks: (first text, hashes of all words, and where each text's words begin and end).

    Null texts have no words.
    """
    for first, _, hashes, bounds, _, _ in located_words(texts, _SPACE):
        yield first, hashes, bounds


def located_words(texts: pa.Array, space: np.ndarray, chunk: int = _CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """As ``word_hashes``, with the bytes of the chunk after the first text's number, and where in them each word starts and ends.

    ``space`` tells for each byte value whether it stands between words;
    ``chunk`` is the number of bytes hashed at once.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk, side="right")) - 1)
        last = min(last, len(texts))
        part = data[offsets[first] : offsets[last]]
        yield first, part, *_hashed(part, offsets[first : last + 1] - offsets[first], space)
        first = last


def shingles(words: np.ndarray, n: int = 5) -> np.ndarray:
    """Distinct hashes of all runs of ``n`` words, sorted; of fewer words, one hash of them all."""
    if not len(words):
        return words
    size = min(n, len(words))
    total = np.full(len(words) - size + 1, np.uint64(size))
    for k in range(size):
        total = mix(total * _FACTOR + words[k : len(words) - size + 1 + k])
    return np.unique(total)
