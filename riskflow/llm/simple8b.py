"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word are its selector, which says how many numbers the
other 60 bits hold and how wide each is.  Selector 0 is an escape: the next
word is one number of up to 64 bits.  A sequence comes with the count of
numbers before every ``STRIDE`` words, so that a reader can start there.
"""

from __future__ import annotations

import numpy as np

#: Numbers in a word and bits of each, by selector - 1, from many narrow to one wide number.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
STRIDE = 1024

_COUNTS = np.array([0, *(c for c, _ in LAYOUTS), 0])
_LIMITS = np.array([1 << b for _, b in LAYOUTS], np.uint64)
_SMALL = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.uint8)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``values`` and the count of values before each stride of words.

    Greedy: each word takes the layout of most numbers that the coming values fit.
    """
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # The narrowest layout that holds each value alone; one more than the last for an escape.
    needed = _SMALL[values] if values.max() < 1 << 16 else np.searchsorted(_LIMITS, values, side="right").astype(np.uint8)
    layout = np.full(n, len(LAYOUTS), np.uint8)
    too_wide = np.zeros(n + 1, np.int32)  # values before each place that the layout can't hold
    for k in range(len(LAYOUTS) - 1, -1, -1):
        count = LAYOUTS[k][0]
        np.cumsum(needed > k, out=too_wide[1:])
        if n - too_wide[-1] >= count:
            np.copyto(layout[: n + 1 - count], k, where=too_wide[count:] == too_wide[:-count])
    steps = [c for c, _ in LAYOUTS] + [1]
    jump = layout.tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[jump[at]]
    starts = np.array(starts)
    chosen = layout[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == len(LAYOUTS)) - (chosen == len(LAYOUTS))
    words = np.zeros(len(starts) + int((chosen == len(LAYOUTS)).sum()), np.uint64)
    for k, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(chosen == k)
        if len(own):
            packed = np.full(len(own), (k + 1) << 60, np.uint64)
            for i in range(count):
                packed |= values[starts[own] + i] << np.uint64(i * bits)
            words[place[own]] = packed
    escaped = np.flatnonzero(chosen == len(LAYOUTS))
    words[place[escaped] + 1] = values[starts[escaped]]
    before = np.zeros(len(words), np.int64)
    before[place] = starts
    before[place[escaped] + 1] = starts[escaped]  # a stride may begin between an escape and its number
    return words, before[::STRIDE]


def unpack(words: np.ndarray) -> np.ndarray:
    """The values of ``words``, as unsigned 64-bit integers."""
    words = np.ascontiguousarray(words, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A number after an escape may look like any word; escapes are rare, so those are walked one by one.
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == 0):
        if not raw[at]:
            raw[at + 1] = True
    escape = (selector == 0) & ~raw
    counts = np.where(raw, 1, np.where(escape, 0, _COUNTS[selector]))
    first = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    values[first[raw]] = words[raw]
    for k, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero((selector == k + 1) & ~raw)
        if len(own):
            mask = np.uint64((1 << bits) - 1)
            for i in range(count):
                values[first[own] + i] = words[own] >> np.uint64(i * bits) & mask
    return values
