"""Sorted runs of byte strings that share long beginnings: front coding and merging.

A front-coded run stores for each string how many bytes it shares with the
one before it, and only the rest.  Merging keeps what is known of shared
beginnings: every string in the tree carries its common length with the last
string put out, so two strings are compared from there on.
"""

from __future__ import annotations

from collections.abc import Iterator


def common_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common beginning of two strings that share ``known`` bytes at least."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared length and rest of each string of a sorted run."""
    shared, rests, last = [], [], b""
    for s in strings:
        n = common_length(last, s)
        shared.append(n)
        rests.append(s[n:])
        last = s
    return shared, rests


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """All strings of front-coded runs in order, by a loser tree.

    Yields the length shared with the string before, the string, its run, and
    its number in the run.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[bytes] = [b""] * size
    shared = [-1] * size  # with the last string put out; -1 when a run has ended, which then always loses
    numbers = [0] * size
    for r, (lengths, rests) in enumerate(runs):
        if lengths:
            heads[r], shared[r] = rests[0], 0

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        x, y = heads[a], heads[b]
        n = common_length(x, y, shared[a])
        if n == len(x) or (n < len(y) and x[n] < y[n]):
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while shared[winner] >= 0:
        number = numbers[winner]
        yield shared[winner], heads[winner], winner, number
        lengths, rests = runs[winner]
        numbers[winner] = number = number + 1
        if number < len(lengths):
            heads[winner], shared[winner] = heads[winner][: lengths[number]] + rests[number], lengths[number]
        else:
            shared[winner] = -1
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
