"""Stretches of a text that repeat with a period, such as looping boilerplate.

A run of period q is a longest stretch in which words q apart are equal. It shows as a
maximal pair: two equal word sequences that start q apart and can be extended neither to
the left nor to the right. All such pairs come out of the suffixes in sorted order: suffixes
that share a beginning form a tree of intervals, and wherever two branches of depth ``d``
join, their positions have exactly ``d`` words in common. Positions whose left words differ
then make a maximal pair, and those at most ``d`` apart are exactly the runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 12

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8; a null text has none."""
    return (text or "").encode().split()


def _numbered(words: list[bytes]) -> np.ndarray:
    """A number for every word, equal for equal words."""
    first: dict[bytes, int] = {}
    return np.array([first.setdefault(word, at) for at, word in enumerate(words)], np.int64)


def _repeats(numbers: np.ndarray, length: int) -> bool:
    """Whether some sequence of ``length`` words may occur twice (never wrongly no)."""
    count = len(numbers) - length + 1
    if count < 2:
        return False
    factor = np.uint64(int.from_bytes(blake2b(b"words", digest_size=8).digest(), "big") | 1)
    mixed = (numbers.astype(np.uint64) + np.uint64(1)) * factor
    mixed ^= mixed >> np.uint64(29)
    prints = np.zeros(count, np.uint64)
    for at in range(length):
        prints = prints * factor + mixed[at:at + count]
    prints.sort()
    return bool((prints[1:] == prints[:-1]).any())


def _sorted_suffixes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in sorted order, and the words that each shares with the one before.

    Ranks of sequences of 1, 2, 4, ... words are kept; comparing them from the longest down
    gives the shared length of neighbours.
    """
    size = len(numbers)
    ranks, length = [np.unique(numbers, return_inverse=True)[1].astype(np.int64) + 1], 1
    while ranks[-1].max() < size:
        behind = np.zeros(size, np.int64)
        behind[:size - length] = ranks[-1][length:]
        ranks.append(np.unique(ranks[-1] * (size + 1) + behind, return_inverse=True)[1] + 1)
        length *= 2
    order = np.argsort(ranks[-1])
    left, right, shared = order[:-1], order[1:], np.zeros(size - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        padded = np.append(ranks[level], 0)
        a, b = np.minimum(left + shared, size), np.minimum(right + shared, size)
        # Ranks tell sequences that end with the text from longer ones, so equal ranks below
        # the top mean a whole sequence in common.
        same = (padded[a] == padded[b]) & (a < size) & (b < size)
        shared += same * (1 << level)
    return order, np.append(0, shared)


def find_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of at least ``least`` words and two periods, as (start, length, period).

    They come by start, then period; the period is the smallest one of the stretch.
    """
    # A run of length n and period q has n - q equal words at both places, and n >= 2q.
    shortest = max(1, (least + 1) // 2)
    numbers = _numbered(words)
    if not _repeats(numbers, shortest):
        return []
    order, shared = _sorted_suffixes(numbers)
    before = [-1, *numbers.tolist()]  # the word left of each position
    periods: dict[tuple[int, int], int] = {}

    def report(a: int, b: int, depth: int) -> None:
        if before[a] != before[b] and b - a + depth >= least:
            stretch = a, b + depth
            periods[stretch] = min(periods.get(stretch, b - a), b - a)

    def join(one: list[int], other: list[int], depth: int) -> list[int]:
        """Report the pairs between two branches and unite their positions.

        Places of one sequence that lie within its length follow each other at equal
        distances, and all but the first have the same word on their left. So the first
        one in reach is the only one that can differ on the left side of a position, and
        on its right side at most one shares exactly ``depth`` words with it.
        """
        small, large = (one, other) if len(one) < len(other) else (other, one)
        for at in small:
            low = bisect_left(large, at - depth)
            if low < len(large) and large[low] < at:
                report(large[low], at, depth)
            low = bisect_left(large, at, low)
            while low < len(large) and large[low] <= at + depth:
                report(at, large[low], depth)
                low += 1
        for at in small:
            insort(large, at)
        return large

    branches: list[tuple[int, list[int]]] = []
    for at, depth in zip(order.tolist(), [*shared[1:].tolist(), 0]):
        done = [at]
        while branches and branches[-1][0] > depth:
            deeper, places = branches.pop()
            done = join(places, done, deeper)
        if depth < shortest:
            continue  # what is shared from here on is too short for a run
        if branches and branches[-1][0] == depth:
            done = join(branches.pop()[1], done, depth)
        branches.append((depth, done))
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, with only the first period of every run."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[at] for at in np.flatnonzero(kept)]


def _search(texts: pa.Array) -> pa.Array:
    found, collapsed = [], []
    for text in texts:
        words = words_of(text.as_py())
        runs = find_runs(words)
        found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
        collapsed.append(b" ".join(without_repeats(words, runs)))
    return pa.StructArray.from_arrays([pa.array(found, RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                      names=["runs", "collapsed"])


def periodic_runs(text: Column | str) -> Column:
    """The periodic runs of a text column and the text without their repetitions.

    A struct of ``runs`` (start, length and period in words, by start and period) and
    ``collapsed``, the kept words joined by single spaces. A null or empty text, or one of
    white space alone, has no runs and an empty collapsed text. Texts are read whole.
    """
    found = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
    return F.arrow_udf(_search, found)(text)
