"""Stretches of a text that repeat with a fixed period, found by internal pattern matching.

A stretch with period p holds a block of 2**k words, p / 2 < 2**k <= p, that
starts at a multiple of 2**k and occurs again p words later. So each such
block asks where it occurs next: a wavelet tree over the suffix array gives
its occurrences in a window as long as the block, and these form an
arithmetic progression, whose members are the candidate periods. A candidate
is then extended to both sides as far as the words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A run has at least this many words and this many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
# Texts are searched together until they have this many words.
WORDS_AT_ONCE = 50_000

RESULT = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class _Ids(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def may_repeat(ids: np.ndarray) -> bool:
    """Whether some eight words occur three times, as they do in every run."""
    if len(ids) < MIN_WORDS:
        return False
    mixed = ids.astype(np.uint64) + np.uint64(1)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        mixed = (mixed[:-step] ^ (mixed[:-step] >> np.uint64(29))) * np.uint64(factor) + mixed[step:]
    mixed.sort()
    return bool((mixed[2:] == mixed[:-2]).any())


class _Factors:
    """Ranks of all stretches of 2**k words, by which stretches of any length are compared."""

    def __init__(self, ids: np.ndarray) -> None:
        self.n = n = len(ids)
        self.ranks = [np.unique(ids, return_inverse=True)[1]]
        while self.ranks[-1].max() < n - 1 and 1 << len(self.ranks) <= n:
            rank, step = self.ranks[-1], 1 << (len(self.ranks) - 1)
            after = np.zeros(n, np.int64)  # 0: the text ends there
            after[:-step] = rank[step:] + 1
            self.ranks.append(np.unique(rank * (n + 1) + after, return_inverse=True)[1])

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words are the same from ``left`` and from ``right`` (larger) on."""
        done = np.zeros(len(left), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            a, b = left + done, right + done
            inside = b + (1 << k) <= self.n
            same = inside & (self.ranks[k][np.where(inside, a, 0)] == self.ranks[k][np.where(inside, b, 0)])
            done += same.astype(np.int64) << k
        return done

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words are the same before ``left`` and before ``right`` (larger)."""
        done = np.zeros(len(left), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            a, b = left - done - (1 << k), right - done - (1 << k)
            same = (a >= 0) & (self.ranks[k][np.maximum(a, 0)] == self.ranks[k][np.maximum(b, 0)])
            done += same.astype(np.int64) << k
        return done


class _WaveletTree:
    """Counts and finds values within ranges of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = range(len(values).bit_length() - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            one = values >> bit & 1 == 1
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def smaller(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values at positions low to high - 1 are below ``bound``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            one, a, b = bound >> bit & 1 == 1, zeros[low], zeros[high]
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones among those at positions low to high - 1."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            a, b = zeros[low], zeros[high]
            one = n >= b - a
            value += one.astype(np.int64) << bit
            n = np.where(one, n - (b - a), n)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def find_runs(ids: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in an array of word numbers, by start and period.

    A run is as long as its smallest period allows, at least ``MIN_WORDS``
    words and ``MIN_PERIODS`` periods. Takes about 10 bytes a word for each
    doubling of the longest stretch that occurs twice.
    """
    none = np.zeros((0, 3), np.int64)
    n = len(ids)
    if n < MIN_WORDS:
        return none
    factors = _Factors(ids)
    suffixes = np.argsort(factors.ranks[-1], kind="stable")
    blocks = []
    for k, rank in enumerate(factors.ranks):
        start = np.arange(0, n - (2 << k) + 1, 1 << k)  # the block and one of its length after it
        ordered = rank[suffixes]
        low, high = np.searchsorted(ordered, rank[start]), np.searchsorted(ordered, rank[start], "right")
        again = high - low > 1
        blocks.append(np.stack([start, np.full(len(start), 1 << k), low, high])[:, again])
    start, size, low, high = np.concatenate(blocks, axis=1)
    tree = _WaveletTree(suffixes)
    before = tree.smaller(low, high, start + size)
    found = tree.smaller(low, high, np.minimum(start + 2 * size, n)) - before
    some = found > 0
    start, size, low, high, before, found = (v[some] for v in (start, size, low, high, before, found))
    if not len(start):
        return none
    first = tree.nth(low, high, before)
    step = np.where(found > 1, tree.nth(low, high, before + (found > 1)) - first, 0)
    # Where the block itself has the period ``step`` and so has all up to a later occurrence, the run has that smaller period.
    inner = found > 2
    reach = np.where(inner, start + step + factors.common_after(start, start + np.maximum(step, 1)), 0)
    skipped = np.where(inner, np.clip((reach - size - first) // np.maximum(step, 1) + 1, 0, found), 0)
    left = found - skipped
    member = np.arange(left.sum()) - np.repeat(np.cumsum(left) - left, left) + np.repeat(skipped, left)
    start, later = np.repeat(start, left), np.repeat(first, left) + member * np.repeat(step, left)
    period, back = later - start, factors.common_before(start, later)
    length = back + period + factors.common_after(start, later)
    runs = np.stack([start - back, length, period], axis=1)[length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)]
    runs = np.unique(runs, axis=0)
    # The same stretch with a larger period, a multiple of the smallest one, comes right after it.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text without the words that a run repeats from its first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def _search(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text. Texts that may have any are searched together, with words numbered apart."""
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    group, size, seen = [], 0, 0

    def search() -> None:
        runs = find_runs(np.concatenate([ids for _, ids in group]))
        ends = np.cumsum([len(ids) for _, ids in group])
        owner = np.searchsorted(ends, runs[:, 0], "right")
        for g, (i, ids) in enumerate(group):
            found[i] = runs[owner == g] - [ends[g] - len(ids), 0, 0]

    for i, words in enumerate(texts):
        numbers = _Ids()
        ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        if may_repeat(ids):
            group.append((i, ids + seen))
            size, seen = size + len(ids), seen + len(numbers)
            if size >= WORDS_AT_ONCE:
                search()
                group, size, seen = [], 0, 0
    if group:
        search()
    return found


def periodic_runs(text: Column) -> Column:
    """A struct of all runs of a text and the text with each run cut to its first period.

    ``runs`` has start (number of the first word, from 0), length and period,
    in words, by start and period. ``collapsed`` holds the words that are left,
    joined by single spaces. Words are separated by ASCII white space. Null and
    empty texts have no runs and an empty ``collapsed``.
    """

    @F.pandas_udf(RESULT)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(value or b"").split() for value in batch]
            runs = _search(texts)
            yield pd.DataFrame(
                {
                    "runs": [[dict(zip(("start", "length", "period"), r)) for r in rs.tolist()] for rs in runs],
                    "collapsed": [_collapse(words, rs).decode("utf-8", "replace") for words, rs in zip(texts, runs)],
                }
            )

    return search(text.cast("binary"))
