"""Stretches of a text that repeat with a period, such as a phrase said over and over.

A run is a stretch of words that stay the same when moved by its period, that is long enough,
and that can't be extended on either side. Moving a run by its period lays it over itself, so
it shows as a maximal pair: two places with the same words after them up to a mismatch, and
different words before them. All such pairs are read off the suffixes of the text. Sorted, they
form a tree of intervals that share their first words. The tree is walked from the
bottom; each interval keeps its places by the word to their left, and where two intervals meet,
places with different words to their left are paired, as far as they lie close enough for a run.
Pairs whose distance and length fit are the runs: nothing is extended or compared again.

Suffixes are only sorted where a few words in a row occur twice in the same text, which most
texts don't have. Null and empty texts have no words and no runs.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SORTED_WORDS = 1 << 18  # words whose suffixes are sorted at a time; a longer text alone
FIRST = -1  # stands to the left of a text's first word
PRIME = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RunParams:
    repeats: int = 4  # times that a run is at least as long as its period
    shortest: int = 6  # words of a run

    @property
    def shared(self) -> int:
        """Words that two places of any run have in common at least."""
        return min(max(self.shortest - q, (self.repeats - 1) * q) for q in range(1, self.shortest + 1))


class _Places:
    """Places of an interval of suffixes, all of them and by the word to their left."""

    def __init__(self, place: int, left: int):
        self.all, self.by_left = [place], {left: [place]}

    def pairs(self, place: int, left: int, reach: int) -> Iterator[int]:
        """Places within reach of another one that have a different word to their left."""
        low, high = bisect_left(self.all, place - reach), bisect_right(self.all, place + reach)
        if low == high:
            return
        if high - low <= len(self.by_left):
            same = self.by_left.get(left, ())
            for other in self.all[low:high]:
                at = bisect_left(same, other)
                if at == len(same) or same[at] != other:
                    yield other
        else:
            for word, places in self.by_left.items():
                if word != left:
                    yield from places[bisect_left(places, place - reach):bisect_right(places, place + reach)]

    def add(self, other: _Places) -> None:
        for word, places in other.by_left.items():
            mine = self.by_left.setdefault(word, [])
            for place in places:
                insort(mine, place)
                insort(self.all, place)


def _meet(a: _Places, b: _Places, shared: int, params: RunParams, found: dict[tuple[int, int], int]) -> _Places:
    """Join two intervals whose suffixes have just ``shared`` words in common; note runs."""
    if len(a.all) < len(b.all):
        a, b = b, a
    reach = shared // (params.repeats - 1)
    for left, places in b.by_left.items():
        for place in places:
            for other in a.pairs(place, left, reach):
                period = abs(place - other)
                if shared + period >= params.shortest:
                    run = min(place, other), shared + period
                    found[run] = min(found.get(run, period), period)  # multiples of a period fit too
    a.add(b)
    return a


def _sorted_suffixes(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of several texts in the order of what follows them, text by text, and how many
    words each has in common with the place before it. Orders by twice as many words each time."""
    size = len(words)
    ranks = [np.unique((texts.astype(np.int64) << 32) | words, return_inverse=True)[1]]
    step = 1
    while ranks[-1].max(initial=-1) < size - 1:
        after = np.zeros(size, np.int64)
        after[:size - step] = np.where(texts[step:] == texts[:size - step], ranks[-1][step:] + 1, 0)
        ranks.append(np.unique(ranks[-1] * (size + 1) + after, return_inverse=True)[1])
        step *= 2
    order = np.empty(size, np.int64)
    order[ranks[-1]] = np.arange(size)
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(size - 1, 0), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        inside = (a < size) & (b < size)
        same = np.zeros(len(a), bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        # Beyond the end of a text lies another, whose ranks differ.
        a[same] += 1 << level
        b[same] += 1 << level
        common[same] += 1 << level
    return order, np.concatenate([[0], common])


def _paired(words: np.ndarray, texts: np.ndarray, params: RunParams) -> dict[tuple[int, int], int]:
    """The period of each run by (start, length), starts counted over all texts."""
    order, common = _sorted_suffixes(words, texts)
    lefts = np.concatenate([[FIRST], words[:-1]])
    lefts[1:][texts[1:] != texts[:-1]] = FIRST
    near = common >= params.shared
    touched = np.flatnonzero(near | np.append(near[1:], False))
    found: dict[tuple[int, int], int] = {}
    # Intervals that may still grow, outer ones first, and the one that has just been left.
    waiting: list[tuple[int, _Places]] = []
    last = None

    def close(shared: int) -> _Places:
        """Join the last interval with those around it that share more than ``shared`` words."""
        joined = last
        while waiting and waiting[-1][0] > shared:
            depth, around = waiting.pop()
            joined = _meet(around, joined, depth, params, found)
        return joined

    for place, left, shared in zip(order[touched].tolist(), lefts[order[touched]].tolist(),
                                   common[touched].tolist(), strict=True):
        if last is not None:
            last = close(shared if shared >= params.shared else 0)
            if shared >= params.shared:
                if waiting and waiting[-1][0] == shared:
                    last = _meet(waiting.pop()[1], last, shared, params, found)
                waiting.append((shared, last))
        last = _Places(place, left)
    close(0)
    return found


def _suspects(words: np.ndarray, texts: np.ndarray, shared: int) -> np.ndarray:
    """Texts in which some ``shared`` words in a row occur twice, going by their hash."""
    if len(words) < shared:
        return np.zeros(0, np.int64)
    size = len(words) - shared + 1
    codes = texts[:size].astype(np.uint64) * PRIME
    for i in range(shared):
        codes = (codes ^ words[i:i + size].astype(np.uint64)) * PRIME
        codes ^= codes >> np.uint64(29)
    inside = np.flatnonzero(texts[:size] == texts[shared - 1:])
    order = inside[np.argsort(codes[inside], kind="stable")]
    return np.unique(texts[order[1:]][codes[order[1:]] == codes[order[:-1]]])


def text_runs(texts: list[list[str]], params: RunParams = RunParams()) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, given as words, in that order."""
    numbers: dict[str, int] = {}
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, int(sizes.sum()))
    owners = np.repeat(np.arange(len(texts)), sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    group: list[int] = []

    def search() -> None:
        places = np.concatenate([np.arange(starts[t], starts[t + 1]) for t in group])
        for (start, length), period in _paired(words[places], owners[places], params).items():
            owner = owners[places[start]]
            runs[owner].append((int(places[start] - starts[owner]), length, period))
        group.clear()

    for text in _suspects(words, owners, params.shared).tolist():
        if group and sizes[group].sum() + sizes[text] > SORTED_WORDS:
            search()
        group.append(text)
    if group:
        search()
    for found in runs:
        found.sort(key=lambda run: (run[0], run[2]))
    return runs


def without_repeats(words: list[str], runs: Iterable[tuple[int, int, int]]) -> list[str]:
    """The words, less those that lie in a run after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(text: Column, params: RunParams = RunParams()) -> Column:
    """Struct column: how many words each whole text has, its runs by start and period, and the
    text with each run cut down to its first period, words joined by one space."""

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        words = [WORD.findall(t.as_py() or "") for t in texts]
        runs = text_runs(words, params)
        found = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in some] for some in runs]
        collapsed = [" ".join(without_repeats(w, r)) for w, r in zip(words, runs, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(map(len, words), pa.int64()), pa.array(found, pa.list_(RUN)), pa.array(collapsed, pa.string())],
            ["n_words", "runs", "collapsed"])

    return find(text)
