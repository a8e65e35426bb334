"""Runs of repeated words: stretches of a text that say the same thing again and again.

A run with period q and length L holds the same L - q words twice, q words
apart, and neither copy can be extended: the two places are a maximal pair.
The other way round, two neighbouring places of a phrase that differ in the
words before and after it, and are no further apart than the phrase is long,
are exactly one run, whose length follows without extending anything.

Phrases that occur more than once are the intervals of equal common prefixes
in the sorted suffixes of a text.  They form a tree, which is read from the
bottom up.  Each interval has the list of its places in text order, where the
word to the left gives a place's class.  When intervals join, the places of
the smaller ones are added to the longest list, and only there new neighbours
arise, so even one word repeated throughout takes little more than linear time.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from tripforge.llm.shared import computed


def sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of a sequence of word numbers, and the common prefix of each with the next."""
    size, ranks = len(text), [text]
    while ranks[-1].max() + 1 < size:
        rank, width = ranks[-1], 1 << len(ranks) - 1
        after = np.zeros(size, np.int64)
        after[:size - width] = rank[width:] + 1
        ranks.append(np.unique(rank * (size + 1) + after, return_inverse=True)[1])
    order = np.argsort(ranks.pop())
    first, second, common = order[:-1], order[1:], np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        rank = np.append(rank, -1)  # the end of the text equals nothing
        common += (rank[first + common] == rank[second + common]) * (1 << level)
    return order, common


def maximal_runs(words: list[bytes], min_length: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``min_length`` words and two periods, by start and period.

    The period is the smallest number of words after which all words repeat,
    and no neighbouring word continues the run.
    """
    if len(words) < max(2, min_length):
        return []
    numbers: dict[bytes, int] = {}
    text = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    if len(numbers) == len(words):
        return []
    order, common = sorted_suffixes(text)
    deep = np.flatnonzero(common >= (min_length + 1) // 2)  # the phrase is at least half of its run
    if not len(deep):
        return []
    words_at, runs = [*text.tolist(), -1, -2], set()  # beyond both ends stand words of their own

    def join(phrase: int, children: list[list[int]]) -> list[int]:
        """Places of an interval from those of its children; notes the runs that the phrase makes."""
        places = max(children, key=len)
        added = [place for child in children if child is not places for place in child]
        if len(added) * 16 < len(places):
            for place in added:
                insort(places, place)
        else:
            places = sorted(places + added)
        for place in added:
            at = bisect_left(places, place)
            for a, b in zip(places[max(0, at - 1):at + 1], places[max(1, at):at + 2]):
                if (b - a <= phrase and phrase + b - a >= min_length and words_at[a - 1] != words_at[b - 1]
                        and words_at[a + phrase] != words_at[b + phrase]):
                    runs.add((a, phrase + b - a, b - a))
        return places

    open_: list[tuple[int, list]] = []  # intervals from the outermost to the innermost: phrase length, children
    nexts = np.append(deep[1:], -1)
    for phrase, place, last, follows in zip(common[deep].tolist(), order[deep].tolist(), order[deep + 1].tolist(),
                                            (nexts == deep + 1).tolist()):
        child = [place]
        while open_ and open_[-1][0] > phrase:
            depth, children = open_.pop()
            child = join(depth, [*children, child])
        if open_ and open_[-1][0] == phrase:
            open_[-1][1].append(child)
        else:
            open_.append((phrase, [child]))
        if not follows:
            child = [last]
            while open_:
                depth, children = open_.pop()
                child = join(depth, [*children, child])
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run repeats after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)] if runs else words


def find_word_runs(docs: DataFrame, text_column: str = "text", min_length: int = 12) -> DataFrame:
    """Find the runs of repeated words in each text, and the text that is left when each is said once.

    Words are separated by ASCII white space and compared exactly.  Adds
    ``starts``, ``lengths`` and ``periods`` of the runs, in words and by start
    and period, and ``collapsed``, the remaining words joined by one space;
    they replace columns of these names.  A null text has no words, so no runs
    and an empty ``collapsed``.
    """
    def find(text: str | None) -> tuple[list, list, list, str]:
        words = (text or "").encode("utf-8", "replace").split()
        runs = maximal_runs(words, min_length)
        columns = map(list, zip(*runs)) if runs else ([], [], [])
        return *columns, b" ".join(collapsed(words, runs)).decode()

    def make() -> Callable:
        return lambda texts: list(zip(*map(find, texts))) if texts else [[]] * 4

    return computed(docs, text_column, make, starts="array<long>", lengths="array<long>", periods="array<long>",
                    collapsed="string")
