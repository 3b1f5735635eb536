"""Find stretches of a text that repeat the same words over and over, and shorten them.

A run with period q is a stretch in which words q apart are the same, and which
no neighbouring word extends. Its first two copies begin q words apart, go on
alike for the rest of the run and have different words before them: they are a
maximal pair. Each text's suffixes are sorted, their longest common prefixes
form a tree of intervals, and the tree is gone through from the leaves up. Where
two intervals meet, places with different words before them are paired; a pair
whose distance is short against what its places have in common is a run as it
stands, and needs no extension.

The work is done where the texts are read, a few megabytes at a time. It grows
with n log n for a text of n words.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm import words as W
from sessionflow.llm.annotate import annotate
from sessionflow.llm.text_statistics import covered

#: The shortest run, in words, and how many times at least it holds its period.
LEAST_WORDS, LEAST_TIMES = 24, 3

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def open_places(hashes: np.ndarray, first: np.ndarray, before: np.ndarray, width: int) -> np.ndarray:
    """Places whose next ``width`` words stand elsewhere in the text too, with another word before them.

    All other places have the same word before each of their copies, so none
    of their pairs is maximal.
    """
    windows, made = W.windows(hashes, first, width)
    row = np.repeat(np.arange(len(made)), made)
    place = np.arange(len(row)) + (first[:-1] - (np.cumsum(made) - made))[row]
    keys = (row.astype(np.uint64) << np.uint64(52)) | (windows >> np.uint64(12))
    order = np.argsort(keys)
    keys, place = keys[order], place[order]
    group = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    mixed = np.zeros(len(heads), bool)
    mixed[group[before[place] != before[place[heads]][group]]] = True
    return np.sort(place[mixed[group]])


def suffix_ranks(values: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """How the next 1, 2, 4 and so on words of each place rank, until all places differ.

    ``values`` are words that texts don't share, and ``ends`` says where each
    place's text ends. The last ranks are the order of the suffixes.
    """
    ranks = [np.unique(values, return_inverse=True)[1]]
    size, width = len(values), 1
    while len(ranks[-1]) and ranks[-1].max() < size - 1:
        later = np.arange(size) + width
        then = np.where(later < ends, ranks[-1][np.minimum(later, size - 1)] + 1, 0)
        ranks.append(np.unique(ranks[-1] * (size + 1) + then, return_inverse=True)[1])
        width *= 2
    return ranks


def common_words(ranks: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words two different places of a text have in common from there on."""
    out = np.zeros(len(one), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], -1)
        out += np.where(rank[one + out] == rank[other + out], 1 << level, 0)
    return out


class Interval:
    """Places of an interval of the tree, in ascending order and in short parts, so that one more is soon put in."""

    PART = 1024

    def __init__(self, place: int):
        self.parts, self.heads, self.size = [[place]], [place], 1

    def __iter__(self) -> Iterator[int]:
        return (x for part in self.parts for x in part)

    def around(self, place: int) -> list[int]:
        """The nearest places before and after ``place``."""
        k = max(bisect_right(self.heads, place) - 1, 0)
        part = self.parts[k]
        at = bisect_left(part, place)
        return part[max(at - 1, 0) : at + 1] + (self.heads[k + 1 : k + 2] if at == len(part) else [])

    def add(self, place: int) -> None:
        k = max(bisect_right(self.heads, place) - 1, 0)
        part = self.parts[k]
        insort(part, place)
        self.heads[k] = part[0]
        self.size += 1
        if len(part) > self.PART:
            self.parts[k : k + 1] = part[: self.PART // 2], part[self.PART // 2 :]
            self.heads.insert(k + 1, self.parts[k + 1][0])


def maximal_pairs(places: list[int], common: list[int], before: list[int], least: int, times: int) -> dict[tuple[int, int], int]:
    """Runs as ``(start, end): period``, from places in the order of their suffixes.

    ``common`` has how many words each place has in common with the one before
    it in that order. Each place is of the class of its word ``before``, and only
    places of different classes are paired. Within the distance looked for, the
    places of an interval lie one period apart, so a run's two first places are
    neighbours there.
    """
    runs: dict[tuple[int, int], int] = {}

    def meet(large: Interval, small: Interval, depth: int) -> Interval:
        if large.size < small.size:
            large, small = small, large
        for x in small:
            for y in large.around(x):
                period = abs(x - y)
                if before[x] != before[y] and (times - 1) * period <= depth and period + depth >= least:
                    span = min(x, y), max(x, y) + depth
                    runs[span] = min(period, runs.get(span, period))
        for x in small:
            large.add(x)
        return large

    intervals: list[Interval] = []
    depths: list[int] = []  # what each interval has in common with the one before it
    for place, depth in zip([*places, 0], [*common, 0]):
        while depths and depths[-1] >= max(depth, 1):
            last = intervals.pop()
            intervals[-1] = meet(intervals[-1], last, depths.pop())
        if depth:
            depths.append(depth)
        else:
            intervals.clear()
        intervals.append(Interval(place))
    return runs


def block_runs(words: W.Words, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> np.ndarray:
    """Start, length and period of all runs in a block of texts, by start and period; starts count all words of the block."""
    hashes, first = W.word_hashes(words), words.first
    row = words.row
    before = np.concatenate([[0], hashes[:-1]]).astype(np.uint64)
    before[first[:-1][np.diff(first) > 0]] = 0  # nothing stands before a text's first word
    width = -(-least * (times - 1) // times)  # what the pair of the shortest run has in common
    found = open_places(hashes, first, before, width)
    if not len(found):
        return np.zeros((0, 3), np.int64)
    texts = np.unique(row[found])
    chosen = np.isin(row, texts)
    where = np.flatnonzero(chosen)
    ends = np.searchsorted(where, first[row[where] + 1])
    ranks = suffix_ranks(row[where] * len(where) + np.unique(hashes[where], return_inverse=True)[1], ends)
    places = np.searchsorted(where, found)
    places = places[np.argsort(ranks[-1][places])]
    common = np.concatenate([[0], common_words(ranks, places[:-1], places[1:])])
    common[common < width] = 0
    runs = maximal_pairs(places.tolist(), common.tolist(), before[where].tolist(), least, times)
    out = np.array([(where[a], b - a, p) for (a, b), p in runs.items()], np.int64).reshape(-1, 3)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def joined_words(words: W.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with one blank between two."""
    row = words.row[kept]
    take = words.ends[kept] - words.starts[kept] + (np.diff(row, append=-1) == 0)
    ends = np.cumsum(take)
    source = np.repeat(words.starts[kept] - (ends - take), take) + np.arange(ends[-1] if len(ends) else 0)
    data = words.data[source]
    blanks = ends[np.diff(row, append=-1) == 0] - 1
    data[blanks] = 0x20
    offsets = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(len(words.first)))]
    text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    return text.cast(pa.string())


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``doc_id`` of every row with its ``n_words``, its ``runs`` and its text ``collapsed``.

    A run has at least ``least_words`` words and holds its smallest period at
    least ``least_times`` times, which must be 3 or more. ``collapsed`` has the words outside runs and of
    each run's first period, with one blank between two. A null or empty text
    has no words, no runs and an empty ``collapsed``. Equal rows give equal
    results, other columns are ignored, and an empty table gives an empty one.
    """

    def measure(texts: pa.Array) -> pa.Array:
        words = W.split_words(texts, W.SPACED)
        start, length, period = block_runs(words, least_words, least_times).T
        repeats = covered(start + period, length - period, len(words.starts))
        row = words.row[start]
        runs = pa.StructArray.from_arrays([pa.array(start - words.first[row]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
        listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(words.first))), pa.int32()), runs)
        return pa.StructArray.from_arrays([pa.array(words.counts), listed, joined_words(words, np.flatnonzero(~repeats))], names=["n_words", "runs", "collapsed"])

    found = annotate(docs, measure, "found", f"struct<n_words: bigint, runs: {RUNS}, collapsed: string>", ["doc_id"])
    return found.select("doc_id", "found.*")


def run_summary(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` its number of runs, the run that repeats most often, and digests of all runs and of the collapsed text.

    Among equals the run that starts first counts, then that of the shorter
    period. Without a run, its columns are null.
    """
    found = collapse_runs(docs)

    def more_repeats(a: F.Column, b: F.Column) -> F.Column:
        difference = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*[F.nullif(F.signum(x), F.lit(0.0)) for x in (difference, a["start"] - b["start"], a["period"] - b["period"])], F.lit(0.0)).cast("int")

    most = F.get(F.array_sort("runs", more_repeats), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
