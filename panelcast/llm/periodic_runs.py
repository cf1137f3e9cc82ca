"""Stretches of text that repeat a group of words over and over.

A run is a stretch of words that repeats with a smallest period and that no
neighbouring word extends. The words of a batch of texts are numbered so that no
two texts share a number, and one suffix array is built over all of them by
doubling: after step ``k`` every position knows its class, the group of positions
where the same ``2**k`` words begin. Each class is a range of the suffix array.

For every block of ``2**k`` words that starts at a multiple of its length, a
wavelet tree over the suffix array gives the next and the previous place where
the same block occurs. Occurrences that overlap or touch lie at equal steps, and
the step is a candidate period. The classes of all steps then tell, again by
doubling, how far the period holds in both directions.

Why no run is missed: take a run of period ``q`` and at least ``4 * q`` words, and
the smallest block length ``L >= max(q, 2)``. Some block of that length lies in the
run with its next or previous copy, and as ``L >= q`` that copy is exactly ``q`` away.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrow_columns import with_arrow_columns

MIN_WORDS, MIN_REPEATS = 6, 4


class WaveletTree:
    """Order statistics over ranges of an array of the numbers 0 to n - 1."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(max(1, len(values).bit_length()))):
            one = (values >> bit) & 1 == 1
            zeros = np.zeros(len(values) + 1, dtype=np.int32)
            np.cumsum(~one, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    @staticmethod
    def _down(zeros: np.ndarray, one: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(one, zeros[-1] + at - zeros[at], zeros[at])

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers in ``[low, high)`` are smaller than ``value``."""
        found = np.zeros(len(value), dtype=np.int64)
        for bit, zeros in self.levels:
            one = (value >> bit) & 1 == 1
            found += np.where(one, zeros[high] - zeros[low], 0)
            low, high = self._down(zeros, one, low), self._down(zeros, one, high)
        return found

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number of the given rank (from 0) in ``[low, high)``."""
        value = np.zeros(len(rank), dtype=np.int64)
        for bit, zeros in self.levels:
            here = zeros[high] - zeros[low]
            one = rank >= here
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - here, rank)
            low, high = self._down(zeros, one, low), self._down(zeros, one, high)
        return value


class Repeats:
    """Suffix array of a sequence, with the classes of all doubling steps.

    ``classes[k][i]`` is the first place in ``suffixes`` of those that share the
    first ``2**k`` items with suffix ``i``. The steps end where all differ.
    """

    def __init__(self, items: np.ndarray) -> None:
        n = len(items)
        self.suffixes = np.argsort(items, kind="stable")
        rank = np.zeros(n, dtype=np.int64)
        places, keys = np.arange(n), items[self.suffixes]
        self.classes, self.blocks, length = [], [], 1
        while len(places):
            new = np.diff(keys, prepend=keys[0] - 1) != 0
            rank[self.suffixes[places]] = np.maximum.accumulate(np.where(new, places, 0))
            starts = np.flatnonzero(new)
            sizes = np.repeat(np.diff(starts, append=len(places)), np.diff(starts, append=len(places)))
            shared = sizes > 1
            places, sizes = places[shared], sizes[shared]
            if not len(places):
                break
            self.classes.append(rank.astype(np.int32))
            members = self.suffixes[places]
            if length > 1:
                aligned = members % length == 0
                self.blocks.append((members[aligned], rank[members[aligned]], sizes[aligned], np.full(aligned.sum(), length)))
            after = members + length
            keys = rank[members] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
            order = np.argsort(keys, kind="stable")
            self.suffixes[places], keys = members[order], keys[order]
            length *= 2

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions ``p`` and steps ``d`` such that a block at ``p`` occurs next at ``p + d``,
        no further away than it is long."""
        if not self.blocks:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at, low, size, length = (np.concatenate(x) for x in zip(*self.blocks))
        tree = WaveletTree(self.suffixes)
        rank = tree.smaller(low, low + size, at)
        found = []
        for step in (1, -1):
            some = (rank + step >= 0) & (rank + step < size)
            other = tree.ranked(low[some], (low + size)[some], rank[some] + step)
            near = np.abs(other - at[some]) <= length[some]
            found.append(np.stack([np.minimum(other, at[some]), np.abs(other - at[some])])[:, near])
        return tuple(np.concatenate(found, axis=1))

    def runs(self, min_length: int, min_repeats: int) -> np.ndarray:
        """Start, length and period of every run, by start and then period."""
        first, period = self.candidates()
        n = len(self.suffixes)
        ahead, back = first.copy(), first.copy()
        for k in reversed(range(len(self.classes))):
            same, size = self.classes[k], 1 << k
            second = ahead + period
            ahead += size * ((second < n) & (same[np.minimum(ahead, n - 1)] == same[np.minimum(second, n - 1)]))
            before = back - size
            back -= size * ((before >= 0) & (same[np.maximum(before, 0)] == same[np.maximum(before + period, 0)]))
        length = ahead + period - back
        runs = np.stack([back, length, period], axis=1)[length >= np.maximum(min_length, min_repeats * period)]
        return runs[np.unique(runs[:, 0] * (n + 1) + runs[:, 2], return_index=True)[1]]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """Numbers for the words of all texts; equal only for equal words of one text."""
    numbers, used = [], 0
    for words in texts:
        own = dict(zip(dict.fromkeys(words), count(used)))
        used += len(own)
        numbers += map(own.__getitem__, words)
    return np.array(numbers, dtype=np.int64)


def _found(column: pa.Array, min_words: int, min_repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without its repetitions."""
    texts = [(t or b"").split() for t in column.cast(pa.large_binary()).to_pylist()]
    bounds = np.cumsum([0, *map(len, texts)])
    runs = Repeats(_numbered(texts)).runs(min_words, min_repeats) if bounds[-1] else np.zeros((0, 3), dtype=np.int64)
    edges = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges) == 0
    owners = np.searchsorted(runs[:, 0], bounds)
    short = []
    for i, words in enumerate(texts):
        if owners[i] < owners[i + 1]:
            words = [words[j] for j in np.flatnonzero(kept[bounds[i]: bounds[i + 1]])]
        short.append(b" ".join(words))
    start = runs[:, 0] - np.repeat(bounds[:-1], np.diff(owners))
    parts = pa.StructArray.from_arrays([pa.array(x) for x in (start, runs[:, 1], runs[:, 2])], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(owners.astype(np.int32)), parts), pa.array(short, pa.binary()).view(pa.string())


def periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``; columns of these names are replaced.

    ``runs`` lists start (a word's number from 0), length and period, in words, of
    every run with at least ``min_words`` words and ``min_repeats`` (4 or more)
    periods. Words are divided by ASCII white space. ``collapsed`` is the text
    joined by single spaces, with only the first period of each run left. A null or
    empty text has no runs and collapses to an empty one. A text is searched whole,
    in one task.
    """
    if min_repeats < 4:
        raise ValueError("runs with fewer than 4 repeats could be missed")
    schema = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return with_arrow_columns(docs, {"text": F.col(text_col)}, schema,
                              lambda batch: list(_found(batch.column("text"), min_words, min_repeats)), cut_by="text")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run (the first and then the
    shortest-period one on a tie), and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text"))
    order = lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length"))
    longest = F.array_min(F.transform("runs", order))
    line = lambda r: F.concat(*[x for n in ("start", "length", "period") for x in (r[n].cast("string"), F.lit("\n" if n == "period" else ","))])
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "runs", "collapsed", longest.alias("_longest")
    ).select(
        "doc_id", "n_runs", F.col("_longest.start").alias("start"), F.col("_longest.length").alias("length"),
        F.col("_longest.period").alias("period"),
        F.expr("_longest.length * 1000 div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
