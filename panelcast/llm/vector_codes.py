"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

Components become whole numbers first, so that every run gives the same codes.
Codebooks are fitted by rounds of assigning parts and averaging them; each
round is one pass over the vectors, which leaves a task as a few sums.

The nearest entry is found with bit masks. Per dimension the entries are sorted
by their coordinate, and a mask is kept for every prefix of that order. The
entries within a radius in one dimension form a range, whose mask is the
difference of two prefix masks; what remains after an AND over all dimensions
are the candidates, and only their distances are computed. An entry found within
the radius is certain to be the nearest. Otherwise the radius grows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrow_columns import with_arrow_columns
from panelcast.llm.store import saved

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096

_WHOLE = "_whole_components"
_FAR = np.iinfo(np.int64).max


class Codebook:
    """The entries (rows of whole numbers) for one part of a vector."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        count, dims = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.zeros((count, -(-count // 64)), dtype=np.uint64)
        at = np.arange(count)
        bits[at, at // 64] = np.uint64(1) << (at % 64).astype(np.uint64)
        # prefixes[j, i]: the first i entries in the order of dimension j
        self.prefixes = np.zeros((dims, count + 1, bits.shape[1]), dtype=np.uint64)
        self.prefixes[:, 1:] = np.bitwise_or.accumulate(bits[order.T], axis=1)

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that differ by at most ``radius`` in every dimension."""
        masks = np.full((len(parts), self.prefixes.shape[2]), ~np.uint64(0))
        for j, prefixes in enumerate(self.prefixes):
            low = np.searchsorted(self.sorted[:, j], parts[:, j] - radius, "left")
            high = np.searchsorted(self.sorted[:, j], parts[:, j] + radius, "right")
            masks &= prefixes[high] ^ prefixes[low]
        return masks

    def nearest(self, parts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (the first on a tie) and its squared
        distance. ``radius`` is where the search starts; it changes no result."""
        code, best = np.zeros(len(parts), dtype=np.int64), np.full(len(parts), _FAR)
        reach = np.full(len(parts), max(1, radius))
        left = np.arange(len(parts))
        while len(left):
            best[left] = _FAR
            masks = self.within(parts[left], reach[left])
            for e, entry in enumerate(self.entries):
                rows = left[(masks[:, e // 64] >> np.uint64(e % 64)) & np.uint64(1) == 1]
                distance = np.square(parts[rows] - entry).sum(axis=1)
                nearer = distance < best[rows]
                best[rows[nearer]], code[rows[nearer]] = distance[nearer], e
            left = left[best[left] > reach[left] ** 2]
            seen = best[left] < _FAR
            reach[left] = np.where(seen, np.sqrt(best[left].astype(float)).astype(np.int64) + 1, 2 * reach[left])
        return code, best


def whole_vectors(vectors: DataFrame, column: str, id_col: str, scale: int = SCALE) -> tuple[DataFrame, int]:
    """``vectors`` with their components times ``scale``, rounded down, and the width.

    Vectors that are null or empty, hold a null, NaN or infinity, or are not as
    long as the valid vector with the smallest id, are left out.
    """
    clean = vectors.where(F.size(column) > 0).where(F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < math.inf)))
    first = clean.orderBy(F.col(id_col).asc_nulls_last(), F.size(column)).select(F.size(column)).first()
    width = first[0] if first else 0
    most = float(math.isqrt(2**62 // max(1, width)) // 2)  # so that squared distances fit in 64 bits
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(most)), F.lit(-most)))
    return clean.where(F.size(column) == width).withColumn(_WHOLE, F.transform(column, whole)), width


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(_WHOLE).flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(books: list[Codebook], cuts: list[int], radii: list[int]) -> Callable:
    """Per task: how many parts each entry got, their sum in every dimension and their distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(b.entries), dtype=np.int64) for b in books]
        totals = [np.zeros_like(b.entries) for b in books]
        spread = [np.zeros(len(b.entries)) for b in books]
        for batch in batches:
            rows = _matrix(batch)
            for p, book in enumerate(books):
                part = rows[:, cuts[p]: cuts[p + 1]]
                code, distance = book.nearest(part, radii[p])
                counts[p] += np.bincount(code, minlength=len(counts[p]))
                spread[p] += np.bincount(code, distance, minlength=len(counts[p]))
                np.add.at(totals[p], code, part)
        out = [(p, e, int(n), totals[p][e].tolist(), float(spread[p][e]))
               for p in range(len(books)) for e, n in enumerate(counts[p]) if n]
        if out:
            names = ["part", "entry", "n", "total", "spread"]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return run


def fit_codebooks(whole: DataFrame, width: int, id_col: str, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> tuple[list[Codebook], list[int]]:
    """Codebooks for ``parts`` consecutive parts of the vectors, and where the parts begin and end.

    They start as the parts of the ``entries`` smallest ids. The driver only
    ever holds the codebooks themselves.
    """
    start = np.array([r[0] for r in whole.orderBy(id_col, _WHOLE).select(_WHOLE).limit(entries).collect()], dtype=np.int64)
    cuts = [width * p // parts for p in range(parts + 1)]
    if not len(start):
        return [], cuts
    books = [Codebook(start[:, a:b]) for a, b in zip(cuts, cuts[1:])]
    radii = [int(np.sqrt(b.entries.var(axis=0).sum())) for b in books]
    for _ in range(rounds):
        sums = whole.select(_WHOLE).mapInArrow(
            _sums(books, cuts, radii), "part int, entry int, n long, total array<long>, spread double")
        sums = sums.select("part", "entry", "n", "spread", F.posexplode("total").alias("at", "value"))
        sums = sums.groupBy("part", "entry", "at").agg(
            F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value"), F.sum("spread").alias("spread"))
        fresh, seen, spread = [b.entries.copy() for b in books], [0] * parts, [0.0] * parts
        for r in sums.collect():
            fresh[r.part][r.entry, r.at] = int(r.value) // r.n
            if r.at == 0:
                seen[r.part] += r.n
                spread[r.part] += r.spread
        books = [Codebook(e) for e in fresh]
        radii = [int(math.sqrt(s / max(1, n))) for s, n in zip(spread, seen)]
    return books, cuts


def encode_vectors(whole: DataFrame, books: list[Codebook], cuts: list[int]) -> DataFrame:
    """The rows with ``codes``, the entry of each part in order, and ``error``,
    the squared distance between vector and entries. Columns of these names are replaced."""
    radii = [int(np.ptp(b.entries, axis=0).max()) // 4 for b in books]

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = _matrix(batch)
        found = [b.nearest(rows[:, cuts[p]: cuts[p + 1]], radii[p]) for p, b in enumerate(books)]
        codes = np.stack([code for code, _ in found], axis=1).astype(np.int32)
        ends = pa.array(np.arange(0, codes.size + 1, len(books), dtype=np.int32))
        return [pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(sum(d for _, d in found))]

    return with_arrow_columns(whole, {_WHOLE: F.col(_WHOLE)}, "codes array<int>, error long", work).drop(_WHOLE)


def compress_vectors(vectors: DataFrame, column: str = "embedding", id_col: str = "vec_id", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all valid vectors (see :func:`whole_vectors`) and the codebooks behind them.

    The vector column is replaced by ``codes`` and ``error``. Equal vectors get
    equal codes. With fewer vectors than ``entries`` the codebooks are smaller;
    without any, the result is empty and there are no codebooks.
    """
    whole, width = whole_vectors(vectors, column, id_col, scale)
    whole = saved(whole.drop(column), "whole-vectors")
    books, cuts = fit_codebooks(whole, width, id_col, parts, entries, rounds)
    return encode_vectors(whole, books, cuts), [b.entries for b in books]


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the total error of its label, and a
    digest of the codebooks, by which two runs can be compared."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, books = compress_vectors(rows)
    coded = saved(coded, "vector-codes")
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    total = F.sum(F.col("error").cast("decimal(38,0)"))
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.least(total, F.lit(2**63 - 1)).cast("long").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
