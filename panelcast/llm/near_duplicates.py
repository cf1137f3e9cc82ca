"""Near-duplicate documents by bottom-k sketches, confirmed on full shingle sets.

1. Each document's distinct word shingles are hashed once; its sketch is the
   ``sketch_size`` smallest hashes. Documents with equal sets form one class
   and go on as one.
2. Two sets with the wanted similarity share at least ``m`` sketch values but
   for a chance below 1e-6 (:func:`least_overlap`). So each class is listed
   only under the rarest of its values that another class also retains, all
   but ``m - 1`` of them: two such sets still meet in a list, while documents
   that merely quote a common passage do not.
3. Each list's most central document is its pivot. All members are compared
   with it. Copies of one original link to it here, so a group of ``n`` copies
   costs ``n`` comparisons.
4. Members that did not link to their pivot are compared with the rest of its
   family in blocks of bounded size. The distance to the pivot (Jaccard
   distance obeys the triangle inequality), set sizes and sketch overlaps rule
   out most pairs; tasks return only the links that join something new.
5. Every link is confirmed by exact Jaccard similarity. The linked classes'
   connected components give the groups.

A family whose members resemble one another without reaching the similarity
still needs all its blocks compared, which grows with the square of its size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.store import narrowed, saved
from panelcast.llm.words import Words, slices

_BLOCK_ROWS = 256
_BLOCK_SHINGLES = 500_000


def least_overlap(sketch_size: int, percent: int, miss: float = 1e-6) -> int:
    """Largest ``m`` such that sets of ``percent`` similarity share fewer than
    ``m`` sketch values with a probability below ``miss``.

    Each of the union's ``sketch_size`` smallest hashes is in both sets with
    that similarity as its probability, and is then in both sketches.
    """
    p, below = percent / 100, 0.0
    for m in range(sketch_size + 1):
        below += math.comb(sketch_size, m) * p**m * (1 - p) ** (sketch_size - m)
        if below >= miss:
            return m
    return sketch_size


def _sketch(width: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = Words(part.column("text")).shingles(width)
                sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "digest": pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                        "sketch": pa.array([s[:size].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    }
                )

    return run


def _marks(nodes: DataFrame, count: int) -> tuple[np.ndarray, int]:
    """A bit set that holds the hashed ids of ``nodes``, and its number of bits.

    It has about eight bits per id and at most 32 MB, so it may pass ids that
    are not in ``nodes``, more of them the larger the table.
    """
    bits = min(1 << 28, max(1 << 15, 1 << (8 * count).bit_length()))
    place = F.pmod(F.xxhash64("node"), F.lit(bits))
    parts = nodes.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place % (1 << 15)).alias("bits"))
    marks = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        marks[row.part] = np.frombuffer(row.bits, np.uint8)
    return marks.ravel(), bits


def _full_sets(width: int, marks: np.ndarray):
    """Shingle sets of the texts whose ``place`` is marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((marks[place >> 3] >> (place & 7) & 1).astype(bool)))
            for part in slices(batch, "text"):
                values, bounds = Words(part.column("text")).shingles(width)
                sets = [np.unique(values[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch({"node": part.column("doc_id"), "shingles": pa.array(sets, pa.binary())})

    return run


def _common(a: np.ndarray, b: np.ndarray, percent: int, size: int, least: int) -> int:
    """Size of the intersection, or -1 once the sets' sizes or the sketch of
    their union show that the similarity is below ``percent``."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return -1
    both = np.sort(np.concatenate([a[:size], b[:size]]))
    twin = np.flatnonzero(both[1:] == both[:-1])
    if len(both) - len(twin) > size and np.count_nonzero(twin - np.arange(len(twin)) < size) < least:
        return -1
    return len(np.intersect1d(a, b, assume_unique=True))


def _distances(percent: int):
    """Jaccard distance and verdict for rows that carry both full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, linked, sizes = [], [], []
            for x, y in zip(batch.column("pivot_set"), batch.column("shingles")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                same = len(np.intersect1d(x, y, assume_unique=True))
                union = len(x) + len(y) - same
                apart.append(1 - same / union)
                linked.append(100 * same >= percent * union)
                sizes.append(len(y))
            yield pa.record_batch(
                {
                    "pivot": batch.column("pivot"),
                    "node": batch.column("node"),
                    "size": pa.array(sizes, pa.int64()),
                    "apart": pa.array(apart, pa.float64()),
                    "linked": pa.array(linked, pa.bool_()),
                }
            )

    return run


def _overlaps(sketches: list[np.ndarray]) -> np.ndarray:
    """Number of shared sketch values for every pair of a block."""
    owner = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
    _, value, counts = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    shared = counts[value] > 1
    columns = np.cumsum(counts > 1) - 1
    grid = np.zeros((len(sketches), int((counts > 1).sum())), np.float32)
    grid[owner[shared], columns[value[shared]]] = 1
    return grid @ grid.T


def _compare_block(percent: int, size: int, least: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        n, apart, side, chunk = (rows[c].to_numpy() for c in ("size", "apart", "linked", "chunk"))
        need = np.minimum(least, -(-percent * np.minimum(n, size) // 100))
        fit = _overlaps([s[:size] for s in sets]) >= np.maximum.outer(need, need)
        fit &= 100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n)
        fit &= np.abs(np.subtract.outer(apart, apart)) <= 1 - percent / 100 + 1e-9
        if key[1]:  # unlinked members against linked ones
            fit &= np.not_equal.outer(side, side)
        elif key[2] != key[3]:  # two different blocks of unlinked members
            fit &= np.not_equal.outer(chunk, chunk)
        group = list(range(len(sets)))

        def root(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        found = []
        for i, j in zip(*np.nonzero(np.triu(fit, 1))):
            a, b = root(i), root(j)
            if a != b and (same := _common(sets[i], sets[j], percent, size, least)) >= 0:
                if 100 * same >= percent * (len(sets[i]) + len(sets[j]) - same):
                    group[a] = b
                    found.append((i, j))
        node = rows["node"].to_numpy()
        left, right = (np.array([p[k] for p in found], int) for k in (0, 1))
        return pd.DataFrame({"a": node[left], "b": node[right]})

    return run


def _families(classes: DataFrame, percent: int, size: int, least: int) -> DataFrame:
    """``pivot, node`` for every class that shares an indexed value with a pivot."""
    values = classes.select("node", F.explode("sketch").alias("value"), F.size("sketch").alias("kept"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    need = F.least(F.lit(least), F.ceil(F.col("kept") * percent / 100)).cast("int")
    listed = (
        values.join(shared, "value")
        .groupBy("node", "kept")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("by_rarity"), F.sum("n").alias("central"))
        .withColumn("listed", F.size("by_rarity") - need + 1)
        .where("listed > 0")
        .select("node", "central", F.explode(F.slice("by_rarity", 1, F.col("listed"))).alias("entry"))
        .select("node", "central", F.col("entry.value").alias("value"))
    )
    listed = saved(listed, "sketch-lists")
    pivots = listed.groupBy("value").agg(
        F.count("*").alias("n"), F.max(F.struct("central", (-F.col("node")).alias("node"))).alias("top")
    )
    pivots = pivots.where("n > 1").select("value", (-F.col("top.node")).alias("pivot"))
    return listed.join(pivots, "value").where("node <> pivot").select("pivot", "node").distinct()


def _leftover_links(stars: DataFrame, sets: DataFrame, percent: int, size: int, least: int) -> DataFrame:
    """Links within families that do not run through the pivot."""
    unlinked, linked = ~F.col("linked"), F.col("linked")

    def blocks(which):
        rows, shingles = F.count(F.when(which, 1)), F.coalesce(F.sum(F.when(which, F.col("size"))), F.lit(0))
        return F.greatest(F.ceil(rows / _BLOCK_ROWS), F.ceil(shingles / _BLOCK_SHINGLES)).cast("int")

    families = (
        stars.groupBy("pivot")
        .agg(
            F.min(F.when(unlinked, F.col("apart"))).alias("nearest"),
            F.count("*").alias("members"),
            blocks(unlinked).alias("free"),
            blocks(linked).alias("bound"),
        )
        .where("free > 0 and members > 1")
    )
    upto = lambda n: F.filter(F.sequence(F.lit(0), n), lambda k: k < n)
    task = lambda kind, x, y: F.struct(F.lit(kind).alias("kind"), x.alias("x"), y.alias("y"))
    chunk = F.col("chunk")
    tasks = F.when(
        linked, F.transform(upto(F.col("free")), lambda k: task(1, k, chunk))
    ).otherwise(
        F.concat(
            F.transform(upto(F.col("free")), lambda k: task(0, F.least(k, chunk), F.greatest(k, chunk))),
            F.transform(upto(F.col("bound")), lambda k: task(1, chunk, k)),
        )
    )
    rows = (
        stars.join(families, "pivot")
        .where(unlinked | (F.col("apart") >= F.col("nearest") - (1 - percent / 100) - 1e-9))
        .withColumn("chunk", F.pmod(F.xxhash64("node"), F.when(linked, F.col("bound")).otherwise(F.col("free"))).cast("int"))
        .select("pivot", "node", "size", "apart", "linked", "chunk", F.explode(tasks).alias("task"))
        .select("pivot", "node", "size", "apart", "linked", "chunk", "task.*")
        .join(sets, "node")
    )
    return rows.groupBy("pivot", "kind", "x", "y").applyInPandas(_compare_block(percent, size, least), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    sketch_size: int = 64,
) -> DataFrame:
    """Group documents whose word-shingle sets are at least ``percent`` similar.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (smallest id that can be reached by links, its
    own included) and ``kept`` (whether the id is that one).

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer than ``width`` words has its whole word sequence as only
    shingle. Null and empty texts have no shingles and link to nothing. Ids
    are whole numbers; a row without one is kept and has no component. Other
    columns are ignored. Rows that repeat an id are reported each.
    """
    least = least_overlap(sketch_size, percent)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(
        rows.mapInArrow(_sketch(width, sketch_size), "doc_id long, n_shingles long, digest binary, sketch array<long>"),
        "sketches",
    )
    classes = saved(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "sketch")).alias("first"), F.count("*").alias("copies"))
        .select("digest", "copies", F.col("first.doc_id").alias("node"), F.col("first.sketch").alias("sketch")),
        "shingle-sets",
    )
    sketches = narrowed(sketches, "documents", "doc_id", "n_shingles", "digest")
    families = saved(_families(classes, percent, sketch_size, least), "families")
    classes = narrowed(classes, "shingle-classes", "digest", "copies", "node")
    members = families.select("node").union(families.select("pivot")).distinct()
    members = saved(members, "family-members")
    marks, bits = _marks(members, members.count())
    marked = rows.where("doc_id is not null").withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(bits)))
    sets = marked.mapInArrow(_full_sets(width, marks), "node long, shingles binary")
    sets = saved(sets.join(members, "node", "left_semi").dropDuplicates(["node"]), "full-sets")
    pivots = sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("pivot_set"))
    stars = saved(
        families.join(sets, "node")
        .join(pivots, "pivot")
        .mapInArrow(_distances(percent), "pivot long, node long, size long, apart double, linked boolean"),
        "stars",
    )
    links = stars.where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.union(_leftover_links(stars, sets, percent, sketch_size, least)))
    components = (
        classes.join(groups, "node", "left")
        .where("copies > 1 or component is not null")
        .select("digest", F.coalesce("component", "node").alias("component"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        sketches.join(components, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce(component, F.col("doc_id"))).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4)
