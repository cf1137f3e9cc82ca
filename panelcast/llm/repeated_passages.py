"""Passages that repeat across documents, found wherever they start and end.

A text is read as its lower-cased words between white space, whatever ASCII
punctuation ends them. A passage repeats if each of its windows of ``min_words`` words also stands earlier: in a
document with a smaller id, or further up in the same one. Windows with equal
hashes are grouped over the whole corpus, and overlapping repeated windows are
joined to passages, so their ends are exact to the word.

Most windows are unique and never leave their task. Each window is represented
by the smallest hash among its shorter runs of words. Neighbouring windows
mostly share that hash, so there are few of them, and equal windows have the
same one. Only windows whose representative occurs twice are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.store import saved
from panelcast.llm.words import Words, slices


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and representative of each window of ``size`` words."""
    run = size // 2 + 1
    least, bounds = words.shingles(run)
    left, have = size - run, 1  # every window holds ``left + 1`` runs
    while have <= left:
        step = min(have, left + 1 - have)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        have += step
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return text, words.bounds[text] + offset, least[bounds[text] + offset].view(np.int64)


def _marks(hashes: DataFrame, count: int) -> np.ndarray:
    """A bit set of at most 32 MB that holds the low bits of ``hashes(node)``.

    Others may share those bits; their windows are grouped in vain.
    """
    bits = min(1 << 28, max(1 << 15, 1 << (8 * count).bit_length()))
    place = F.col("node").bitwiseAND(F.lit(bits - 1))
    parts = hashes.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place % (1 << 15)).alias("bits"))
    marks = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        marks[row.part] = np.frombuffer(row.bits, np.uint8)
    return marks.ravel()


def _representatives(size: int):
    """The windows' representatives, once for neighbours that share one. ``n``
    is 2 where so many do that the text repeats itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, _, least = _windows(Words(part.column("text"), loose=True), size)
                fresh = np.ones(len(text), bool)
                fresh[1:] = (text[1:] != text[:-1]) | (least[1:] != least[:-1])
                first = np.flatnonzero(fresh)
                n = 1 + (np.diff(first, append=len(text)) > size - size // 2)
                yield pa.record_batch([pa.array(least[first]), pa.array(n, pa.int64())], ["node", "n"])

    return run


def _marked_windows(size: int, marks: np.ndarray):
    """Position, hash and character positions of the windows whose representative is marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), loose=True)
                text, first, least = _windows(words, size)
                at = least & (8 * len(marks) - 1)
                hit = np.flatnonzero(marks[at >> 3] >> (at & 7) & 1)
                if not len(hit):
                    continue
                text, first = text[hit], first[hit]
                digests, bounds = words.shingles(size)
                letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                origin, word = letters[words.texts[text]], first - words.bounds[text]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(text)),
                        "word": pa.array(word),
                        "digest": pa.array(digests[bounds[text] + word].view(np.int64)),
                        "start": pa.array(letters[words.starts[first]] - origin),
                        "end": pa.array(letters[words.ends[first + size - 1]] - origin),
                    }
                )

    return run


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that stand earlier, of ``min_words`` or more.

    Returns one row per passage to remove: ``doc_id``, ``start`` and ``end``
    (character positions in the original text, end excluded), ``words`` and
    ``first_doc_ids``, the documents that have it first. Within one document a
    passage's first occurrence stays too. Null and empty texts and rows without
    an id have no passages. Of rows that share an id, words are read as one
    document's. Other columns are ignored.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    twice = rows.mapInArrow(_representatives(min_words), "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).where("n > 1")
    twice = saved(twice.select("node"), "repeated-runs")
    windows = rows.mapInArrow(
        _marked_windows(min_words, _marks(twice, twice.count())), "doc_id long, word long, digest long, start long, end long"
    )
    # A very common window is counted where it is found, and its rows are split over tasks by the join.
    firsts = windows.groupBy("digest").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(saved(firsts.drop("n"), "first-windows"), "digest").select(
        "doc_id", "word", "start", "end", F.col("first.doc_id").alias("first_doc"), F.col("first.word").alias("first_word"))
    # A window that overlaps its own first occurrence would take words from it.
    later = later.where((F.col("doc_id") != F.col("first_doc")) | (F.col("word") >= F.col("first_word") + min_words)).drop("first_word")
    by_word = Window.partitionBy("doc_id").orderBy("word", "start")
    starts = F.coalesce(F.col("word") > F.lag("word").over(by_word) + min_words, F.lit(True))
    runs = later.withColumn("starts", starts.cast("int"))
    runs = runs.withColumn("run", F.sum("starts").over(by_word.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("word") - F.min("word") + min_words).alias("words"),
            F.sort_array(F.collect_set("first_doc")).alias("first_doc_ids"),
        )
        .drop("run")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text`` and the original
    positions of the cuts in ``removed``, an array of ``start, end``. An earlier
    column of that name is replaced."""
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    text, none = F.col("text"), F.lit(0).cast("long")
    step = lambda done, cut: F.struct(
        F.concat(done["kept"], F.substring(text, (done["at"] + 1).cast("int"), (cut["start"] - done["at"]).cast("int"))).alias("kept"),
        cut["end"].alias("at"),
    )
    rest = lambda done: F.concat(done["kept"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    kept = F.aggregate("removed", F.struct(F.lit("").alias("kept"), none.alias("at")), step, rest)
    return docs.drop("removed").join(cuts, "doc_id", "left").withColumn("text", F.when(F.col("removed").isNull(), text).otherwise(kept))


def repeated_passage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across all documents."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
