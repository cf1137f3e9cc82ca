"""How likely each text is under a byte model learned from part of the corpus.

The model is a context tree: a node for every string of up to ``depth`` bytes
that can precede a byte. A byte is predicted bit by bit, most significant first.
Each node counts, for every run of leading bits, how often a 0 or a 1 came next,
and estimates the next bit by Krichevsky and Trofimov's rule. Context-tree
weighting mixes the estimates of all depths: a node's share is how well it alone
explains the training bits, compared with the nodes below it. Contexts that the
training texts lack take no part. The result is a probability for each bit,
so the scores of all texts of a language add up to at most one.

Tasks work on packs of documents of up to 24 MB. A pack sends each of its
distinct strings of ``depth + 1`` bytes once, with its training count, and gets back
one log-probability for it. Between the two, the tree is built level by level by
grouping, and read from the root by joins in which a node has at most 256 children.
The words of a plain unigram model travel the same way.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.store import saved
from panelcast.llm.words import slices

DEPTH = 5
PACK_BYTES = 24 << 20

_EDGE = b"\xff"  # no text holds this byte; it stands before the first one and ends the text
_CHUNK = 1 << 20


def _packed(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The documents of a task in packs of about ``most`` bytes, each one compressed value."""
    first, number, held, size = TaskContext.get().partitionId() << 24, 0, [], 0

    def pack() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(held).combine_chunks())
        return pa.RecordBatch.from_arrays([pa.array([first + number]), pa.array([sink.getvalue().to_pybytes()])], names=["pack", "docs"])

    for batch in batches:
        for part in slices(batch, "text", most):
            held.append(part)
            size += part.column("text").nbytes
            if size >= most:
                yield pack()
                number, held, size = number + 1, [], 0
    if held:
        yield pack()


def _chunks(docs: pa.Table, most_texts: int) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about 1 MB with the row where each run starts; A-Z in lower case."""
    start, texts, size = 0, [], 0
    for i, text in enumerate(docs["text"]):
        texts.append((text.as_py() or b"").lower())
        size += len(texts[-1])
        if size > _CHUNK or len(texts) == most_texts:
            yield start, texts
            start, texts, size = i + 1, [], 0
    if texts:
        yield start, texts


def _strings(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and their ends, the byte and the ``depth`` bytes before it
    as one number, the nearest of them first; and how many each text has."""
    data = b"".join(part for t in texts for part in (_EDGE * depth, t, _EDGE))
    sizes = np.array([len(t) + 1 for t in texts])
    inside = np.ones(len(data), dtype=bool)
    starts = np.cumsum(sizes) - sizes + depth * np.arange(len(texts))
    inside[starts[:, None] + np.arange(depth)] = False
    # eight bytes read as one number, lowest first, at every position
    before = np.ndarray(len(data) - depth, "<i8", data + bytes(8), strides=(1,)) & ((1 << 8 * depth) - 1)
    return (before << 8 | np.frombuffer(data, np.uint8)[depth:])[inside[depth:]], sizes


def _summed(strings: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The same counts with every string once."""
    every = np.concatenate(strings)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return [every[first]], [np.add.reduceat(np.concatenate(counts)[order], first)]


def _counted(docs: pa.Table, depth: int) -> pa.Table:
    """Distinct strings and words of a pack, with their counts in its training texts."""
    held = docs["held_out"].to_numpy()
    words, strings, counts = Counter(), [], []
    for start, texts in _chunks(docs, len(held)):
        keys, sizes = _strings(texts, depth)
        train = ~held[start: start + len(texts)]
        found, times = np.unique(keys << 1 | np.repeat(train, sizes), return_counts=True)
        strings.append(found >> 1)
        counts.append(np.where(found & 1, times, 0))
        if len(strings) == 5:
            strings, counts = _summed(strings, counts)
        for text, learn in zip(texts, train):
            words.update(text.split() if learn else dict.fromkeys(text.split(), 0))
    (strings,), (times,) = _summed(strings, counts)
    return pa.table({
        "string": pa.concat_arrays([pa.array(strings), pa.nulls(len(words), pa.int64())]),
        "word": pa.concat_arrays([pa.nulls(len(strings), pa.binary()), pa.array(words.keys(), pa.binary())]),
        "n": pa.concat_arrays([pa.array(times), pa.array(words.values(), pa.int64())]),
    })


def _asked(depth: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, docs in zip(batch.column("pack"), batch.column("docs")):
                found = _counted(pa.ipc.open_stream(docs.as_buffer()).read_all(), depth)
                yield from found.append_column("pack", pa.repeat(pack, len(found))).to_batches(100_000)

    return run


def _log_gamma(x: Column) -> Column:
    """Stirling's series, seven steps further up, where it is exact to 1e-12."""
    y, product = x + 7, x
    for i in range(1, 7):
        product = product * (x + i)
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(product)


def _weighted(nodes: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Add each node's ``estimate`` that the next bit is 1, its ``share`` against the nodes
    below it, and how well both together have ``explained`` the training bits (a log-probability).

    ``below`` is what the nodes below explain, null where there are none."""
    zeros, ones = F.col("zeros").cast("double"), F.col("ones").cast("double")
    alone = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
    nodes = nodes.withColumn("alone", alone).withColumn("gap", F.col("below") - F.col("alone"))
    both = F.greatest("below", "alone") + F.log1p(F.exp(-F.abs("gap"))) - math.log(2)
    return nodes.select(
        "node", *carried, "zeros", "ones", ((ones + 0.5) / (zeros + ones + 1)).alias("estimate"),
        F.coalesce(1 / (1 + F.exp("gap")), F.lit(1.0)).alias("share"),
        F.when(F.col("gap").isNull(), F.col("alone")).otherwise(both).alias("explained"))


def string_scores(strings: DataFrame, depth: int) -> DataFrame:
    """``string, value``: log10 of the probability of a string's last byte after the others,
    for ``strings(string, n)`` with training counts ``n``, which may be 0.

    A node is a number: its context, the nearest byte first, and then one byte
    that holds a 1 followed by the bits already known."""
    known_bits = lambda bit: f"shiftleft(1L, {bit}) | shiftright(string & 255L, 8 - {bit})"
    next_bit = lambda bit: f"shiftright(string, 7 - {bit}) & 1L"
    steps = strings.select("string", "n", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("bit")).selectExpr(
        f"(string & ~255L) | {known_bits('bit')} AS node", "n", f"{next_bit('bit')} AS one")
    leaves = steps.groupBy("node").agg(
        F.sum(F.expr("n * (1 - one)")).alias("zeros"), F.sum(F.expr("n * one")).alias("ones"), F.lit(None).cast("double").alias("below"))
    levels = [saved(leaves, "contexts", compression="zstd")]
    above = F.expr("shiftleft(shiftright(node, 16), 8) | (node & 255L)")
    for _ in range(depth):
        nodes = _weighted(levels[-1]).groupBy(above.alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("explained").alias("below"))
        levels.append(saved(nodes, "contexts", compression="zstd"))
    # mixed: what the levels so far add up to; left: the share of those further down;
    # chance: the probability of a 1 if no longer context is known
    read = _weighted(levels.pop()).select(
        "node", (F.col("share") * F.col("estimate")).alias("mixed"), (1 - F.col("share")).alias("left"), F.col("estimate").alias("chance"))
    while levels:
        upper = read.select(F.col("node").alias("above"), *[F.col(c).alias(f"{c}_above") for c in ("mixed", "left", "chance")])
        known = F.col("zeros") + F.col("ones") > 0
        mixed = F.col("mixed_above") + F.col("left_above") * F.col("share") * F.col("estimate")
        lower = levels.pop().withColumn("above", above).join(upper, "above")
        carried = ["above", "mixed_above", "left_above", "chance_above"]
        read = _weighted(lower, carried).select(
            "node", F.when(known, mixed).otherwise(F.col("chance_above")).alias("mixed"),
            F.when(known, F.col("left_above") * (1 - F.col("share"))).otherwise(0.0).alias("left"),
            F.when(known, F.col("mixed_above") + F.col("left_above") * F.col("estimate"))
            .otherwise(F.col("chance_above")).alias("chance"))
    contexts = read.groupBy(F.expr("shiftright(node, 8)").alias("context")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.expr("node & 255L"), "chance"))).alias("chances"))
    chance = lambda bit: F.expr(f"abs(1 - ({next_bit(bit)}) - chances[{known_bits(bit)}])")
    value = sum((F.log10(chance(bit)) for bit in range(1, 8)), F.log10(chance(0)))
    return strings.withColumn("context", F.expr("shiftright(string, 8)")).join(contexts, "context").select("string", value.alias("value"))


def _scored(depth: int, end_value: float, total: float) -> Callable:
    """Look up what a pack asked for and add it up per text."""
    text_bits = 63 - 8 * (depth + 1)

    def run(pack: pa.Table, answers: pa.Table) -> pa.Table:
        docs = pa.ipc.open_stream(pack["docs"][0].as_buffer()).read_all()
        known = {}
        for part in answers.filter(pc.is_valid(answers["word"])).to_batches(50_000):
            known.update(zip(part.column("word").to_pylist(), part.column("value").to_pylist()))
        asked = answers.filter(pc.is_valid(answers["string"]))
        strings, values = asked["string"].to_numpy(), asked["value"].to_numpy().astype(float)
        order = np.argsort(strings)
        strings, values = strings[order], values[order]
        del asked, answers, order
        scores, tokens = [], []
        for _, texts in _chunks(docs, 1 << text_bits):
            keys, sizes = _strings(texts, depth)
            keys = np.sort(keys << text_bits | np.repeat(np.arange(len(texts)), sizes))
            owners, keys = keys & ((1 << text_bits) - 1), keys >> text_bits
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            found = np.repeat(values[np.searchsorted(strings, keys[first])], np.diff(first, append=len(keys)))
            scores.append(np.bincount(owners, found, minlength=len(texts)))
            for text in texts:
                each = [*map(known.get, text.split(), repeat(0.0)), end_value]
                tokens.append((len(each), len(each) - each.count(0.0), math.fsum(each) - len(each) * total))
        n, n_known, base = (np.array(c) for c in zip(*tokens))
        return pa.table({"id": docs["id"], "held_out": docs["held_out"], "n_tokens": n, "n_known": n_known,
                         "base_score": base, "score": np.concatenate(scores)})

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH,
                pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Log10 probabilities of all texts, learned from those where ``held_out`` is not true.

    Returns a row per document: its id, ``held_out``, ``n_tokens`` (words between ASCII
    white space, and one end), ``n_known`` (those that the training texts hold),
    ``train_tokens`` (the same for all rows), ``base_score`` (a unigram model of
    the tokens with 1 added to each count) and ``score`` (the byte model, text and
    end). A-Z count as a-z. A null text counts as empty. ``depth`` is at most 6.
    """
    if not 1 <= depth <= 6:
        raise ValueError("depth must be 1 to 6")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = rows.agg(F.count_if(~F.col("held_out"))).first()[0]
    packs = saved(rows.mapInArrow(lambda batches: _packed(batches, pack_bytes), "pack long, docs binary"), "packs")
    asked = packs.mapInArrow(_asked(depth), "string long, word binary, n long, pack long")
    asked = saved(asked.groupBy("string", "word").agg(F.sum("n").alias("n"), F.collect_list("pack").alias("packs")), "asked",
                  compression="zstd")
    words = asked.where("word IS NOT NULL AND n > 0")
    total, distinct = words.agg(F.sum("n"), F.count("*")).first()
    tokens = (total or 0) + learned
    strings = asked.where("string IS NOT NULL").select("string", "n", "packs")
    answers = strings.join(string_scores(strings.drop("packs"), depth), "string").select(
        F.explode("packs").alias("pack"), "string", F.lit(None).cast("binary").alias("word"), F.col("value").cast("float"))
    answers = answers.union(words.select(
        F.explode("packs"), F.lit(None).cast("long"), "word", F.log10(F.col("n") + 1.0).cast("float")))
    run = _scored(depth, math.log10(learned + 1), math.log10(tokens + distinct + (learned > 0) + 1))
    kind = rows.schema["id"].dataType.simpleString()
    scored = packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
        run, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by a checksum of the id, is not learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
