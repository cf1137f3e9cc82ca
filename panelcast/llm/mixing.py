"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of ``block_words`` words. Slot ``k`` takes the
``k``-th point of a golden-ratio sequence in [0, 1) and belongs to the source
whose stretch of the cumulative target shares holds that point, so every part
of the sequence has the sources in nearly their target proportions. Each
source's documents are shuffled by a seeded hash, laid end to end and cut into
blocks; its ``r``-th slot gets its ``r``-th block. A source that is wanted more
than once is gone through again in the same order.

After the last scheduled slot a source can be short by a few blocks; these
follow in closing slots, and its last block is cut at the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.running_totals import running_totals
from panelcast.llm.store import saved

_PERIOD = 1 << 31
_STEP = 1_327_217_885  # the golden ratio's share of the period; odd, so every point comes once
_GRID = 1024


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, total: Column, most_passes: int) -> DataFrame:
    """Share ``total`` over ``sources(source_no, source_size, weight)`` by weight.

    A source stops at ``most_passes`` times its size and the others share the
    excess by weight, until no target is above. In the order of size per
    weight the stopped sources come first, so one pass over running sums finds
    them. The table has one row per source.
    """
    cap = F.col("source_size") * most_passes
    order = Window.orderBy(cap / F.col("weight"), "source_no")
    rows = sources.withColumn("_total", total).withColumn("_cap", cap)
    taken = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.col("_total") - taken) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", level)
    free = F.max(F.when(F.col("_level") * F.col("weight") < F.col("_cap"), F.col("_level"))).over(Window.partitionBy())
    target = F.least(F.col("_cap").cast("double"), F.coalesce(free * F.col("weight"), F.col("_cap").cast("double")))
    return rows.withColumn("target", target).drop("_total", "_cap", "_level")


def _slots(sources: DataFrame, words: int, block_words: int) -> DataFrame:
    """``slot, source_no, block`` for the whole mix."""
    spark = sources.sparkSession
    order = Window.orderBy("source_no")
    shares = sources.where("take > 0").select(
        "source_no", "take", (F.coalesce(F.sum("take").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) / words).alias("low")
    )
    shares = shares.withColumn("high", F.coalesce(F.lead("low").over(order), F.lit(1.0)))
    grid = F.sequence(F.floor(F.col("low") * _GRID), F.least(F.floor(F.col("high") * _GRID), F.lit(_GRID - 1)))
    shares = shares.withColumn("square", F.explode(grid))
    count = -(-words // block_words)
    points = spark.range(count).select(
        F.col("id").alias("slot"), (((F.col("id") % _PERIOD) * _STEP) % _PERIOD / _PERIOD).alias("point")
    )
    placed = (
        points.withColumn("square", F.floor(F.col("point") * _GRID))
        .join(shares, "square")
        .where("point >= low and point < high")
        .select("slot", "source_no", F.shiftright("slot", 8).alias("cell"), F.lit(1).alias("one"))
    )
    ranked = running_totals(placed, "source_no", "cell", ["slot"], "one", "block").select("slot", "source_no", "block")
    wanted = sources.where("take > 0").select("source_no", F.ceil(F.col("take") / block_words).alias("blocks"))
    got = ranked.groupBy("source_no").agg(F.count("*").alias("n"))
    closing = (
        wanted.join(got, "source_no", "left")
        .where("coalesce(n, 0) < blocks")
        .select("source_no", F.explode(F.sequence(F.coalesce("n", F.lit(0)), F.col("blocks") - 1)).alias("block"))
        .select((F.row_number().over(Window.orderBy("block", "source_no")) + (count - 1)).cast("long").alias("slot"), "source_no", "block")
    )
    return ranked.unionByName(closing)


def mix_schedule(
    sizes: DataFrame, sources: DataFrame, most_passes: int = 2, block_words: int = 2048, seed: int = 7
) -> DataFrame:
    """Place pieces of documents into the slots of the mix.

    ``sizes(doc_id, source_no, size)`` are the documents and
    ``sources(source_no, source_size, target)`` the words wanted from each
    source, at most ``most_passes`` times its size. Returns ``slot``,
    ``position`` (of the piece's first word in the slot), ``source_no``,
    ``doc_id``, ``pass_no``, ``first_word`` and ``words``. Documents without
    words do not appear. The same input and seed give the same schedule.
    """
    most = F.col("source_size") * most_passes
    sources = sources.select("source_no", "source_size", F.least(F.round("target").cast("long"), most).alias("take"))
    count, words = sizes.agg(F.count("*"), F.sum("size")).first()
    total = sources.agg(F.sum("take")).first()[0] or 0
    bits = max(1, (count // 128).bit_length())
    shuffled = sizes.where("size > 0").withColumn("_hash", F.xxhash64("doc_id", F.lit(seed)))
    shuffled = shuffled.withColumn("_cell", F.shiftrightunsigned("_hash", 64 - bits))
    placed = running_totals(shuffled, "source_no", "_cell", ["_hash", "doc_id"], "size", "start")
    block = F.lit(block_words)
    passes = F.filter(F.sequence(F.lit(0), F.lit(most_passes - 1)), lambda p: p * F.col("source_size") + F.col("start") < F.col("take"))
    pieces = (
        placed.join(sources, "source_no")
        .withColumn("pass_no", F.explode(passes))
        .withColumn("begin", F.col("pass_no") * F.col("source_size") + F.col("start"))
        .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("take")))
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block))))
        .withColumn("from", F.greatest(F.col("begin"), F.col("block") * block))
        .withColumn("words", F.least(F.col("end"), (F.col("block") + 1) * block) - F.col("from"))
    )
    return pieces.join(_slots(sources, max(int(total), 1), block_words), ["source_no", "block"]).select(
        "slot",
        (F.col("from") - F.col("block") * block).alias("position"),
        "source_no",
        "doc_id",
        "pass_no",
        (F.col("from") - F.col("begin")).alias("first_word"),
        "words",
    )


def mixed_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), percent: int = 150, most_passes: int = 2):
    """Mix ``docs(doc_id, text, source)`` to weighted targets.

    Sources in code-point order, null last, get the ``weights`` in turn and
    share ``percent`` of all words. Returns ``(sizes, sources, schedule)``:
    per document ``doc_id, source_no, size``; per source ``source, source_no,
    source_size, weight, target``; and :func:`mix_schedule`. A null or empty
    text has no words. Ids should be unique; rows that share one are treated as
    one document's parts. Other columns are ignored.
    """
    sizes = saved(docs.select(F.col("doc_id"), "source", word_count("text").alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).cast("long")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = totals.withColumn("source_no", number).withColumn("weight", weight)
    total = F.sum("source_size").over(Window.partitionBy()) * (percent / 100)
    sources = saved(capped_targets(sources, total, most_passes), "sources")
    same = sizes["source"].eqNullSafe(sources["source"])
    numbered = sizes.join(sources, same).select("doc_id", "source_no", "size")
    return numbered, sources, mix_schedule(numbered, sources, most_passes)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    sizes, sources, schedule = mixed_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = schedule.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (
        sizes.join(sources, "source_no")
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
    )
