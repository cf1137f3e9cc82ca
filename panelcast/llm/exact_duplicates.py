"""Exact duplicates by a global sort of the texts.

Rows are range-partitioned by the text's first characters, a 64-bit hash of
the whole text and a salt; Spark samples the splitters. Each partition is
sorted by these and the text itself, spilling to disk as needed, so equal texts
stand next to each other and every neighbour is compared in full. The short
leading key keeps the sampled splitters small.

Texts with very many copies would overfill one partition. There are at most
``rows / hot_copies`` of them, and ``hot_copies`` rises with the table so that
this list stays below 100,000 entries and can be broadcast. Their rows are
spread over several salts; the runs found are then merged by text digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.store import saved

_MOST_HOT_TEXTS = 100_000


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalised: Column | None = None,
    hot_copies: int = 200,
) -> DataFrame:
    """Find documents with identical text and the one of them that stays.

    Returns per row of ``docs``: ``doc_id``, ``keep_id`` (the ``smallest`` or
    ``largest`` id among its copies), ``group_size``, ``kept`` and
    ``text_sha256`` of the compared text. Texts are compared as ``normalised``,
    by default unchanged. A null text equals the empty one. Rows without an id
    are counted in the group and stay only if no copy has an id. If an id is
    repeated, each of its rows is reported. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce((F.col(text_col) if normalised is None else normalised).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("hash", F.xxhash64("text"))
    limit = max(hot_copies, docs.count() // _MOST_HOT_TEXTS)
    hot = (
        rows.groupBy("hash")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > limit)
        .select("hash", F.ceil(F.col("n") / limit).alias("salts"))
    )
    salt = F.when(F.col("salts").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("salts")))
    run = Window.partitionBy("lead", "hash", "salt", "text")
    runs = (
        rows.join(F.broadcast(hot), "hash", "left")
        .withColumn("salt", salt)
        .withColumn("lead", F.substring("text", 1, 16))
        .repartitionByRange("lead", "hash", "salt")
        .withColumn("keep_id", best("doc_id").over(run))
        .withColumn("group_size", F.count(F.lit(1)).over(run))
        .select(
            "doc_id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"),
            F.when(F.col("salts").isNotNull(), F.col("salt")).alias("salt"),
        )
    )
    runs = saved(runs, "equal-texts")
    merged = (
        runs.where("salt is not null")
        .groupBy("text_sha256", "salt")
        .agg(best("keep_id").alias("all_keep"), F.max("group_size").alias("n"))
        .groupBy("text_sha256")
        .agg(best("all_keep").alias("all_keep"), F.sum("n").alias("all_size"))
    )
    return (
        runs.join(F.broadcast(merged), "text_sha256", "left")
        .withColumn("keep_id", F.when(F.col("salt").isNull(), F.col("keep_id")).otherwise(F.col("all_keep")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("all_size", "group_size").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


#: What :func:`exact_text_groups` computes.
EXACT_TEXT_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""


def exact_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts over all documents; the newest (largest) id stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest")
