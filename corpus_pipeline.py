"""From raw documents to packed training bins, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.exact_duplicates import exact_duplicates
from panelcast.llm.mixing import mixed_sources
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.packing import pack_documents
from panelcast.llm.store import saved
from panelcast.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text").cast("string"))["score"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with identical text, the one with the smallest id.

    Another text under the same id stays. Of rows that repeat both, one stays.
    """
    texts = exact_duplicates(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text")).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_text"))
    once = docs.join(texts.where("not kept or rows > 1"), same, "left_anti")
    repeated = docs.join(texts.where("kept and rows > 1"), same, "left_semi")
    return once.unionByName(repeated.withColumn("_text", digest).dropDuplicates(["doc_id", "_text"]).drop("_text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows that share an id, or have none, are compared as documents of their own.
    """
    shared = docs.groupBy(F.col("doc_id").alias("_shared")).count().where("count > 1 or _shared is null").drop("count")
    if shared.isEmpty():
        own = docs.withColumn("_own", F.col("doc_id"))
    else:
        below_zero = F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-(2**63)))
        marked = docs.join(shared.withColumn("_repeats", F.lit(True)), F.col("doc_id").eqNullSafe(F.col("_shared")), "left")
        own = marked.withColumn("_own", F.when(F.col("_repeats"), below_zero).otherwise(F.col("doc_id")))
    dropped = near_duplicates(own, id_col="_own").where("not kept").select(F.col("doc_id").alias("_own"))
    return own.join(dropped, "_own", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the source mix takes, once for every pass over them.

    A document that the mix cuts at its source's target stays whole, at most
    one per source. Documents without words are never taken; those without an
    id all stay if the mix takes any of them.
    """
    schedule = mixed_sources(docs)[2]
    passes = schedule.groupBy(F.col("doc_id").alias("_taken")).agg(F.max("pass_no").alias("_last"))
    repeated = docs.join(passes, F.col("doc_id").eqNullSafe(F.col("_taken"))).withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_last"))))
    return repeated.select(docs.columns)


def pack_bins(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The layout of the training bins: which words of which document go where."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_bins),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
