"""Best-fit packing of documents into bins of fixed length, without conflicts.

Documents are dealt to groups of about 2,000 by a hash of their id, and each
group is packed on its own, largest piece first. Open bins are kept in the
order of the room left. A piece looks for the tightest bin that holds it and
goes on to the next larger room while the bin has a document of the same source
or of the same duplicate cluster; two bit sets per bin answer that.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.mixing import word_count
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.store import saved

_GROUP_ROWS = 2_000
_SCHEMA = "bin_id long, position long, doc_id long, first_word long, words long, source string"


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and start position of each piece, in the given order.

    ``sources`` and ``clusters`` are small numbers; -1 conflicts with nothing.
    """
    rooms: list[tuple[int, int]] = []
    in_bin: list[tuple[int, int]] = []
    bins, starts = [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        source, cluster = (1 << x if x >= 0 else 0 for x in (source, cluster))
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (in_bin[rooms[at][1]][0] & source or in_bin[rooms[at][1]][1] & cluster):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(in_bin)
            in_bin.append((0, 0))
        in_bin[number] = (in_bin[number][0] | source, in_bin[number][1] | cluster)
        bins.append(number)
        starts.append(capacity - room)
        if room > size:
            insort(rooms, (room - size, number))
    return bins, starts


def _pack(capacity: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "cluster"], ignore_index=True)
        pieces = rows.loc[rows.index.repeat(-(-rows["size"] // capacity))].copy()
        pieces["first_word"] = pieces.groupby(level=0).cumcount() * capacity
        pieces["words"] = np.minimum(pieces["size"] - pieces["first_word"], capacity)
        pieces = pieces.sort_values("words", ascending=False, kind="stable")
        source, cluster = (pd.factorize(pieces[c])[0].tolist() for c in ("source", "cluster"))
        bins, starts = best_fit(pieces["words"].tolist(), source, cluster, capacity)
        pieces["bin_id"] = (int(key[0]) << 32) + np.array(bins, np.int64)
        pieces["position"] = starts
        return pieces[["bin_id", "position", "doc_id", "first_word", "words", "source"]]

    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, cluster_col: str | None = None, near_copies: bool = False) -> DataFrame:
    """Lay out ``docs(doc_id, text, source)`` in bins of ``capacity`` words.

    Returns one row per piece: ``bin_id``, ``position`` (of its first word in
    the bin), ``doc_id``, ``first_word`` (in the document), ``words`` and
    ``source``. Documents longer than a bin are cut into full bins and a rest;
    every word is placed exactly once. No bin holds two documents of one
    source or of one duplicate cluster. ``cluster_col`` names the clusters; by
    default documents whose texts differ in case only form one, and with
    ``near_copies`` each group of near duplicates does. A null source
    or cluster conflicts with nothing. Documents without words get one row
    with no bin. Repeated rows are all placed. Other columns are ignored.
    """
    cluster = F.col(cluster_col).cast("string") if cluster_col else F.xxhash64(F.lower("text")).cast("string")
    text_key = F.shiftrightunsigned(F.xxhash64("text"), 1)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        cluster.alias("cluster"),
        word_count("text").alias("size"),
        text_key.alias("text_key"),
    )
    if near_copies:
        # Texts are told apart by their hash, as ids may be missing or repeat.
        groups = near_duplicates(docs.select(text_key.alias("text_key"), "text"), id_col="text_key", width=4)
        groups = groups.select(F.col("doc_id").alias("text_key"), F.col("component_id").cast("string").alias("cluster")).distinct()
        rows = saved(rows.drop("cluster").join(groups, "text_key").drop("text_key"), "sizes")
    groups = max(1, -(-docs.count() // _GROUP_ROWS))
    group = F.pmod(F.xxhash64("doc_id", "cluster", "source"), F.lit(groups)).alias("group")
    packed = rows.where("size > 0").groupBy(group).applyInPandas(_pack(capacity), _SCHEMA)
    empty = rows.where("size = 0").selectExpr(
        "cast(null as long) bin_id", "0L position", "doc_id", "0L first_word", "0L words", "source"
    )
    return packed.union(empty)


def packed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into bins of 2,048 words, near copies apart."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), near_copies=True)
