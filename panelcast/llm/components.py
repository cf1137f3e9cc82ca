"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.store import saved


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink every node's neighbours to the smallest node among them and it.

    With ``larger_only`` the larger neighbours move (and each link is seen
    from both ends), otherwise the smaller ones do.
    """
    if larger_only:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    joined = links.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is
    its smallest node.

    Alternating star operations shrink the graph to one star per component in
    a number of passes that grows with the logarithm of its diameter. Only
    minima are computed per node, so a node with very many links stays cheap.
    Each pass is written to shared storage. Null and self links are ignored.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        links = saved(_stars(_stars(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
