"""Outside forecasts: keys, averaging of repeats, id mapping and alignment
with the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.cleaning import nan_to_null
from panelcast.functions.dates import date_from_parts
from panelcast.session import broadcast_if_small


def forecast_keys(raw: DataFrame, code: str = "stock") -> DataFrame:
    """``year``, ``month``, ``day`` (text or numbers, trimmed, cast to int)
    become ``date``; rows with a null part are dropped; an impossible date
    fails the job. NaN forecasts become null. Repeats are kept."""
    parts = ["year", "month", "day"]
    kept = raw.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
    others = [c for c in raw.columns if c not in parts + ["pred", "model", code]]
    return kept.select(
        "model", code,
        date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("date"),
        nan_to_null(F.col("pred").cast("double")).alias("pred"),
        *others,
    )


def forecast_mean(keyed: DataFrame, code: str = "stock") -> DataFrame:
    """One row per (model, code, date): mean of the non-null forecasts.

    Rows with a null key are dropped. Partial aggregation runs before the
    shuffle, so repeated keys are combined map-side.
    """
    return (
        keyed.where(F.col(code).isNotNull() & F.col("date").isNotNull())
        .groupBy("model", code, "date")
        .agg(F.avg("pred").alias("pred"))
    )


def id_mapping_join(forecasts: DataFrame, id_map: DataFrame, code: str = "stock",
                    source_col: str = "source_id", id_col: str = "id") -> DataFrame:
    """Add the panel id of each outside code; unknown codes get a null id.

    The lookup has one row per entity; it is broadcast when its counted size
    allows, else joined by shuffle.
    """
    lookup = id_map.select(F.col(source_col).alias("_code"), F.col(id_col).alias("id"))
    joined = forecasts.join(broadcast_if_small(lookup), F.col(code) == F.col("_code"), "left")
    return joined.select("model", code, "id", "date", "pred",
                         *[c for c in forecasts.columns if c not in ("model", code, "date", "pred")])


def forecast_actual_join(mapped: DataFrame, panel: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Left join of mapped forecasts to panel rows on (id, date).

    Forecasts without an id cannot match and get null panel columns. Their
    join key is a hash of the forecast's own key instead of null, so they
    spread over the shuffle rather than all landing in the one partition of
    the null key; the ``id IS NOT NULL`` term of the join condition keeps
    them unmatched. One pass over the forecasts, no union.
    """
    keep = [c for c in (columns or panel.columns) if c not in ("id", "date")]
    right = panel.select(F.col("id").alias("_pid"), F.col("date").alias("_pdate"), *keep)
    spread = F.coalesce(F.col("id"), -F.abs(F.xxhash64(*[F.col(c) for c in mapped.columns if c != "id"])) - 1)
    left = mapped.withColumn("_jk", spread)
    cond = (left["_jk"] == right["_pid"]) & (left["date"] == right["_pdate"]) & left["id"].isNotNull()
    return left.join(right, cond, "left").select(*mapped.columns, *keep)


def blend_forecasts(aligned: DataFrame, models: list[str], target: str, name: str = "blend") -> DataFrame:
    """The rows that every model forecasts, and their blend as one more model.

    ``aligned`` has one row per (model, stock, date). A pair (stock, date) counts
    if all ``models`` have a finite forecast of it; the blend's is their plain
    mean. Only a pair's few forecasts meet in one place.
    """
    if name in models:
        raise ValueError(f"a delivered model is already named {name!r}")
    finite = F.col("pred").isNotNull() & ~F.isnan("pred") & (F.abs("pred") < float("inf"))
    pairs = aligned.where(finite).groupBy("stock", "date").agg(
        F.min("id").alias("id"), F.min(target).alias(target), F.sort_array(F.collect_list(F.struct("model", "pred"))).alias("all"))
    total = F.aggregate("all", F.lit(0.0), lambda done, one: done + one["pred"])
    blend = F.struct(F.lit(name).alias("model"), (total / F.size("all")).alias("pred"))
    rows = pairs.where(F.size("all") == len(models)).withColumn("one", F.explode(F.concat("all", F.array(blend))))
    return rows.select("one.model", "stock", "id", "date", "one.pred", target)
