"""Factor importance across models, kept in long form ``(model, feature, importance)``.

Importance tables have one row per model and feature, so their per-model
windows hold a feature list's worth of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.huber import huber
from panelcast.operators.ranking import rank_by_sort


def by_model() -> Window:
    return Window.partitionBy("model")


def matrix_to_long(matrix: DataFrame, key: str | None = None) -> DataFrame:
    """A feature-by-model matrix (first column = feature) to long form; one
    row per (feature, model column), values cast to double, nulls kept."""
    key = key or matrix.columns[0]
    models = [c for c in matrix.columns if c != key]
    wide = matrix.select(F.col(key).cast("string").alias("feature"),
                         *[F.col(c).cast("double").alias(c) for c in models])
    long = wide.unpivot(["feature"], models, "model", "importance")
    return long.select("model", "feature", "importance")


def feature_union(*tables: DataFrame) -> DataFrame:
    """Distinct feature names over the tables (exact comparison)."""
    out = None
    for t in tables:
        names = t.select(F.col("feature").cast("string").alias("feature"))
        out = names if out is None else out.unionByName(names)
    return out.distinct()


def merge_importance(store: DataFrame, delivered: DataFrame, replace: bool = False) -> DataFrame:
    """Merge delivered importances (long form) into a store.

    A delivered model already in the store is ignored (the store wins), unless
    ``replace``. The result holds every (model, feature) pair over the models
    kept and the union of stored and added feature names, missing values as 0.
    The grid is filled by pivoting on model and unpivoting back, so no pairs
    are generated by a join; both tables are feature-by-model sized.
    """
    if replace:
        kept_store = store.join(delivered.select("model").distinct(), "model", "left_anti")
        added = delivered
    else:
        added = delivered.join(store.select("model").distinct(), "model", "left_anti")
        kept_store = store
    combined = kept_store.select("model", "feature", "importance").unionByName(
        added.select("model", "feature", "importance"))
    models = sorted(r[0] for r in combined.select("model").distinct().collect())
    if not models:
        return combined
    wide = _pivoted(combined, "importance", models)
    cells = [F.struct(F.lit(m).alias("model"), F.coalesce(f"m{i}", F.lit(0.0)).alias("importance"))
             for i, m in enumerate(models)]
    return wide.select("feature", F.explode(F.array(*cells)).alias("cell")).select(
        "cell.model", "feature", "cell.importance")


def _pivoted(long: DataFrame, value: str, models: Sequence[str]) -> DataFrame:
    """One column ``m0, m1, ...`` per model, so that model names may hold dots."""
    wide = long.groupBy("feature").pivot("model", list(models)).agg(F.first(value, ignorenulls=True))
    return wide.toDF("feature", *[f"m{i}" for i in range(len(models))])


def importance_share(df: DataFrame) -> DataFrame:
    """``100 * |v| / sum |v|`` per model; null for a model whose sum is 0."""
    a = F.abs(F.col("importance"))
    total = F.sum(a).over(by_model())
    return df.withColumn("share", F.try_divide(F.lit(100.0) * a, F.nullif(total, F.lit(0.0))))


def overall_importance(shares: DataFrame) -> DataFrame:
    """Per feature, the sum of its non-null shares (0 if none)."""
    return shares.groupBy("feature").agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("overall"))


def importance_ranking(overall: DataFrame) -> DataFrame:
    """``rank = 1 + number of features with a larger overall``; ties share a
    rank and are listed by name."""
    return rank_by_sort(overall, "overall", descending=True, tie_break=("feature",), name="rank")


def importance_scores(merged: DataFrame) -> DataFrame:
    """Share, overall and rank for every (model, feature)."""
    shares = importance_share(merged)
    ranked = importance_ranking(overall_importance(shares))
    return shares.join(ranked, "feature").select("model", "feature", "share", "overall", "rank")


def importance_zscore(df: DataFrame) -> DataFrame:
    """Per model, z-score of ``|v|`` with the sample deviation; null when the
    deviation is 0 or undefined."""
    a = F.abs(F.col("importance"))
    dev = F.stddev_samp(a).over(by_model())
    return df.withColumn("z", F.try_divide(a - F.avg(a).over(by_model()), F.nullif(dev, F.lit(0.0))))


def huber_importance(df: DataFrame, xi: float) -> DataFrame:
    return df.withColumn("h", huber(F.col("importance"), xi))


def wide_matrix(long: DataFrame, value: str = "importance", models: Sequence[str] | None = None,
                fill: float | None = 0.0) -> DataFrame:
    """Feature-by-model view of a long table."""
    if models is None:
        models = sorted(r[0] for r in long.select("model").distinct().collect())
    wide = _pivoted(long, value, models)
    return (wide.fillna(fill, subset=wide.columns[1:]) if fill is not None else wide).toDF("feature", *models)
