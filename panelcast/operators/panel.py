"""Panel preparation steps: labelling, macro join, split, rebalancing,
feature selection, cleaning and scaling.

Per-entity windows partition by ``id``; the clean panel holds at most one row
per entity and month (times the macro repeats of that month), so a partition
holds at most a calendar's worth of rows. Global orders use the sort-based
numbering in :mod:`panelcast.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.cleaning import is_bad, sanitize
from panelcast.functions.names import column
from panelcast.operators.ranking import row_number_by_sort
from panelcast.session import broadcast_if_small, scalar

TRAIN, TEST = "train", "test"
EXCLUDED_FEATURES = ("industry_factor",)
EXTRA_FEATURES = ("size", "volume", "amount")
THREE_FACTORS = ("size", "bm_factor", "mom6m_factor")
MIN_HISTORY = 9


def by_id() -> Window:
    """Window over one entity's rows."""
    return Window.partitionBy("id")


def end_date_filter(panel: DataFrame, end_date: str) -> DataFrame:
    """Rows dated on or before ``end_date`` (inclusive)."""
    return panel.where(F.col("date") <= F.lit(end_date).cast("date"))


def next_return_label(panel: DataFrame, source: str = "ret_c2c", label: str = "ret_next") -> DataFrame:
    """``label`` = ``source`` on the entity's next row by date, whatever the gap."""
    return panel.withColumn(label, F.lead(source).over(by_id().orderBy("date")))


def macro_join(panel: DataFrame, macros: DataFrame) -> DataFrame:
    """Left join on the exact date; a repeated macro date multiplies rows.

    The macro side has one row per month (a calendar-sized table) and is
    broadcast after a size check. Clashing names get the suffixes ``_x`` and
    ``_y``.
    """
    clash = [c for c in macros.columns if c != "date" and c in panel.columns]
    left, right = panel, macros
    for c in clash:
        left = left.withColumnRenamed(c, f"{c}_x")
        right = right.withColumnRenamed(c, f"{c}_y")
    return left.join(broadcast_if_small(right), "date", "left").select(
        [column(c) for c in left.columns + [c for c in right.columns if c != "date"]]
    )


def time_split(df: DataFrame, split_date: str) -> DataFrame:
    """Tag rows ``train`` (date <= split) or ``test``; null dates get no side."""
    d = F.col("date")
    cut = F.lit(split_date).cast("date")
    return df.withColumn("split", F.when(d <= cut, F.lit(TRAIN)).when(d > cut, F.lit(TEST)))


def feature_names(columns: Sequence[str], three_factor: bool = False) -> list[str]:
    """Model features: names containing ``factor`` (case-sensitive) except the
    industry code, in column order, then size, volume and amount."""
    if three_factor:
        return list(THREE_FACTORS)
    base = [c for c in columns if "factor" in c and c not in EXCLUDED_FEATURES]
    return base + [c for c in EXTRA_FEATURES if c in columns and c not in base]


def period_count(train: DataFrame) -> int:
    """T: distinct training dates, the rebalancing target."""
    return int(scalar(train.select(F.countDistinct("date"))) or 0)


def history_counts(train: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Per kept entity: ``n`` training rows (macro repeats counted)."""
    return (
        train.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_history)
    )


def repeats_columns(n: str, t: int) -> dict[str, F.Column]:
    r = F.greatest(F.expr(f"CAST({int(t)} AS BIGINT) div `{n}`"), F.lit(1)).cast("long")
    kept = F.when(r == 1, F.col(n)).otherwise(F.lit(t) % F.col(n)).cast("long")
    return {"r": r, "kept": kept}


def history_repeats(counts: DataFrame, t: int) -> DataFrame:
    """Add ``r = max(T div n, 1)`` and ``kept`` (rows kept per copy)."""
    cols = repeats_columns("n", t)
    return counts.withColumn("r", cols["r"]).withColumn("kept", cols["kept"])


def rebalance_train(train: DataFrame, t: int, tie_columns: Sequence[str] = (),
                    min_history: int = MIN_HISTORY, rebalance: bool = True) -> DataFrame:
    """Replicate short histories toward T rows, as the original recipe does.

    Entities with fewer than ``min_history`` rows are dropped. With
    ``r = max(T div n, 1)``: ``r = 1`` keeps all rows once; ``r >= 2`` keeps
    only the first ``T mod n`` rows by date (ties by ``tie_columns``
    ascending, nulls first), each ``r`` times with ``copy_no`` 1..r, so an
    entity with ``T mod n = 0`` vanishes. ``rebalance=False`` keeps every
    row of each kept entity once.
    """
    n = F.count(F.lit(1)).over(by_id())
    df = train.withColumn("_n", n).where(F.col("_n") >= min_history)
    if not rebalance:
        return df.drop("_n").withColumn("copy_no", F.lit(1))
    cols = repeats_columns("_n", t)
    order = [F.col("date").asc()] + [column(c).asc_nulls_first() for c in tie_columns]
    df = (
        df.withColumn("_r", cols["r"]).withColumn("_kept", cols["kept"])
        .withColumn("_rn", F.row_number().over(by_id().orderBy(*order)))
        .where(F.col("_rn") <= F.col("_kept"))
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("_r").cast("int"))))
    )
    return df.drop("_n", "_r", "_kept", "_rn")


def panel_order(train: DataFrame, name: str = "position") -> DataFrame:
    """Position of each training row in (date, id) order, 1..count without gaps.

    Rows equal in both keys (copies, macro repeats) take consecutive
    positions; the tie order among them follows ``copy_no`` and the row's
    other values, which fixes contiguous folds reproducibly.
    """
    extra = [c for c in train.columns if c not in ("date", "id")]
    order = [F.col("date").asc(), F.col("id").asc()] + [column(c).asc_nulls_first() for c in extra]
    return row_number_by_sort(train, order, name=name).withColumn(name, F.col(name).cast("long"))


def sanitize_rows(df: DataFrame) -> DataFrame:
    """Infinities to 0.001 and missing to 0 in every double column."""
    return sanitize(df)


def scaling_stats(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature over all rows (one job)."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(column(c)).alias(f"m{i}"), F.stddev_pop(column(c)).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(features)}


def standardize(df: DataFrame, features: Sequence[str],
                stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Z-score features with the population deviation.

    A feature that is constant where the statistics were taken is only shifted
    by its value there, so it becomes 0 on those rows.

    ``stats`` defaults to the statistics of ``df`` itself (the recipe fits
    them on train and test rows together; pass train-only statistics to
    avoid that look-ahead).
    """
    stats = scaling_stats(df, features) if stats is None else stats
    fs = set(features)
    out = []
    for c in df.columns:
        if c not in fs:
            out.append(column(c))
            continue
        mean, dev = stats[c]
        if mean is None or dev is None or dev == 0.0:
            shift = column(c) - F.lit(0.0 if mean is None else mean)
            same = F.abs(shift) <= 1e-12 * F.greatest(F.lit(1.0), F.abs(column(c)))
            expr = F.when(same, F.lit(0.0)).otherwise(shift)
        else:
            expr = (column(c) - F.lit(mean)) / F.lit(dev)
        out.append(expr.alias(c))
    return df.select(out)


def finite_counts(prepared: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per (split, column): how many values are null, NaN or infinite."""
    aggs = [F.count_if(is_bad(column(c))).alias(f"b{i}") for i, c in enumerate(columns)]
    wide = prepared.groupBy("split").agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column"), F.col(f"b{i}").alias("bad")) for i, c in enumerate(columns)]
    return wide.select("split", F.inline(F.array(*cells)))


class NonFiniteValues(ValueError):
    pass


def finite_check(prepared: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts of bad values; raises when any count is above 0."""
    counts = finite_counts(prepared, columns)
    rows = counts.where(F.col("bad") > 0).collect()
    if rows:
        bad = ", ".join(f"{r['split']}.{r['column']}={r['bad']}" for r in rows)
        raise NonFiniteValues(f"non-finite values in prepared panel: {bad}")
    return counts


def design_matrix(prepared: DataFrame, features: Sequence[str], label: str = "ret_next") -> DataFrame:
    """Features in order as an array next to the label."""
    return prepared.select(
        "id", "date", "copy_no",
        F.array(*[column(c).cast("double") for c in features]).alias("features"),
        F.col(label).alias("label"),
    )


__all__ = [
    "TEST", "TRAIN", "THREE_FACTORS", "design_matrix", "end_date_filter", "feature_names",
    "finite_check", "finite_counts", "history_counts", "history_repeats",
    "macro_join", "next_return_label", "panel_order", "period_count", "rebalance_train",
    "sanitize_rows", "scaling_stats", "standardize", "time_split",
]
