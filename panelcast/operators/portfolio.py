"""Long/short portfolio backtest from forecasts.

Per model and date the rows are ranked by forecast; when a leg would hold
more than ``threshold`` names, the top ``k = floor(per * n)`` are bought at
``1/k`` and the bottom ``k`` sold at ``-1/k``; thinner dates hold every name
long at ``1/n``. Leg returns compound into net-value curves, and drawdowns
are measured from the running peak.

The ranking is the only step that orders a cross-section; it uses the
sort-based numbering of :mod:`panelcast.operators.ranking` so a month with a
very large cross-section is spread over many tasks. Curves have one row
per date and leg, so their windows are calendar-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.ranking import row_number_by_sort
from panelcast.session import broadcast_if_small

PER = 0.1
THRESHOLD = 20
LONG, SHORT = "long", "short"


def portfolio_weights(df: DataFrame, per: float = PER, threshold: int = THRESHOLD,
                      pred: str = "pred", tie_break: tuple[str, ...] = ("id", "stock")) -> DataFrame:
    """Add ``long_weight`` and ``short_weight`` per (model, date).

    Rows are ordered by ``pred`` ascending with nulls last, then by
    ``tie_break`` (nulls last). ``k`` is computed in double arithmetic.
    Both legs are kept as columns since they overlap when ``per > 0.5``.
    """
    order = [F.col(pred).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break if c in df.columns]
    ranked = row_number_by_sort(df, order, groups=("model", "date"), name="_rn", size_name="_n")
    n = F.col("_n")
    k = F.floor(F.lit(float(per)) * n)
    legs = k > F.lit(threshold)
    long_w = F.when(legs, F.when(F.col("_rn") > n - k, F.lit(1.0) / k).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) / n)
    short_w = F.when(legs & (F.col("_rn") <= k), F.lit(-1.0) / k).otherwise(F.lit(0.0))
    return ranked.withColumn("long_weight", long_w).withColumn("short_weight", short_w).drop("_rn", "_n")


def leg_returns(weighted: DataFrame, target: str) -> DataFrame:
    """Per (model, date): weighted sums of the target; null targets add 0."""
    y = F.col(target)
    return weighted.groupBy("model", "date").agg(
        F.coalesce(F.sum(F.col("long_weight") * y), F.lit(0.0)).alias("long_return"),
        F.coalesce(F.sum(F.col("short_weight") * y), F.lit(0.0)).alias("short_return"),
    )


def leg_union(returns: DataFrame) -> DataFrame:
    """Two rows per (model, date), tagged long and short."""
    return returns.selectExpr(
        "model", "date",
        f"stack(2, '{LONG}', long_return, '{SHORT}', short_return) AS (type, leg_return)",
    ).select("model", "type", "date", "leg_return")


def running() -> Window:
    """A curve's dates up to and including the current one."""
    return Window.partitionBy("model", "type").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)


def net_value(legs: DataFrame) -> DataFrame:
    """Running product of ``1 + leg_return`` by date, with no opening 1.0."""
    return legs.withColumn("net_value", F.product(F.lit(1.0) + F.col("leg_return")).over(running()))


def drawdown(curves: DataFrame) -> DataFrame:
    """``(peak - value) / peak`` with the running peak; null when the peak is 0."""
    peak = F.max("net_value").over(running())
    return curves.withColumn(
        "drawdown", F.try_divide(peak - F.col("net_value"), F.nullif(peak, F.lit(0.0)))
    )


def max_drawdown(drawdowns: DataFrame) -> DataFrame:
    """Largest drawdown per (model, type)."""
    return drawdowns.groupBy("model", "type").agg(F.max("drawdown").alias("max_drawdown"))


def performance(weighted: DataFrame, target: str) -> DataFrame:
    """Return, risk and turnover of each leg and of both held together (``spread``).

    ``weighted`` comes from :func:`portfolio_weights`. Turnover is the weight moved
    since the model's previous date, summed over stocks and averaged over all dates
    but the first. Each position is entered at its own date and taken back at the
    next one, so one aggregation finds all changes.
    """
    held = weighted.select("model", "stock", "date", F.col(target).alias("y"),
                           F.expr(f"stack(3, '{LONG}', long_weight, '{SHORT}', short_weight, 'spread', long_weight + short_weight) AS (type, weight)"))
    monthly = held.groupBy("model", "type", "date").agg(F.coalesce(F.sum(F.col("weight") * F.col("y")), F.lit(0.0)).alias("ret"))
    by_date = Window.partitionBy("model", "type").orderBy("date")
    steps = monthly.select("model", "type", "date", F.lead("date").over(by_date).alias("next"), F.lag("date").over(by_date).isNull().alias("opens"))
    moves = held.where("weight <> 0").join(broadcast_if_small(steps), ["model", "type", "date"]).select(
        "model", "type", "stock", F.explode(F.array(
            F.struct(F.when(~F.col("opens"), F.col("date")).alias("at"), F.col("weight").alias("change")),
            F.struct(F.col("next").alias("at"), (-F.col("weight")).alias("change")))).alias("move"))
    changes = moves.where("move.at IS NOT NULL").groupBy("model", "type", "stock", "move.at").agg(F.sum("move.change").alias("change"))
    turned = changes.groupBy("model", "type").agg(F.sum(F.abs("change")).alias("turned"))
    months, mean = F.col("months"), F.col("mean_return")
    returns = monthly.groupBy("model", "type").agg(
        F.count("*").alias("months"), F.avg("ret").alias("mean_return"), F.stddev_samp("ret").alias("deviation"))
    return (
        returns.join(turned, ["model", "type"], "left")
        .withColumn("sharpe", F.when(months > 1, F.try_divide(F.sqrt(F.lit(12.0)) * mean, F.nullif("deviation", F.lit(0.0)))))
        .withColumn("turnover", F.when(months > 1, F.try_divide(F.coalesce("turned", F.lit(0.0)), months - 1)))
        .withColumn("break_even_cost", F.try_divide(mean, F.nullif("turnover", F.lit(0.0))))
        .select("model", "type", "months", "mean_return", "sharpe", "turnover", "break_even_cost")
    )


def backtest_curves(forecasts: DataFrame, target: str, per: float = PER, threshold: int = THRESHOLD,
                    tie_break: tuple[str, ...] = ("id", "stock")) -> DataFrame:
    """Forecast rows to ``(model, type, date, net_value)``."""
    weights = portfolio_weights(forecasts, per=per, threshold=threshold, tie_break=tie_break)
    return net_value(leg_union(leg_returns(weights, target))).select("model", "type", "date", "net_value")
