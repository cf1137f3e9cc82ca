"""Named jobs that compare several runs, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.models import linear
from panelcast.models.base import FittedModel, predictions
from panelcast.models.registry import NAMES, fit_named
from panelcast.operators import portfolio as pf
from panelcast.operators.metrics import r2_oos, rank_correlations, summarize_correlations
from panelcast.operators.panel import end_date_filter, feature_names, next_return_label
from panelcast.operators.ranking import rank_by_sort
from panelcast.plans import jobs_forecasts, jobs_models
from panelcast.plans.common import PanelConfig, prepared_panel, prepared_panels, raw_clean_panel, run_stores
from panelcast.plans.evaluate import run_backtest
from panelcast.plans.stores import Stores
from panelcast.plans.train import all_models_evaluate, split_prepared
from panelcast.session import ensure_checkpoint_dir
from panelcast.sources import stores as io

SPLIT_DATES = ("2018-12-31", "2020-03-31")


def store_summary(spark: SparkSession, stores: Stores) -> DataFrame:
    """One row per model found in any of the stores: its R2, number of curve
    rows, last value of each leg, number of logged drawdowns and the feature
    with the largest absolute importance (the first name on a tie)."""
    last = lambda leg: F.max_by(F.when(F.col("type") == leg, F.struct("net_value")), F.when(F.col("type") == leg, F.col("date")))
    curves = io.read_curves(spark, stores.curves).groupBy("model").agg(
        F.count("*").alias("curve_rows"),
        last("long")["net_value"].alias("long_net_value"), last("short")["net_value"].alias("short_net_value"))
    drawdowns = io.read_drawdowns(spark, stores.drawdowns).groupBy("model").agg(F.count("*").alias("drawdown_rows"))
    size = F.abs("importance")
    known = F.col("importance").isNotNull() & ~F.isnan("importance")
    importances = io.read_importance_store(spark, stores.importance).groupBy("model").agg(
        F.min(F.when(known, F.struct((-size).alias("size"), "feature")))["feature"].alias("top_feature"))
    tables = [io.read_metrics(spark, stores.metrics).select("model", "r2_oos"), curves, drawdowns, importances]
    return reduce(lambda a, b: a.join(b, "model", "full"), tables).select(
        "model", "r2_oos", F.coalesce("curve_rows", F.lit(0)).alias("curve_rows"), "long_net_value", "short_net_value",
        F.coalesce("drawdown_rows", F.lit(0)).alias("drawdown_rows"), "top_feature")


def lasting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three runs that share one store, then every model the store holds:
    least squares with an early split, the outside forecasts, and least squares
    again with the usual split, which replaces the first run's results."""
    stores = run_stores(spark, "lasting_results")
    early, late = (PanelConfig(split_date=d) for d in SPLIT_DATES)
    jobs_models.train_evaluate(spark, data_dir, "OLS", stores, early)
    jobs_forecasts.evaluate_forecasts(spark, data_dir, stores)
    jobs_models.train_evaluate(spark, data_dir, "OLS", stores, late)
    return store_summary(spark, stores)


def huber_loss(model: FittedModel, rows: DataFrame, epsilon: float, label: str = "ret_next") -> float:
    """What :func:`panelcast.models.linear.huber_regression` minimizes, summed over ``rows``."""
    fit = model.pipeline.stages[-1]
    z = F.abs(F.col(label) - F.col("pred")) / F.lit(fit.scale)
    h = F.when(z <= epsilon, z * z).otherwise(2 * epsilon * z - epsilon ** 2)
    total = model.predict(rows).agg(F.sum(F.lit(fit.scale) * (1 + h))).first()[0]
    return float(total + linear.HUBER_ALPHA * fit.coefficients.dot(fit.coefficients))


def run_option_grid(spark: SparkSession, data_dir: str, split_dates=SPLIT_DATES, epsilons=(1.35, 2.0),
                    fractions=(0.1, 0.2)) -> DataFrame:
    """Robust regression for every split date, Huber threshold and portfolio
    fraction: training loss, out-of-sample R2 and the last value of each leg.

    The fraction does not touch the fit, so each fit serves all fractions.
    """
    ensure_checkpoint_dir(spark)
    stores = run_stores(spark, "run_option_grid")
    out = []
    for split_date, (prepared, features) in zip(split_dates, prepared_panels(spark, data_dir, PanelConfig(), split_dates)):
        train, test = split_prepared(prepared)
        for epsilon in epsilons:
            model = linear.huber_regression(train, features, epsilon=epsilon)
            loss = huber_loss(model, train, epsilon)
            forecasts = predictions(model, test).checkpoint(eager=True)
            score = r2_oos(forecasts, "ret_next").first()
            for per in fractions:
                curves = run_backtest(forecasts, "ret_next", stores, per=per, tie_break=("id",))
                leg = {r["type"]: r["value"] for r in
                       curves.groupBy("type").agg(F.max_by("net_value", "date").alias("value")).collect()}
                out.append((split_date, epsilon, per, loss, score and score["r2_oos"], leg.get("long"), leg.get("short")))
    rows = spark.createDataFrame(out, "split_date string, epsilon double, per double, train_loss double, r2_oos double, "
                                      "long_net_value double, short_net_value double")
    return rows.withColumn("split_date", F.to_date("split_date"))


YEARLY_SPLITS = ("2020-03-31", "2021-03-31", "2022-03-31")


def walk_forward_evaluate(spark: SparkSession, data_dir: str, split_dates=YEARLY_SPLITS, names=("OLS", "OLS3"),
                          threshold: int = pf.THRESHOLD) -> DataFrame:
    """Least squares refitted at every split date on all months up to it, judged on the
    following year only.

    Scaling uses training rows alone, so a forecast depends on nothing that happened after
    its own month. The years' forecasts form one portfolio per model, whose value
    is given at the end of each year.
    """
    parts = []
    panels = prepared_panels(spark, data_dir, PanelConfig(scale_on_train_only=True), split_dates)
    for split_date, (prepared, features) in zip(split_dates, panels):
        train, test = split_prepared(prepared)
        cut = F.lit(split_date).cast("date")
        year = test.where(F.col("date") <= F.add_months(cut, 12))
        parts += [predictions(fit_named(name, train, test, features), year).withColumn("split_date", cut) for name in names]
    ensure_checkpoint_dir(spark)
    forecasts = reduce(DataFrame.unionByName, parts).checkpoint(eager=True)
    error, total = F.sum((F.col("ret_next") - F.col("pred")) ** 2), F.sum(F.col("ret_next") ** 2)
    years = forecasts.groupBy("model", "split_date").agg(
        F.count("*").alias("test_rows"), (1 - F.try_divide(error, F.nullif(total, F.lit(0.0)))).alias("r2_oos"), F.max("date").alias("date"))
    curves = run_backtest(forecasts, "ret_next", threshold=threshold, tie_break=("id",))
    legs = curves.groupBy("model", "date").agg(
        *[F.max(F.when(F.col("type") == leg, F.col("net_value"))).alias(f"{leg}_net_value") for leg in (pf.LONG, pf.SHORT)])
    return years.join(legs, ["model", "date"], "left").select(
        "model", "split_date", "test_rows", "r2_oos", "long_net_value", "short_net_value")


def next_month_picks(spark: SparkSession, data_dir: str, end_date: str = PanelConfig.end_date, threshold: int = pf.THRESHOLD) -> DataFrame:
    """The portfolio to hold after the newest month up to ``end_date``: every entity's
    forecast by least squares on all earlier months, its rank and its weights."""
    newest = end_date_filter(raw_clean_panel(spark, data_dir), end_date).agg(F.max("date")).first()[0]
    if newest is None:
        raise ValueError(f"the panel has no month up to {end_date}")
    before = (newest - timedelta(days=1)).strftime("%Y-%m-%d")
    prepared, features = prepared_panel(spark, data_dir, PanelConfig(end_date=end_date, split_date=before))
    train, test = split_prepared(prepared)
    forecasts = predictions(linear.ols(train, features), test)
    weighted = pf.portfolio_weights(forecasts, threshold=threshold, tie_break=("id",))
    return rank_by_sort(weighted, "pred", descending=True, tie_break=("id",), name="rank").select(
        "id", "date", "pred", F.col("rank").cast("int").alias("rank"), "long_weight", "short_weight")


def factor_rank_correlation(spark: SparkSession, data_dir: str, end_date: str = PanelConfig.end_date) -> DataFrame:
    """How well each factor ranks entities by their next return: the monthly rank
    correlations' number, mean and t statistic."""
    panel = next_return_label(end_date_filter(raw_clean_panel(spark, data_dir), end_date))
    return summarize_correlations(rank_correlations(panel, feature_names(panel.columns)), feature_names(panel.columns))


def model_reload_scoring(spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(NAMES)) -> DataFrame:
    """Fit, store and save the named models, load each one again and compare its new
    forecasts of all test rows with the stored ones. A model without a save fails the job."""
    stores = run_stores(spark, "model_reload_scoring")
    prepared, features = prepared_panel(spark, data_dir)
    all_models_evaluate(prepared, features, stores, list(names))
    return reload_differences(split_prepared(prepared)[1], stores, names)


def reload_differences(test: DataFrame, stores: Stores, names: Sequence[str]) -> DataFrame:
    """Per saved model the number of test rows, of forecasts that are missing, not finite or
    over 1e-9 away from the stored ones, and the R2 of the new forecasts."""
    spark = test.sparkSession
    copies = Window.partitionBy("model", "id", "date").orderBy("ret_next", "pred")  # an entity's rows of one month
    numbered = lambda rows, pred: rows.withColumn("copy", F.row_number().over(copies)).withColumnRenamed("pred", pred)
    new = reduce(DataFrame.unionByName, [predictions(FittedModel.load(spark, stores.model_path(n)), test) for n in names])
    old = io.read_predictions(spark, stores.predictions).select("model", "id", "date", "ret_next", "pred")
    both = numbered(new, "pred").join(numbered(old, "stored").drop("ret_next"), ["model", "id", "date", "copy"], "left")
    same = F.coalesce(F.abs(F.col("pred") - F.col("stored")) <= 1e-9, F.lit(False))
    counts = both.groupBy("model").agg(F.count("*").alias("test_rows"), F.count_if(~same).alias("differing_rows"))
    return counts.join(r2_oos(new, "ret_next"), "model").select("model", "test_rows", "differing_rows", "r2_oos")
