"""Scoring forecasts: outside forecast sets and the backtest shared by all models."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import forecasts as fc
from panelcast.operators import importance as imp
from panelcast.operators import portfolio as pf
from panelcast.operators.metrics import r2_oos
from panelcast.plans.stores import Stores
from panelcast.session import ensure_checkpoint_dir
from panelcast.sources import stores as io
from panelcast.sources.forecasts import read_delivery


def aligned_forecasts(raw: DataFrame, id_map: DataFrame, panel: DataFrame,
                      panel_columns: list[str] | None = None) -> DataFrame:
    """Outside forecasts keyed, averaged per (model, code, date), mapped to
    panel ids and joined with the raw panel rows of the same id and date."""
    mapped = fc.id_mapping_join(fc.forecast_mean(fc.forecast_keys(raw)), id_map)
    return fc.forecast_actual_join(mapped, panel, panel_columns)


def drawdown_rows(curves: DataFrame, per: float, run_id: str | None = None) -> DataFrame:
    """``(run_id, model, per, type, max_drawdown)`` for one run's curves."""
    run_id = run_id or uuid.uuid4().hex
    worst = pf.max_drawdown(pf.drawdown(curves))
    return worst.select(F.lit(run_id).alias("run_id"), "model", F.lit(float(per)).alias("per"), "type",
                        "max_drawdown")


def run_backtest(forecasts: DataFrame, target: str, stores: Stores | None = None, per: float = pf.PER,
                 threshold: int = pf.THRESHOLD, tie_break: tuple[str, ...] = ("id", "stock"),
                 run_id: str | None = None) -> DataFrame:
    """Curves per model; with ``stores`` the curves replace the models' stored
    curves and both legs' maximum drawdowns are appended to the log."""
    curves = pf.backtest_curves(forecasts, target, per=per, threshold=threshold, tie_break=tie_break)
    if stores is None:
        return curves
    spark = forecasts.sparkSession
    ensure_checkpoint_dir(spark)
    curves = curves.checkpoint(eager=True)
    io.write_curves(curves, stores.curves)
    io.append_drawdowns(drawdown_rows(curves, per, run_id), stores.drawdowns)
    return curves


def merge_importances(stores: Stores, delivered: DataFrame, replace: bool = False) -> DataFrame:
    """Merge delivered importances into the store, rewrite the store and
    export the text matrix; returns the merged table."""
    spark = delivered.sparkSession
    ensure_checkpoint_dir(spark)
    stored = io.read_importance_store(spark, stores.importance)
    merged = imp.merge_importance(stored, delivered, replace=replace).checkpoint(eager=True)
    io.write_importance_store(merged, stores.importance)
    io.export_text_matrix(io.importance_text_matrix(merged), stores.export_path("importance"), ["feature"])
    return merged


def score_importances(stores: Stores, merged: DataFrame) -> DataFrame:
    """Shares, overall and ranks; also exported as a matrix sorted by overall."""
    scores = imp.importance_scores(merged)
    wide = imp.wide_matrix(scores.select("model", "feature", F.col("share").alias("importance")), fill=None)
    ranked = wide.join(scores.select("feature", "overall", "rank").distinct(), "feature")
    io.export_text_matrix(ranked, stores.export_path("importance_scoring"),
                          [F.col("overall").desc(), F.col("feature")])
    return scores


def evaluate_forecasts(raw: DataFrame, id_map: DataFrame, panel: DataFrame, stores: Stores,
                       delivered_importance: DataFrame | None = None, target: str = "ret_c2c",
                       per: float = pf.PER, threshold: int = pf.THRESHOLD) -> DataFrame:
    """R2 per outside model; replaces their R2 in the metrics table,
    backtests their aligned forecasts and merges their importances."""
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    aligned = aligned_forecasts(raw, id_map, panel, [target]).checkpoint(eager=True)
    metrics = r2_oos(aligned, target)
    io.write_metrics(metrics, stores.metrics)
    run_backtest(aligned, target, stores, per=per, threshold=threshold)
    if delivered_importance is not None:
        merged = merge_importances(stores, delivered_importance)
        score_importances(stores, merged)
    return metrics


def evaluate_delivery(spark: SparkSession, root: str, model: str, id_map: DataFrame, panel: DataFrame, stores: Stores) -> DataFrame:
    """Score, backtest and store one model's delivery under ``root``; its results in one row.

    ``forecast_rows`` counts delivered rows, ``long_net_value`` and ``short_net_value`` are
    the legs' last values, and ``top_feature`` has the largest absolute importance (the
    first name on a tie).
    """
    forecasts, importances = read_delivery(spark, root, model)
    score = evaluate_forecasts(forecasts, id_map, panel, stores, importances)
    last = io.read_curves(spark, stores.curves).where(F.col("model") == model).groupBy("model").agg(
        *[F.max_by(F.when(F.col("type") == leg, F.col("net_value")), F.when(F.col("type") == leg, F.col("date")))
          .alias(f"{leg}_net_value") for leg in (pf.LONG, pf.SHORT)])
    known = importances.where("importance IS NOT NULL AND NOT isnan(importance)")
    top = known.agg(F.min(F.struct((-F.abs("importance")).alias("size"), "feature"))["feature"].alias("top_feature"))
    rows = forecasts.groupBy("model").agg(F.count("*").alias("forecast_rows"))
    return rows.join(score, "model", "left").join(last, "model", "left").join(top, how="left").select(
        "model", "forecast_rows", "r2_oos", "long_net_value", "short_net_value", "top_feature")
