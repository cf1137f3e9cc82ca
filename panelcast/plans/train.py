"""Fit, forecast, score and store: one named model or the whole line-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.base import FittedModel, predictions
from panelcast.models.linear import HUBER_EPSILON
from panelcast.models.registry import NAMES, fit_named
from panelcast.operators.metrics import r2_oos
from panelcast.operators.portfolio import PER
from panelcast.plans.evaluate import merge_importances, run_backtest, score_importances
from panelcast.plans.stores import Stores
from panelcast.session import ensure_checkpoint_dir
from panelcast.sources import stores as io


def split_prepared(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    return prepared.where(F.col("split") == "train"), prepared.where(F.col("split") == "test")


def store_run(model: FittedModel, preds: DataFrame, stores: Stores, label: str = "ret_next",
              per: float = PER) -> DataFrame:
    """Write predictions, replace R2, merge importances (first stored wins),
    backtest and save the model. Returns the R2 row."""
    spark = preds.sparkSession
    ensure_checkpoint_dir(spark)
    preds = preds.checkpoint(eager=True)
    io.write_predictions(preds, stores.predictions)
    metrics = r2_oos(preds, "ret_next")
    io.write_metrics(metrics, stores.metrics)
    merged = merge_importances(stores, model.importance_frame(spark))
    score_importances(stores, merged)
    run_backtest(preds, "ret_next", stores, per=per, tie_break=("id",))
    model.save(stores.model_path(model.name))
    return metrics


def train_evaluate(prepared: DataFrame, features: list[str], name: str, stores: Stores,
                   label: str = "ret_next", xi: float | None = None, epsilon: float = HUBER_EPSILON,
                   per: float = PER) -> DataFrame:
    """Fit ``name`` on the prepared train rows, forecast the test rows and
    store everything; returns ``(model, r2_oos)``."""
    train, test = split_prepared(prepared)
    model = fit_named(name, train, test, features, label, xi=xi, epsilon=epsilon)
    preds = predictions(model, test, label)
    return store_run(model, preds, stores, label, per)


def all_models_evaluate(prepared: DataFrame, features: list[str], stores: Stores,
                        names: list[str] | None = None, label: str = "ret_next") -> DataFrame:
    """Every named model on one prepared panel; one R2 row per model."""
    out = None
    for name in names or NAMES:
        row = train_evaluate(prepared, features, name, stores, label)
        out = row if out is None else out.unionByName(row)
    return io.read_metrics(prepared.sparkSession, stores.metrics).join(out.select("model"), "model")
