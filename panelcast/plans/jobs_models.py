"""Named jobs that fit models on the prepared panel, each ``(spark, data_dir) -> DataFrame``.

All of them train on the prepared train rows (copies counted) with label
``ret_next`` and score the prepared test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models import linear, pls, trees
from panelcast.models.base import FittedModel, predictions
from panelcast.models.registry import LGB, XGB_EARLY_STOP, XGB_GRID, fit_named
from panelcast.operators.panel import THREE_FACTORS, panel_order
from panelcast.operators.portfolio import PER
from panelcast.plans.common import DEFAULT_CONFIG, PanelConfig, prepared_panel, run_stores
from panelcast.plans.evaluate import run_backtest
from panelcast.plans.stores import Stores
from panelcast.plans.train import all_models_evaluate as evaluate_all
from panelcast.plans.train import split_prepared, train_evaluate as train_plan
from panelcast.session import new_run_dir

LABEL = "ret_next"
PLSH_XI = 1.0


def _data(spark: SparkSession, data_dir: str):
    prepared, features = prepared_panel(spark, data_dir)
    train, test = split_prepared(prepared)
    return train, test, features


def _predict(model: FittedModel, test: DataFrame) -> DataFrame:
    return predictions(model, test, LABEL)


def _fit_and_predict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test, features = _data(spark, data_dir)
    return _predict(fit_named(name, train, test, features, LABEL), test)


def ols(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "OLS")


def ols3(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "OLS3")


def ols_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "OLS_noint")


def huber_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "OLSH")


def lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "Lasso")


def elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "Enet")


def pls_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "PLS")


def pls_huber(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, features = _data(spark, data_dir)
    return _predict(pls.pls_huber(train, features, PLSH_XI, LABEL, "PLSH"), test)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS, OLS3, Lasso and Enet forecasts of the test rows in one job."""
    train, test, features = _data(spark, data_dir)
    out = None
    for name in ("OLS", "OLS3", "Lasso", "Enet"):
        p = _predict(fit_named(name, train, test, features, LABEL), test)
        out = p if out is None else out.unionByName(p)
    return out


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed coefficients (no intercept) of OLS, Lasso and Enet."""
    train, test, features = _data(spark, data_dir)
    out = None
    for name in ("OLS", "Lasso", "Enet"):
        f = fit_named(name, train, test, features, LABEL).importance_frame(spark)
        out = f if out is None else out.unionByName(f)
    return out


LINEAR_MODELS = ("OLS", "OLS3", "OLSH", "Lasso", "Enet", "PLS", "PLSH")


def linear_model_importance(spark: SparkSession, data_dir: str, xi: float = PLSH_XI) -> DataFrame:
    """Signed coefficients (no intercept) of every linear model in the line-up.

    OLS3 reports its three factors only; PLS reports its ten-component
    coefficients and PLSH the Huber-transformed two-component ones (so every
    PLSH value is non-negative). Each fit is its own Spark job over the
    prepared train rows; only the feature-sized coefficients are collected.
    """
    train, test, features = _data(spark, data_dir)
    out = None
    for name in LINEAR_MODELS:
        f = fit_named(name, train, test, features, LABEL, xi=xi).importance_frame(spark)
        out = f if out is None else out.unionByName(f)
    return out


def model_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS, save it twice under its name (the second save replaces the
    first), reload and score the test rows."""
    train, test, features = _data(spark, data_dir)
    model = linear.ols(train, features, LABEL, "OLS")
    path = f"{new_run_dir(spark, 'model_checkpoint')}/OLS"
    model.save(path)
    model.save(path)
    reloaded = FittedModel.load(spark, path)
    return reloaded.predict(test).select("id", "date", F.col("pred").cast("double").alias("pred"))


def three_factor_backtest(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Curves of portfolios ranked by the three-factor least-squares forecast."""
    train, test, features = _data(spark, data_dir)
    preds = _predict(linear.ols(train, list(THREE_FACTORS), LABEL, "OLS3"), test)
    return run_backtest(preds, LABEL, threshold=threshold, tie_break=("id",))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test forecasts of the forest; its test mean squared error is written to
    a table of its own."""
    train, test, features = _data(spark, data_dir)
    model = fit_named("RF", train, test, features, LABEL)
    report = spark.createDataFrame([("RF", model.info["test_mse"])], "model string, test_mse double")
    report.write.parquet(f"{new_run_dir(spark, 'random_forest')}/test_error")
    return _predict(model, test)


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, features = _data(spark, data_dir)
    return trees.random_forest(train, features, LABEL, "RF").importance_frame(spark)


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-searched forest (three contiguous folds in date, id order):
    test forecasts of the refitted best settings."""
    train, test, features = _data(spark, data_dir)
    folded = trees.contiguous_folds(panel_order(train), 3)
    model = trees.forest_grid_search(folded, features, LABEL, "RF_grid")
    return _predict(model, test)


def _leaf_limited(spark: SparkSession, data_dir: str) -> tuple[FittedModel, DataFrame, list[str]]:
    train, test, features = _data(spark, data_dir)
    return trees.fit_boosting(train, features, LGB, LABEL, "LGB", valid=test), test, features


def boosting_leaf_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    model, test, _ = _leaf_limited(spark, data_dir)
    return _predict(model, test)


def _saved_nodes(spark: SparkSession, data_dir: str):
    model, _, features = _leaf_limited(spark, data_dir)
    path = f"{new_run_dir(spark, 'boosting_model')}/LGB"
    model.save(path)
    return trees.tree_nodes(spark, path), features


def split_count_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, features = _saved_nodes(spark, data_dir)
    return trees.node_importance(nodes, features, "LGB", "split")


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, features = _saved_nodes(spark, data_dir)
    return trees.node_importance(nodes, features, "LGB", "gain")


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, features = _data(spark, data_dir)
    return _predict(trees.fit_boosting(train, features, XGB_EARLY_STOP, LABEL, "XGB_es", valid=test), test)


def boosting_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth 3 or 4 chosen by three-fold cross-validated RMSE, refitted for
    100 rounds: test forecasts."""
    train, test, features = _data(spark, data_dir)
    model = trees.boosting_grid_search(trees.hashed_folds(train), features, XGB_GRID, LABEL, "XGB")
    return _predict(model, test)


def train_evaluate(spark: SparkSession, data_dir: str, name: str = "LGB", stores: Stores | None = None,
                   config: PanelConfig = DEFAULT_CONFIG, epsilon: float = linear.HUBER_EPSILON,
                   per: float = PER) -> DataFrame:
    """Fit, forecast, score and store one named model; ``(model, r2_oos)``.

    With ``stores`` the results join those of earlier runs there: the model's
    R2, curves and predictions are replaced, importances already stored stay
    and drawdowns are appended. Without it the run gets stores of its own.
    """
    prepared, features = prepared_panel(spark, data_dir, config)
    stores = stores or run_stores(spark, "train_evaluate")
    _seed(spark, data_dir, stores)
    return train_plan(prepared, features, name, stores, LABEL, epsilon=epsilon, per=per)


def all_models_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine named models on one prepared panel; R2 per model."""
    prepared, features = prepared_panel(spark, data_dir)
    stores = run_stores(spark, "all_models_evaluate")
    _seed(spark, data_dir, stores)
    return evaluate_all(prepared, features, stores, label=LABEL)


def _seed(spark: SparkSession, data_dir: str, stores) -> None:
    from panelcast.plans.common import table

    stores.seed_importance(spark, spark.read.parquet(table(data_dir, "importance_store")))
    stores.seed_curves(spark, spark.read.parquet(table(data_dir, "curve_store")))
