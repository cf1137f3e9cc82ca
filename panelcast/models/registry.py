"""Named models: the line-up a run picks from by name.

Each entry fits on the prepared train rows (copies counted) and may look at
the prepared test rows where the recipe does (test error reports and early
stopping on the test RMSE).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast.models import linear, pls, trees
from panelcast.models.base import FittedModel
from panelcast.operators.panel import THREE_FACTORS

# Boosting settings of the named models.
XGB_GRID = [
    trees.BoostingParams(rounds=100, rate=0.01, max_depth=3, row_fraction=0.8, col_fraction=0.8, seed=42),
    trees.BoostingParams(rounds=100, rate=0.01, max_depth=4, row_fraction=0.8, col_fraction=0.8, seed=42),
]
XGB_EARLY_STOP = trees.BoostingParams(rounds=10000, rate=0.01, max_depth=8, row_fraction=0.8,
                                      col_fraction=0.8, patience=100, seed=42)
LGB = trees.BoostingParams(rounds=111, rate=0.001, max_depth=None, max_leaves=101, min_rows_per_leaf=20, row_fraction=1.0,
                           col_fraction=0.8, patience=10, seed=42)

NAMES = ["OLS", "OLS3", "OLSH", "PLS", "Enet", "Lasso", "RF", "XGB", "LGB"]


def model_features(name: str, features: list[str]) -> list[str]:
    return list(THREE_FACTORS) if name == "OLS3" else list(features)


def fit_named(name: str, train: DataFrame, test: DataFrame, features: list[str], label: str = "ret_next",
              xi: float | None = None, epsilon: float = linear.HUBER_EPSILON) -> FittedModel:
    """Fit the model called ``name`` on ``train``."""
    fs = model_features(name, features)
    fits: dict[str, Callable[[], FittedModel]] = {
        "OLS": lambda: linear.ols(train, fs, label, "OLS"),
        "OLS3": lambda: linear.ols(train, fs, label, "OLS3"),
        "OLS_noint": lambda: linear.ols(train, fs, label, "OLS_noint", intercept=False),
        "OLSH": lambda: linear.huber_regression(train, fs, label, "OLSH", epsilon=epsilon),
        "Lasso": lambda: linear.lasso(train, fs, label, "Lasso"),
        "Enet": lambda: linear.elastic_net(train, fs, label, "Enet"),
        "PLS": lambda: pls.pls(train, fs, label, "PLS", n_components=10),
        "PLSH": lambda: pls.pls_huber(train, fs, xi, label, "PLSH", n_components=2),
        "RF": lambda: trees.random_forest(train, fs, label, "RF", test=test),
        "XGB": lambda: trees.boosting_grid_search(trees.hashed_folds(train), fs, XGB_GRID, label, "XGB"),
        "XGB_es": lambda: trees.fit_boosting(train, fs, XGB_EARLY_STOP, label, "XGB_es", valid=test),
        "LGB": lambda: trees.fit_boosting(train, fs, LGB, label, "LGB", valid=test),
    }
    if name not in fits:
        raise KeyError(f"unknown model {name!r}; known: {sorted(fits)}")
    return fits[name]()
