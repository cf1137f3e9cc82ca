"""Least squares, robust and penalized linear forecasts on MLlib.

All fits run through ``LinearRegression``: its solvers aggregate statistics
of feature-count size across the cluster, and only those reach the driver.
Penalties are converted so that the objectives are the ones stated below,
not MLlib's internal scalings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.base import PRED, VECTOR, FittedModel, assembler

HUBER_EPSILON = 1.35
HUBER_ALPHA = 1e-4
LASSO_ALPHA = 0.01
ENET_ALPHA = 0.1
ENET_L1_RATIO = 0.5
MAX_ITER = 1000
TOL = 1e-10


def _fit(name: str, train: DataFrame, features: list[str], label: str, lr: LinearRegression) -> FittedModel:
    lr = lr.setFeaturesCol(VECTOR).setLabelCol(label).setPredictionCol(PRED)
    vec = assembler(features)
    model = lr.fit(vec.transform(train))
    coefs = dict(zip(features, (float(c) for c in model.coefficients)))
    pipeline = PipelineModel(stages=[vec, model])
    return FittedModel(name, list(features), pipeline, coefs, {"intercept": float(model.intercept)})


def ols(train: DataFrame, features: list[str], label: str = "ret_next", name: str = "OLS",
        intercept: bool = True) -> FittedModel:
    """Minimizes the sum of squared residuals (normal equations, one pass)."""
    lr = LinearRegression(solver="normal", regParam=0.0, fitIntercept=intercept, standardization=False)
    return _fit(name, train, features, label, lr)


def huber_regression(train: DataFrame, features: list[str], label: str = "ret_next", name: str = "OLSH",
                     epsilon: float = HUBER_EPSILON, alpha: float = HUBER_ALPHA) -> FittedModel:
    """Minimizes ``sum_i (s + s*H((y_i - c - x_i.w)/s)) + alpha*|w|^2`` over c, w and s > 0.

    MLlib's Huber objective is that sum divided by ``2n`` plus
    ``regParam/2 * |w|^2``, so ``regParam = alpha / n``.
    """
    n = train.count()
    lr = LinearRegression(loss="huber", epsilon=epsilon, regParam=alpha / max(n, 1), elasticNetParam=0.0,
                          fitIntercept=True, standardization=False, solver="l-bfgs",
                          maxIter=MAX_ITER, tol=TOL)
    return _fit(name, train, features, label, lr)


def lasso(train: DataFrame, features: list[str], label: str = "ret_next", name: str = "Lasso",
          alpha: float = LASSO_ALPHA) -> FittedModel:
    """Minimizes ``sum (y - c - x.w)^2 / (2n) + alpha * |w|_1``."""
    lr = LinearRegression(regParam=alpha, elasticNetParam=1.0, fitIntercept=True, standardization=False,
                          maxIter=MAX_ITER, tol=TOL)
    return _fit(name, train, features, label, lr)


def label_deviation(train: DataFrame, label: str) -> float:
    """The label's population deviation, which MLlib divides its L2 term by."""
    return float(train.agg(F.stddev_pop(label)).first()[0] or 0.0)


def elastic_net(train: DataFrame, features: list[str], label: str = "ret_next", name: str = "Enet",
                alpha: float = ENET_ALPHA, l1_ratio: float = ENET_L1_RATIO) -> FittedModel:
    """Minimizes ``sum (y - c - x.w)^2 / (2n) + alpha*r*|w|_1 + alpha*(1-r)*|w|^2 / 2``.

    MLlib fits on the label divided by its deviation ``sd`` and rescales, which
    leaves the L1 term as given but divides the L2 term by ``sd``; the L2
    weight passed in is therefore multiplied by ``sd``.
    """
    sd = label_deviation(train, label)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio) * (sd if sd > 0 else 1.0)
    reg = l1 + l2
    mix = l1 / reg if reg > 0 else 0.0
    lr = LinearRegression(regParam=reg, elasticNetParam=mix, fitIntercept=True, standardization=False,
                          maxIter=MAX_ITER, tol=TOL)
    return _fit(name, train, features, label, lr)
