"""Partial least squares regression for a single label.

MLlib has no PLS. Features and label are centred by their training means and
divided by their sample deviations; in those units the PLS components depend
only on the correlation matrix of features and label. Spark computes means,
deviations (``Summarizer``) and the correlation matrix (``Correlation``) in
two passes over the training rows; the kernel algorithm of Dayal and
MacGregor (1997) then runs on that feature-by-feature matrix on the driver.
Its components equal those of the NIPALS recursion with X deflated after
each component.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame

from panelcast.functions.huber import huber_value
from panelcast.models.base import FittedModel, assembler, linear_sql

RANK_TOL = 1e-12


def moments(train: DataFrame, features: list[str], label: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, sample deviations and the correlation matrix of ``features + [label]``."""
    vec = assembler(list(features) + [label], "_xy").transform(train.select(*features, label))
    row = vec.select(Summarizer.metrics("mean", "std").summary(vec["_xy"]).alias("s")).first()["s"]
    mean = np.asarray(row["mean"].toArray(), dtype=float)
    std = np.asarray(row["std"].toArray(), dtype=float)
    corr = np.asarray(Correlation.corr(vec, "_xy", "pearson").first()[0].toArray(), dtype=float)
    return mean, std, corr


def kernel_pls(xx: np.ndarray, xy: np.ndarray, n_components: int) -> np.ndarray:
    """Regression vector of single-label PLS from ``X'X`` and ``X'y``.

    Stops early when the remaining covariance vanishes (rank exhausted).
    """
    p = xx.shape[0]
    xy = xy.astype(float).copy()
    rs, ps, qs = [], [], []
    for _ in range(min(n_components, p)):
        norm = float(np.linalg.norm(xy))
        if norm <= RANK_TOL:
            break
        w = xy / norm
        r = w.copy()
        for rj, pj in zip(rs, ps):
            r = r - float(pj @ w) * rj
        tt = float(r @ xx @ r)
        if tt <= RANK_TOL:
            break
        pv = xx @ r / tt
        q = float(r @ xy) / tt
        xy = xy - pv * q * tt
        rs.append(r)
        ps.append(pv)
        qs.append(q)
    if not rs:
        return np.zeros(p)
    return np.column_stack(rs) @ np.asarray(qs)


def pls_coefficients(train: DataFrame, features: list[str], label: str,
                     n_components: int) -> tuple[float, np.ndarray]:
    """Intercept and coefficients per unit of input feature."""
    mean, std, corr = moments(train, features, label)
    p = len(features)
    sd = np.where(std > 0, std, 1.0)
    corr = np.nan_to_num(corr, nan=0.0)
    constant = np.append(std[:p] <= 0, False)
    corr[:, constant] = 0.0
    corr[constant, :] = 0.0
    xx, xy = corr[:p, :p], corr[:p, p]
    b = kernel_pls(xx, xy, n_components)
    coef = b * sd[p] / sd[:p]
    intercept = float(mean[p] - coef @ mean[:p])
    return intercept, coef


def pls(train: DataFrame, features: list[str], label: str = "ret_next", name: str = "PLS",
        n_components: int = 10) -> FittedModel:
    """PLS forecast: ``mean(y) + sum_j coef_j * (x_j - mean_j)``."""
    intercept, coef = pls_coefficients(train, features, label, n_components)
    coefs = dict(zip(features, (float(c) for c in coef)))
    pipeline = PipelineModel(stages=[linear_sql(intercept, coefs)])
    return FittedModel(name, list(features), pipeline, coefs, {"intercept": intercept,
                                                              "n_components": n_components},
                       drop_columns=())


def pls_huber(train: DataFrame, features: list[str], xi: float, label: str = "ret_next", name: str = "PLSH",
              n_components: int = 2) -> FittedModel:
    """Two-component PLS whose coefficients pass through the Huber transform;
    predicts ``sum_j x_j * H(beta_j)`` with no intercept."""
    if xi is None:
        raise ValueError("pls_huber needs the Huber threshold xi")
    _, coef = pls_coefficients(train, features, label, n_components)
    transformed = {f: huber_value(float(c), xi) for f, c in zip(features, coef)}
    pipeline = PipelineModel(stages=[linear_sql(0.0, transformed)])
    return FittedModel(name, list(features), pipeline, transformed, {"xi": xi, "n_components": n_components},
                       drop_columns=())
