"""Random forests with their grid search, and gradient boosting.

Forests come from :mod:`panelcast.models.forest`, boosted trees from
:mod:`panelcast.models.boosters`. Both are stored and scored alike.
"""

from __future__ import annotations

import logging
import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.base import PRED, quote
from panelcast.models.boosters import SEED, Boosters, BoostingParams
from panelcast.models.forest import BATCH_TREES, NODE_ROWS, Forest, fit_forest, grid_errors, row_keys, write_trees
from panelcast.session import new_run_dir

LOG = logging.getLogger("panelcast.models")

# Forest ---------------------------------------------------------------------

def random_forest(train: DataFrame, features: list[str], label: str = "ret_next", name: str = "RF",
                  num_trees: int = 100, max_depth: int | None = None, min_split: int = 2,
                  seed: int = SEED, test: DataFrame | None = None) -> Forest:
    """Forest of ``num_trees`` bootstrap trees; every feature is tried at each split.

    ``min_split`` is the number of different rows a node needs to be split. With
    ``test`` the test mean squared error is recorded in ``info``.
    """
    fitted = fit_forest(train.select(*row_keys(train), *map(quote, [*features, label])), features, label, name, num_trees, seed, max_depth, min_split)
    if test is not None:
        fitted.info["test_mse"] = squared_error(fitted.predict(test), label)
        LOG.info("%s test mean squared error: %.10g", name, fitted.info["test_mse"])
    return fitted


def squared_error(scored: DataFrame, label: str) -> float:
    row = scored.agg(F.avg((F.col(label) - F.col(PRED)) ** 2)).first()
    return float(row[0]) if row[0] is not None else float("nan")


def contiguous_folds(ordered: DataFrame, k: int = 3, position: str = "position") -> DataFrame:
    """Fold number from a 1-based position: ``k`` contiguous blocks, the first
    ``count mod k`` of them one row longer."""
    n = ordered.count()
    base, extra = divmod(n, k)
    big = (base + 1) * extra
    p = F.col(position) - 1
    fold = F.when(p < big, F.floor(p / (base + 1))).otherwise(F.lit(extra) + F.floor((p - big) / max(base, 1)))
    return ordered.withColumn("fold", fold.cast("int"))


def forest_grid_search(train_with_folds: DataFrame, features: list[str], label: str = "ret_next",
                       name: str = "RF_grid", trees=(100, 200, 300), depths=(None, 5, 10, 20),
                       min_splits=(2, 5, 10), seed: int = SEED) -> Forest:
    """Search by mean squared error over the ``fold`` column, then a refit of the
    best settings (the first on a tie) on all rows.

    One full forest per fold serves the whole grid, since smaller settings are
    read off the same trees.
    """
    rows = train_with_folds.select(*row_keys(train_with_folds), *map(quote, [*features, label]), "fold")
    limits = [10**6 if d is None else d for d in depths]
    folds = [r[0] for r in rows.select("fold").distinct().orderBy("fold").collect()]
    errors = 0.0
    for fold in folds:
        forest = fit_forest(rows.where(F.col("fold") != fold), features, label, name, max(trees), seed,
                            batch_trees=math.gcd(*trees, BATCH_TREES))
        held = rows.where(F.col("fold") == fold)
        errors = errors + grid_errors(forest, held, label, list(trees), limits, list(min_splits)) / held.count()
    errors = errors / len(folds)
    t, d, m = np.unravel_index(errors.argmin(), errors.shape)
    fitted = random_forest(rows.drop("fold"), features, label, name, trees[t], depths[d], min_splits[m], seed)
    fitted.info |= {"best": {"num_trees": trees[t], "max_depth": depths[d], "min_split": min_splits[m]}, "cv_mse": errors.tolist()}
    return fitted


# Boosting ---------------------------------------------------------------------

def best_round(errors: list[float], patience: int | None) -> tuple[int, bool]:
    """The round with the least error (the first on a tie), and whether
    ``patience`` rounds have followed it without a better one."""
    best = 0
    for i, error in enumerate(errors):
        if error < errors[best]:
            best = i
        if patience is not None and i - best >= patience:
            return best, True
    return best, False


def fit_boosting(train: DataFrame, features: list[str], params: BoostingParams, label: str = "ret_next",
                 name: str = "GB", valid: DataFrame | None = None, node_rows: int = NODE_ROWS) -> Forest:
    """Boosted trees; with ``valid`` and a patience, those up to the best validation round."""
    use = [*row_keys(train), *map(quote, [*features, label])]
    rows = train.select(*use, F.lit(0).alias("fold"))
    if valid is not None:
        rows = rows.unionByName(valid.select(*use, F.lit(1).alias("fold")))
    model = Boosters(rows, features, label, [params], [None if valid is None else 1], node_rows)
    errors = model.errors[0]
    while len(model.trees[0]) < params.rounds and not best_round(errors, params.patience)[1]:
        model.grow([0])
    model.release()
    trees = model.finished(0)
    if valid is not None and params.patience is not None:
        trees = trees[:best_round(errors, params.patience)[0] + 1]
    spark, path = train.sparkSession, new_run_dir(train.sparkSession, "boosting")
    write_trees(spark, dict(enumerate(trees)), len(features), f"{path}/trees/batch=0")
    counts = sum(np.bincount(t.feature[t.feature >= 0], minlength=len(features)) for t in trees)
    info = {"rounds": len(trees), "best_round": len(trees) - 1, "valid_rmse": errors, "params": params.__dict__, "path": path,
            "num_trees": len(trees), "batch_trees": len(trees), "base": model.base[0], "scale": params.rate}
    return Forest(name, list(features), None, dict(zip(features, counts.astype(float).tolist())), info)


def hashed_folds(df: DataFrame, k: int = 3, seed: int = SEED, keys=("id", "date", "copy_no")) -> DataFrame:
    """Fold number from a hash of each row's key, so copies of a row can fall
    into different folds."""
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(k)).cast("int"))


def boosting_grid_search(train_with_folds: DataFrame, features: list[str], settings: list[BoostingParams],
                         label: str = "ret_next", name: str = "XGB", k: int = 3, patience: int = 50) -> Forest:
    """Pick the setting with the lowest mean cross-validated RMSE at any round
    (the first on a tie; the mean curve stops ``patience`` rounds after its
    best), then refit it on all rows for its full round count."""
    models = Boosters(train_with_folds, features, label, [s for s in settings for _ in range(k)], list(range(k)) * len(settings))

    def mean_errors(i: int) -> list[float]:
        return np.mean(models.errors[i * k: (i + 1) * k], axis=0).tolist()

    going = list(range(len(settings)))
    while going:
        models.grow([i * k + fold for i in going for fold in range(k)])
        going = [i for i in going if len(models.trees[i * k]) < settings[i].rounds and not best_round(mean_errors(i), patience)[1]]
    models.release()
    scores = [mean_errors(i)[best_round(mean_errors(i), patience)[0]] for i in range(len(settings))]
    chosen = int(np.argmin(scores))
    fitted = fit_boosting(train_with_folds, features, replace(settings[chosen], patience=None), label, name)
    fitted.info.update({"cv_rmse": [float(s) for s in scores], "chosen": chosen})
    return fitted


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The splits of a saved boosting model: one row per inner node."""
    trees = spark.read.parquet(f"{model_path}/trees").select("tree", F.inline(F.arrays_zip("feature", "gain", "rows")))
    return trees.where("feature >= 0").withColumnRenamed("feature", "feature_index")


def node_importance(nodes: DataFrame, features: list[str], model: str, kind: str = "split") -> DataFrame:
    """Per feature the number of splits, or by how much they lower the squared error; 0 for unused features."""
    value = F.count(F.lit(1)).cast("double") if kind == "split" else F.sum(F.col("gain").cast("double"))
    per = nodes.groupBy("feature_index").agg(value.alias("v"))
    names = nodes.sparkSession.createDataFrame(list(enumerate(features)), "feature_index int, feature string")
    return names.join(F.broadcast(per), "feature_index", "left").select(
        F.lit(model).alias("model"), "feature", F.coalesce("v", F.lit(0.0)).cast("double").alias("importance"))
