"""Forests: trees against a plain recursive version, cut trees against trees grown with limits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.models import forest as forests
from panelcast.models.base import FittedModel
from panelcast.models.forest import Limits, cut_values, draws, fit_forest, grid_errors, grow, read_batches
from panelcast.models.trees import contiguous_folds, forest_grid_search

FEATURES = ["a", "b.1", "c"]


def sample(n=400, seed=2):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)).astype(np.float32)
    x[:, 2] = np.round(x[:, 2])  # many ties
    return x, 2.0 * (x[:, 0] > 0.3) + x[:, 1] + rng.normal(size=n) / 4, rng.integers(1, 4, n)


@pytest.fixture(scope="module")
def rows(spark):
    x, y, _ = sample(1500)
    data = [(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "id long, a double, `b.1` double, c double, ret_next double").repartition(4).cache()


def plain_prediction(x, y, w, row):
    """Follow ``row`` down a tree that is grown on the way, by trying every split."""
    while True:
        best = (1e-9, None)
        square = lambda part: (w[part] * y[part]).sum() ** 2 / w[part].sum()
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for low, high in zip(values, values[1:]):
                left = x[:, f] <= low
                gain = square(left) + square(~left) - square(slice(None))
                if gain > best[0] + 1e-9:
                    best = (gain, left, f, (low + high) / 2)
        if best[1] is None:
            return np.average(y, weights=w)
        _, left, f, cut = best
        side = left if row[f] <= cut else ~left
        x, y, w = x[side], y[side], w[side]


def test_trees_equal_a_search_of_all_splits():
    x, y, w = sample(60)
    tree, gains = grow(x, y, w)
    probe = np.concatenate([x, sample(40, seed=9)[0]])
    want = [plain_prediction(x, y, w, row) for row in probe]
    assert tree.value[tree.leaves(probe)] == pytest.approx(want)
    mean = np.average(y, weights=w)
    assert gains.sum() == pytest.approx((w * (y - mean) ** 2).sum())


def test_equal_rows_stay_in_one_leaf():
    tree, gains = grow(np.ones((5, 2), np.float32), np.arange(5.0), np.ones(5, int))
    assert tree.feature.tolist() == [-1] and tree.value[0] == 2 and gains.sum() == 0


def test_cut_trees_equal_trees_grown_with_limits():
    x, y, w = sample()
    tree, _ = grow(x, y, w)
    depths, splits = [0, 2, 5, 10**6], [2, 7, 50]
    cut = cut_values(tree, x, depths, splits)
    for i, d in enumerate(depths):
        for j, m in enumerate(splits):
            own, _ = grow(x, y, w, Limits(d, m))
            assert cut[i, j] == pytest.approx(own.value[own.leaves(x)])


def plain_leaf_wise(x, y, least, most):
    """Split the leaf with the largest gain until there are ``most``; the leaves' rows."""
    def best(rows):
        found = (1e-9, None, None)
        for f in range(x.shape[1]):
            for cut in np.unique(x[rows, f])[:-1]:
                left, right = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                if min(len(left), len(right)) >= least:
                    gain = y[left].sum() ** 2 / len(left) + y[right].sum() ** 2 / len(right) - y[rows].sum() ** 2 / len(rows)
                    found = max(found, (gain, left, right), key=lambda g: g[0])
        return found
    leaves = [(best(np.arange(len(y))), np.arange(len(y)))]
    while len(leaves) < most:
        i = max(range(len(leaves)), key=lambda i: leaves[i][0][0])
        (_, left, right), _ = leaves.pop(i)
        leaves += [(best(left), left), (best(right), right)]
    return {tuple(rows) for _, rows in leaves}


def test_limited_leaves_go_where_the_gain_is():
    x, y, _ = sample(300)
    y = y + 30.0 * np.maximum(x[:, 0] - 1, 0) ** 2  # most of the error is in one corner
    tree, _ = grow(x, y, np.ones(300, int), Limits(min_leaf=5, max_leaves=12))
    tree.keep_best(12)
    at = tree.leaves(x)
    assert {tuple(np.flatnonzero(at == leaf)) for leaf in np.unique(at)} == plain_leaf_wise(x, y, 5, 12)


def test_draws_are_poisson_and_differ_by_tree():
    keys = np.random.default_rng(0).integers(-2**63, 2**63 - 1, 100_000)
    one, two = draws(keys, 0, 42), draws(keys, 1, 42)
    assert one.mean() == pytest.approx(1, abs=0.02) and one.var() == pytest.approx(1, abs=0.03)
    assert abs(np.corrcoef(one, two)[0, 1]) < 0.02


@pytest.mark.parametrize("node_rows", [100, 10_000])
def test_forest_in_batches(spark, rows, tmp_path, node_rows):
    forest = fit_forest(rows, FEATURES, "ret_next", "RF", 10, 1, node_rows=node_rows, batch_trees=4)
    trees = [t for batch in read_batches(spark, forest.info["path"], 10, 4) for t in batch]
    assert len(trees) == 10 and min(len(t.feature) for t in trees) > 500
    branches = spark.read.parquet(f"{forest.info['path']}/trees").where("node >= 0")
    assert branches.agg(F.max(F.col("rows")[0])).first()[0] <= node_rows
    scored = forest.predict(rows).toPandas()
    assert ((scored.pred - scored.ret_next) ** 2).mean() < 0.15 * scored.ret_next.var()
    assert sum(forest.importance.values()) == pytest.approx(1) and forest.importance["c"] < 0.1
    forest.save(str(tmp_path / "saved"))
    again = FittedModel.load(spark, str(tmp_path / "saved")).predict(rows.repartition(3)).toPandas()
    assert again.sort_values("id").pred.tolist() == pytest.approx(scored.sort_values("id").pred.tolist(), abs=1e-12)


def test_cuts_divide_rows_evenly(spark):
    rows = spark.range(60_000, numPartitions=3).select(F.array((F.col("id") ** 2).cast("float"), F.lit(1.0).cast("float")).alias("x"))
    cuts, single = forests.bin_edges(rows, 2, 256)
    assert np.sqrt(cuts) == pytest.approx(np.arange(1, 256) / 256 * 60_000, abs=8) and single.tolist() == [1]


@pytest.fixture
def held(monkeypatch):
    """The number of nodes in each tree or branch that the driver builds."""
    sizes, build = [], forests.tree_of
    monkeypatch.setattr(forests, "tree_of", lambda row: sizes.append(len(row.feature)) or build(row))
    return sizes


def test_scoring_keeps_deep_trees_off_the_driver(spark, rows, held):
    forest = fit_forest(rows, FEATURES, "ret_next", "RF", 4, 1, node_rows=100, batch_trees=2)
    scored = forest.predict(rows.union(rows.limit(50))).toPandas()
    assert len(scored) == 1550 and 0 < sum(held) < 4 * 200
    trees = [t for batch in read_batches(spark, forest.info["path"], 4, 2) for t in batch]
    x = scored[FEATURES].to_numpy(np.float32)
    assert scored.pred.to_numpy() == pytest.approx(np.mean([t.value[t.leaves(x)] for t in trees], axis=0))


def test_grid_keeps_deep_trees_off_the_driver(spark, rows, held):
    forest = fit_forest(rows, FEATURES, "ret_next", "RF", 4, 1, node_rows=100, batch_trees=2)
    depths, splits = [0, 3, 9, 10**6], [2, 30, 400]
    errors = grid_errors(forest, rows, "ret_next", [2, 4], depths, splits)
    assert 0 < sum(held) < 4 * 200
    trees = [t for batch in read_batches(spark, forest.info["path"], 4, 2) for t in batch]
    data = rows.toPandas()
    x = data[FEATURES].to_numpy(np.float32)
    for i, n in enumerate([2, 4]):
        pred = np.mean([cut_values(t, x, depths, splits) for t in trees[:n]], axis=0)
        assert errors[i] == pytest.approx(((pred - data.ret_next.to_numpy()) ** 2).sum(axis=2))


def test_grid_reads_all_settings_off_one_forest(spark, rows):
    forest = fit_forest(rows, FEATURES, "ret_next", "RF", 6, 1, batch_trees=3)
    errors = grid_errors(forest, rows, "ret_next", [3, 6], [2, 10**6], [2, 20])
    limited = fit_forest(rows, FEATURES, "ret_next", "RF", 3, 1, max_depth=2, min_split=20, batch_trees=3)
    scored = limited.predict(rows).toPandas()
    assert errors[0, 0, 1] == pytest.approx(((scored.pred - scored.ret_next) ** 2).sum())
    full = forest.predict(rows).toPandas()
    assert errors[1, 1, 0] == pytest.approx(((full.pred - full.ret_next) ** 2).sum())


def test_grid_search_tries_every_setting(spark, rows):
    folded = contiguous_folds(rows.withColumn("position", F.col("id") + 1), 3)
    assert [r["count"] for r in folded.groupBy("fold").count().orderBy("fold").collect()] == [500, 500, 500]
    model = forest_grid_search(folded, FEATURES, trees=(5, 10), depths=(None, 1), min_splits=(2, 40))
    assert np.shape(model.info["cv_mse"]) == (2, 2, 2) and model.info["best"]["max_depth"] is None
