"""Model fits against independent definitions of what they minimize."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.models import boosters, linear, pls, trees
from panelcast.models.base import FittedModel
from panelcast.models.forest import Limits, Tree, read_batches
from panelcast.plans.common import prepared_panel
from panelcast.plans.train import split_prepared


@pytest.fixture(scope="module")
def panel(spark, root):
    prepared, features = prepared_panel(spark, f"{root}/sf0.01")
    train, test = split_prepared(prepared)
    train = train.cache()
    test = test.cache()
    tr = train.select(*features, "ret_next").toPandas()
    te = test.select("id", "date", *features, "ret_next").toPandas()
    return train, test, features, tr[features].to_numpy(), tr["ret_next"].to_numpy(), te


def _preds(model: FittedModel, test):
    return model.predict(test).select("id", "date", "pred").toPandas().sort_values(["id", "date"])


def _with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def test_ols_is_least_squares(panel):
    train, test, features, x, y, te = panel
    beta, *_ = np.linalg.lstsq(_with_intercept(x), y, rcond=None)
    got = _preds(linear.ols(train, features), test)
    want = _with_intercept(te.sort_values(["id", "date"])[features].to_numpy()) @ beta
    assert np.allclose(got["pred"].to_numpy(), want, atol=1e-8)


def test_ols_three_factors_and_through_origin(panel):
    train, test, features, x, y, te = panel
    three = ["size", "bm_factor", "mom6m_factor"]
    idx = [features.index(c) for c in three]
    beta3, *_ = np.linalg.lstsq(_with_intercept(x[:, idx]), y, rcond=None)
    got3 = linear.ols(train, three, name="OLS3")
    assert np.allclose([got3.info["intercept"]] + [got3.importance[c] for c in three], beta3, atol=1e-9)
    beta0, *_ = np.linalg.lstsq(x, y, rcond=None)
    got0 = linear.ols(train, features, name="OLS_noint", intercept=False)
    assert np.allclose([got0.importance[c] for c in features], beta0, atol=1e-8)


def _kkt(x, y, c, w, l1, l2):
    r = y - c - x @ w
    g = -(x.T @ r) / len(y) + l2 * w
    nz = np.abs(w) > 1e-12
    assert abs(r.mean()) < 1e-7
    assert np.all(np.abs(g[nz] + l1 * np.sign(w[nz])) < 1e-6)
    assert np.all(np.abs(g[~nz]) <= l1 + 1e-6)


def test_lasso_optimality(panel):
    train, _, features, x, y, _ = panel
    m = linear.lasso(train, features)
    w = np.array([m.importance[c] for c in features])
    _kkt(x, y, m.info["intercept"], w, 0.01, 0.0)
    assert (np.abs(w) < 1e-12).sum() >= len(features) // 2


def test_elastic_net_optimality(panel):
    train, _, features, x, y, _ = panel
    m = linear.elastic_net(train, features)
    w = np.array([m.importance[c] for c in features])
    _kkt(x, y, m.info["intercept"], w, 0.1 * 0.5, 0.1 * 0.5)


def test_elastic_net_optimality_with_a_strong_signal(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(30, 3))
    y = x @ np.array([2.0, -1.0, 0.0]) + 0.1 * rng.normal(size=30)
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, ret_next double")
    m = linear.elastic_net(rows, ["a", "b", "c"])
    w = np.array([m.importance[c] for c in "abc"])
    assert np.count_nonzero(w) >= 2
    grad = x.T @ (y - m.info["intercept"] - x @ w) / len(y) - 0.05 * w
    assert np.allclose(grad[w != 0], 0.05 * np.sign(w[w != 0]), atol=1e-6)


def _huber_objective(x, y, c, w, s, eps=1.35, alpha=1e-4):
    z = np.abs((y - c - x @ w) / s)
    h = np.where(z <= eps, z * z, 2 * eps * z - eps * eps)
    return float(np.sum(s + s * h) + alpha * w @ w)


def test_huber_is_a_minimum(panel):
    train, _, features, x, y, _ = panel
    m = linear.huber_regression(train, features)
    lr = m.pipeline.stages[-1]
    c, w, s = lr.intercept, lr.coefficients.toArray(), lr.scale
    best = _huber_objective(x, y, c, w, s)
    rng = np.random.default_rng(0)
    for _ in range(20):
        dw = rng.normal(size=w.shape) * 1e-4
        assert _huber_objective(x, y, c + rng.normal() * 1e-4, w + dw, s * (1 + rng.normal() * 1e-3)) >= best - 1e-6 * abs(best)


def _nipals(x, y, k):
    xm, xs = x.mean(0), x.std(0, ddof=1)
    ym, ys = y.mean(), y.std(ddof=1)
    xs = np.where(xs > 0, xs, 1.0)
    e, f = (x - xm) / xs, (y - ym) / ys
    ws, ps, qs = [], [], []
    for _ in range(k):
        w = e.T @ f
        w /= np.linalg.norm(w)
        t = e @ w
        p = e.T @ t / (t @ t)
        q = f @ t / (t @ t)
        e = e - np.outer(t, p)
        f = f - q * t
        ws.append(w), ps.append(p), qs.append(q)
    W, P, Q = np.array(ws).T, np.array(ps).T, np.array(qs)
    b = W @ np.linalg.solve(P.T @ W, Q)
    coef = b * ys / xs
    return ym - coef @ xm, coef


def test_pls_matches_nipals_and_full_rank_is_ols(panel):
    train, _, features, x, y, _ = panel
    m = pls.pls(train, features, n_components=10)
    c, coef = _nipals(x, y, 10)
    assert np.allclose([m.importance[f] for f in features], coef, atol=1e-9)
    assert m.info["intercept"] == pytest.approx(c, abs=1e-10)
    full = pls.pls(train, features, n_components=len(features))
    beta, *_ = np.linalg.lstsq(_with_intercept(x), y, rcond=None)
    assert np.allclose([full.importance[f] for f in features], beta[1:], atol=1e-7)


def test_pls_huber_transforms_coefficients(panel):
    train, test, features, *_ = panel
    base = pls.pls(train, features, n_components=2)
    m = pls.pls_huber(train, features, xi=1.0)
    for f in features:
        b = base.importance[f]
        assert m.importance[f] == pytest.approx(b * b if abs(b) <= 1 else 2 * abs(b) - 1)
    with pytest.raises(ValueError):
        pls.pls_huber(train, features, xi=None)


def test_linear_model_importance_covers_every_linear_model(spark, root, panel):
    from panelcast.plans import jobs_models as jm

    train, test, features, *_ = panel
    got = jm.linear_model_importance(spark, f"{root}/sf0.01").toPandas()
    per_model = got.groupby("model")["feature"].apply(list).to_dict()
    assert set(per_model) == set(jm.LINEAR_MODELS)
    assert sorted(per_model["OLS3"]) == sorted(["size", "bm_factor", "mom6m_factor"])
    for name in ("OLS", "OLSH", "Lasso", "Enet", "PLS", "PLSH"):
        assert sorted(per_model[name]) == sorted(features)
    assert (got.loc[got.model == "PLSH", "importance"] >= 0).all()
    ols = dict(zip(*got.loc[got.model == "OLS", ["feature", "importance"]].to_numpy().T))
    want = linear.ols(train, features).importance
    assert all(abs(ols[f] - want[f]) < 1e-9 for f in features)
    two = pls.pls(train, features, n_components=2).importance
    plsh = dict(zip(*got.loc[got.model == "PLSH", ["feature", "importance"]].to_numpy().T))
    assert all(abs(plsh[f] - pls.huber_value(two[f], 1.0)) < 1e-9 for f in features)


def test_saved_model_scores_the_same(spark, panel, tmp_path):
    train, test, features, *_ = panel
    m = linear.ols(train, features)
    m.save(str(tmp_path / "OLS"))
    m.save(str(tmp_path / "OLS"))
    back = FittedModel.load(spark, str(tmp_path / "OLS"))
    assert np.allclose(_preds(m, test)["pred"], _preds(back, test)["pred"])


def _planted(spark, n=3000, noise=False, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = rng.normal(size=n) * 0.1 + (0 if noise else np.where(x[:, 2] > 0, 1.0, -1.0))
    rows = [(i, float(a), float(b), float(c), float(d), float(t)) for i, (a, b, c, d), t in zip(range(n), x, y)]
    return spark.createDataFrame(rows, "id long, f0 double, f1 double, f2 double, f3 double, ret_next double")


def test_boosting_learns_a_planted_factor(spark):
    df = _planted(spark)
    train, valid = df.where("id % 5 != 0"), df.where("id % 5 = 0")
    params = trees.BoostingParams(rounds=25, rate=0.3, max_depth=2, col_fraction=1.0)
    m = trees.fit_boosting(train, ["f0", "f1", "f2", "f3"], params, valid=valid)
    assert max(m.importance, key=m.importance.get) == "f2"
    scored = m.predict(valid).agg(F.sqrt(F.avg((F.col("ret_next") - F.col("pred")) ** 2))).first()[0]
    base = valid.agg(F.stddev_pop("ret_next")).first()[0]
    assert scored < 0.5 * base
    assert m.info["valid_rmse"][-1] == pytest.approx(scored)


def test_boosting_patience_stops_on_noise(spark):
    df = _planted(spark, noise=True)
    train, valid = df.where("id % 5 != 0"), df.where("id % 5 = 0")
    params = trees.BoostingParams(rounds=60, rate=0.5, max_depth=4, patience=3)
    m = trees.fit_boosting(train, ["f0", "f1", "f2", "f3"], params, valid=valid)
    assert len(m.info["valid_rmse"]) < 60
    assert m.info["rounds"] == m.info["best_round"] + 1


def test_boosting_grid_search_prefers_the_depth_that_fits(spark):
    df = _planted(spark, n=900).withColumn("fold", (F.col("id") % 3).cast("int"))
    settings = [trees.BoostingParams(rounds=12, rate=0.3, max_depth=d) for d in (4, 1)]  # one split explains the signal
    m = trees.boosting_grid_search(df, ["f0", "f1", "f2", "f3"], settings, patience=5)
    assert m.info["chosen"] == int(np.argmin(m.info["cv_rmse"])) == 1
    assert m.info["rounds"] == 12


def test_boosted_trees_grow_where_the_gain_is(spark):
    df = _planted(spark).withColumn("ret_next", F.expr("ret_next + pow(greatest(f0, 1.2) * 3, 3)"))  # a steep corner
    params = trees.BoostingParams(rounds=2, rate=0.5, max_depth=None, max_leaves=101, min_rows_per_leaf=20)
    for node_rows in (500, 20_000):
        m = trees.fit_boosting(df, ["f0", "f1", "f2", "f3"], params, node_rows=node_rows)
        for tree in next(read_batches(spark, m.info["path"], 2, 2)):
            x = np.array(df.select("f0", "f1", "f2", "f3").collect(), dtype=np.float32)
            at, rows, depths = np.zeros(len(x), int), np.arange(len(x)), np.zeros(len(x), int)
            while len(rows):
                at, rows = tree.step(at, x, rows)
                depths[rows] += 1
            sizes = np.unique(at, return_counts=True)[1]
            assert 64 < len(sizes) <= 101 and sizes.min() >= 20
            assert depths.max() >= depths.min() + 4


def test_boosting_spread_over_tasks_finds_the_same_trees(spark):
    """Features with fewer than 256 values lose nothing when they are coded."""
    block = "floor(id / 200)"
    values = {"f0": "id % 200", "f1": "floor(id / 15)", "f2": f"(7 * id + {block}) % 200", "f3": f"(11 * id + 3 * {block}) % 200"}
    df = _planted(spark).withColumns({f: F.expr(v).cast("double") for f, v in values.items()})
    df = df.withColumn("ret_next", F.expr("ret_next / 10 + sin(f0 / 20) + f1 * f2 / 10000")).repartition(4).cache()
    params = trees.BoostingParams(rounds=3, rate=0.5, max_depth=6, min_rows_per_leaf=20, col_fraction=0.75)
    one, many = (trees.fit_boosting(df, list(values), params, node_rows=n).predict(df).orderBy("id").toPandas().pred for n in (20_000, 500))
    assert many.to_numpy() == pytest.approx(one.to_numpy(), abs=1e-6)


def test_a_branch_counts_few_rows_more_than_once(monkeypatch):
    """Each split takes a few extreme rows off, so the largest node is about as large at every depth."""
    n, counted, count = 20_000, [], np.bincount
    codes = np.maximum(np.arange(n) // 20, n // 20 - 60) - (n // 20 - 60)
    x, rest = np.stack([codes, np.zeros(n)]).astype(np.uint8), 1.2 ** codes
    monkeypatch.setattr(np, "bincount", lambda v, *more, **named: counted.append(len(v)) or count(v, *more, **named))
    grow = boosters._branch({0: Limits(min_leaf=20, max_leaves=50)}, {(0, 0): 0}, {0: np.array([True, True])})
    tree = grow(((0, 0), [((0, 0), x, rest)]))
    assert (tree.feature >= 0).sum() == 49 and sum(counted) < 10 * n
    ends = count(Tree(*[tree[name] for name in Tree.FIELDS]).leaves(x.T))
    assert ends[ends > 0].tolist() == tree.rows[tree.feature < 0].tolist()


def test_best_round_waits_for_patience():
    assert trees.best_round([3.0, 2.0, 2.0, 2.5, 1.0], 3) == (4, False)
    assert trees.best_round([3.0, 2.0, 2.0, 2.5, 1.0], 2) == (1, True)
    assert trees.best_round([], 2) == (0, False)


def test_split_counts_match_saved_trees(spark, tmp_path):
    df = _planted(spark, n=800)
    params = trees.BoostingParams(rounds=4, rate=0.1, max_depth=3, col_fraction=0.75)
    fs = ["f0", "f1", "f2", "f3"]
    m = trees.fit_boosting(df, fs, params)
    m.save(str(tmp_path / "gb"))
    nodes = trees.tree_nodes(spark, str(tmp_path / "gb"))
    split = {r.feature: r.importance for r in trees.node_importance(nodes, fs, "GB", "split").collect()}
    assert split == pytest.approx(m.importance)
    assert sum(split.values()) == nodes.count()
    gain = {r.feature: r.importance for r in trees.node_importance(nodes, fs, "GB", "gain").collect()}
    assert all(v >= 0 for v in gain.values())
    assert all(gain[f] == 0 for f in fs if split[f] == 0)


def test_forest_importances_are_normalized(spark):
    df = _planted(spark, n=600)
    m = trees.random_forest(df, ["f0", "f1", "f2", "f3"], num_trees=10, test=df)
    assert sum(m.importance.values()) == pytest.approx(1.0, abs=1e-9)
    assert max(m.importance, key=m.importance.get) == "f2"
    assert np.isfinite(m.info["test_mse"])
