"""Operators on small rows built here, with the results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.functions.cleaning import sanitize, sanitize_scaled
from panelcast.functions.huber import huber
from panelcast.operators import importance as imp
from panelcast.operators import panel as ops
from panelcast.operators import portfolio as pf
from panelcast.operators.ranking import rank_by_sort, row_number_by_sort
from panelcast.sources import stores as io

D = dt.date


def month_end(i: int) -> dt.date:
    y, m = divmod(i, 12)
    first_next = dt.date(2000 + y + (m + 1) // 12, (m + 1) % 12 + 1, 1)
    return first_next - dt.timedelta(days=1)


def test_label_is_next_row_whatever_the_gap(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 31), 0.01), (1, D(2020, 2, 29), 0.02), (1, D(2020, 4, 30), 0.03)],
                               "id long, date date, ret_c2c double")
    out = ops.next_return_label(df).orderBy("date").collect()
    assert [r.ret_next for r in out] == [0.02, 0.03, None]
    assert [r.ret_next for r in sanitize(ops.next_return_label(df)).orderBy("date").collect()] == [0.02, 0.03, 0.0]


def test_sanitize_values(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),), (None,), (2.0,)], "x double")
    assert [r.x for r in sanitize(df).collect()] == [0.001, 0.001, 0.0, 0.0, 2.0]
    assert [r.x for r in sanitize_scaled(df).collect()] == [0.001, 0.001, 0.0001, 0.0001, 2.0]


def test_rebalance_outcomes(spark):
    # 24 training dates; entities with 8, 9, 10, 12, 13 and 24 rows
    rows = []
    for eid, n in [(8, 8), (9, 9), (10, 10), (12, 12), (13, 13), (24, 24)]:
        rows += [(eid, month_end(i), 0.0) for i in range(n)]
    train = spark.createDataFrame(rows, "id long, date date, ret_c2c double")
    t = ops.period_count(train)
    assert t == 24
    out = ops.rebalance_train(train, t)
    counts = {r.id: r["count"] for r in out.groupBy("id").count().collect()}
    assert counts == {9: 12, 10: 8, 13: 13, 24: 24}
    repeats = {r.id: (r.n, r.r, r.kept) for r in ops.history_repeats(ops.history_counts(train), t).collect()}
    assert repeats == {9: (9, 2, 6), 10: (10, 2, 4), 12: (12, 2, 0), 13: (13, 1, 13), 24: (24, 1, 24)}
    # an entity with r >= 2 keeps its first rows by date, each copied r times
    nine = out.where("id = 9").groupBy("date").agg(F.collect_set("copy_no").alias("c")).orderBy("date").collect()
    assert [r.date for r in nine] == [month_end(i) for i in range(6)]
    assert all(sorted(r.c) == [1, 2] for r in nine)


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([("train", 1.0), ("train", 2.0), ("test", 3.0)], "split string, x double")
    out = [r.x for r in ops.standardize(df, ["x"]).orderBy("x").collect()]
    assert out == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [r.x for r in ops.standardize(const, ["x"]).collect()] == [0.0, 0.0]


def _cross_section(spark, n):
    rows = [("m", i, i + 1000, D(2021, 1, 29), float(i % 37) / 7.0 + i * 1e-6, 0.01) for i in range(n)]
    return spark.createDataFrame(rows, "model string, id long, stock long, date date, pred double, y double")


@pytest.mark.parametrize("n,per,long_n,short_n", [(209, 0.1, 209, 0), (210, 0.1, 21, 21), (100, 0.29, 28, 28)])
def test_portfolio_legs(spark, n, per, long_n, short_n):
    w = pf.portfolio_weights(_cross_section(spark, n), per=per).collect()
    longs = [r for r in w if r.long_weight > 0]
    shorts = [r for r in w if r.short_weight < 0]
    assert (len(longs), len(shorts)) == (long_n, short_n)
    assert sum(r.long_weight for r in w) == pytest.approx(1.0)
    assert sum(r.short_weight for r in w) == pytest.approx(-1.0 if short_n else 0.0)
    if short_n:
        top = sorted(w, key=lambda r: (r.pred, r.id))[-long_n:]
        assert {r.id for r in top} == {r.id for r in longs}


def test_null_forecasts_rank_last(spark):
    rows = [("m", i, i, D(2021, 1, 29), None if i < 5 else float(i), 0.0) for i in range(250)]
    df = spark.createDataFrame(rows, "model string, id long, stock long, date date, pred double, y double")
    w = {r.id: r.long_weight for r in pf.portfolio_weights(df).collect()}
    assert all(w[i] > 0 for i in range(5))


def test_net_value_and_drawdown(spark):
    rows = [("m", "long", month_end(i), r) for i, r in enumerate([-0.1, 0.2, -0.25, 0.1])]
    rows += [("k", "long", month_end(i), r) for i, r in enumerate([-0.5, 0.1])]
    legs = spark.createDataFrame(rows, "model string, type string, date date, leg_return double")
    curves = pf.net_value(legs)
    m = [r.net_value for r in curves.where("model = 'm'").orderBy("date").collect()]
    assert m == pytest.approx([0.9, 1.08, 0.81, 0.891])
    worst = {r.model: r.max_drawdown for r in pf.max_drawdown(pf.drawdown(curves)).collect()}
    assert worst["m"] == pytest.approx(0.25)
    assert worst["k"] == pytest.approx(0.0)


def test_importance_shares(spark):
    rows = [("A", "f1", 2.0), ("A", "f2", -1.0), ("A", "f3", 1.0), ("B", "f1", 0.0), ("B", "f2", 3.0),
            ("B", "f3", 1.0), ("C", "f1", 0.0), ("C", "f2", 0.0), ("C", "f3", 0.0)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    shares = {(r.model, r.feature): r.share for r in imp.importance_share(df).collect()}
    assert [shares[("A", f)] for f in ("f1", "f2", "f3")] == pytest.approx([50, 25, 25])
    assert [shares[("B", f)] for f in ("f1", "f2", "f3")] == pytest.approx([0, 75, 25])
    assert all(shares[("C", f)] is None for f in ("f1", "f2", "f3"))
    overall = {r.feature: r.overall for r in imp.overall_importance(imp.importance_share(df)).collect()}
    assert overall == pytest.approx({"f1": 50.0, "f2": 100.0, "f3": 50.0})
    ranks = {r.feature: r["rank"] for r in imp.importance_ranking(imp.overall_importance(imp.importance_share(df))).collect()}
    assert ranks == {"f2": 1, "f1": 2, "f3": 2}


def test_huber(spark):
    df = spark.createDataFrame([(0.5,), (-2.0,)], "x double")
    assert [r.h for r in df.select(huber(F.col("x"), 1.0).alias("h")).collect()] == [0.25, 3.0]


def test_merge_keeps_first_importances(spark):
    store = spark.createDataFrame([("OLS", "a", 1.0), ("OLS", "b", 2.0)], "model string, feature string, importance double")
    first = spark.createDataFrame([("X", "a", 5.0), ("X", "c", None)], "model string, feature string, importance double")
    again = spark.createDataFrame([("X", "a", 9.0)], "model string, feature string, importance double")
    merged = imp.merge_importance(store, first)
    got = {(r.model, r.feature): r.importance for r in merged.collect()}
    assert got == {("OLS", "a"): 1.0, ("OLS", "b"): 2.0, ("OLS", "c"): 0.0,
                   ("X", "a"): 5.0, ("X", "b"): 0.0, ("X", "c"): 0.0}
    twice = {(r.model, r.feature): r.importance for r in imp.merge_importance(merged, again).collect()}
    assert twice == got


def test_curve_store_replaces_rerun_models(spark, tmp_path):
    path = str(tmp_path / "curves")
    schema = "model string, type string, date date, net_value double"
    io.write_curves(spark.createDataFrame([("A", "long", D(2021, 1, 29), 1.1), ("B", "long", D(2021, 1, 29), None)],
                                          schema), path)
    io.write_curves(spark.createDataFrame([("A", "long", D(2021, 2, 26), 1.3)], schema), path)
    got = sorted(tuple(r) for r in io.read_curves(spark, path).collect())
    assert got == [("A", "long", D(2021, 2, 26), 1.3), ("B", "long", D(2021, 1, 29), None)]


def test_metrics_table_replaces_per_model(spark, tmp_path):
    path = str(tmp_path / "metrics")
    io.write_metrics(spark.createDataFrame([("A", 0.1), ("B", 0.2)], "model string, r2_oos double"), path)
    io.write_metrics(spark.createDataFrame([("A", 0.5)], "model string, r2_oos double"), path)
    assert sorted(tuple(r) for r in io.read_metrics(spark, path).collect()) == [("A", 0.5), ("B", 0.2)]


def test_row_number_by_sort_with_a_hot_group(spark):
    # one group holds a third of the rows, spread over many partitions
    n = 6000
    rows = [(0 if i % 3 == 0 else i % 97, float((i * 7919) % 1000), i) for i in range(n)]
    df = spark.createDataFrame(rows, "g long, v double, k long").repartition(17)
    ours = row_number_by_sort(df, [F.col("v").asc(), F.col("k").asc()], groups=("g",), name="rn", size_name="n")
    window = Window.partitionBy("g").orderBy("v", "k")
    expected = df.withColumn("rn", F.row_number().over(window)).withColumn("n", F.count("*").over(Window.partitionBy("g")))
    assert sorted(tuple(r) for r in ours.collect()) == sorted(tuple(r) for r in expected.collect())
    overall = row_number_by_sort(df, [F.col("k").asc()], name="pos")
    assert sorted(r.pos for r in overall.collect()) == list(range(1, n + 1))


def test_rank_with_ties(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 5.0), ("c", 3.0), ("d", 1.0)], "feature string, overall double")
    ranks = {r.feature: r["rank"] for r in rank_by_sort(df, "overall").collect()}
    assert ranks == {"b": 1, "a": 2, "c": 2, "d": 4}


def test_finite_check_fails_on_bad_values(spark):
    df = spark.createDataFrame([("train", 1.0), ("test", float("nan"))], "split string, x double")
    with pytest.raises(ops.NonFiniteValues):
        ops.finite_check(df, ["x"])
    counts = {(r.split, r.column): r.bad for r in ops.finite_counts(df, ["x"]).collect()}
    assert counts == {("train", "x"): 0, ("test", "x"): 1}


def test_math_matches_double_arithmetic():
    # k = floor(per * n) in doubles: 0.29 * 100 is just below 29
    assert math.floor(0.29 * 100) == 28
