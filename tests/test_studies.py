"""Jobs that judge forecasts and models beyond one score."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from panelcast.operators.portfolio import performance
from panelcast.plans import jobs_models
from panelcast.plans import jobs_studies as js
from panelcast.plans.common import prepared_panel, raw_clean_panel
from panelcast.plans.train import split_prepared
from panelcast.streaming.scoreboard import follow_forecasts, scoreboard
from tests.compare import assert_same, duck

PAIRS = [
    (js.forecast_blend, js.FORECAST_BLEND_SQL),
    (js.forecast_reconciliation, js.FORECAST_RECONCILIATION_SQL),
    (js.portfolio_performance, js.PORTFOLIO_PERFORMANCE_SQL),
    (js.live_scoreboard, js.LIVE_SCOREBOARD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, root, scale, job, sql):
    data_dir = f"{root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_reconciliation_writes_what_it_sets_aside(spark, root, tmp_path):
    counts = js.forecast_reconciliation(spark, f"{root}/sf0.01", str(tmp_path / "out")).toPandas()
    rows = counts.groupby("status").row_count.sum()
    aside = spark.read.parquet(str(tmp_path / "out/quarantine")).groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in aside} == {s: n for s, n in rows.items() if n and s not in ("usable", "missing")}
    assert spark.read.parquet(str(tmp_path / "out/missing")).count() == rows["missing"]


def test_scoreboard_counts_no_row_twice(spark, root, tmp_path):
    """Forecasts arrive in files, one by one, with a restart in between and one batch run twice."""
    from panelcast.streaming.scoreboard import update_scoreboard

    data, inbox, board = f"{root}/sf0.001", str(tmp_path / "inbox"), str(tmp_path / "board")
    raw, id_map = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("ext_forecasts", "id_map"))
    panel = raw_clean_panel(spark, data)
    for part in range(3):
        rows = raw.where(F.pmod(F.xxhash64("stock", "pred"), F.lit(3)) == part)
        rows.repartition(2).write.mode("append").parquet(inbox)
        arriving = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        follow_forecasts(arriving, board, id_map, panel).awaitTermination()
    batch = spark.read.parquet(f"{board}/sums").agg(F.max("batch")).first()[0]
    assert batch == 5
    assert_same(scoreboard(spark, board), duck(data), js.LIVE_SCOREBOARD_SQL)
    alone = str(tmp_path / "alone")
    for _ in range(2):
        update_scoreboard(raw, 0, alone, id_map, panel)
    assert_same(scoreboard(spark, alone), duck(data), js.LIVE_SCOREBOARD_SQL)


def test_turnover_counts_entries_and_exits(spark):
    rows = [("m", 1, "2020-01-31", 1.0, 0.0, 0.1), ("m", 2, "2020-02-28", 0.5, -0.5, 0.2), ("m", 1, "2020-02-28", 0.5, 0.0, None),
            ("m", 3, "2020-03-31", 0.0, -1.0, -0.1)]
    frame = spark.createDataFrame(rows, "model string, stock long, date string, long_weight double, short_weight double, y double")
    got = {r.type: r for r in performance(frame, "y").collect()}
    assert {t: r.turnover for t, r in got.items()} == pytest.approx({"long": (1.0 + 1.0) / 2, "short": (0.5 + 1.5) / 2, "spread": (0.5 + 1.5) / 2})
    assert got["spread"].mean_return == pytest.approx(got["long"].mean_return + got["short"].mean_return)
    assert got["long"].break_even_cost == pytest.approx((0.1 + 0.1) / 3)


def test_own_forecasts_meet_the_returns_they_predict(spark, root):
    data = f"{root}/sf0.01"
    got = {(r.model_a, r.model_b): r for r in js.forecast_accuracy_test(spark, data).collect()}
    own = jobs_models.ols(spark, data).toPandas().merge(jobs_models.ols3(spark, data).toPandas(), on=["id", "date", "ret_next"])
    panel = raw_clean_panel(spark, data).where("date <= '2023-03-31'").select("id", "date", "ret_c2c").toPandas().sort_values(["id", "date"])
    panel["next"], panel["y"] = panel.groupby("id").date.shift(-1), panel.groupby("id").ret_c2c.shift(-1)
    rows = own.merge(panel, on=["id", "date"]).dropna(subset=["next", "y"])
    diff = ((rows.y - rows.pred_x) ** 2 - (rows.y - rows.pred_y) ** 2).groupby(rows.next).mean()
    assert (got["OLS", "OLS3"].months, got["OLS", "OLS3"].mean_diff) == (len(diff), pytest.approx(diff.mean()))
    assert len(got) == 10


def test_penalty_is_chosen_before_the_test_months(spark, root):
    rows = js.penalty_validation(spark, f"{root}/sf0.01", alphas=(0.001, 0.01)).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 2
    for r in rows:
        best = min(x.validation_mse for x in rows if x.model == r.model)
        assert r.chosen == (r.validation_mse == best) == (r.r2_oos is not None)


def test_knocked_out_features(spark, root):
    data = f"{root}/sf0.01"
    got = js.knockout_importance(spark, data, ["OLS3", "LGB"]).toPandas()
    prepared, features = prepared_panel(spark, data)
    test = split_prepared(prepared)[1].toPandas()
    three = got[got.model == "OLS3"].set_index("feature")
    used = {"size", "bm_factor", "mom6m_factor"}
    assert set(three.index) == set(features) and set(three.index[three.r2_drop != 0]) == used
    pred = jobs_models.ols3(spark, data).toPandas().merge(test, on=["id", "date"], suffixes=("", "_"))
    x = np.column_stack([pred[sorted(used)], np.ones(len(pred))])
    slope = np.linalg.lstsq(x, pred.pred, rcond=None)[0]
    r2 = lambda p: 1 - ((pred.ret_next - p) ** 2).sum() / (pred.ret_next**2).sum()
    for i, f in enumerate(sorted(used)):
        assert three.r2_drop[f] == pytest.approx(r2(pred.pred) - r2(pred.pred - slope[i] * pred[f]), abs=1e-9)
    assert got.r2_drop.notna().all() and (got[got.model == "LGB"].r2_drop != 0).any()
