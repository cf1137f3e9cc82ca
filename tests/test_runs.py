"""Runs that share a store, and runs with different options."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import panel as ops
from panelcast.operators.panel import end_date_filter, next_return_label
from panelcast.plans import jobs_forecasts, jobs_models, jobs_runs
from panelcast.plans.common import PanelConfig, prepared_panels, raw_clean_panel, stages
from panelcast.plans.evaluate import evaluate_delivery
from panelcast.plans.stores import Stores
from panelcast.sources import stores as io
from panelcast.sources.columnar import write_feather
from panelcast.sources.forecasts import NoForecastSet, delivery_folder


def test_a_repeated_run_only_adds_drawdowns(spark, root, tmp_path):
    data_dir, stores = f"{root}/sf0.001", Stores(str(tmp_path / "stores"))
    jobs_forecasts.evaluate_forecasts(spark, data_dir, stores)
    seen = []
    for _ in range(2):
        jobs_models.train_evaluate(spark, data_dir, "OLS", stores)
        seen.append({r.model: r.asDict() for r in jobs_runs.store_summary(spark, stores).collect()})
    first, second = seen
    assert set(first) == {"OLS", "Lasso", "LGB", "attn_base", "attn_sparse", "attn_decomp"}
    assert (first["OLS"]["drawdown_rows"], second["OLS"]["drawdown_rows"]) == (2, 4)
    assert first["Lasso"]["r2_oos"] is None and first["Lasso"]["curve_rows"] == 0
    first["OLS"]["drawdown_rows"] = 4
    for model, row in first.items():
        assert second[model] == {k: pytest.approx(v) if isinstance(v, float) else v for k, v in row.items()}


def test_drawdown_log_keeps_earlier_runs(spark, root, tmp_path):
    stores = Stores(str(tmp_path / "stores"))
    runs = [jobs_forecasts.drawdown_log_append(spark, f"{root}/sf0.001", stores).count() for _ in range(2)]
    assert runs == [6, 6] and io.read_drawdowns(spark, stores.drawdowns).count() == 12


def test_options_change_only_what_they_should(spark, root):
    rows = jobs_runs.run_option_grid(spark, f"{root}/sf0.001", split_dates=("2020-03-31",)).collect()
    got = {(r.epsilon, r.per): r for r in rows}
    assert len(got) == 4
    for epsilon in (1.35, 2.0):
        a, b = got[epsilon, 0.1], got[epsilon, 0.2]
        assert (a.train_loss, a.r2_oos) == (b.train_loss, b.r2_oos)
    assert got[2.0, 0.1].train_loss >= got[1.35, 0.1].train_loss - 1e-6


def test_first_year_of_the_walk_equals_one_fit(spark, root):
    data = f"{root}/sf0.01"
    got = {(r.model, str(r.split_date)): r for r in jobs_runs.walk_forward_evaluate(spark, data, threshold=0).collect()}
    assert len(got) == 6
    for name, job in (("OLS", jobs_models.ols), ("OLS3", jobs_models.ols3)):
        rows = job(spark, data).where("date <= '2021-03-31'").toPandas()
        year = got[name, "2020-03-31"]
        assert year.test_rows == len(rows)
        assert year.r2_oos == pytest.approx(1 - ((rows.ret_next - rows.pred) ** 2).sum() / (rows.ret_next**2).sum(), abs=1e-9)
        assert year.short_net_value != 1.0


def test_next_month_picks_weigh_the_best_and_worst(spark, root):
    rows = jobs_runs.next_month_picks(spark, f"{root}/sf0.01", threshold=0).toPandas().sort_values("pred")
    assert rows.date.nunique() == 1 and str(rows.date.iloc[0]) == "2023-03-31"
    assert (rows["rank"] == rows.pred.rank(ascending=False, method="min")).all()
    k = len(rows) // 10
    assert rows.long_weight.tolist() == pytest.approx([0] * (len(rows) - k) + [1 / k] * k)
    assert rows.short_weight.tolist() == pytest.approx([-1 / k] * k + [0] * (len(rows) - k))


def test_factor_correlations_equal_average_ranks(spark, root):
    data = f"{root}/sf0.001"
    panel = next_return_label(end_date_filter(raw_clean_panel(spark, data), "2023-03-31")).toPandas()
    for r in jobs_runs.factor_rank_correlation(spark, data).collect():
        months = []
        for _, month in panel[[r.feature, "ret_next", "date"]].dropna().groupby("date"):
            ranks = month[[r.feature, "ret_next"]].rank()
            if (ranks.nunique() > 1).all():
                months.append(ranks.corr().iloc[0, 1])
        assert r.months == len(months)
        assert r.mean_corr == pytest.approx(np.mean(months))
        assert r.t_stat == pytest.approx(np.mean(months) / (np.std(months, ddof=1) / len(months) ** 0.5))


def _deliver(spark, data, root, name, files):
    """A made-up delivery of one model's forecasts and importances."""
    rows = spark.read.parquet(f"{data}/ext_forecasts.parquet").where("model = 'attn_base'").drop("model")
    write_feather(rows.repartition(files), f"{root}/{name}")
    with open(f"{root}/{name}/importance.csv", "w") as f:
        f.write("feature,attn_base\n b ,-2\na,1.5\nB,2\nc,\n")


def test_delivery_does_not_depend_on_its_files(spark, root, tmp_path):
    data = f"{root}/sf0.01"
    id_map, panel = spark.read.parquet(f"{data}/id_map.parquet"), raw_clean_panel(spark, data)
    want = jobs_forecasts.r2_oos(spark, data).where("model = 'attn_base'").first().r2_oos
    for files in (1, 4):
        (tmp_path / str(files)).mkdir()
        _deliver(spark, data, tmp_path / str(files), "attn_base_2023", files)
        stores = Stores(str(tmp_path / f"stores{files}"))
        r = evaluate_delivery(spark, str(tmp_path / str(files)), "attn_base", id_map, panel, stores).first()
        assert (r.model, r.top_feature) == ("attn_base", " b ") and r.r2_oos == pytest.approx(want)
        assert r.forecast_rows == spark.read.parquet(f"{data}/ext_forecasts.parquet").where("model = 'attn_base'").count()
        stored = jobs_runs.store_summary(spark, stores).first()
        assert (stored.long_net_value, stored.drawdown_rows) == (pytest.approx(r.long_net_value), 2)


def test_delivery_needs_one_folder(spark, tmp_path):
    (tmp_path / "attn_a").mkdir()
    (tmp_path / "attn_b").mkdir()
    for model in ("attn", "other"):
        with pytest.raises(NoForecastSet):
            delivery_folder(spark, str(tmp_path), model)


def test_reloaded_models_forecast_the_same(spark, root):
    rows = jobs_runs.model_reload_scoring(spark, f"{root}/sf0.001", ["OLS3", "PLS", "LGB"]).collect()
    assert {r.model for r in rows} == {"OLS3", "PLS", "LGB"}
    assert all(r.differing_rows == 0 and r.test_rows == rows[0].test_rows > 0 and np.isfinite(r.r2_oos) for r in rows)


def test_panels_of_several_split_dates_share_the_labelled_panel(spark, root, monkeypatch):
    data_dir, config, labelled = f"{root}/sf0.001", PanelConfig(end_date="2022-12-31"), []
    monkeypatch.setattr(ops, "next_return_label", lambda *a, **b: labelled.append(1) or next_return_label(*a, **b))
    panels = prepared_panels(spark, data_dir, config, jobs_runs.SPLIT_DATES)
    assert len(labelled) == 1
    for split_date, (panel, _) in zip(jobs_runs.SPLIT_DATES, panels):
        alone = stages(spark, data_dir, replace(config, split_date=split_date)).prepared
        totals = [F.count("*"), *[F.sum(F.col(c) * F.hash("id", "date", "split", "copy_no") / 1e9) for c, t in alone.dtypes if t == "double"]]
        assert tuple(panel.agg(*totals).first()) == pytest.approx(tuple(alone.agg(*totals).first()), abs=1e-6)
