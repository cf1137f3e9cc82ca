"""End-to-end behaviour: ingest quarantine and the stores a model run updates."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.plans.common import prepared_panel
from panelcast.plans.stores import Stores
from panelcast.plans.train import train_evaluate
from panelcast.sources import stores as io
from panelcast.sources.panel import PANEL_SCHEMA, SchemaMismatch, ingest_panel, read_panel


def _panel_file(path, rows):
    cols = {f.name: [] for f in PANEL_SCHEMA.fields}
    for r in rows:
        for f in PANEL_SCHEMA.fields:
            cols[f.name].append(r.get(f.name, 0.5 if f.name not in ("id", "date", "industry_factor") else None))
    arrays = {
        "id": pa.array(cols["id"], pa.int64()),
        "date": pa.array(cols["date"], pa.timestamp("us")),
        **{n: pa.array(v, pa.float64()) for n, v in cols.items() if n not in ("id", "date", "industry_factor")},
        "industry_factor": pa.array([17] * len(rows), pa.int32()),
    }
    pq.write_table(pa.table(arrays), path)


def test_ingest_dedupes_and_quarantines(spark, tmp_path):
    d = dt.datetime(2020, 1, 31)
    src = str(tmp_path / "panel.parquet")
    _panel_file(src, [
        {"id": 1, "date": d, "ret_c2c": 0.1},
        {"id": 1, "date": d, "ret_c2c": 0.1},                      # exact repeat
        {"id": 2, "date": d, "ret_c2c": 0.1},
        {"id": 2, "date": d, "ret_c2c": 0.2},                      # a restatement that disagrees
        {"id": 3, "date": d, "ret_c2c": 0.3, "bm_factor": float("nan"), "ep_factor": float("-inf")},
    ])
    clean, quarantine = ingest_panel(spark, src, str(tmp_path / "out"))
    got = {r.id: r for r in clean.collect()}
    assert sorted(got) == [1, 3]
    assert got[3].bm_factor is None and got[3].ep_factor == float("-inf")
    assert got[1].date == dt.date(2020, 1, 31)
    assert sorted(r.ret_c2c for r in quarantine.collect()) == [0.1, 0.2]


def test_missing_key_column_fails(spark, tmp_path):
    src = str(tmp_path / "nokey.parquet")
    pq.write_table(pa.table({"date": pa.array([dt.datetime(2020, 1, 31)], pa.timestamp("us"))}), src)
    with pytest.raises(SchemaMismatch):
        read_panel(spark, src)


def test_rerun_replaces_results_but_keeps_first_importances(spark, root, tmp_path):
    data_dir = f"{root}/sf0.001"
    prepared, features = prepared_panel(spark, data_dir)
    stores = Stores(str(tmp_path / "stores"))
    seeded = spark.createDataFrame([("OLS", f, 7.0) for f in features], "model string, feature string, importance double")
    stores.seed_importance(spark, seeded)
    old = spark.createDataFrame([("OLS", "long", dt.date(2000, 1, 31), 2.0)], "model string, type string, date date, net_value double")
    io.write_curves(old, stores.curves)
    first = train_evaluate(prepared, features, "OLS", stores).collect()
    second = train_evaluate(prepared, features, "OLS", stores).collect()
    assert first[0].r2_oos == pytest.approx(second[0].r2_oos)
    metrics = io.read_metrics(spark, stores.metrics).collect()
    assert [(r.model, pytest.approx(r.r2_oos)) for r in metrics] == [("OLS", first[0].r2_oos)]
    kept = io.read_importance_store(spark, stores.importance).where("model = 'OLS'")
    assert {r.importance for r in kept.collect()} == {7.0}
    curves = io.read_curves(spark, stores.curves)
    assert curves.where(F.col("date") == dt.date(2000, 1, 31)).count() == 0
    assert {r.type for r in curves.collect()} == {"long", "short"}
    preds = spark.read.parquet(stores.predictions)
    assert preds.count() == prepared.where("split = 'test'").count()


def test_prepared_panel_follows_a_new_delivery(spark, root, tmp_path):
    from panelcast.plans.jobs_panel import prepare_panel

    source = f"{root}/sf0.001"
    spark.read.parquet(f"{source}/macro_series.parquet").write.parquet(str(tmp_path / "macro_series.parquet"))
    panel = spark.read.parquet(f"{source}/factor_panel.parquet")
    counts = []
    for rows in (panel.where("id % 2 = 0"), panel):
        rows.write.mode("overwrite").parquet(str(tmp_path / "factor_panel.parquet"))
        counts.append(prepare_panel(spark, str(tmp_path)).count())
    assert counts[0] < counts[1]


def test_train_only_scaling_centres_train_rows(spark, root):
    from pyspark.sql import functions as F

    from panelcast.plans.jobs_panel import train_only_scaling

    train = train_only_scaling(spark, f"{root}/sf0.001").where("split = 'train'")
    mean, deviation = train.agg(F.avg("bm_factor"), F.stddev_pop("bm_factor")).first()
    assert abs(mean) < 1e-9 and abs(deviation - 1) < 1e-9


def test_factors_of_any_name_pass_through_preparation(spark, root, tmp_path):
    panel = spark.read.parquet(f"{root}/sf0.001/factor_panel.parquet")
    names = ["odd.dot_factor", "odd'quote_factor", "odd`tick_factor", "infl_factor"]
    panel.select("*", *[(F.col("size") * (i + 2)).alias(n) for i, n in enumerate(names)]).write.parquet(f"{tmp_path}/factor_panel.parquet")
    spark.read.parquet(f"{root}/sf0.001/macro_series.parquet").write.parquet(f"{tmp_path}/macro_series.parquet")
    prepared, features = prepared_panel(spark, str(tmp_path))
    assert {*names[:3], "infl_factor_x", "infl_factor_y"} <= set(features)
    rows = prepared.toPandas()
    for name in [*names[:3], "infl_factor_x"]:
        assert rows[name].tolist() == pytest.approx(rows["size"].tolist(), abs=1e-6)
