"""Readers and writers: columnar files, dates, forecast keys and forecast sets."""

import datetime as dt

import pyarrow as pa
import pyarrow.feather as feather
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from panelcast.functions.dates import parse_iso_date
from panelcast.operators.forecasts import forecast_keys
from panelcast.sources.columnar import read_columnar, write_feather
from panelcast.sources.forecasts import NoForecastSet, forecast_set

SCHEMA = StructType([StructField("id", LongType()), StructField("date", TimestampNTZType()),
                     StructField("x", DoubleType())])


def _table(ids, xs):
    return pa.table({"id": pa.array(ids, pa.int64()),
                     "date": pa.array([dt.datetime(2020, 1, 31)] * len(ids), pa.timestamp("us")),
                     "x": pa.array(xs, pa.float64()), "extra": pa.array(["e"] * len(ids))})


def test_feather_files_read_in_parallel(spark, tmp_path):
    folder = tmp_path / "delivered"
    folder.mkdir()
    t1 = _table([1, 2, 2], [1.0, float("nan"), 3.0])
    feather.write_feather(t1, str(folder / "a.feather"), chunksize=1)
    feather.write_feather(_table([4], [None]), str(folder / "b.feather"))
    df = read_columnar(spark, str(folder), SCHEMA)
    assert df.rdd.getNumPartitions() == 4
    rows = sorted(((r.id, r.x) for r in df.collect()), key=lambda t: (t[0], t[1] is None, t[1] or 0.0))
    assert rows == [(1, 1.0), (2, 3.0), (2, None), (4, None)]
    assert df.columns == ["id", "date", "x"]


def test_new_factor_columns_are_kept(spark, root, tmp_path):
    from panelcast.operators.panel import feature_names
    from panelcast.sources.panel import clean_panel

    panel = spark.read.parquet(f"{root}/sf0.001/factor_panel.parquet")
    panel.withColumn("new.factor", F.lit(1)).withColumn("note", F.lit("x")).write.parquet(str(tmp_path / "panel"))
    clean = clean_panel(spark, str(tmp_path / "panel"))
    assert "new.factor" in feature_names(clean.columns) and "note" not in clean.columns
    assert clean.agg(F.min("`new.factor`")).first()[0] == 1.0


def test_macro_csv_columns_are_found_by_name(spark, tmp_path):
    from panelcast.sources.macro import MACRO_SERIES, read_macro_series

    names = ["date", *reversed(MACRO_SERIES)]
    values = ["2020-01-31", *map(str, range(len(MACRO_SERIES), 0, -1))]
    (tmp_path / "macro.csv").write_text(",".join(names) + "\n" + ",".join(values) + "\n")
    row = read_macro_series(spark, str(tmp_path / "macro.csv"), fmt="csv").first()
    assert [row[c] for c in MACRO_SERIES] == [float(i + 1) for i in range(len(MACRO_SERIES))]


def test_text_matrix_keeps_spaces_and_dots_in_names(spark, tmp_path):
    from panelcast.operators.importance import merge_importance
    from panelcast.sources.stores import export_text_matrix, importance_text_matrix

    long = spark.createDataFrame([("v1.2", " Size ", 1.0), ("v1.2", "Size", 2.0), ("B", "Size", 3.0)],
                                 "model string, feature string, importance double")
    merged = merge_importance(long.where("model = 'B'"), long.where("model <> 'B'"))
    assert {tuple(r) for r in merged.collect()} == {("v1.2", " Size ", 1.0), ("v1.2", "Size", 2.0),
                                                    ("B", "Size", 3.0), ("B", " Size ", 0.0)}
    export_text_matrix(importance_text_matrix(merged, ["B", "v1.2"]), str(tmp_path / "out"), ["feature"])
    lines = next((tmp_path / "out").glob("*.csv")).read_text().splitlines()
    assert lines == ["feature,B,v1.2", " Size ,0.000000,1.000000", "Size,3.000000,2.000000"]


def test_missing_declared_column_fails(spark, tmp_path):
    path = tmp_path / "bad.feather"
    feather.write_feather(pa.table({"id": pa.array([1], pa.int64())}), str(path))
    with pytest.raises(Exception, match="missing declared columns"):
        read_columnar(spark, str(path), SCHEMA).collect()


def test_feather_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(i, dt.datetime(2021, 1, 29), float(i)) for i in range(50)], SCHEMA).repartition(3)
    out = str(tmp_path / "export")
    write_feather(df, out)
    back = read_columnar(spark, out, SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_parse_dates_rejects_other_text(spark):
    ok = spark.createDataFrame([(" 2020-01-31 ",)], "d string").select(parse_iso_date(F.col("d")).alias("d"))
    assert ok.first().d == dt.date(2020, 1, 31)
    bad = spark.createDataFrame([("31/01/2020",)], "d string").select(parse_iso_date(F.col("d")))
    with pytest.raises(Exception):
        bad.collect()


def test_forecast_keys_drop_null_parts_and_fail_on_impossible_dates(spark):
    schema = "model string, stock long, year long, month string, day string, pred double"
    raw = spark.createDataFrame([("m", 1, 2020, "03", "31", 0.1), ("m", 1, 2020, " 4", None, 0.2),
                                 ("m", 2, 2020, "04", "30", float("nan"))], schema)
    got = sorted((r.stock, r.date, r.pred) for r in forecast_keys(raw).collect())
    assert got == [(1, dt.date(2020, 3, 31), 0.1), (2, dt.date(2020, 4, 30), None)]
    bad = spark.createDataFrame([("m", 1, 2020, "02", "30", 0.1)], schema)
    with pytest.raises(Exception):
        forecast_keys(bad).collect()


def test_forecast_set_must_exist(spark):
    raw = spark.createDataFrame([("a", 1)], "model string, stock long")
    assert forecast_set(raw, "a").count() == 1
    with pytest.raises(NoForecastSet):
        forecast_set(raw, "b")


def test_macro_csv_and_bad_dates(spark, tmp_path):
    from panelcast.sources.macro import MACRO_SERIES, read_macro_series

    good = tmp_path / "macro.csv"
    good.write_text("date," + ",".join(MACRO_SERIES) + "\n"
                    + "2020-01-31," + ",".join(["0.5"] * len(MACRO_SERIES)) + "\n"
                    + "2020-01-31," + ",".join(["NaN"] + ["1.5"] * (len(MACRO_SERIES) - 1)) + "\n")
    rows = read_macro_series(spark, str(good), fmt="csv").collect()
    assert [r.date for r in rows] == [dt.date(2020, 1, 31)] * 2
    assert sorted((r.infl_factor is None) for r in rows) == [False, True]
    bad = tmp_path / "bad.csv"
    bad.write_text("date," + ",".join(MACRO_SERIES) + "\n" + "Jan 2020," + ",".join(["0.5"] * len(MACRO_SERIES)) + "\n")
    with pytest.raises(Exception):
        read_macro_series(spark, str(bad), fmt="csv").collect()


def test_importance_matrix_from_csv(spark, tmp_path):
    from panelcast.sources.forecasts import read_importance_matrix

    path = tmp_path / "imp.csv"
    path.write_text(",m1,m2\n Size ,1.5,\nbm_factor,-2,0\n")
    got = sorted((r.model, r.feature, r.importance) for r in read_importance_matrix(spark, str(path)).collect()
                 if r.importance is not None)
    assert got == [("m1", " Size ", 1.5), ("m1", "bm_factor", -2.0), ("m2", "bm_factor", 0.0)]
    assert read_importance_matrix(spark, str(path)).count() == 4
