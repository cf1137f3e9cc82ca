"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["factor_panel", "macro_series", "ext_forecasts", "id_map", "ext_importance",
          "importance_store", "curve_store"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v + 0.0, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows, digits: int) -> list:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(spark_df, con, sql: str, digits: int = 7) -> None:
    cols = spark_df.columns
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    rel = con.sql(sql)
    want_cols = [c.lower() for c in rel.columns]
    assert sorted(want_cols) == sorted(c.lower() for c in cols), (want_cols, cols)
    order = [want_cols.index(c.lower()) for c in cols]
    want = normalized([tuple(r[i] for i in order) for r in rel.fetchall()], digits)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    bad = [(a, b) for a, b in zip(got, want) if a != b]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
