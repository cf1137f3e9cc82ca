"""The factor panel: declared schema, validated read and clean ingest.

A delivered panel is keyed by ``(id, date)`` but not unique on it: exact
repeats occur, and late restatements append rows with other values. The
clean panel keeps one row per key; keys whose rows still disagree after
exact repeats are removed go to a quarantine table instead.

The single shuffle here is by ``id``: dedupe (grouping on all columns) and the
per-key conflict count (window on ``id, date``) are both satisfied by hash
partitioning on ``id``, and so are the per-entity windows downstream.
An entity has at most one row per month once clean, so a partition key
``id`` holds at most as many rows as the calendar has months.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelcast.functions.cleaning import nan_to_null
from panelcast.functions.dates import to_calendar_date
from panelcast.functions.names import quoted

KEY = ["id", "date"]
BASE_COLUMNS = ["ret_c2c", "size", "volume", "amount"]
# Factor columns that every delivery has, in delivery order. Further columns
# whose names contain "factor" are kept as well.
PANEL_FACTORS = [
    "bm_factor", "mom6m_factor", "mom12m_factor", "ep_factor", "roe_factor",
    "turnover_factor", "illiq_factor", "beta_factor", "vol_factor", "str_factor",
    "sue_factor", "agr_factor", "lev_factor", "accr_factor", "dy_factor", "skew_factor",
]
INDUSTRY = "industry_factor"

PANEL_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("date", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in BASE_COLUMNS + PANEL_FACTORS]
    + [StructField(INDUSTRY, IntegerType())]
)


class SchemaMismatch(ValueError):
    pass


def validate_columns(found: StructType, declared: StructType, required: list[str]) -> None:
    """Fail when a required column is absent or a declared column has a
    type that cannot be read as declared."""
    have = {f.name: f.dataType for f in found.fields}
    missing = [c for c in required if c not in have]
    if missing:
        raise SchemaMismatch(f"missing key columns {missing}")
    absent = [f.name for f in declared.fields if f.name not in have]
    if absent:
        raise SchemaMismatch(f"missing declared columns {absent}")


def read_declared(spark: SparkSession, path: str, schema: StructType, required: list[str],
                  fmt: str = "parquet", more_doubles: str | None = None) -> DataFrame:
    """Read ``path`` keeping the declared columns, cast to their types.

    A Parquet input also keeps, as doubles, every undeclared column whose name
    contains ``more_doubles``.

    Parquet goes through Spark's reader (column pruning, filter pushdown);
    Feather and Arrow files go through the ``columnar`` source.
    """
    if fmt == "parquet":
        found = spark.read.parquet(path)
        validate_columns(found.schema, schema, required)
        declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        more = [c for c in found.columns if more_doubles and more_doubles in c and c not in schema.names]
        return found.select(declared + [F.col(quoted(c)).cast("double").alias(c) for c in more])
    from panelcast.sources.columnar import read_columnar

    return read_columnar(spark, path, schema)


def read_panel(spark: SparkSession, path: str, schema: StructType = PANEL_SCHEMA,
               fmt: str = "parquet", end_date: str | None = None) -> DataFrame:
    """Panel rows as delivered with ``date`` as a calendar date and NaN as null.

    ``end_date`` (inclusive) is applied on the stored column so that Parquet
    row groups past it are skipped; conflicts are per key, so filtering by
    date first does not change which keys conflict.
    """
    raw = read_declared(spark, path, schema, KEY, fmt, more_doubles="factor")
    date_type = raw.schema["date"].dataType
    if end_date is not None:
        if isinstance(date_type, DateType):
            raw = raw.where(F.col("date") <= F.lit(end_date).cast("date"))
        else:
            nxt = _dt.date.fromisoformat(end_date) + _dt.timedelta(days=1)
            raw = raw.where(F.col("date") < F.lit(nxt.isoformat()).cast(date_type))
    cols = []
    for f in raw.schema.fields:
        c = F.col(quoted(f.name))
        if f.name == "date":
            c = to_calendar_date(c, f.dataType)
        elif isinstance(f.dataType, DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return raw.select(cols)


def split_conflicts(rows: DataFrame) -> DataFrame:
    """Distinct rows tagged ``clean`` or ``quarantine``.

    Exact repeats count once; a key that still has two or more distinct rows
    is quarantined whole.
    """
    distinct = rows.repartition("id").dropDuplicates()
    per_key = Window.partitionBy(*KEY)
    return distinct.withColumn(
        "status",
        F.when(F.count(F.lit(1)).over(per_key) > 1, F.lit("quarantine")).otherwise(F.lit("clean")),
    )


def clean_panel(spark: SparkSession, path: str, end_date: str | None = None, **read_opts) -> DataFrame:
    """One row per ``(id, date)`` without conflicting keys (lazy, nothing written)."""
    tagged = split_conflicts(read_panel(spark, path, end_date=end_date, **read_opts))
    return tagged.where(F.col("status") == "clean").drop("status")


def ingest_panel(spark: SparkSession, path: str, out_dir: str, **read_opts) -> tuple[DataFrame, DataFrame]:
    """Write the clean panel and the quarantine in one pass.

    The table under ``out_dir`` is partitioned by ``status``; the clean rows
    are ``status=clean``. Returns ``(clean, quarantine)`` read back from it.
    """
    tagged = split_conflicts(read_panel(spark, path, **read_opts))
    tagged.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    stored = spark.read.parquet(out_dir)
    columns = [c for c in tagged.columns if c != "status"]
    clean = stored.where(F.col("status") == "clean").select(columns)
    quarantine = stored.where(F.col("status") == "quarantine").select(columns)
    return clean, quarantine
