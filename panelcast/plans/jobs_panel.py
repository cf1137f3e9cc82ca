"""Named jobs of panel ingest and preparation, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the delivered tables as ``<name>.parquet``. Jobs that
write do so under a fresh folder of the session's output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from panelcast.functions.dates import to_calendar_date
from panelcast.operators import panel as ops
from panelcast.plans.common import prepared_panel, stages, table
from panelcast.plans.prepare import PanelConfig
from panelcast.session import new_run_dir
from panelcast.sources.columnar import read_columnar
from panelcast.sources.macro import MACRO_SERIES, parsed_dates, read_macro_series
from panelcast.sources.panel import BASE_COLUMNS, PANEL_FACTORS, ingest_panel
from panelcast.sources.stores import write_split_table


def panel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel: one row per (id, date), NaN as null, exact repeats once,
    conflicting keys quarantined; written with the quarantine."""
    clean, _ = ingest_panel(spark, table(data_dir, "factor_panel"), new_run_dir(spark, "panel_ingest"))
    return clean


def macro_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro rows as delivered with parsed dates."""
    return read_macro_series(spark, table(data_dir, "macro_series"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each macro row's date text and parsed date.

    Panel dates are read as well: text that is not a date, in either table,
    fails the job.
    """
    panel = spark.read.parquet(table(data_dir, "factor_panel")).select("date")
    panel.agg(F.max(to_calendar_date(F.col("date"), panel.schema["date"].dataType))).first()
    return parsed_dates(spark.read.parquet(table(data_dir, "macro_series")))


FEATHER_DEMO_SCHEMA = StructType([
    StructField("id", LongType()), StructField("date", TimestampNTZType()),
    StructField("ret_c2c", DoubleType()), StructField("bm_factor", DoubleType()),
])


def feather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the delivered panel files to a Parquet table with a declared
    schema through the parallel columnar reader; read back the result."""
    out = new_run_dir(spark, "feather_ingest")
    read_columnar(spark, table(data_dir, "factor_panel"), FEATHER_DEMO_SCHEMA).write.parquet(out)
    return spark.read.parquet(out)


def end_date_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).filtered.select("id", "date", "ret_c2c")


def next_return_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).labelled.select("id", "date", "ret_c2c", "ret_next")


def macro_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).joined.select("id", "date", "ret_next", "infl_factor", "tbl_factor", "m2_yoy")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).tagged.select("id", "date", "split")


def period_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stages(spark, data_dir).period_count
    return spark.createDataFrame([(t,)], "t bigint")


def min_history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages(spark, data_dir)
    return ops.history_counts(st.train, st.config.min_history).select("id", "n")


def history_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).history.select("id", "n", "r", "kept")


def history_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).rebalanced.select("id", "date", "copy_no")


def panel_order(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages(spark, data_dir)
    return ops.panel_order(st.rebalanced).select("id", "date", "position")


def sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).cleaned.select("id", "date", "ret_next", "bm_factor", "ep_factor",
                                                  "illiq_factor")


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    names = stages(spark, data_dir).features
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string")


def three_factor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).cleaned.select("id", "date", "copy_no", *ops.THREE_FACTORS)


def split_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).cleaned.select("id", "date", "split", "copy_no")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).scaled.select("id", "date", "copy_no", "bm_factor", "size")


def sanitize_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).prepared.select("id", "date", "copy_no", "bm_factor")


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared panel, written partitioned by split and checked finite."""
    prepared, _ = prepared_panel(spark, data_dir)
    return prepared


def train_only_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared panel with scaling statistics from train rows only, so that
    no test value reaches the training data."""
    return prepared_panel(spark, data_dir, PanelConfig(scale_on_train_only=True))[0]


def finite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, features = prepared_panel(spark, data_dir)
    return ops.finite_check(prepared, features + ["ret_next"]).select("split", "column", "bad")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, features = prepared_panel(spark, data_dir)
    return ops.design_matrix(prepared, features)


def prepared_panel_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, unscaled rows with all columns, written by split and read back."""
    cleaned = stages(spark, data_dir).cleaned
    back = write_split_table(cleaned, new_run_dir(spark, "prepared_panel_sink"))
    return back.select("id", "date", "split", "copy_no", "ret_c2c", "ret_next", "bm_factor", "m2_yoy")



# The same results in SQL (DuckDB) ------------------------------------------
# The same results stated declaratively over the delivered tables, used by the
# tests to check the Spark jobs. Views are named after the tables.

def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _fill(c: str, inf: str, missing: str) -> str:
    return f"CASE WHEN isinf({c}) THEN {inf} WHEN {c} IS NULL OR isnan({c}) THEN {missing} ELSE {c} END AS {c}"


_PANEL_DOUBLES = list(BASE_COLUMNS) + list(PANEL_FACTORS)
_MACRO_SERIES = list(MACRO_SERIES)
_FEATURES = [c for c in _PANEL_DOUBLES if c.endswith("_factor")] + _MACRO_SERIES[:6] + ["size", "volume", "amount"]
_STACKED_DOUBLES = _PANEL_DOUBLES + ["ret_next"] + _MACRO_SERIES

CLEAN_PANEL_SQL = f"""
raw AS (
  SELECT id, CAST(date AS DATE) AS date, {", ".join(_nan_null(c) for c in _PANEL_DOUBLES)}, industry_factor
  FROM factor_panel),
dedup AS (SELECT DISTINCT * FROM raw),
clean AS (SELECT * FROM dedup QUALIFY count(*) OVER (PARTITION BY id, date) = 1)"""

PANEL_STAGES_SQL = f"""WITH {CLEAN_PANEL_SQL},
filtered AS (SELECT * FROM clean WHERE date <= DATE '2023-03-31'),
labelled AS (SELECT *, lead(ret_c2c) OVER (PARTITION BY id ORDER BY date) AS ret_next FROM filtered),
macros AS (
  SELECT CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS date, {", ".join(_nan_null(c) for c in _MACRO_SERIES)}
  FROM macro_series),
joined AS (SELECT l.*, {", ".join("m." + c for c in _MACRO_SERIES)} FROM labelled l LEFT JOIN macros m USING (date)),
tagged AS (SELECT *, CASE WHEN date <= DATE '2020-03-31' THEN 'train' ELSE 'test' END AS split FROM joined),
t AS (SELECT count(DISTINCT date) AS t FROM tagged WHERE split = 'train'),
hist AS (SELECT id, count(*) AS n FROM tagged WHERE split = 'train' GROUP BY id HAVING count(*) >= 9),
rep AS (
  SELECT id, n, greatest(t // n, 1) AS r,
         CASE WHEN greatest(t // n, 1) = 1 THEN n ELSE t % n END AS kept
  FROM hist CROSS JOIN t),
ranked AS (
  SELECT g.*, rep.r, rep.kept,
         row_number() OVER (PARTITION BY g.id ORDER BY g.date, {", ".join(f"g.{c} ASC NULLS FIRST" for c in _MACRO_SERIES)}) AS rn
  FROM tagged g JOIN rep USING (id) WHERE g.split = 'train'),
rebalanced AS (
  SELECT * EXCLUDE (r, kept, rn, k), CAST(k AS INTEGER) AS copy_no
  FROM (SELECT *, unnest(generate_series(1, r)) AS k FROM ranked WHERE rn <= kept)),
stacked AS (SELECT * FROM rebalanced UNION ALL BY NAME SELECT *, 1 AS copy_no FROM tagged WHERE split = 'test'),
cleaned AS (
  SELECT id, date, split, copy_no, {", ".join(_fill(c, "0.001", "0.0") for c in _STACKED_DOUBLES)}
  FROM stacked),
scaled AS (
  SELECT id, date, split, copy_no, ret_next,
         {", ".join(f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in _FEATURES)}
  FROM cleaned),
prepared AS (
  SELECT id, date, split, copy_no, {", ".join(_fill(c, "0.001", "0.0001") for c in ["ret_next"] + _FEATURES)}
  FROM scaled)
"""

MACRO_INGEST_SQL = f"""SELECT CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS date,
  {", ".join(_nan_null(c) for c in _MACRO_SERIES)} FROM macro_series"""
PARSE_DATES_SQL = "SELECT date AS date_text, CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS date FROM macro_series"
PANEL_INGEST_SQL = f"WITH {CLEAN_PANEL_SQL} SELECT * FROM clean"
FEATHER_INGEST_SQL = ("SELECT id, date, CASE WHEN isnan(ret_c2c) THEN NULL ELSE ret_c2c END AS ret_c2c, "
                      "CASE WHEN isnan(bm_factor) THEN NULL ELSE bm_factor END AS bm_factor FROM factor_panel")
END_DATE_FILTER_SQL = PANEL_STAGES_SQL + "SELECT id, date, ret_c2c FROM filtered"
NEXT_RETURN_LABEL_SQL = PANEL_STAGES_SQL + "SELECT id, date, ret_c2c, ret_next FROM labelled"
MACRO_JOIN_SQL = PANEL_STAGES_SQL + "SELECT id, date, ret_next, infl_factor, tbl_factor, m2_yoy FROM joined"
TIME_SPLIT_SQL = PANEL_STAGES_SQL + "SELECT id, date, split FROM tagged"
PERIOD_COUNT_SQL = PANEL_STAGES_SQL + "SELECT t FROM t"
MIN_HISTORY_FILTER_SQL = PANEL_STAGES_SQL + "SELECT id, n FROM hist"
HISTORY_REPEATS_SQL = PANEL_STAGES_SQL + "SELECT id, n, r, kept FROM rep"
HISTORY_REBALANCE_SQL = PANEL_STAGES_SQL + "SELECT id, date, copy_no FROM rebalanced"
PANEL_ORDER_SQL = PANEL_STAGES_SQL + """SELECT id, date,
  row_number() OVER (ORDER BY date, id, copy_no) AS position FROM rebalanced"""
SANITIZE_SQL = PANEL_STAGES_SQL + "SELECT id, date, ret_next, bm_factor, ep_factor, illiq_factor FROM cleaned"
FEATURE_SELECTION_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{c}')" for i, c in enumerate(_FEATURES)) + ") AS f(position, feature)"
THREE_FACTOR_SELECTION_SQL = PANEL_STAGES_SQL + "SELECT id, date, copy_no, size, bm_factor, mom6m_factor FROM cleaned"
SPLIT_UNION_SQL = PANEL_STAGES_SQL + "SELECT id, date, split, copy_no FROM cleaned"
STANDARDIZE_SQL = PANEL_STAGES_SQL + "SELECT id, date, copy_no, bm_factor, size FROM scaled"
SANITIZE_SCALED_SQL = PANEL_STAGES_SQL + "SELECT id, date, copy_no, bm_factor FROM prepared"
PREPARE_PANEL_SQL = PANEL_STAGES_SQL + "SELECT * FROM prepared"
FINITE_CHECK_SQL = PANEL_STAGES_SQL + "SELECT split, name AS \"column\", CAST(0 AS BIGINT) AS bad FROM " \
    "(SELECT DISTINCT split FROM prepared) CROSS JOIN (SELECT unnest([" + ", ".join(
        f"'{c}'" for c in _FEATURES + ["ret_next"]) + "]) AS name)"
PREPARED_PANEL_SINK_SQL = PANEL_STAGES_SQL + \
    "SELECT id, date, split, copy_no, ret_c2c, ret_next, bm_factor, m2_yoy FROM cleaned"
