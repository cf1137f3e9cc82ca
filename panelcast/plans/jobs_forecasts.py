"""Named jobs over outside forecasts, the backtest and the curve and metric
stores, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import forecasts as fc
from panelcast.operators import metrics as mt
from panelcast.operators import portfolio as pf
from panelcast.plans.common import raw_clean_panel, run_stores, table
from panelcast.plans.evaluate import aligned_forecasts, drawdown_rows, evaluate_forecasts as evaluate_plan
from panelcast.plans.evaluate import run_backtest
from panelcast.plans.jobs_panel import CLEAN_PANEL_SQL
from panelcast.plans.stores import Stores
from panelcast.session import ensure_checkpoint_dir, new_run_dir
from panelcast.sources import stores as io
from panelcast.sources.forecasts import forecast_set, read_importance_matrix

TARGET = "ret_c2c"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table(data_dir, "ext_forecasts"))


def _id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table(data_dir, "id_map"))


def _aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned_forecasts(_raw(spark, data_dir), _id_map(spark, data_dir), raw_clean_panel(spark, data_dir),
                             [TARGET, "size"])


def forecast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_keys(_raw(spark, data_dir)).select("model", "stock", "date", "pred")


def forecast_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_mean(fc.forecast_keys(_raw(spark, data_dir)))


def id_mapping_join(spark: SparkSession, data_dir: str) -> DataFrame:
    mean = fc.forecast_mean(fc.forecast_keys(_raw(spark, data_dir)))
    return fc.id_mapping_join(mean, _id_map(spark, data_dir)).select("model", "stock", "id", "date", "pred")


def forecast_actual_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aligned(spark, data_dir).select("model", "stock", "id", "date", "pred", TARGET, "size")


def r2_oos(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.r2_oos(_aligned(spark, data_dir), TARGET)


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.forecast_error(_aligned(spark, data_dir), TARGET).select("model", "n", "mse", "rmse")


def evaluate_forecasts(spark: SparkSession, data_dir: str, stores: Stores | None = None,
                       per: float = pf.PER) -> DataFrame:
    """R2 per outside model; metrics, curves, drawdowns and importances are
    stored, next to those of earlier runs when ``stores`` is given."""
    stores = stores or run_stores(spark, "evaluate_forecasts")
    delivered = read_importance_matrix(spark, table(data_dir, "ext_importance"), fmt="parquet")
    stores.seed_importance(spark, spark.read.parquet(table(data_dir, "importance_store")))
    stores.seed_curves(spark, spark.read.parquet(table(data_dir, "curve_store")))
    scored = evaluate_plan(_raw(spark, data_dir), _id_map(spark, data_dir), raw_clean_panel(spark, data_dir),
                           stores, delivered, target=TARGET, per=per)
    return io.read_metrics(spark, stores.metrics).join(scored.select("model"), "model", "left_semi")


def portfolio_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    w = pf.portfolio_weights(_aligned(spark, data_dir))
    return w.select("model", "stock", "date", "long_weight", "short_weight")


def _leg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.leg_returns(pf.portfolio_weights(_aligned(spark, data_dir)), TARGET)


def leg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _leg_returns(spark, data_dir).select("model", "date", "long_return", "short_return")


def leg_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.leg_union(_leg_returns(spark, data_dir))


def net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.net_value(pf.leg_union(_leg_returns(spark, data_dir))).select("model", "type", "date", "net_value")


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    curves = pf.net_value(pf.leg_union(_leg_returns(spark, data_dir)))
    return pf.drawdown(curves).select("model", "type", "date", "drawdown")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    curves = pf.net_value(pf.leg_union(_leg_returns(spark, data_dir)))
    return pf.max_drawdown(pf.drawdown(curves))


def backtest(spark: SparkSession, data_dir: str, stores: Stores | None = None, per: float = pf.PER) -> DataFrame:
    """Curves per outside model; drawdowns appended to the log."""
    stores = stores or run_stores(spark, "backtest")
    return run_backtest(_aligned(spark, data_dir), TARGET, stores, per=per)


def drawdown_log_append(spark: SparkSession, data_dir: str, stores: Stores | None = None) -> DataFrame:
    """This run's rows, appended to the drawdown log in ``stores`` (a new one
    when none is given)."""
    stores = stores or run_stores(spark, "drawdown_log_append")
    run_id = uuid.uuid4().hex
    curves = pf.backtest_curves(_aligned(spark, data_dir), TARGET)
    rows = drawdown_rows(curves, pf.PER, run_id)
    io.append_drawdowns(rows, stores.drawdowns)
    return io.read_drawdowns(spark, stores.drawdowns).where(F.col("run_id") == run_id)


def drawdown_log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs appended to an empty log, read back."""
    stores = run_stores(spark, "drawdown_log_sink")
    curves = pf.backtest_curves(_aligned(spark, data_dir), TARGET)
    for _ in range(2):
        io.append_drawdowns(drawdown_rows(curves, pf.PER, uuid.uuid4().hex), stores.drawdowns)
    return io.read_drawdowns(spark, stores.drawdowns)


def metric_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics table after two writes: a first run (each R2 shifted, as
    if an older value) and the current run, which replaces it."""
    stores = run_stores(spark, "metric_sink")
    ensure_checkpoint_dir(spark)
    metrics = mt.r2_oos(_aligned(spark, data_dir), TARGET).checkpoint(eager=True)
    io.write_metrics(metrics.withColumn("r2_oos", F.col("r2_oos") - F.lit(1.0)), stores.metrics)
    io.write_metrics(metrics, stores.metrics)
    return io.read_metrics(spark, stores.metrics)


def forecast_dir_scan(spark: SparkSession, data_dir: str, model: str = "attn_base") -> DataFrame:
    """Rows of one outside model's forecast set; no match fails."""
    return forecast_set(_raw(spark, data_dir), model).select("model", "stock", "year", "month", "day", "pred")


def _stored_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.curves_from_store(spark.read.parquet(table(data_dir, "curve_store")))


def net_value_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curve store after merging this run's outside-model curves."""
    stores = run_stores(spark, "net_value_upsert")
    stores.seed_curves(spark, spark.read.parquet(table(data_dir, "curve_store")))
    run_backtest(_aligned(spark, data_dir), TARGET, stores)
    return io.read_curves(spark, stores.curves)


def net_value_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored curves written by model and exported wide; the store read back."""
    path = new_run_dir(spark, "net_value_sink")
    curves = _stored_curves(spark, data_dir)
    io.write_curves(curves, f"{path}/net_value")
    back = io.read_curves(spark, f"{path}/net_value")
    io.export_curves_feather(back, f"{path}/wide")
    return back


def net_value_report(spark: SparkSession, data_dir: str, split_date: str = "2020-03-31",
                     models: list[str] | None = None) -> DataFrame:
    """Chart data: (date, type) after the split with a column per model."""
    return io.curve_wide_view(_stored_curves(spark, data_dir), models, after=split_date)


# The same results in SQL (DuckDB) ------------------------------------------
# Outside forecasts aligned with the clean panel, then the backtest, stated
# over the delivered tables.

_CLEAN = CLEAN_PANEL_SQL

ALIGNED_STAGES_SQL = f"""WITH {_CLEAN},
keyed AS (
  SELECT model, stock,
         make_date(CAST(trim(CAST(year AS VARCHAR)) AS INTEGER), CAST(trim(month) AS INTEGER),
                   CAST(trim(day) AS INTEGER)) AS date,
         CASE WHEN isnan(pred) THEN NULL ELSE pred END AS pred
  FROM ext_forecasts WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
mean AS (SELECT model, stock, date, avg(pred) AS pred FROM keyed GROUP BY model, stock, date),
mapped AS (SELECT m.model, m.stock, i.id, m.date, m.pred FROM mean m LEFT JOIN id_map i ON i.source_id = m.stock),
aligned AS (SELECT a.*, c.ret_c2c, c.size FROM mapped a LEFT JOIN clean c ON a.id = c.id AND a.date = c.date)"""


def portfolio_stages_sql(rows: str) -> str:
    """Weights, legs, curves and drawdowns of the forecasts in ``rows``."""
    return f"""ranked AS (
  SELECT *, count(*) OVER (PARTITION BY model, date) AS n,
         row_number() OVER (PARTITION BY model, date ORDER BY pred ASC NULLS LAST, id ASC NULLS LAST, stock) AS rn
  FROM {rows}),
weights AS (
  SELECT *,
         CASE WHEN floor(0.1 * n) > 20 THEN CASE WHEN rn > n - floor(0.1 * n) THEN 1.0 / floor(0.1 * n) ELSE 0.0 END
              ELSE 1.0 / n END AS long_weight,
         CASE WHEN floor(0.1 * n) > 20 AND rn <= floor(0.1 * n) THEN -1.0 / floor(0.1 * n) ELSE 0.0 END AS short_weight
  FROM ranked),
legs AS (
  SELECT model, date, coalesce(sum(long_weight * ret_c2c), 0.0) AS long_return,
         coalesce(sum(short_weight * ret_c2c), 0.0) AS short_return
  FROM weights GROUP BY model, date),
stacked AS (
  SELECT model, 'long' AS type, date, long_return AS leg_return FROM legs
  UNION ALL SELECT model, 'short' AS type, date, short_return AS leg_return FROM legs),
curves AS (
  SELECT *, product(1.0 + leg_return) OVER (PARTITION BY model, type ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_value FROM stacked),
drawdowns AS (
  SELECT *, (max(net_value) OVER w - net_value) / nullif(max(net_value) OVER w, 0.0) AS drawdown
  FROM curves WINDOW w AS (PARTITION BY model, type ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""


FORECAST_STAGES_SQL = f"{ALIGNED_STAGES_SQL},\n{portfolio_stages_sql('aligned')}"

FORECAST_KEYS_SQL = FORECAST_STAGES_SQL + "SELECT model, stock, date, pred FROM keyed"
FORECAST_MEAN_SQL = FORECAST_STAGES_SQL + "SELECT model, stock, date, pred FROM mean"
ID_MAPPING_JOIN_SQL = FORECAST_STAGES_SQL + "SELECT model, stock, id, date, pred FROM mapped"
FORECAST_ACTUAL_JOIN_SQL = FORECAST_STAGES_SQL + "SELECT model, stock, id, date, pred, ret_c2c, size FROM aligned"
R2_OOS_SQL = FORECAST_STAGES_SQL + """SELECT model,
  1.0 - sum(CASE WHEN ret_c2c IS NOT NULL AND pred IS NOT NULL THEN (ret_c2c - pred) ^ 2 END)
        / nullif(sum(ret_c2c ^ 2), 0.0) AS r2_oos
FROM aligned GROUP BY model"""
EVALUATE_FORECASTS_SQL = R2_OOS_SQL
METRIC_SINK_SQL = R2_OOS_SQL
FORECAST_ERROR_SQL = FORECAST_STAGES_SQL + """SELECT model, count(*) AS n, avg((ret_c2c - pred) ^ 2) AS mse,
  sqrt(avg((ret_c2c - pred) ^ 2)) AS rmse
FROM aligned WHERE ret_c2c IS NOT NULL AND pred IS NOT NULL GROUP BY model"""
PORTFOLIO_WEIGHTS_SQL = FORECAST_STAGES_SQL + "SELECT model, stock, date, long_weight, short_weight FROM weights"
LEG_RETURNS_SQL = FORECAST_STAGES_SQL + "SELECT model, date, long_return, short_return FROM legs"
LEG_UNION_SQL = FORECAST_STAGES_SQL + "SELECT model, type, date, leg_return FROM stacked"
NET_VALUE_SQL = FORECAST_STAGES_SQL + "SELECT model, type, date, net_value FROM curves"
BACKTEST_SQL = NET_VALUE_SQL
DRAWDOWN_SQL = FORECAST_STAGES_SQL + "SELECT model, type, date, drawdown FROM drawdowns"
MAX_DRAWDOWN_SQL = FORECAST_STAGES_SQL + \
    "SELECT model, type, max(drawdown) AS max_drawdown FROM drawdowns GROUP BY model, type"
FORECAST_DIR_SCAN_SQL = "SELECT model, stock, year, month, day, pred FROM ext_forecasts WHERE model = 'attn_base'"
STORED_CURVES_SQL = "SELECT model, type, CAST(date AS DATE) AS date, net_value FROM curve_store"
NET_VALUE_SINK_SQL = STORED_CURVES_SQL
NET_VALUE_UPSERT_SQL = FORECAST_STAGES_SQL + """SELECT model, type, CAST(date AS DATE) AS date, net_value
FROM curve_store WHERE model NOT IN (SELECT DISTINCT model FROM curves)
UNION ALL SELECT model, type, date, net_value FROM curves"""
NET_VALUE_REPORT_SQL = """SELECT CAST(date AS DATE) AS date, type,
  max(CASE WHEN model = 'OLS' THEN net_value END) AS OLS,
  max(CASE WHEN model = 'LGB' THEN net_value END) AS LGB,
  max(CASE WHEN model = 'attn_base' THEN net_value END) AS attn_base
FROM curve_store WHERE CAST(date AS DATE) > DATE '2020-03-31' GROUP BY 1, 2"""
