"""Named jobs over factor importances, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import importance as imp
from panelcast.plans.common import run_stores, table
from panelcast.plans.evaluate import merge_importances, score_importances
from panelcast.session import new_run_dir
from panelcast.sources import stores as io
from panelcast.sources.forecasts import read_importance_matrix

HUBER_XI = 1.35


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table(data_dir, "importance_store")).select(
        "model", "feature", F.col("importance").cast("double"))


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_importance_matrix(spark, table(data_dir, "ext_importance"), fmt="parquet")


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.merge_importance(_store(spark, data_dir), _delivered(spark, data_dir))


def importance_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered matrix in long form."""
    return _delivered(spark, data_dir)


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.feature_union(_store(spark, data_dir),
                             spark.read.parquet(table(data_dir, "ext_importance")))


def importance_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store after merging the delivered matrix (twice, to show it settles);
    the merged store is written and exported as text."""
    stores = run_stores(spark, "importance_merge")
    stores.seed_importance(spark, _store(spark, data_dir))
    merge_importances(stores, _delivered(spark, data_dir))
    merge_importances(stores, _delivered(spark, data_dir))
    return io.read_importance_store(spark, stores.importance)


def importance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.importance_share(_merged(spark, data_dir)).select("model", "feature", "share")


def overall_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.overall_importance(imp.importance_share(_merged(spark, data_dir)))


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    overall = imp.overall_importance(imp.importance_share(_merged(spark, data_dir)))
    return imp.importance_ranking(overall).select("feature", "overall", "rank")


def importance_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares, overall and rank per (model, feature); exported sorted by overall."""
    stores = run_stores(spark, "importance_scoring")
    return score_importances(stores, _merged(spark, data_dir))


def importance_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.importance_zscore(_merged(spark, data_dir)).select("model", "feature", "z")


def huber_transform(spark: SparkSession, data_dir: str, xi: float = HUBER_XI) -> DataFrame:
    return imp.huber_importance(_store(spark, data_dir), xi).select("model", "feature", "h")


def importance_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored importances as a six-decimal text matrix, written as one CSV
    file with a header and read back."""
    out = new_run_dir(spark, "importance_csv_sink")
    matrix = io.importance_text_matrix(_store(spark, data_dir))
    io.export_text_matrix(matrix, out, ["feature"])
    schema = ", ".join(f"`{c}` string" for c in matrix.columns)
    return spark.read.schema(schema).option("header", True).csv(out)


# The same results in SQL (DuckDB) ------------------------------------------
# Store and delivered matrix merged, then shares, overall scores and ranks.

IMPORTANCE_STAGES_SQL = """WITH
store AS (SELECT model, feature, CAST(importance AS DOUBLE) AS importance FROM importance_store),
delivered AS (
  SELECT 'attn_base' AS model, feature, attn_base AS importance FROM ext_importance
  UNION ALL SELECT 'attn_sparse', feature, attn_sparse FROM ext_importance
  UNION ALL SELECT 'attn_decomp', feature, attn_decomp FROM ext_importance),
added AS (SELECT model, feature, CAST(importance AS DOUBLE) AS importance FROM delivered
          WHERE model NOT IN (SELECT DISTINCT model FROM store)),
combined AS (SELECT * FROM store UNION ALL SELECT * FROM added),
models AS (SELECT DISTINCT model FROM combined),
features AS (SELECT DISTINCT feature FROM combined),
merged AS (
  SELECT m.model, f.feature, coalesce(c.importance, 0.0) AS importance
  FROM models m CROSS JOIN features f LEFT JOIN combined c ON c.model = m.model AND c.feature = f.feature),
shares AS (
  SELECT *, 100.0 * abs(importance) / nullif(sum(abs(importance)) OVER (PARTITION BY model), 0.0) AS share
  FROM merged),
overall AS (SELECT feature, coalesce(sum(share), 0.0) AS overall FROM shares GROUP BY feature),
ranked AS (SELECT feature, overall, CAST(rank() OVER (ORDER BY overall DESC) AS INTEGER) AS rank FROM overall)
"""

IMPORTANCE_CSV_SCAN_SQL = IMPORTANCE_STAGES_SQL + \
    "SELECT model, feature, CAST(importance AS DOUBLE) AS importance FROM delivered"
FEATURE_UNION_SQL = "SELECT feature FROM importance_store UNION SELECT feature FROM ext_importance"
IMPORTANCE_MERGE_SQL = IMPORTANCE_STAGES_SQL + "SELECT model, feature, importance FROM merged"
IMPORTANCE_SHARE_SQL = IMPORTANCE_STAGES_SQL + "SELECT model, feature, share FROM shares"
OVERALL_IMPORTANCE_SQL = IMPORTANCE_STAGES_SQL + "SELECT feature, overall FROM overall"
IMPORTANCE_RANKING_SQL = IMPORTANCE_STAGES_SQL + "SELECT feature, overall, rank FROM ranked"
IMPORTANCE_SCORING_SQL = IMPORTANCE_STAGES_SQL + """SELECT s.model, s.feature, s.share, r.overall, r.rank
FROM shares s JOIN ranked r USING (feature)"""
IMPORTANCE_ZSCORE_SQL = IMPORTANCE_STAGES_SQL + """SELECT model, feature,
  (abs(importance) - avg(abs(importance)) OVER (PARTITION BY model))
    / nullif(stddev_samp(abs(importance)) OVER (PARTITION BY model), 0.0) AS z
FROM merged"""
HUBER_TRANSFORM_SQL = """SELECT model, feature,
  CASE WHEN abs(importance) <= 1.35 THEN importance * importance
       ELSE 2 * 1.35 * abs(importance) - 1.35 * 1.35 END AS h
FROM importance_store"""
IMPORTANCE_CSV_SINK_SQL = """WITH s AS (SELECT model, feature, CAST(importance AS DOUBLE) AS v FROM importance_store)
SELECT feature,
  printf('%.6f', round(coalesce(max(CASE WHEN model = 'OLS' THEN v END), 0.0), 6) + 0.0) AS OLS,
  printf('%.6f', round(coalesce(max(CASE WHEN model = 'Lasso' THEN v END), 0.0), 6) + 0.0) AS Lasso,
  printf('%.6f', round(coalesce(max(CASE WHEN model = 'attn_base' THEN v END), 0.0), 6) + 0.0) AS attn_base,
  printf('%.6f', round(coalesce(max(CASE WHEN model = 'LGB' THEN v END), 0.0), 6) + 0.0) AS LGB
FROM s GROUP BY feature"""
