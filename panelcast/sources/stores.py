"""Tables that runs leave behind: metrics, drawdown log, net-value curves,
importances, predictions and the prepared panel.

Replacement is per model through dynamic partition overwrite: a write
replaces the partitions of the models it holds and leaves other models'
partitions alone. Logs append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from panelcast.operators.importance import wide_matrix
from panelcast.sources.columnar import write_feather
from panelcast.sources.panel import quoted

METRICS_SCHEMA = StructType([StructField("model", StringType()), StructField("r2_oos", DoubleType())])
CURVE_SCHEMA = StructType([
    StructField("model", StringType()), StructField("type", StringType()),
    StructField("date", DateType()), StructField("net_value", DoubleType()),
])
DRAWDOWN_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("model", StringType()),
    StructField("per", DoubleType()), StructField("type", StringType()),
    StructField("max_drawdown", DoubleType()),
])
IMPORTANCE_SCHEMA = StructType([
    StructField("model", StringType()), StructField("feature", StringType()),
    StructField("importance", DoubleType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by this module (empty when nothing is stored)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(schema.fieldNames())


def replace_partitions(df: DataFrame, path: str, by: str = "model") -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(by).parquet(path))


def append_partitioned(df: DataFrame, path: str, by: str) -> None:
    df.write.mode("append").partitionBy(by).parquet(path)


# Metrics -------------------------------------------------------------------

def write_metrics(metrics: DataFrame, path: str) -> None:
    """Replace each written model's R2; other models keep their rows."""
    replace_partitions(metrics.select("model", "r2_oos"), path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, METRICS_SCHEMA)


# Drawdown log --------------------------------------------------------------

def append_drawdowns(rows: DataFrame, path: str) -> None:
    """Append ``(run_id, model, per, type, max_drawdown)`` rows; never overwrites."""
    append_partitioned(rows.select(DRAWDOWN_SCHEMA.fieldNames()), path, "per")


def read_drawdowns(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, DRAWDOWN_SCHEMA)


# Net-value curves ----------------------------------------------------------

def curves_from_store(store: DataFrame) -> DataFrame:
    """Stored curves in long form with ``date`` as a calendar date."""
    return store.select("model", "type", F.to_date("date").alias("date"),
                        F.col("net_value").cast("double").alias("net_value"))


def write_curves(curves: DataFrame, path: str) -> None:
    """Replace the written models' curves in the store at ``path``."""
    replace_partitions(curves.select("model", "type", "date", "net_value"), path)


def read_curves(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, CURVE_SCHEMA)


def models_in_order(df: DataFrame) -> list[str]:
    """Model names in the order they first appear in a stored table (its
    files in path order, rows in file order); one name per model reaches
    the driver."""
    pos = df.select("model", F.monotonically_increasing_id().alias("_pos"))
    firsts = pos.groupBy("model").agg(F.min("_pos").alias("_pos")).collect()
    return [r["model"] for r in sorted(firsts, key=lambda r: r["_pos"])]


def curve_wide_view(curves: DataFrame, models: list[str] | None = None,
                    after: str | None = None) -> DataFrame:
    """One row per (date, type) present for any model, a column per model
    (in order of first appearance unless given)."""
    if models is None:
        models = models_in_order(curves)
    if after is not None:
        curves = curves.where(F.col("date") > F.lit(after).cast("date"))
    return (curves.groupBy("date", "type").pivot("model", list(models))
            .agg(F.first("net_value", ignorenulls=True)))


def export_curves_feather(curves: DataFrame, folder: str, models: list[str] | None = None) -> DataFrame:
    """Write the wide curve view as one Feather file (it has one row per
    date and leg, a calendar-sized table)."""
    wide = curve_wide_view(curves, models).orderBy("date", "type")
    write_feather(wide.coalesce(1), folder)
    return wide


# Importances ---------------------------------------------------------------

def write_importance_store(long: DataFrame, path: str) -> None:
    replace_partitions(long.select("model", "feature", "importance"), path)


def read_importance_store(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, IMPORTANCE_SCHEMA)


def six_decimals(c):
    """Text with exactly six decimals, rounded half away from zero; 0.0 is
    added so that a rounded negative zero prints without a sign."""
    return F.format_string("%.6f", F.round(c, 6) + F.lit(0.0))


def importance_text_matrix(long: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Feature-by-model text matrix, six decimals, 0 where a model lacks a
    feature; models in order of first appearance unless given."""
    wide = wide_matrix(long, models=models or models_in_order(long), fill=0.0)
    cols = [c for c in wide.columns if c != "feature"]
    return wide.select("feature", *[six_decimals(F.col(quoted(c))).alias(c) for c in cols])


def export_text_matrix(matrix: DataFrame, folder: str, order: list | None = None) -> None:
    """One CSV file with a header row (the matrix is feature-by-model sized)."""
    out = matrix.repartition(1)
    out = out.sortWithinPartitions(*order) if order else out
    writer = out.write.mode("errorifexists").option("header", True)
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    writer.options(**keep_spaces).csv(folder)


# Predictions and the prepared panel ---------------------------------------

def write_predictions(preds: DataFrame, path: str) -> None:
    """Replace the written models' predictions."""
    replace_partitions(preds.select("model", "id", "date", "ret_next", "pred"), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_split_table(df: DataFrame, path: str) -> DataFrame:
    """Write partitioned by split and read back with the same columns."""
    df.write.mode("errorifexists").partitionBy("split").parquet(path)
    return df.sparkSession.read.parquet(path).select(df.columns)
