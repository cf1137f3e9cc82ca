"""Delivered forecast sets and importance matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.importance import matrix_to_long
from panelcast.sources.columnar import read_columnar


class NoForecastSet(LookupError):
    pass


def forecast_set(forecasts: DataFrame, model: str) -> DataFrame:
    """Rows of the named outside model, unchanged.

    The filter on ``model`` reaches the Parquet scan (and prunes partitions
    when the forecasts are stored by model). A name matching nothing fails.
    """
    rows = forecasts.where(F.col("model") == F.lit(model))
    if rows.limit(1).count() == 0:
        raise NoForecastSet(f"no forecast set for model {model!r}")
    return rows


def read_importance_matrix(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """A feature-by-model matrix whose first column names the feature, in
    long form ``(model, feature, importance)``.

    CSV values are read as text and cast to double; feature names keep their
    case and white space.
    """
    if fmt == "csv":
        matrix = (spark.read.option("header", True).option("inferSchema", False)
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                  .csv(path))
    else:
        matrix = spark.read.parquet(path)
    return matrix_to_long(matrix)


DELIVERY_SCHEMA = "stock bigint, year bigint, month string, day string, pred double"


def delivery_folder(spark: SparkSession, root: str, model: str) -> str:
    """The folder under ``root`` whose name contains the model's name.

    Fails if there is none or more than one. Folders are listed through Spark,
    so ``root`` can be in any store that it reads.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    found = sorted(str(f.getPath()) for f in listed if f.isDirectory() and model in f.getPath().getName())
    if len(found) != 1:
        raise NoForecastSet(f"{len(found)} delivery folders for model {model!r} under {root}")
    return found[0]


def read_delivery(spark: SparkSession, root: str, model: str) -> tuple[DataFrame, DataFrame]:
    """One model's delivery: its forecasts, from all columnar files of its folder, and
    its importances in long form, from the CSV file beside them."""
    folder = delivery_folder(spark, root, model)
    forecasts = read_columnar(spark, folder, DELIVERY_SCHEMA, ignore=".csv").withColumn("model", F.lit(model))
    importances = read_importance_matrix(spark, f"{folder}/*.csv").where(F.col("model") == model)
    return forecasts, importances
