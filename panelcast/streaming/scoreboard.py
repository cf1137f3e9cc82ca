"""A scoreboard of outside models that follows their forecasts as they arrive.

Each batch adds the sums of its forecasts to a table partitioned by month and
batch, then only the months it touches are scored again. A batch that runs twice
after a failure replaces its own part, so no row counts twice, and a restarted
stream goes on from its checkpoint. A forecast may arrive in any batch, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.operators.forecasts import forecast_actual_join, forecast_keys, id_mapping_join

_SUMS = "model string, stock long, total double, known long, date date, batch long"
_MONTHS = "model string, forecasts long, sse double, sst double, date date"


def _replace(df: DataFrame, path: str, *parts: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing stored yet
        return spark.createDataFrame([], schema)


def update_scoreboard(raw: DataFrame, batch: int, root: str, id_map: DataFrame, panel: DataFrame, target: str = "ret_c2c") -> None:
    """Add one batch of delivered forecasts to the scoreboard under ``root``."""
    spark = raw.sparkSession
    keyed = forecast_keys(raw).where("stock IS NOT NULL AND date IS NOT NULL")
    sums = keyed.groupBy("model", "stock", "date").agg(F.sum("pred").alias("total"), F.count("pred").alias("known"))
    _replace(sums.withColumn("batch", F.lit(batch)), f"{root}/sums", "date", "batch")
    stored = _read(spark, f"{root}/sums", _SUMS)
    dates = [r.date for r in stored.where(F.col("batch") == batch).select("date").distinct().toLocalIterator()]
    if not dates:
        return
    means = stored.where(F.col("date").isin(dates)).groupBy("model", "stock", "date").agg(
        F.try_divide(F.sum("total"), F.sum("known")).alias("pred"))
    rows = forecast_actual_join(id_mapping_join(means, id_map), panel.where(F.col("date").isin(dates)), [target])
    y, pred = F.col(target), F.col("pred")
    months = rows.where(y.isNotNull()).groupBy("model", "date").agg(
        F.count(pred).alias("forecasts"), F.coalesce(F.sum((y - pred) ** 2), F.lit(0.0)).alias("sse"), F.sum(y * y).alias("sst"))
    _replace(months, f"{root}/months", "date")


def scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Per model and month the forecasts scored, the month's R2 and the R2 of all
    months up to it. Both are null where all actual returns are 0."""
    so_far = Window.partitionBy("model").orderBy("date")
    r2 = lambda sse, sst: 1 - F.try_divide(sse, F.nullif(sst, F.lit(0.0)))
    return _read(spark, f"{root}/months", _MONTHS).select(
        "model", "date", "forecasts", r2(F.col("sse"), F.col("sst")).alias("r2_month"),
        r2(F.sum("sse").over(so_far), F.sum("sst").over(so_far)).alias("r2_to_date"))


def follow_forecasts(arriving: DataFrame, root: str, id_map: DataFrame, panel: DataFrame, target: str = "ret_c2c"):
    """Start a query that scores the stream ``arriving`` until it has read all that is there."""
    update = lambda rows, batch: update_scoreboard(rows, batch, root, id_map, panel, target)
    return arriving.writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start()
