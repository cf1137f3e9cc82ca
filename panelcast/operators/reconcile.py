"""Which delivered forecasts can be scored against the panel, and which can't.

Every delivered row gets one status, so that the counts of a model's rows add
up to its delivery. Forecasts that are missing are listed beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.forecasts import forecast_actual_join, id_mapping_join
from panelcast.session import broadcast_if_small

USABLE, MISSING = "usable", "missing"
#: In the order in which they are tested; the last one counts panel rows.
STATUSES = ["bad_date", "no_pred", "unknown_code", "off_calendar", "no_panel_row", USABLE, MISSING]


def lenient_date(year: Column, month: Column, day: Column) -> Column:
    """The date made of three whole numbers or their texts; null if there is none."""
    def part(c: Column) -> Column:
        text = c.cast("string")
        return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), F.regexp_replace(text, r"\s", "").try_cast("int"))

    return F.format_string("%04d-%02d-%02d", part(year), part(month), part(day)).try_cast("date")


def forecast_status(raw: DataFrame, id_map: DataFrame, panel: DataFrame) -> DataFrame:
    """``raw`` with ``id``, ``date`` and the first ``status`` that fits each row."""
    held = panel.select("id", "date").withColumn("held", F.lit(True))
    calendar = panel.select(F.col("date").alias("_month")).distinct()
    dated = raw.withColumn("date", lenient_date(F.col("year"), F.col("month"), F.col("day")))
    rows = forecast_actual_join(id_mapping_join(dated, id_map), held, ["held"])
    rows = rows.join(broadcast_if_small(calendar), F.col("date") == F.col("_month"), "left")
    pred = F.col("pred").cast("double")
    tests = [F.col("date").isNull(), pred.isNull() | F.isnan(pred) | (F.abs(pred) == float("inf")),
             F.col("id").isNull(), F.col("_month").isNull(), F.col("held").isNull()]
    status = F.coalesce(*[F.when(test, F.lit(name)) for test, name in zip(tests, STATUSES)], F.lit(USABLE))
    return rows.withColumn("status", status).select(*raw.columns, "id", "date", "status")


def missing_forecasts(stamped: DataFrame, panel: DataFrame) -> DataFrame:
    """``(model, id, date)`` of panel rows without a usable forecast, on the dates
    for which the model has one at all."""
    usable = stamped.where(F.col("status") == USABLE).select("model", "id", "date").distinct()
    dates = broadcast_if_small(usable.select("model", "date").distinct())
    return panel.select("id", "date").join(dates, "date").join(usable, ["model", "id", "date"], "left_anti").select("model", "id", "date")


def status_counts(stamped: DataFrame, missing: DataFrame) -> DataFrame:
    """Rows and distinct entities per model and status, with a row for every status."""
    counts = lambda rows, entity: rows.groupBy("model", "status").agg(
        F.count("*").alias("row_count"), F.countDistinct(entity).alias("entities"))
    found = counts(stamped, "stock").unionByName(counts(missing.withColumn("status", F.lit(MISSING)), "id"))
    every = stamped.select("model").distinct().withColumn("status", F.explode(F.array(*map(F.lit, STATUSES))))
    return every.join(found, ["model", "status"], "left").na.fill(0, ["row_count", "entities"])
