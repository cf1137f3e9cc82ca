"""Monthly macro series: a small table keyed by date, delivered as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelcast.functions.cleaning import nan_to_null
from panelcast.functions.dates import parse_iso_date, to_calendar_date

# Series of the delivered macro file, in delivery order; the ones whose name
# contains "factor" become model features.
MACRO_SERIES = [
    "infl_factor", "tbl_factor", "tms_factor", "dfy_factor", "svar_factor", "ntis_factor",
    "m2_yoy", "cpi_index",
]

MACRO_CSV_SCHEMA = StructType(
    [StructField("date", StringType())] + [StructField(c, DoubleType()) for c in MACRO_SERIES]
)


def read_macro_series(spark: SparkSession, path: str, fmt: str = "parquet",
                      schema: StructType = MACRO_CSV_SCHEMA) -> DataFrame:
    """Macro rows as delivered: ``date`` parsed strictly, NaN as null.

    Repeated dates are kept, since a revised print must multiply the panel
    rows of its month when joined. A date that does not parse fails the job.
    CSV columns are found by their header names, whatever their order.
    """
    if fmt == "csv":
        text = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
        if missing := [n for n in schema.names if n not in text.columns]:
            raise ValueError(f"macro series lacks {missing}")
        raw = text.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    else:
        raw = spark.read.parquet(path)
        if "date" not in raw.columns:
            raise ValueError("macro series lacks a date column")
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if f.name == "date":
            c = to_calendar_date(c, f.dataType)
        elif isinstance(f.dataType, DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return raw.select(cols)


def parsed_dates(macro_raw: DataFrame) -> DataFrame:
    """Each macro row's date text next to its parsed date."""
    return macro_raw.select(F.col("date").alias("date_text"), parse_iso_date(F.col("date")).alias("date"))
