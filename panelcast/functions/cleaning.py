"""Column expressions for missing and non-finite values.

Spark keeps NaN as a number that sorts above every other value and
propagates through sums, while the workload treats it as missing, so every
source turns NaN into null first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from panelcast.functions.names import column

# Replacement values of the cleaning steps: infinities become 0.001 and
# missing values 0 before scaling; after scaling missing values become 0.0001.
INF_FILL = 0.001
MISSING_FILL = 0.0
SCALED_MISSING_FILL = 0.0001

_POS_INF = float("inf")
_NEG_INF = float("-inf")


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def is_infinite(c: Column) -> Column:
    return c.isin(_POS_INF, _NEG_INF)


def is_bad(c: Column) -> Column:
    """True for null, NaN and both infinities."""
    return c.isNull() | F.isnan(c) | is_infinite(c)


def fill_non_finite(c: Column, inf_value: float, missing_value: float) -> Column:
    """Infinities become ``inf_value``; null and NaN become ``missing_value``."""
    return (
        F.when(is_infinite(c), F.lit(inf_value))
        .when(c.isNull() | F.isnan(c), F.lit(missing_value))
        .otherwise(c)
    )


def nans_to_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    cols = set(double_columns(df) if columns is None else columns)
    return df.select([nan_to_null(column(c)).alias(c) if c in cols else column(c) for c in df.columns])


def sanitize(df: DataFrame, columns: Iterable[str] | None = None,
             inf_value: float = INF_FILL, missing_value: float = MISSING_FILL) -> DataFrame:
    """Replace infinities and missing values in every double column (label included)."""
    cols = set(double_columns(df) if columns is None else columns)
    return df.select([
        fill_non_finite(column(c), inf_value, missing_value).alias(c) if c in cols else column(c)
        for c in df.columns
    ])


def sanitize_scaled(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """The post-scaling pass: missing becomes 0.0001 and infinities 0.001."""
    return sanitize(df, columns, inf_value=INF_FILL, missing_value=SCALED_MISSING_FILL)
