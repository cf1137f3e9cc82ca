"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FAN_OUT = 10  # bits: cells that one task adds up at the middle level


def running_totals(df: DataFrame, group: str, cell: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the earlier rows of the ``group``.

    Rows are ordered by ``cell``, a whole number, and within a cell by
    ``order``, which must make the order total. A cell should hold a few
    hundred rows. Totals are formed per cell, per 1024 cells and per group, so
    that no task sees more than its cell's rows or a short list of totals.
    """
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda w: F.coalesce(F.sum("_sum").over(before(w)), F.lit(0))
    cells = df.groupBy(group, cell).agg(F.sum(value).alias("_sum"))
    cells = cells.withColumn("_block", F.shiftright(cell, _FAN_OUT))
    blocks = cells.groupBy(group, "_block").agg(F.sum("_sum").alias("_sum"))
    blocks = blocks.select(group, "_block", earlier(Window.partitionBy(group).orderBy("_block")).alias("_blocks"))
    cells = cells.withColumn("_cells", earlier(Window.partitionBy(group, "_block").orderBy(cell)))
    offsets = cells.join(blocks, [group, "_block"]).select(group, cell, (F.col("_blocks") + F.col("_cells")).alias("_offset"))
    inside = before(Window.partitionBy(group, cell).orderBy(*order))
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, [group, cell])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_offset", "_inside")
    )
