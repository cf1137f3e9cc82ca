"""Row numbers within groups without putting a group into one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sorts each group in
a single task, so one hot group (a month holding a third of all forecasts,
say) becomes one straggler task. Here the rows are instead range-partitioned
and sorted on ``(g, o)`` as a whole, which splits a large group across many
tasks, and each row's number is

    rows of its group in earlier partitions + its offset inside its partition + 1.

The per-partition counts form a table with at most
``partitions + groups`` rows; the prefix sums over it are tiny. The sorted,
stamped rows are checkpointed so that the stamps (partition index and
position) stay fixed between the two passes, also when tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import broadcast_if_small, ensure_checkpoint_dir

_LOCAL_BITS = 33


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_number_by_sort(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    name: str = "rn",
    size_name: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group in ``order``.

    ``order`` should make the order total (end with a unique key) for the
    numbers to be deterministic. With ``size_name`` the group's row count is
    added as well. Group values may be null; nulls form their own group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    columns = df.columns
    keys = [F.col(g).asc_nulls_first() for g in groups] + [_as_column(o) for o in order]
    stamped = (
        df.orderBy(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftrightunsigned("_mid", _LOCAL_BITS))
        .withColumn("_loc", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    group_cols = list(groups) if groups else []
    stats = stamped.groupBy(*group_cols, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_loc").alias("_first")
    )
    part = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    before = part.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if size_name:
        stats = stats.withColumn("_size", F.sum("_cnt").over(part))
    stats = stats.drop("_cnt")
    renamed = stats.select(
        [F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)]
        + [F.col(c) for c in stats.columns if c not in group_cols]
    )
    small = broadcast_if_small(renamed)
    cond = [stamped["_pid"] == small["_pid"]] + [
        stamped[g].eqNullSafe(small[f"_g{i}"]) for i, g in enumerate(group_cols)
    ]
    joined = stamped.join(small, cond, "inner")
    out = [stamped[c] for c in columns] + [
        (small["_before"] + stamped["_loc"] - small["_first"] + 1).alias(name)
    ]
    if size_name:
        out.append(small["_size"].alias(size_name))
    return joined.select(out)


def rank_by_sort(
    df: DataFrame,
    value: str,
    descending: bool = True,
    tie_break: Sequence[str] = (),
    groups: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """``rank()`` semantics (ties share the smallest position) on top of
    :func:`row_number_by_sort`; rows equal in ``value`` are listed by
    ``tie_break``."""
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    numbered = row_number_by_sort(df, [v] + [F.col(c).asc_nulls_last() for c in tie_break],
                                  groups=groups, name="_rn")
    firsts = numbered.groupBy(*groups, value).agg(F.min("_rn").alias("_first_rn"))
    small = broadcast_if_small(firsts.select(
        [F.col(c).alias(f"_k{i}") for i, c in enumerate(list(groups) + [value])] + ["_first_rn"]
    ))
    cond = [numbered[c].eqNullSafe(small[f"_k{i}"]) for i, c in enumerate(list(groups) + [value])]
    joined = numbered.join(small, cond, "inner")
    return joined.select([numbered[c] for c in df.columns] + [small["_first_rn"].cast("int").alias(name)])
