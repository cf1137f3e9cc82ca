"""Panel preparation: from the delivered panel and macro series to the
labelled, rebalanced, cleaned and standardized train/test panel.

The order of the steps defines the numbers: the end-date cut comes before
labelling, labelling before the split, and rebalancing and cleaning before
the scaling statistics.

Physical plan: one shuffle by ``id`` (dedupe, conflict count, label and
rebalance windows all reuse it), a broadcast of the calendar-sized macro
table, and two global aggregates (distinct training dates; means and
deviations). The labelled panel is persisted because three jobs read it; it does
not depend on the split date, so preparations for several dates share it.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.cleaning import sanitize, sanitize_scaled
from panelcast.functions.names import column
from panelcast.operators import panel as ops
from panelcast.sources.macro import read_macro_series
from panelcast.sources.panel import INDUSTRY, clean_panel

KEYS = ["id", "date", "split", "copy_no"]


@dataclass(frozen=True)
class PanelConfig:
    """Parameters of panel preparation; defaults follow the original recipe."""

    end_date: str = "2023-03-31"
    split_date: str = "2020-03-31"
    target: str = "ret_next"
    min_history: int = ops.MIN_HISTORY
    three_factor: bool = False
    rebalance: bool = True
    scale_on_train_only: bool = False
    drop_unlabelled: bool = False


@dataclass
class PanelStages:
    """Every intermediate table of panel preparation, built lazily.

    Each property is a DataFrame (or a scalar) that later ones build on; the
    labelled panel is persisted on first use.
    """

    panel: DataFrame
    macros: DataFrame
    config: PanelConfig = field(default_factory=PanelConfig)

    @cached_property
    def filtered(self) -> DataFrame:
        return ops.end_date_filter(self.panel, self.config.end_date)

    @cached_property
    def labelled(self) -> DataFrame:
        return ops.next_return_label(self.filtered, label=self.config.target)

    @cached_property
    def joined(self) -> DataFrame:
        return ops.macro_join(self.labelled, self.macros)

    @cached_property
    def kept(self) -> DataFrame:
        return self.joined.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def macro_columns(self) -> list[str]:
        """The macro series' names after the join, which renames those the panel has too."""
        return self.joined.columns[len(self.labelled.columns):]

    @cached_property
    def tagged(self) -> DataFrame:
        df = ops.time_split(self.kept, self.config.split_date).where(F.col("split").isNotNull())
        if self.config.drop_unlabelled:
            df = df.where(F.col(self.config.target).isNotNull())
        return df

    @cached_property
    def train(self) -> DataFrame:
        return self.tagged.where(F.col("split") == ops.TRAIN)

    @cached_property
    def test(self) -> DataFrame:
        return self.tagged.where(F.col("split") == ops.TEST)

    @cached_property
    def period_count(self) -> int:
        return ops.period_count(self.train)

    @cached_property
    def history(self) -> DataFrame:
        counts = ops.history_counts(self.train, self.config.min_history)
        return ops.history_repeats(counts, self.period_count)

    @cached_property
    def rebalanced(self) -> DataFrame:
        return ops.rebalance_train(
            self.train, self.period_count, tie_columns=self.macro_columns,
            min_history=self.config.min_history, rebalance=self.config.rebalance,
        )

    @cached_property
    def stacked(self) -> DataFrame:
        """Rebalanced train rows and test rows, repeats kept (not yet cleaned)."""
        test = self.test.withColumn("copy_no", F.lit(1))
        return self.rebalanced.unionByName(test)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Infinities to 0.001 and missing to 0 in every double column;
        all columns kept except the industry code."""
        df = self.stacked.drop(INDUSTRY)
        front = KEYS + [c for c in df.columns if c not in KEYS]
        return sanitize(df.select([column(c) for c in front]))

    @cached_property
    def features(self) -> list[str]:
        return ops.feature_names(self.joined.columns, three_factor=self.config.three_factor)

    @cached_property
    def all_features(self) -> list[str]:
        return ops.feature_names(self.joined.columns)

    @cached_property
    def selected(self) -> DataFrame:
        return self.cleaned.select([column(c) for c in KEYS + [self.config.target] + self.features])

    @cached_property
    def scaling_stats(self) -> dict[str, tuple[float, float]]:
        base = self.selected
        if self.config.scale_on_train_only:
            base = base.where(F.col("split") == ops.TRAIN)
        return ops.scaling_stats(base, self.features)

    @cached_property
    def scaled(self) -> DataFrame:
        return ops.standardize(self.selected, self.features, self.scaling_stats)

    @cached_property
    def prepared(self) -> DataFrame:
        return sanitize_scaled(self.scaled, self.features + [self.config.target])

    def split_at(self, split_date: str) -> "PanelStages":
        """The same panel split at another date; both share the persisted rows."""
        other = PanelStages(self.panel, self.macros, replace(self.config, split_date=split_date))
        other.labelled, other.joined, other.kept = self.labelled, self.joined, self.kept
        return other

    def release(self) -> None:
        if "kept" in self.__dict__:
            self.kept.unpersist()


def panel_stages(spark: SparkSession, panel_path: str, macro_path: str,
                 config: PanelConfig | None = None, macro_format: str = "parquet",
                 panel_format: str = "parquet") -> PanelStages:
    """Stages over a delivered panel (cleaned of conflicting keys on the
    fly) and macro file."""
    config = config or PanelConfig()
    panel = clean_panel(spark, panel_path, end_date=config.end_date, fmt=panel_format)
    macros = read_macro_series(spark, macro_path, fmt=macro_format)
    return PanelStages(panel, macros, config)


def write_prepared(stages: PanelStages, out_dir: str, check: bool = True) -> DataFrame:
    """Write the prepared panel partitioned by split and read it back.

    With ``check`` the job fails when any feature or the label holds a
    null, NaN or infinite value.
    """
    stages.prepared.write.mode("errorifexists").partitionBy("split").parquet(out_dir)
    spark = stages.prepared.sparkSession
    back = spark.read.parquet(out_dir).select([column(c) for c in stages.prepared.columns])
    if check:
        ops.finite_check(back, stages.features + [stages.config.target])
    return back
