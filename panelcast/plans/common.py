"""Shared plumbing of the named jobs: table paths, prepared-panel reuse and stores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.names import column
from panelcast.plans.prepare import PanelConfig, PanelStages, panel_stages, write_prepared
from panelcast.plans.stores import Stores
from panelcast.session import new_run_dir
from panelcast.sources.panel import clean_panel

DEFAULT_CONFIG = PanelConfig()


def table(data_dir: str, name: str) -> str:
    """Path of a delivered table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stages(spark: SparkSession, data_dir: str, config: PanelConfig = DEFAULT_CONFIG) -> PanelStages:
    return panel_stages(spark, table(data_dir, "factor_panel"), table(data_dir, "macro_series"), config)


def raw_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel after ingest (no end date, labels or cleaning)."""
    return clean_panel(spark, table(data_dir, "factor_panel"))


_PREPARED: dict[tuple, tuple[str, list[str]]] = {}


def prepared_panel(spark: SparkSession, data_dir: str,
                   config: PanelConfig = DEFAULT_CONFIG, base: PanelStages | None = None) -> tuple[DataFrame, list[str]]:
    """The written prepared panel and its features.

    Within a session the table written for the same inputs and settings is
    reused instead of being rebuilt for every model. ``base`` may hold the
    labelled panel of another split date, which is then used.
    """
    versions = tuple(_version(spark, table(data_dir, t)) for t in ("factor_panel", "macro_series"))
    key = (id(spark), spark.sparkContext.applicationId, data_dir, config, versions)
    if key in _PREPARED:
        path, features = _PREPARED[key]
        try:
            return spark.read.parquet(path).select([column(c) for c in _columns(features, config)]), features
        except Exception:
            _PREPARED.pop(key, None)
    st = base.split_at(config.split_date) if base else stages(spark, data_dir, config)
    path = new_run_dir(spark, "prepared_panel")
    back = write_prepared(st, path)
    if not base:
        st.release()
    _PREPARED[key] = (path, st.features)
    return back, st.features


def prepared_panels(spark: SparkSession, data_dir: str, config: PanelConfig,
                    split_dates: Sequence[str]) -> list[tuple[DataFrame, list[str]]]:
    """The prepared panel of each split date. The delivered panel is cleaned and labelled once for all."""
    base = stages(spark, data_dir, config)
    out = [prepared_panel(spark, data_dir, replace(config, split_date=d), base) for d in split_dates]
    base.release()
    return out


def _version(spark: SparkSession, path: str) -> tuple:
    """Changes when a table's files do: their number, sizes and newest change."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = []
    for name in spark.read.parquet(path).inputFiles():
        file = hadoop.Path(name)
        status = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file)
        files.append((status.getLen(), status.getModificationTime()))
    return len(files), sum(size for size, _ in files), max((changed for _, changed in files), default=0)


def _columns(features: list[str], config: PanelConfig) -> list[str]:
    return ["id", "date", "split", "copy_no", config.target] + list(features)


def run_stores(spark: SparkSession, name: str) -> Stores:
    """Fresh stores for one run of a named job."""
    return Stores(new_run_dir(spark, name))
