"""Session-level helpers: output folders, checkpointing and size-checked broadcasts."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.panelcast.outputDir"
BROADCAST_ROWS_CONF = "spark.panelcast.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``spark.panelcast.outputDir`` wins when set; otherwise the session's
    warehouse folder is used, which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/panelcast"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, unique per call."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:10]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a home.

    Uses ``spark.checkpoint.dir`` from the session when the context has no
    checkpoint folder yet; only when that is unset too does it fall back to a
    folder under :func:`output_root` (shared storage on a cluster).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast only after counting the side.

    Dimension tables here (macro months, id lookups, per-group statistics)
    are small by construction but some grow with the data; their size is
    checked with a count, and past ``max_rows`` the plain DataFrame is
    returned so the planner keeps a shuffle join.
    """
    limit = broadcast_max_rows(df.sparkSession) if max_rows is None else max_rows
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def scalar(df: DataFrame):
    """First column of a one-row aggregate, brought to the driver."""
    row = df.first()
    return None if row is None else row[0]
