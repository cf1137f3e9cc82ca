"""Intermediate results that outlive the executors which made them."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import ensure_checkpoint_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that this process has saved


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``, which
    the driver and all executors can reach."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a reread instead of a
    recomputation, and lets later steps read only the columns they use.
    ``options`` go to the Parquet writer. Shuffle files are removed once the
    table is complete, so they don't pile up over many steps.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def narrowed(table: DataFrame, name: str, *columns: str) -> DataFrame:
    """Save only some columns of a table from :func:`saved` and remove the table,
    so that wide columns don't take up disk once they have served. Nothing else
    may still read it."""
    path = _FOLDERS[table]
    kept = saved(table.select(*columns), name)
    folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    del _FOLDERS[table]
    return kept
