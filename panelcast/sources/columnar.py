"""A Spark data source for delivered columnar files (Feather/Arrow IPC and Parquet).

Spark reads Parquet natively but has no Feather reader. Vendors deliver the
factor panel, outside forecasts and stored curves as Feather files, so this
module registers a Python data source named ``columnar`` that

- lists the files under a path on the driver (file names only, plus footers),
- plans one input partition per Arrow record batch or Parquet row group, so
  large files are split across tasks instead of landing in one,
- reads each partition in an executor with PyArrow, keeps the declared
  columns by exact name (a missing column fails the job) and casts them to
  the declared types.

It also registers a ``feather`` writer: every task writes its partition as
one Feather file, so exports run in parallel too.

Usage::

    register(spark)
    df = spark.read.format("columnar").schema(schema).option("ignore", ignore).load(path)
    df.write.format("feather").save(folder)   # folder must not hold files yet
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from panelcast.functions.cleaning import nans_to_nulls

ARROW_MAGIC = b"ARROW1"
PARQUET_MAGIC = b"PAR1"
FEATHER_V1_MAGIC = b"FEA1"


def _filesystem(path: str):
    from pyarrow import fs

    if "://" in path or path.startswith("file:"):
        if path.startswith("file:") and not path.startswith("file://"):
            path = "file://" + path[len("file:"):]
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _list_files(path: str, ignore: str = "") -> list[str]:
    """Files under ``path``, but for hidden ones and those whose names end in ``ignore``."""
    from pyarrow import fs

    filesystem, root = _filesystem(path)
    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.File:
        return [root]
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    selector = fs.FileSelector(root, recursive=True)
    names = []
    for item in filesystem.get_file_info(selector):
        base = item.base_name
        if item.type != fs.FileType.File or base.startswith((".", "_")) or ignore and base.endswith(ignore):
            continue
        names.append(item.path)
    return sorted(names)


def _kind(filesystem, file_path: str) -> str:
    with filesystem.open_input_file(file_path) as f:
        head = f.read(6)
    if head.startswith(ARROW_MAGIC):
        return "ipc"
    if head.startswith(PARQUET_MAGIC):
        return "parquet"
    if head.startswith(FEATHER_V1_MAGIC):
        return "feather1"
    raise ValueError(f"{file_path}: not a Feather, Arrow or Parquet file")


@dataclass
class ColumnarPartition(InputPartition):
    root: str
    file_path: str
    kind: str
    index: int


class ColumnarReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.ignore = options.get("ignore", "")

    def partitions(self):
        import pyarrow.ipc as ipc
        import pyarrow.parquet as pq

        filesystem, _ = _filesystem(self.path)
        parts = []
        for file_path in _list_files(self.path, self.ignore):
            kind = _kind(filesystem, file_path)
            if kind == "ipc":
                with filesystem.open_input_file(file_path) as f:
                    count = ipc.open_file(f).num_record_batches
            elif kind == "parquet":
                with filesystem.open_input_file(file_path) as f:
                    count = pq.ParquetFile(f).num_row_groups
            else:
                count = 1
            parts.extend(ColumnarPartition(self.path, file_path, kind, i) for i in range(max(count, 1)))
        return parts

    def read(self, partition: ColumnarPartition):
        import pyarrow as pa
        import pyarrow.feather as feather
        import pyarrow.ipc as ipc
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(self.schema, timestamp_utc=False)
        names = [f.name for f in target]
        filesystem, _ = _filesystem(partition.root)
        with filesystem.open_input_file(partition.file_path) as f:
            if partition.kind == "ipc":
                schema = ipc.open_file(f).schema
                wanted = ipc.IpcReadOptions(included_fields=[i for i, n in enumerate(schema.names) if n in names])
                reader = ipc.open_file(f, options=wanted)
                table = pa.Table.from_batches([reader.get_batch(partition.index)] if reader.num_record_batches else [], reader.schema)
            elif partition.kind == "parquet":
                pf = pq.ParquetFile(f)
                wanted = [n for n in pf.schema_arrow.names if n in names]
                if pf.num_row_groups == 0:
                    table = pf.schema_arrow.empty_table()
                else:
                    table = pf.read_row_group(partition.index, columns=wanted)
            else:
                table = feather.read_table(f)
        missing = [n for n in names if n not in table.column_names]
        if missing:
            raise ValueError(f"{partition.file_path}: missing declared columns {missing}")
        columns = []
        for field in target:
            col = table.column(field.name)
            if col.type != field.type:
                if pa.types.is_timestamp(col.type) and pa.types.is_timestamp(field.type):
                    if col.type.tz is not None:
                        col = col.cast(pa.timestamp(col.type.unit))
                col = col.cast(field.type, safe=True)
            columns.append(col)
        out = pa.Table.from_arrays(columns, schema=target)
        yield from out.to_batches()


class ColumnarSource(DataSource):
    @classmethod
    def name(cls):
        return "columnar"

    def schema(self):
        raise ValueError("the columnar source needs a declared schema: use .schema(...)")

    def reader(self, schema: StructType):
        return ColumnarReader(schema, self.options)


@dataclass
class FeatherCommit(WriterCommitMessage):
    file_path: str
    rows: int


class FeatherWriter(DataSourceArrowWriter):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]

    def write(self, iterator):
        import pyarrow as pa
        import pyarrow.feather as feather
        from pyspark import TaskContext

        batches = list(iterator)
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        filesystem, root = _filesystem(self.path)
        filesystem.create_dir(root, recursive=True)
        file_path = f"{root.rstrip('/')}/part-{pid:05d}-{uuid.uuid4().hex[:12]}.feather"
        if batches:
            table = pa.Table.from_batches(batches)
        else:
            from pyspark.sql.pandas.types import to_arrow_schema
            table = to_arrow_schema(self.schema, timestamp_utc=False).empty_table()
        with filesystem.open_output_stream(file_path) as sink:
            feather.write_feather(table, sink, compression="uncompressed")
        return FeatherCommit(file_path, table.num_rows)


class FeatherSink(DataSource):
    @classmethod
    def name(cls):
        return "feather"

    def writer(self, schema: StructType, overwrite: bool):
        if overwrite:
            raise ValueError("the feather writer only writes into a new folder")
        from pyarrow import fs

        filesystem, root = _filesystem(self.options["path"])
        info = filesystem.get_file_info(root)
        if info.type == fs.FileType.Directory and filesystem.get_file_info(fs.FileSelector(root)):
            raise FileExistsError(f"{root} already holds files")
        return FeatherWriter(schema, self.options)


_REGISTERED: set[int] = set()


def register(spark: SparkSession) -> None:
    """Register the reader and writer with the session.

    The classes are shipped to Python workers by value, so workers need not
    have this package installed.
    """
    key = id(spark)
    if key in _REGISTERED:
        return
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ColumnarSource)
    spark.dataSource.register(FeatherSink)
    _REGISTERED.add(key)


def read_columnar(spark: SparkSession, path: str, schema: StructType | str, ignore: str = "") -> DataFrame:
    """Read Feather/Arrow/Parquet files under ``path`` with a declared schema.
    Only declared columns are read, and no files whose names end in ``ignore``.

    Every row is kept (repeats stay); NaN in double columns becomes null.
    """
    register(spark)
    df = spark.read.format("columnar").schema(schema).option("ignore", ignore).load(path)
    return nans_to_nulls(df)


def write_feather(df: DataFrame, path: str) -> None:
    """Write ``df`` as Feather files, one per partition, into a new folder."""
    register(df.sparkSession)
    df.write.format("feather").mode("append").save(path)
