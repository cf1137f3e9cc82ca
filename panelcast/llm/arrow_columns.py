"""New columns computed from Arrow batches, next to columns of any name."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.words import slices


def with_arrow_columns(df: DataFrame, inputs: dict[str, Column], schema: str,
                       work: Callable[[pa.RecordBatch], list[pa.Array]], cut_by: str | None = None) -> DataFrame:
    """``df`` with the columns of ``schema``, which replace others of these names.

    ``work`` gets batches of ``inputs`` and returns an array per new column. With
    ``cut_by``, a text among the inputs, batches hold about 1 MB of it. The other
    columns travel in a struct, so that their names can hold dots or clash.
    """
    added = T._parse_datatype_string(schema)
    names = added.fieldNames()
    kept = [f"`{c.replace('`', '``')}`" for c in df.columns if c.lower() not in names]
    packed = df.select(F.struct(*kept).alias("_row"), *[c.alias(n) for n, c in inputs.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, cut_by, 1 << 20) if cut_by else [batch]:
                yield pa.RecordBatch.from_arrays([part.column("_row"), *work(part)], names=["_row", *names])

    return packed.mapInArrow(run, T.StructType([packed.schema["_row"], *added])).select("_row.*", *names)
