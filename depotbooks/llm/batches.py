"""Helpers for running NumPy code over a DataFrame in chunks of bounded size."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[pa.Array | np.ndarray | list]

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunks[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, max_bytes: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Yield the rows in order, in slices of at most ``max_bytes``. A row over the limit gets its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_chunks(rows[: len(rows) // 2], max_bytes)
        yield from iter_chunks(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    schema: str,
    func: Callable[..., Columns],
    *input_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``input_cols`` as Arrow arrays.

    Existing columns with the same names are replaced. All others pass through without being serialized to Python.
    """
    limit_batch_bytes(df.sparkSession)
    output_schema = arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def compute_columns(batch: pa.Array) -> pa.Array:
        results = [
            record_batch(func(*chunk.flatten()), output_schema)
            for chunk in iter_chunks(batch, chunk_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    other_cols = [
        quoted_col(name)
        for name in df.columns
        if name.lower() not in map(str.lower, output_schema.names)
    ]
    return df.select(*other_cols, inline(array(compute_columns(struct(*input_cols)))))


def map_chunks(
    df: DataFrame,
    schema: str,
    func: Callable[..., Columns],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the Arrow columns of each chunk of ``df``. Each call may return any number of rows."""
    limit_batch_bytes(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield record_batch(func(*chunk.columns), output_schema)

    return df.mapInArrow(map_batches, schema)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit. With Spark's default, long texts can exhaust a worker's memory."""
    bytes_match = re.fullmatch(r"(\d+)b?", spark.conf.get(_BATCH_BYTES_SETTING))
    if bytes_match and int(bytes_match[1]) > BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots and other special characters are treated literally."""
    return col(f"`{name.replace('`', '``')}`")
