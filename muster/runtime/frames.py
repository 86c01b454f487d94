"""Small helpers for building DataFrames and for reading their Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow so the optimizer knows its size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, with NaN for null elements."""
    return (
        pc.list_flatten(arrays).to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to binary, which Spark transfers much faster than an array."""
    row_type = pa.binary(matrix[0].nbytes)
    buffer = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def unpack_matrix(
    packed_rows: pa.Array | pa.ChunkedArray, dtype: type = float
) -> np.ndarray:
    buffer = b"".join(packed_rows.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, dtype).reshape(len(packed_rows), -1)
