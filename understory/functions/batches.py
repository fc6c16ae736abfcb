"""Conversions between DataFrames, Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a float64 matrix with one row per vector."""
    lengths = pc.list_value_length(vectors)
    if vectors.null_count or pc.any(pc.not_equal(lengths, width)).as_py():
        raise ValueError(f"expected vectors of {width} numbers")
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), width
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column. The inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def cast_to_schema(
    rows: pa.Table | pa.RecordBatch, schema: StructType
) -> pa.Table | pa.RecordBatch:
    """Cast a grouped UDF's result to its declared schema, including time zone and nullability."""
    return rows.cast(to_arrow_schema(schema))


def map_each_batch(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
    min_rows: int = 0,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch, first concatenating small batches up to ``min_rows``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for batch in batches:
            buffer = [batch]
            while (
                sum(map(len, buffer)) < min_rows
                and (next_batch := next(batches, None)) is not None
            ):
                buffer.append(next_batch)
            yield func(pa.concat_batches(buffer) if len(buffer) > 1 else batch)

    return df.mapInArrow(process_batches, schema)


def with_batch_columns(
    df: DataFrame,
    fields: Sequence[StructField],
    compute_columns: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray]],
    min_rows: int = 0,
) -> DataFrame:
    """Append ``fields``, computed per batch with :func:`map_each_batch`, without a shuffle."""
    schema = StructType([*df.schema.fields, *fields])
    column_names = schema.names

    def append_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [*batch.columns, *compute_columns(batch)], names=column_names
        )

    return map_each_batch(df, append_columns, schema, min_rows)


def small_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a Python task on read."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
