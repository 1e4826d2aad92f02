"""Utilities for running NumPy code over Arrow batches in size-bounded slices."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from hoptrail.llm.frames import temp_column_name

# Target text size per slice. Vectorized code can use up to 100 bytes of memory per byte of text.
SLICE_BYTES = 1 << 18
# With Spark's default batch size, off-heap copies of the text dominate a task's memory usage.
BATCH_BYTES = 4 << 20
_BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and add this library to the workers' ``PYTHONPATH``.

    Workers import the library from the same path as the driver, which works on a single machine or with a shared
    file system. Otherwise, install it on the workers or use ``--py-files``.
    """
    spark.conf.set(
        _BATCH_SIZE_CONFIG_KEY, spark.conf.get(_BATCH_SIZE_CONFIG_KEY, str(BATCH_BYTES))
    )
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``func`` with ``mapInArrow`` after configuring the workers to use this library."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused, and NumPy arrays in later tasks can't use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)


def with_fields(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    text: Column,
    *other_cols: Column
) -> DataFrame:
    """Apply ``func`` to slices of ``text`` and ``other_cols``, adding or replacing a column for each result field."""

    def apply(*columns):
        slices = slice_by_bytes(columns[0])
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    prepare_workers(df.sparkSession)
    # Mark as nondeterministic so the optimizer doesn't inline the UDF into a later filter and evaluate it twice.
    udf = arrow_udf(apply, schema).asNondeterministic()
    temp_col = temp_column_name()
    result_df = df.withColumn(temp_col, udf(text, *other_cols))
    fields = result_df.schema[temp_col].dataType.names
    return result_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each smaller than ``max_bytes`` excluding its last element."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return find_key_runs(lengths_to_offsets(lengths)[:-1] // max_bytes) or [slice(0, 0)]


def find_key_runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if stop > start
    ]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_key_runs(batch[key].to_numpy())[-1].start
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets into that view."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``items`` at ``offsets`` and return the segments as an Arrow binary array."""
    byte_offsets = (offsets * items.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def to_numpy_arrays(values: pa.Array, dtype: type) -> list[np.ndarray]:
    """Decode each binary value as a NumPy array of ``dtype``."""
    return [
        np.frombuffer(value, dtype) for value in values.to_numpy(zero_copy_only=False)
    ]
