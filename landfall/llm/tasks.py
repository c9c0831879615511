"""Helpers for running this package's Python code on Arrow batches inside Spark tasks."""

import ctypes
import math
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from landfall.llm.rows import temp_column_name
from landfall.workspace import ship_library

Batches = Iterator[pa.RecordBatch]
_BATCH_BYTES = 16 << 20
_ROWS_PER_SLICE = 256


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors and apply ``transform`` with ``mapInArrow``."""
    ship_library(df.sparkSession)

    def run(batches: Batches) -> Batches:
        yield from transform(batches)
        _release_memory()

    return df.mapInArrow(run, schema)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, emitting size-bounded Arrow batches."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def transform_batches(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for row in transform(
            row for batch in batches for row in _iter_tuples(batch.columns)
        ):
            buffer.append(tuple(row))
            buffer_bytes += sum(
                len(value) if isinstance(value, bytes | str) else 32 for value in row
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return map_batches(df, transform_batches, schema)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func_factory: Callable[[], Callable[..., tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed row by row in Python.

    ``func_factory`` runs once per task and returns a function that maps a row's inputs to its output values.
    Only ``inputs`` are serialized to Python; all other columns stay in the JVM.
    """
    result_type = to_arrow_type(StructType.fromDDL(schema_ddl))

    def apply_rowwise(func: Callable[..., tuple], *arrays: pa.Array) -> list[pa.Array]:
        return pa.array(starmap(func, _iter_tuples(arrays)), result_type).flatten()

    return with_computed_columns_batched(
        df, inputs, lambda: partial(apply_rowwise, func_factory()), schema_ddl
    )


def with_computed_columns_batched(
    df: DataFrame,
    inputs: Sequence[Column],
    func_factory: Callable[[], Callable[..., Sequence[pa.Array]]],
    schema_ddl: str,
) -> DataFrame:
    """Vectorized ``with_computed_columns``: the function maps a batch's input arrays to its output arrays."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            rows_per_slice = math.ceil(
                len(batch) / math.ceil(max(batch.nbytes, 1) / _BATCH_BYTES)
            )
            for start in range(0, len(batch), rows_per_slice):
                results = func(*batch.slice(start, rows_per_slice).flatten())
                yield pa.StructArray.from_arrays(results, schema.names).cast(
                    to_arrow_type(schema)
                )
        _release_memory()

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    udf = arrow_udf(evaluate, schema).asNondeterministic()
    result_column = temp_column_name("result")
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_df = df.withColumn(result_column, udf(input_struct))
    return result_df.withColumns(
        {name: col(result_column)[name] for name in schema.names}
    ).drop(result_column)


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy binary array whose element ``i`` holds the next ``lengths[i]`` values."""
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_binary(array: pa.BinaryArray, dtype: np.dtype) -> pa.ListArray:
    """Invert ``pack_binary``: decode each element as a list of ``dtype`` values. Nulls become empty lists."""
    offsets = _offsets(array)
    values = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return pa.ListArray.from_arrays((offsets - offsets[0]) // dtype.itemsize, values)


def concat_binary(parts: pa.BinaryArray, lists: pa.ListArray) -> pa.BinaryArray:
    """Concatenate the ``parts`` belonging to each list. They are already contiguous, so only the offsets change."""
    offsets = _offsets(parts)[
        np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, pa.py_buffer(offsets), parts.buffers()[2]]
    )


def _release_memory() -> None:
    """Return unused memory to the OS so an idle Python worker does not retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _offsets(array: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(array.buffers()[1], np.int32, len(array) + 1, 4 * array.offset)


def _iter_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _ROWS_PER_SLICE):
        yield from zip(
            *(column.slice(start, _ROWS_PER_SLICE).to_pylist() for column in columns),
            strict=True,
        )
