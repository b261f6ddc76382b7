"""Run vectorised code over a DataFrame in Arrow blocks of bounded size.

A kernel takes a block and returns its new columns by name, with one value per row. A kernel that changes the row
count also returns the input row index of each output row under :data:`SOURCE_ROW`. Such a kernel may yield its
results in chunks to avoid holding them all in memory.
"""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallynet.workspace import deal_out

BLOCK_BYTES = 1 << 20
SOURCE_ROW = "_source"
_ROW_OVERHEAD = 64
_VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())

Kernel = Callable[[pa.RecordBatch], Mapping[str, Any] | Iterator[Mapping[str, Any]]]


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even on an executor that cannot import its class."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model or other bounded-size object for use in kernels."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def map_blocks(
    df: DataFrame,
    kernel: Kernel,
    output_ddl: str,
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each block and return the ``keep`` columns (default: all), then those in ``output_ddl``.

    Kernel output columns replace input columns with the same name.
    """
    return _apply_kernel(
        df,
        lambda batches: slice_batches(batches, block_bytes),
        kernel,
        output_ddl,
        keep,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    output_ddl: str,
    keep: Sequence[str],
    sort_cols: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like :func:`map_blocks`, but blocks hold complete groups by numeric ``keys``, each sorted by ``sort_cols``.

    Small groups share a block. The caller must bound the size of a group.
    """
    sorted_df = deal_out(df, *keys).sortWithinPartitions(*keys, *sort_cols)
    return _apply_kernel(
        sorted_df,
        lambda batches: _align_batches_to_groups(
            slice_batches(batches, block_bytes), keys
        ),
        kernel,
        output_ddl,
        keep,
    )


def _apply_kernel(
    df: DataFrame,
    split_batches: Callable,
    kernel: Kernel,
    output_ddl: str,
    keep: Sequence[str] | None,
) -> DataFrame:
    input_cols = df.columns
    kernel_schema = StructType.fromDDL(output_ddl)
    kernel_arrow_fields = list(to_arrow_schema(kernel_schema))
    keep_indices = [
        i
        for i, name in enumerate(input_cols)
        if name.lower() not in kernel_schema.names and (keep is None or name in keep)
    ]
    output_fields = [*(df.schema[i] for i in keep_indices), *kernel_schema]
    # Use positional column names, because the caller's names may be duplicated or contain dots.
    positional_schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(output_fields)]
    )

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(
            batch.rename_columns(input_cols) for batch in batches
        ):
            results = kernel(block)
            for result in [results] if isinstance(results, Mapping) else results:
                columns = [block.column(i) for i in keep_indices]
                if SOURCE_ROW in result:
                    columns = [
                        column.take(pa.array(result[SOURCE_ROW], pa.int64()))
                        for column in columns
                    ]
                columns += [
                    _as_arrow(result[field.name], field.type)
                    for field in kernel_arrow_fields
                ]
                yield pa.RecordBatch.from_arrays(columns, positional_schema.names)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map_batches(batches)
        _release_unused_memory()

    positional_df = df.toDF(*(f"c{i}" for i in range(len(input_cols))))
    return positional_df.mapInArrow(process_partition, positional_schema).toDF(
        *(field.name for field in output_fields)
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Spark reuses Python workers, which would retain peak memory across stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _as_arrow(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices, each no larger than ``block_bytes`` plus one row."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, _ROW_OVERHEAD)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in chunk_ranges(row_sizes, block_bytes):
            yield batch.slice(start, end - start)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total size of at most ``limit`` plus one item."""
    return pairwise(run_bounds((np.cumsum(sizes) - sizes) // limit).tolist())


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def group_bounds(block: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group in a sorted block, followed by the row count."""
    return run_bounds(*(block[key].to_numpy() for key in keys))


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        block = pa.concat_batches([*pending, batch])
        last_group_start = group_bounds(block, keys)[-2]
        if last_group_start:
            yield block.slice(0, last_group_start)
        pending = [block.slice(last_group_start)]
    yield from pending


def get_texts(block: pa.RecordBatch) -> pa.Array:
    """Return the ``text`` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    texts = block["text"].cast(pa.string()).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts
