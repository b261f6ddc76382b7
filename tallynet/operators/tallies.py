"""Compute sums for many dependence tests without creating a Spark row per assignment and test.

Each cell is encoded as a mixed-radix integer whose digits are the codes of ``set1``, the rest of ``set2`` and ``x``.
Tasks count the cells in each chunk of assignments and emit one list per test and bucket. Cells with the same base
hash to the same bucket, so after one shuffle each bucket can compute its marginal totals locally.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from math import ceil, prod
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallynet.operators.counts import CountTable
from tallynet.workspace import deal_out, get_max_group_rows, ensure_min_partitions

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 1 << 18
BUCKET_CELLS = 1 << 19
TASK_CELLS = 1 << 23

_CELL_LIST_SCHEMA = "test_id long, bucket long, cells array<long>, n array<long>"
_SUMS_SCHEMA = "test_id long, cells long, actual_sum long, chi double"


class Tally(NamedTuple):
    """Cell encoding for one test, with the number of possible cells in total, per base and per context."""

    test_id: int
    base: tuple[int, ...]
    others: tuple[int, ...]
    size: int
    per_base: int
    per_context: int

    @classmethod
    def of(cls, test: Row, ranges: Sequence[range]) -> "Tally":
        base_variables = tuple(test.set1)
        other_variables = (
            *(variable for variable in test.set2 if variable not in base_variables),
            test.x,
        )
        sizes = (
            prod(len(ranges[variable]) for variable in variables)
            for variables in (
                base_variables + other_variables,
                other_variables,
                [test.x],
            )
        )
        return cls(test.test_id, base_variables, other_variables, *sizes)


def plan_tallies(counts: CountTable, tests: Iterable[Row]) -> list[Tally]:
    """Return tallies for tests whose cell IDs fit in 63 bits and whose largest possible base fits in one task."""
    max_group_rows = get_max_group_rows(counts.frame.sparkSession)
    tallies = (Tally.of(test, counts.ranges) for test in tests)
    return [
        tally
        for tally in tallies
        if tally.size < 2**63 and min(tally.per_base, counts.rows) <= max_group_rows
    ]


def compute_tally_sums(
    counts: CountTable, tallies: Sequence[Tally], scale: int, smoothing: float
) -> DataFrame:
    """Compute ``(test_id, cells, actual_sum, chi)`` for each test over an ungrouped count table."""
    assignments_df = ensure_min_partitions(counts.frame).select(*counts.variables, "n")
    buckets = {
        tally.test_id: ceil(min(tally.size, counts.rows) / BUCKET_CELLS)
        for tally in tallies
    }
    cell_lists_df = assignments_df.mapInArrow(
        partial(_build_cell_lists, tallies, counts.ranges, buckets, CHUNK_ROWS),
        _CELL_LIST_SCHEMA,
    )
    estimated_cells = sum(
        min(tally.size * ceil(counts.rows / CHUNK_ROWS), counts.rows)
        for tally in tallies
    )
    return (
        deal_out(
            cell_lists_df, "test_id", "bucket", min_tasks=estimated_cells // TASK_CELLS
        )
        .sortWithinPartitions("test_id", "bucket")
        .mapInArrow(
            partial(_compute_bucket_sums, tallies, scale, smoothing), _SUMS_SCHEMA
        )
        .groupBy("test_id")
        .agg(*(F.sum(name).alias(name) for name in ("cells", "actual_sum", "chi")))
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + batch.num_rows) >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _aggregate_cells(
    cells: np.ndarray, n: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and their total counts."""
    if size <= 4 * len(cells):
        totals = np.bincount(cells, n)
        distinct_cells = np.flatnonzero(totals)
        return distinct_cells, totals[distinct_cells].astype(np.int64)
    distinct_cells, inverse_indices = np.unique(cells, return_inverse=True)
    return distinct_cells, np.bincount(inverse_indices, n).astype(np.int64)


def _build_cell_lists(
    tallies: Sequence[Tally],
    ranges: Sequence[range],
    buckets: dict[int, int],
    chunk_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def append_digits(
        ids: np.ndarray | int, digits: list[np.ndarray], variables: Sequence[int]
    ) -> np.ndarray | int:
        for variable in variables:
            ids = ids * len(ranges[variable]) + digits[variable]
        return ids

    for chunk in iter_chunks(batches, chunk_rows):
        digits = [
            column.to_numpy().astype(np.int64) - code_range.start
            for column, code_range in zip(chunk.columns, ranges)
        ]
        weights = chunk["n"].to_numpy().astype(float)
        for base_variables, base_tallies in groupby(
            sorted(tallies, key=attrgetter("base")), attrgetter("base")
        ):
            base_ids = append_digits(0, digits, base_variables)
            for tally in base_tallies:
                cells, n = _aggregate_cells(
                    append_digits(base_ids, digits, tally.others), weights, tally.size
                )
                num_buckets = buckets[tally.test_id]
                # Downcast so NumPy can use radix sort, which it applies only to narrow integer types.
                bucket_ids = (
                    pd.util.hash_array(cells // tally.per_base) % num_buckets
                ).astype(np.min_scalar_type(num_buckets))
                sort_indices, bucket_sizes = np.argsort(
                    bucket_ids, kind="stable"
                ), np.bincount(bucket_ids)
                nonempty_buckets = np.flatnonzero(bucket_sizes)
                offsets = np.append(0, bucket_sizes[nonempty_buckets].cumsum())
                list_arrays = (
                    pa.ListArray.from_arrays(offsets, values[sort_indices])
                    for values in (cells, n)
                )
                columns = [
                    np.full(len(nonempty_buckets), tally.test_id, np.int64),
                    nonempty_buckets,
                    *list_arrays,
                ]
                yield pa.record_batch(
                    columns, names=["test_id", "bucket", "cells", "n"]
                )


def _compute_bucket_sums(
    tallies: Sequence[Tally],
    scale: int,
    smoothing: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_marginal_totals(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        group_indices = pd.factorize(keys)[0]
        return np.bincount(group_indices, n)[group_indices]

    tallies_by_id = {tally.test_id: tally for tally in tallies}
    cell_lists = (
        (test_id.as_py(), bucket.as_py(), np.vstack([cells.values, n.values]))
        for batch in batches
        for test_id, bucket, cells, n in zip(*batch.columns)
    )
    for (test_id, _), bucket_lists in groupby(cell_lists, itemgetter(0, 1)):
        tally, buffer, num_unmerged = tallies_by_id[test_id], [], 0
        for *_, partial_counts in bucket_lists:
            # Compact the buffer periodically: a bucket's distinct cells are bounded, but its number of lists is not.
            if num_unmerged > BUCKET_CELLS:
                buffer = [np.vstack(_aggregate_cells(*np.hstack(buffer), tally.size))]
                num_unmerged = 0
            buffer.append(partial_counts)
            num_unmerged += partial_counts.shape[1]
        cells, n = _aggregate_cells(*np.hstack(buffer), tally.size)
        base, (context, code) = cells // tally.per_base, np.divmod(
            cells, tally.per_context
        )
        expected = np.floor(
            scale
            * (
                compute_marginal_totals(base * tally.per_context + code, n)
                / compute_marginal_totals(base, n)
            )
            + 0.5
        )
        actual = np.floor(scale * (n / compute_marginal_totals(context, n)) + 0.5)
        with np.errstate(divide="raise", invalid="raise"):
            chi = ((actual - expected + smoothing) ** 2 / (expected + smoothing)).sum()
        sums = {
            "test_id": test_id,
            "cells": len(cells),
            "actual_sum": int(actual.sum()),
            "chi": chi,
        }
        yield pa.RecordBatch.from_pylist([sums])
