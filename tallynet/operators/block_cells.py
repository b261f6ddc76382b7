"""Aggregate cells for structure search without creating a Spark row per (assignment, test) pair.

Within a task, cells are stored as a matrix with one row per packed word and a final row of counts. For shuffles, they
are serialized into one list per test and bucket. Each bucket ends up with complete groups, which :func:`branch_sums`
uses to score the block.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from math import ceil, prod
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

from tallynet.operators.counts import CountTable
from tallynet.operators.lookahead import SUMS_SCHEMA, branch_sums, rebatch_by_group
from tallynet.operators.tallies import iter_chunks
from tallynet.workspace import deal_out

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 1 << 18
BUCKET_CELLS = 1 << 17
TASK_CELLS = 1 << 21

# Score branches in batches of about this many cells so their arrays stay in the CPU cache.
SLICE_CELLS = 1 << 14

_CELL_LIST_SCHEMA = "test_id long, bucket long, cells binary"


class Block(NamedTuple):
    """Bitmasks for one child's block of candidates, with at most ``most_cells`` cells split across ``buckets``."""

    test_id: int
    cell_mask: Sequence[int]
    group_mask: Sequence[int]
    block_masks: Sequence[Sequence[int]]
    child_mask: Sequence[int]
    block_sizes: Sequence[int]
    most_cells: int
    buckets: int

    @classmethod
    def of(cls, test: Row, num_rows: int) -> "Block":
        max_cells = min(
            prod(
                test.cardinalities[variable] for variable in (*test.given, test.child)
            ),
            num_rows,
        )
        masks = test.cell_mask, test.group_mask, test.block_masks, test.child_mask
        return cls(
            test.test_id,
            *masks,
            test.block_sizes,
            max_cells,
            ceil(max_cells / BUCKET_CELLS),
        )


def compute_bucketed_sums(
    counts: CountTable, blocks: Sequence[Block], zero_cells: bool
) -> DataFrame:
    """Compute partial branch sums for ``blocks`` over an ungrouped count table.

    Only a group's distinct cells are guaranteed to fit in one task, so the first shuffle aggregates duplicate cells
    and the second co-locates each group.
    """
    blocks_by_id = {block.test_id: block for block in blocks}
    estimated_cells = sum(
        min(block.most_cells * ceil(counts.rows / CHUNK_ROWS), counts.rows)
        for block in blocks
    )

    def shuffle_by_bucket(cell_lists: DataFrame) -> DataFrame:
        partitioned = deal_out(
            cell_lists, "test_id", "bucket", min_tasks=estimated_cells // TASK_CELLS
        )
        return partitioned.sortWithinPartitions("test_id", "bucket")

    by_cell = counts.packed.mapInArrow(
        partial(_bucket_by_cell, blocks, CHUNK_ROWS), _CELL_LIST_SCHEMA
    )
    by_group = shuffle_by_bucket(by_cell).mapInArrow(
        partial(_bucket_by_group, blocks_by_id), _CELL_LIST_SCHEMA
    )
    return shuffle_by_bucket(by_group).mapInArrow(
        partial(_compute_bucket_sums, blocks_by_id, zero_cells), SUMS_SCHEMA
    )


def compute_shared_prefix_sums(
    assignments: DataFrame, blocks: Sequence[tuple[Block, int]], zero_cells: bool
) -> DataFrame:
    """Compute partial sums from assignments ``(part, *words, n, shared)`` where each group lies in one ``part``.

    The rows of a part must be contiguous and fit in one task. Each block is paired with the minimum ``shared`` value
    a row needs to be included.
    """
    return assignments.mapInArrow(
        partial(
            _compute_partition_sums,
            blocks,
            zero_cells,
            CHUNK_ROWS,
            len(assignments.columns) - 1,
        ),
        SUMS_SCHEMA,
    )


def _apply_mask(cells: np.ndarray, mask: Sequence[int]) -> list[np.ndarray]:
    """Mask the packed words, skipping those with a zero mask. Return one row of zeros if none remain."""
    return [word & bits for word, bits in zip(cells, mask) if bits] or [
        np.zeros_like(cells[0])
    ]


def _assign_group_ids(cells: np.ndarray, mask: Sequence[int]) -> np.ndarray:
    """Assign a zero-based ID to each distinct combination of the variables selected by ``mask``."""
    group_ids, *remaining_codes = (
        pd.factorize(word)[0] for word in _apply_mask(cells, mask)
    )
    for codes in remaining_codes:
        group_ids = pd.factorize(group_ids * (codes.max() + 1) + codes)[0]
    return group_ids


def _aggregate_cells(cells: np.ndarray, block: Block) -> np.ndarray:
    """Return the distinct cells of the block's first test with their summed counts."""
    cell_ids = _assign_group_ids(cells, block.cell_mask)
    unique_indices = np.empty(cell_ids.max() + 1, np.intp)
    unique_indices[cell_ids] = np.arange(len(cell_ids))
    aggregated = (
        cells.take(unique_indices, axis=1) & np.array([*block.cell_mask, 0])[:, None]
    )
    np.add.at(aggregated[-1], cell_ids, cells[-1])
    return aggregated


def _bucket_cells(
    cells: np.ndarray, block: Block, mask: Sequence[int]
) -> pa.RecordBatch:
    """Hash-partition cells on the variables selected by ``mask`` and serialize one list per non-empty bucket."""
    hashes = np.uint64(0)
    for word in _apply_mask(cells, mask):
        hashes = pd.util.hash_array(word.view(np.uint64) ^ hashes)
    # Downcast because NumPy uses radix sort for narrow integer types.
    bucket_ids = (hashes % block.buckets).astype(np.min_scalar_type(block.buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)
    nonempty = np.flatnonzero(bucket_sizes)
    # Most bytes in a cell are zero, so grouping bytes by position across cells improves shuffle compression.
    byte_planes = (
        cells.take(order, axis=1)
        .astype("<i8")
        .view(np.uint8)
        .reshape(len(cells), -1, 8)
        .swapaxes(1, 2)
    )
    payloads = [
        part.tobytes()
        for part in np.split(byte_planes, bucket_sizes[nonempty].cumsum()[:-1], axis=2)
    ]
    return pa.record_batch(
        {
            "test_id": np.full(len(nonempty), block.test_id, np.int64),
            "bucket": nonempty,
            "cells": payloads,
        }
    )


def _merge_buckets(
    blocks: Mapping[int, Block], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[Block, np.ndarray]]:
    """Deserialize and aggregate the cells of each bucket. A bucket's input rows must be contiguous."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (test_id, _), bucket_rows in groupby(rows, itemgetter(0, 1)):
        block = blocks[test_id]
        buffered = []
        pending_count = 0
        for *_, payload in bucket_rows:
            # Aggregate periodically to limit memory: a bucket's distinct cells are bounded, but its input rows are not.
            if pending_count > TASK_CELLS:
                buffered = [_aggregate_cells(np.hstack(buffered), block)]
                pending_count = 0
            byte_planes = np.frombuffer(payload, np.uint8).reshape(
                len(block.cell_mask) + 1, 8, -1
            )
            buffered.append(byte_planes.swapaxes(1, 2).copy().view("<i8")[:, :, 0])
            pending_count += byte_planes.shape[2]
        yield block, _aggregate_cells(np.hstack(buffered), block)


def _bucket_by_cell(
    blocks: Sequence[Block], chunk_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, chunk_rows):
        assignments = np.vstack([column.to_numpy() for column in chunk.columns])
        for block in blocks:
            yield _bucket_cells(
                _aggregate_cells(assignments, block), block, block.cell_mask
            )


def _bucket_by_group(
    blocks: Mapping[int, Block], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, cells in _merge_buckets(blocks, batches):
        yield _bucket_cells(cells, block, block.group_mask)


def _compute_bucket_sums(
    blocks: Mapping[int, Block], zero_cells: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, cells in _merge_buckets(blocks, batches):
        yield from _sums(cells, block, zero_cells)


def _compute_partition_sums(
    blocks: Sequence[tuple[Block, int]],
    zero_cells: bool,
    chunk_rows: int,
    value_columns: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coalesced = (
        batch
        for chunk in iter_chunks(batches, chunk_rows)
        for batch in chunk.combine_chunks().to_batches()
    )
    for assignments, _ in rebatch_by_group(coalesced, value_columns):
        for block, min_shared in blocks:
            if (row_mask := assignments[-1] >= min_shared).any():
                yield from _sums(
                    _aggregate_cells(
                        assignments[1:-1].compress(row_mask, axis=1), block
                    ),
                    block,
                    zero_cells,
                )


def _sums(
    cells: np.ndarray, block: Block, zero_cells: bool
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`branch_sums` to the distinct cells of complete groups."""
    group_ids = _assign_group_ids(cells, block.group_mask)
    order = np.argsort(group_ids)
    cells = cells.take(order, axis=1)
    constants = (
        np.full(len(order), value)
        for value in (block.test_id, *(block.block_sizes if zero_cells else ()))
    )
    codes = (
        _apply_mask(cells, mask)[0] for mask in (*block.block_masks, block.child_mask)
    )
    table = pa.table(
        {
            str(i): column
            for i, column in enumerate(
                [*constants, group_ids[order], *codes, cells[-1]]
            )
        }
    )
    return branch_sums(
        table.to_batches(SLICE_CELLS), len(block.block_masks), zero_cells
    )
