"""Executor-side computation for the structure search, evaluating several dependent tests in one shuffle.

Backward elimination tests a child's candidate parents sequentially, and each outcome changes the next
test. However, all tests in a *block* of consecutive candidates condition on the variables outside the block. Once
Spark has grouped the cells by those variables, every possible test in the block is a sum over groups.

The possible tests form a binary tree with heap indexing: *branch* 1 tests the first candidate, and
branch ``b`` is followed by ``2b`` if its candidate is dropped and by ``2b + 1`` if it is kept.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from tallynet.functions.statistics import PERCENT_SCALE, SMOOTHING

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUM_COLUMN_TYPES = {
    "chi": "double",
    "actual_sum": "double",
    "observed_cells": "long",
    "zero_cells": "long",
}
SUMS_SCHEMA = ", ".join(
    [
        "test_id long",
        *(f"{name} array<{dtype}>" for name, dtype in SUM_COLUMN_TYPES.items()),
    ]
)

# Chi-square contributions of a singleton cell and of each associated zero cell. A singleton is the only cell in its
# group, so it is at 100 percent under every conditioning set.
SINGLETON_CHI = SMOOTHING**2 / (PERCENT_SCALE + SMOOTHING)
SINGLETON_ZERO_CELL_CHI = (SMOOTHING - PERCENT_SCALE) ** 2 / (PERCENT_SCALE + SMOOTHING)


def branch_sums(
    batches: Iterable[pa.RecordBatch], depth: int, zero_cells: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums over the cells, per test and branch, for the columns in :data:`SUM_COLUMN_TYPES`.

    All input columns are longs: ``test_id``, the rest of the group key, ``depth`` candidates, the child and the count.
    A group's rows must be contiguous; a cell may span several rows. If ``zero_cells`` is true, the rest of the group
    key must begin with the candidates' cardinalities. The cell counts are only complete in that mode.
    """
    for cells, group_ids in rebatch_by_group(batches, value_columns=depth + 2):
        test_idx, test_ids = pd.factorize(cells[0])
        cardinalities = (
            cells[1 : depth + 1] if zero_cells else np.ones((depth, 1), np.int64)
        )

        # Singleton cells contribute a constant, so they only need to be counted.
        is_multirow = np.bincount(group_ids)[group_ids] > 1
        candidate_idx = np.repeat(np.arange(depth), 2 ** np.arange(depth))
        num_observed = np.tile(
            np.bincount(test_idx, ~is_multirow), (len(candidate_idx), 1)
        )
        num_zero = np.array(
            [np.bincount(test_idx, (size - 1) * ~is_multirow) for size in cardinalities]
        )[candidate_idx]
        chi = num_observed * SINGLETON_CHI + num_zero * SINGLETON_ZERO_CELL_CHI
        actual_sum = num_observed * PERCENT_SCALE

        if is_multirow.any():
            *candidates, child, n = cells[-depth - 2 :, is_multirow]
            test_idx, cardinalities = test_idx[is_multirow], (
                cardinalities[:, is_multirow] if zero_cells else None
            )
            for branch, row_idx, pair_ids, expected, actual in _iter_branch_cells(
                group_ids[is_multirow], candidates, child, n
            ):
                sum_by_test = partial(
                    np.bincount, test_idx[row_idx], minlength=len(test_ids)
                )
                chi[branch - 1] += sum_by_test(_chi_term(expected, actual))
                actual_sum[branch - 1] += sum_by_test(actual)
                if zero_cells:
                    # Each (base context, child code) pair has one zero cell per unobserved candidate value.
                    _, first_idx, cells_per_pair = np.unique(
                        pair_ids[row_idx], return_index=True, return_counts=True
                    )
                    num_missing = np.zeros(len(row_idx))
                    num_missing[first_idx] = (
                        cardinalities[candidate_idx[branch - 1], row_idx[first_idx]]
                        - cells_per_pair
                    )
                    chi[branch - 1] += sum_by_test(num_missing * _chi_term(expected, 0))
                    num_observed[branch - 1] += sum_by_test()
                    num_zero[branch - 1] += sum_by_test(num_missing)
        sums = chi, actual_sum, num_observed.astype(np.int64), num_zero.astype(np.int64)
        yield pa.record_batch(
            {"test_id": test_ids}
            | {name: list(values.T) for name, values in zip(SUM_COLUMN_TYPES, sums)}
        )


def _chi_term(expected, actual):
    return (actual - expected + SMOOTHING) ** 2 / (expected + SMOOTHING)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], value_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign batches to group boundaries, yielding ``cells[column, row]`` and each row's group ID."""

    def concat_with_group_ids(
        chunks: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = np.hstack(chunks)
        keys = cells[:-value_columns]
        return cells, np.concatenate(
            ([0], (keys[:, 1:] != keys[:, :-1]).any(axis=0).cumsum())
        )

    buffer: list[np.ndarray] = []
    for batch in filter(len, batches):
        cells = np.vstack([column.to_numpy() for column in batch.columns])
        keys = cells[:-value_columns]
        last_group_start = int((keys == keys[:, -1:]).all(axis=0).argmax())
        if last_group_start:
            yield concat_with_group_ids([*buffer, cells[:, :last_group_start]])
            buffer = []
        buffer.append(cells[:, last_group_start:])
    if buffer:
        yield concat_with_group_ids(buffer)


def _iter_branch_cells(
    group_ids: np.ndarray,
    candidates: list[np.ndarray],
    child: np.ndarray,
    n: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per branch: the branch number, one representative row index per cell, each row's
    (base context, child code) pair ID, and the cells' expected and actual percentages.
    """
    depth = len(candidates)
    weights = n.astype(float)
    positions = np.arange(len(n))
    *candidates, child = (pd.factorize(column)[0] for column in (*candidates, child))

    def factorize_pairs(ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return pd.factorize(ids * (codes.max() + 1) + codes)[0]

    @cache
    def get_context_ids(given: tuple[int, ...]) -> np.ndarray:
        return (
            factorize_pairs(get_context_ids(given[:-1]), candidates[given[-1]])
            if given
            else group_ids
        )

    @cache
    def compute_percentages(
        given: tuple[int, ...],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        context_ids = get_context_ids(given)
        cell_ids = factorize_pairs(context_ids, child)
        row_idx = np.empty(cell_ids.max() + 1, dtype=np.intp)
        row_idx[cell_ids] = positions
        proportions = (
            np.bincount(cell_ids, weights)
            / np.bincount(context_ids, weights)[context_ids[row_idx]]
        )
        return (
            row_idx,
            cell_ids.astype(np.int32),
            np.floor(PERCENT_SCALE * proportions + 0.5).astype(np.int16),
        )

    for branch in range(1, 2**depth):
        candidate_idx = branch.bit_length() - 1
        retained = tuple(
            i for i in range(candidate_idx) if branch >> (candidate_idx - 1 - i) & 1
        )
        untested = tuple(range(candidate_idx + 1, depth))
        row_idx, _, actual = compute_percentages((*retained, candidate_idx, *untested))
        _, pair_ids, expected = compute_percentages((*retained, *untested))
        yield branch, row_idx, pair_ids, expected[pair_ids[row_idx]], actual
    get_context_ids.cache_clear()
