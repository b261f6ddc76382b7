"""Compute network probabilities for many assignments without a Spark row for every (assignment, node) pair.

Assignments are hash-partitioned into chunks. Each chunk pre-aggregates the cell counts for each node, which are then
shuffled into buckets by parent context. Each bucket computes the factors for its cells in input order, and the factors
are shuffled back to their chunks and multiplied. A cell is shuffled once per chunk, regardless of its frequency.
"""

import sys
from collections.abc import Iterable, Sequence
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallynet.operators.counts import CountTable
from tallynet.workspace import deal_out

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 1 << 18

_CELLS_SCHEMA = "node long, bucket long, chunk long, cells array<long>, n array<long>"
_FACTORS_SCHEMA = "node long, bucket long, chunk long, factors array<double>"


def compute_factor_products(
    counts: CountTable, families: Sequence[tuple[int, Sequence[int]]]
) -> DataFrame:
    """Return the packed assignments of an ungrouped count table with ``probability`` and ``log_probability``.

    ``families`` lists each node with its parents.
    """
    packing = counts.packing
    words = counts.packing.words
    parent_masks = np.array([packing.mask_of({*parents}) for _, parents in families])
    cell_masks = np.array(
        [packing.mask_of({*parents, node}) for node, parents in families]
    )
    num_buckets = max(
        ceil(counts.rows / CHUNK_ROWS),
        counts.frame.sparkSession.sparkContext.defaultParallelism,
    )

    def sort_chunk(chunk: pa.Table) -> tuple[pa.Table, np.ndarray]:
        # Factors are matched to cells by position, so cell order must not depend on input row order.
        chunk = chunk.sort_by([(word, "ascending") for word in words])
        return chunk, np.column_stack([chunk[word].to_numpy() for word in words])

    def aggregate_cells(chunk: pa.Table) -> pa.Table:
        chunk, rows = sort_chunk(chunk)
        node_tables = []
        for node, masks in enumerate(zip(cell_masks, parent_masks)):
            cells, bucket_ids, cell_indices = _bucket_cells(rows, *masks, num_buckets)
            nonempty_buckets, starts = np.unique(bucket_ids, return_index=True)
            offsets = np.append(starts, len(cells))
            n = np.bincount(cell_indices, chunk["n"].to_numpy()).astype(np.int64)
            keys = {
                "node": [node] * len(nonempty_buckets),
                "bucket": nonempty_buckets,
                "chunk": [chunk["chunk"][0].as_py()] * len(nonempty_buckets),
            }
            cell_lists = pa.ListArray.from_arrays(offsets * len(words), cells.ravel())
            node_tables.append(
                pa.table(
                    keys
                    | {"cells": cell_lists, "n": pa.ListArray.from_arrays(offsets, n)}
                )
            )
        return pa.concat_tables(node_tables)

    def compute_factors(bucket: pa.Table) -> pa.Table:
        cells = _flatten_to_numpy(bucket["cells"]).reshape(-1, len(words))
        n = _flatten_to_numpy(bucket["n"])
        cell_ids = _factorize_rows(cells.T)
        context_ids = _factorize_rows(
            (cells & parent_masks[bucket["node"][0].as_py()]).T
        )
        factors = (
            np.bincount(cell_ids, n)[cell_ids]
            / np.bincount(context_ids, n)[context_ids]
        )
        offsets = np.append(
            0, bucket["n"].combine_chunks().value_lengths().to_numpy().cumsum()
        )
        return bucket.drop_columns(["cells", "n"]).append_column(
            "factors", pa.ListArray.from_arrays(offsets, factors)
        )

    def multiply_factors(chunk: pa.Table, factor_table: pa.Table) -> pa.Table:
        chunk, rows = sort_chunk(chunk)
        factors = _flatten_to_numpy(
            factor_table.sort_by([("node", "ascending"), ("bucket", "ascending")])[
                "factors"
            ]
        )
        product = np.ones(len(rows))
        log_product = np.zeros(len(rows))
        offset = 0
        for masks in zip(cell_masks, parent_masks):
            cells, _, cell_indices = _bucket_cells(rows, *masks, num_buckets)
            row_factors = factors[offset + cell_indices]
            product = product * row_factors
            log_product = log_product + np.log(row_factors)
            offset = offset + len(cells)
        passthrough_columns = {name: chunk[name] for name in (*words, "n")}
        return pa.table(
            passthrough_columns
            | {"probability": product, "log_probability": log_product}
        )

    chunked_counts = counts.packed.withColumn(
        "chunk", pmod(xxhash64(*words), lit(num_buckets))
    )
    chunks = deal_out(chunked_counts, "chunk", min_tasks=2 * num_buckets).groupBy(
        "chunk"
    )
    buckets = deal_out(
        chunks.applyInArrow(aggregate_cells, _CELLS_SCHEMA),
        "node",
        "bucket",
        min_tasks=2 * num_buckets,
    ).groupBy("node", "bucket")
    factors_by_chunk = deal_out(
        buckets.applyInArrow(compute_factors, _FACTORS_SCHEMA),
        "chunk",
        min_tasks=2 * num_buckets,
    ).groupBy("chunk")
    output_schema = ", ".join(
        [
            *(f"{name} long" for name in (*words, "n")),
            "probability double",
            "log_probability double",
        ]
    )
    return chunks.cogroup(factors_by_chunk).applyInArrow(
        multiply_factors, output_schema
    )


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()


def _factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Assign each distinct row a zero-based ID in order of first occurrence."""
    row_ids = None
    for column in columns:
        codes, uniques = pd.factorize(column)
        row_ids = (
            codes
            if row_ids is None
            else pd.factorize(row_ids * len(uniques) + codes)[0]
        )
    return row_ids


def _bucket_cells(
    rows: np.ndarray, cell_mask: np.ndarray, parent_mask: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a node's distinct cells sorted by bucket, their bucket IDs, and each row's index into those cells."""
    projected = rows & cell_mask
    cell_ids = _factorize_rows(projected.T)
    cells = np.empty((cell_ids.max() + 1, len(cell_mask)), np.int64)
    cells[cell_ids] = projected
    hashes = np.zeros(len(cells), np.int64)
    for word in (cells & parent_mask).T:
        hashes = pd.util.hash_array(hashes ^ word).view(np.int64)
    order = np.argsort(bucket_ids := hashes % buckets, kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return cells[order], bucket_ids[order], inverse_order[cell_ids]
