"""Permutation p-values for dependence tests, using random tables with the observed margins instead of degrees of freedom.

If ``x`` is independent of ``set2`` given ``set1``, its codes can be permuted within each *stratum* (rows with the same
``set1`` values). This changes the stratum's context-by-code contingency table but preserves both margins. Tables are
sampled directly, without reading the rows, by recursively bisecting the contexts and randomly splitting the code counts.
Each block of a large stratum reproduces the top-level splits from the seed, so blocks can be processed independently.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tallynet.functions.statistics import SMOOTHING, chi_term
from tallynet.operators.dependence import (
    SIGNIFICANCE_LEVEL,
    DependenceTestBatch,
    compute_cell_frequencies,
    join_sums_to_tests,
)
from tallynet.operators.joins import null_safe_join, join_lookup
from tallynet.workspace import checkpoint, deal_out, materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERMUTATIONS = 199
BLOCK_CELLS = 2048

_MAX_CELLS_PER_BATCH = 1 << 19
_MAX_HYPERGEOMETRIC_POPULATION = 10**9 - 1
_TIE_TOLERANCE = 1e-12


def run_permutation_tests(
    batch: DependenceTestBatch,
    permutations: int = PERMUTATIONS,
    seed: int = 0,
    level: float = SIGNIFICANCE_LEVEL,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return each test's count-based ``chi``, its ``null_mean`` over permutations, ``p_value`` and ``significant``.

    The p-value is the fraction of tables, including the observed one, whose chi is at least the observed value. It is
    conservative even for sparse cells. Results are deterministic for a given seed, regardless of file layout.
    Each task samples about ``block_cells`` cells of a stratum at a time, or all the codes of a single context.
    """
    if permutations < 1:
        raise ValueError(f"at least one permutation is needed, not {permutations}")
    keys = batch.keys
    stratum_keys = [*batch.keys, "base"]
    chi = chi_term(col("expected"), col("actual")).alias("chi")
    cells = checkpoint(
        compute_cell_frequencies(batch).select(
            *stratum_keys, "context", "code", "n", chi
        )
    )
    contexts = cells.groupBy(*stratum_keys, "context").agg(
        F.sum("n").alias("n"), F.sum("chi").alias("chi")
    )
    margins = (
        cells.groupBy(*stratum_keys, "code")
        .agg(F.sum("n").alias("n"))
        .groupBy(*stratum_keys)
        .agg(sort_array(collect_list("n")).alias("margins"))
    )
    strata = null_safe_join(
        contexts.groupBy(*stratum_keys).agg(count("*").alias("contexts")),
        margins,
        stratum_keys,
    )
    strata = materialize_with_metrics(
        strata.where("contexts > 1 AND array_size(margins) > 1")
    )

    num_blocks = expr(f"ceil(contexts * array_size(margins) / {block_cells}) AS ways")
    contexts_with_num_blocks = join_lookup(
        contexts, strata.select(*stratum_keys, num_blocks), stratum_keys
    )
    blocks = checkpoint(
        contexts_with_num_blocks.groupBy(
            *stratum_keys, expr("pmod(xxhash64(context), ways) AS block")
        ).agg(
            sort_array(collect_list("n")).alias("sizes"),
            F.sum("n").alias("n"),
            F.sum("chi").alias("chi"),
        )
    )
    block_totals = blocks.groupBy(*stratum_keys).agg(
        expr("sort_array(collect_list(struct(block, n))) AS blocks")
    )
    partitioned_blocks = deal_out(
        join_lookup(
            blocks,
            null_safe_join(strata.frame, block_totals, stratum_keys),
            stratum_keys,
        ),
        *stratum_keys,
        "block",
    )

    @pandas_udf("array<double>")
    def compute_permuted_chi(blocks: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [
                compute_block_chi(*block, permutations)
                for block in blocks.itertuples(index=False)
            ],
            dtype=object,
        )

    block_idx = expr("array_position(blocks.block, block) - 1")
    block_args = struct(
        xxhash64(lit(seed), *stratum_keys), "margins", "blocks.n", block_idx, "sizes"
    )
    is_below_observed = col("permuted") < col("chi") * (1 - _TIE_TOLERANCE)
    permutation_stats = (
        partitioned_blocks.select(
            *keys,
            "chi",
            posexplode(compute_permuted_chi(block_args)).alias(
                "permutation", "permuted"
            ),
        )
        .groupBy(*keys, "permutation")
        .agg(F.sum("permuted").alias("permuted"), F.sum("chi").alias("chi"))
        .groupBy(*keys)
        .agg(
            count_if(is_below_observed).alias("below"),
            expr("avg(permuted - chi) AS gain"),
        )
    )
    test_stats = join_sums_to_tests(
        batch,
        null_safe_join(
            cells.groupBy(*keys).agg(F.sum("chi").alias("chi")),
            permutation_stats,
            keys,
            "left",
        ),
    )
    p_value = (permutations + 1 - col("below")) / (permutations + 1)
    return test_stats.selectExpr("*", "chi + gain AS null_mean").select(
        *keys,
        "chi",
        "null_mean",
        p_value.alias("p_value"),
        (p_value < level).alias("significant"),
    )


def compute_block_chi(
    seed: int,
    margins: np.ndarray,
    block_totals: np.ndarray,
    block_idx: int,
    context_sizes: np.ndarray,
    permutations: int,
) -> np.ndarray:
    """Compute one block's contribution to chi for each permutation.

    ``margins`` and ``block_totals`` are the stratum's row counts per code and per block. ``context_sizes`` holds
    the row counts per context for the block at ``block_idx``.
    """
    expected = np.floor(
        np.outer(context_sizes.astype(float), margins) / margins.sum() + 0.5
    )
    batch_size = max(1, _MAX_CELLS_PER_BATCH // max(len(margins), BLOCK_CELLS))
    chi_batches = []
    for batch_start in range(0, permutations, batch_size):
        code_counts = np.tile(margins, (min(batch_size, permutations - batch_start), 1))
        low = 0
        high = len(block_totals)
        while True:
            rng = np.random.default_rng([int(seed) % 2**64, batch_start, low, high])
            if high - low == 1:
                break
            mid = (low + high) // 2
            left_counts = _sample_hypergeometric(
                rng, code_counts, block_totals[low:mid].sum()
            )
            code_counts, low, high = (
                (left_counts, low, mid)
                if block_idx < mid
                else (code_counts - left_counts, mid, high)
            )
        tables = sample_contingency_tables(rng, code_counts, context_sizes)
        chi_batches.append(
            ((tables - expected + SMOOTHING) ** 2 / (expected + SMOOTHING)).sum(
                (1, 2), where=tables > 0
            )
        )
    return np.concatenate(chi_batches)


def sample_contingency_tables(
    rng: np.random.Generator, margins: np.ndarray, context_sizes: np.ndarray
) -> np.ndarray:
    """Sample one contingency table per row of code ``margins``, with context totals fixed at ``context_sizes``."""
    tables = margins[:, None, :]
    bounds = np.array([0, len(context_sizes)])
    offsets = np.append(0, np.cumsum(context_sizes))
    while len(split_indices := np.flatnonzero(np.diff(bounds) > 1)):
        midpoints = (bounds[split_indices] + bounds[split_indices + 1]) // 2
        right_counts = _sample_hypergeometric(
            rng,
            tables[:, split_indices],
            offsets[bounds[split_indices + 1]] - offsets[midpoints],
        )
        tables = np.insert(tables, split_indices + 1, right_counts, axis=1)
        bounds = np.insert(bounds, split_indices + 1, midpoints)
        tables[:, split_indices + np.arange(len(split_indices))] -= right_counts
    return tables


def _sample_hypergeometric(
    rng: np.random.Generator, code_counts: np.ndarray, sample_size: np.ndarray
) -> np.ndarray:
    """Draw multivariate hypergeometric samples from ``code_counts``, whose last axis indexes the codes."""
    sampled_counts = np.empty_like(code_counts)
    remaining = code_counts.sum(axis=-1)
    sample_size = np.broadcast_to(sample_size, remaining.shape)
    for code in range(code_counts.shape[-1] - 1):
        remaining = remaining - code_counts[..., code]
        sampled_counts[..., code] = hypergeometric(
            rng, code_counts[..., code], remaining, sample_size
        )
        sample_size = sample_size - sampled_counts[..., code]
    sampled_counts[..., -1] = sample_size
    return sampled_counts


def hypergeometric(
    rng: np.random.Generator,
    num_good: np.ndarray,
    num_bad: np.ndarray,
    sample_size: np.ndarray,
) -> np.ndarray:
    """Draw exact hypergeometric samples from populations of any size.

    A population too large for NumPy is first reduced by binomial thinning. If that selects too many items, the sample
    is drawn from those items. Otherwise all of them are kept and the remainder is drawn from the unselected items.
    """
    sampled_good = np.zeros_like(num_good)
    while (num_good + num_bad).max() > _MAX_HYPERGEOMETRIC_POPULATION:
        rate = sample_size / np.maximum(num_good + num_bad, 1)
        selected_good = rng.binomial(num_good, rate)
        selected_bad = rng.binomial(num_bad, rate)
        is_oversampled = selected_good + selected_bad > sample_size
        sampled_good = sampled_good + selected_good * ~is_oversampled
        sample_size = sample_size - (selected_good + selected_bad) * ~is_oversampled
        num_good = np.where(is_oversampled, selected_good, num_good - selected_good) * (
            sample_size > 0
        )
        num_bad = np.where(is_oversampled, selected_bad, num_bad - selected_bad) * (
            sample_size > 0
        )
    return sampled_good + rng.hypergeometric(num_good, num_bad, sample_size)
