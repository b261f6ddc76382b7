import math
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tallynet.operators.dependence import DependenceTestBatch
from tallynet.operators.permutations import (
    compute_block_chi,
    hypergeometric,
    run_permutation_tests,
)
from tests.examples import CHAIN_ROWS
from tests.support import assert_rows_equal, create_counts_df, frame

TESTS_SCHEMA = "test_id LONG, x INT, set1 ARRAY<INT>, set2 ARRAY<INT>"


@pytest.mark.parametrize("blocks", [[[1, 2, 2, 3]], [[1], [2, 2], [3]]])
def test_sampled_tables_match_exact_permutation_distribution(blocks):
    contexts = "abbccddd"
    codes = "xxxxyyyz"
    exact_distribution = Counter()
    unique_permutations = set(permutations(codes))
    for permuted_codes in unique_permutations:
        cells = Counter(zip(contexts, permuted_codes)).items()
        count_pairs = [
            (math.floor(contexts.count(c) * codes.count(x) / 8 + 0.5), n)
            for (c, x), n in cells
        ]
        exact_distribution[
            round(
                sum(
                    (actual - expected + 1e-4) ** 2 / (expected + 1e-4)
                    for expected, actual in count_pairs
                ),
                2,
            )
        ] += 1 / len(unique_permutations)
    margins = np.array([4, 3, 1])
    totals = np.array([sum(sizes) for sizes in blocks])
    chi_samples = sum(
        compute_block_chi(-5, margins, totals, block_idx, np.array(sizes), 40_000)
        for block_idx, sizes in enumerate(blocks)
    )
    sampled_distribution = {
        chi: n / len(chi_samples)
        for chi, n in Counter(chi_samples.round(2).tolist()).items()
    }
    assert sampled_distribution == pytest.approx(exact_distribution, abs=0.008)


def test_hypergeometric_mean_and_std_for_large_populations():
    num_good, num_bad, num_draws = (
        np.full(20_000, size) for size in (3 * 10**12, 10**12, 3 * 10**12)
    )
    samples = hypergeometric(np.random.default_rng(0), num_good, num_bad, num_draws)
    expected_std = math.sqrt(3e12 * 0.75 * 0.25 * 0.25)
    assert samples.mean() == pytest.approx(2.25e12, abs=0.03 * expected_std)
    assert samples.std() == pytest.approx(expected_std, rel=0.02)
    boundary_samples = hypergeometric(
        np.random.default_rng(0), num_good[:2], num_bad[:2], np.array([0, 4 * 10**12])
    )
    assert boundary_samples.tolist() == [0, 3 * 10**12]


def test_p_values_are_uniform_under_conditional_independence(spark):
    """The second and third variables both depend on the first and are conditionally independent given it."""
    rng, rows = random.Random(3), []
    for group in range(300):
        causes = [rng.randrange(2) for _ in range(150)]
        rows += [
            (group, cause, cause + rng.randrange(4), cause + rng.randrange(3))
            for cause in causes
        ]
    batch = DependenceTestBatch(
        create_counts_df(spark, rows, grouped=True),
        frame(spark, [(1, 2, [0], [0, 1]), (2, 2, [], [0])], TESTS_SCHEMA),
    )
    results = run_permutation_tests(batch, 99, block_cells=8).collect()
    p_values = sorted(row.p_value for row in results if row.test_id == 1)
    assert max(
        abs(p - (i + 0.5) / 300) for i, p in enumerate(p_values)
    ) < 1.63 / math.sqrt(300)
    assert all(row.significant for row in results if row.test_id == 2)


def test_results_are_deterministic_and_zero_degrees_of_freedom_is_not_significant(
    spark,
):
    tests = frame(
        spark,
        [(1, 3, [], [2]), (2, 3, [2], [2]), (3, 3, [], []), (4, 3, [2], [1, 2])],
        TESTS_SCHEMA,
    )
    results, reversed_input_results = (
        run_permutation_tests(
            DependenceTestBatch(create_counts_df(spark, rows), tests)
        ).collect()
        for rows in (CHAIN_ROWS, CHAIN_ROWS[::-1])
    )
    assert_rows_equal(results, reversed_input_results)
    assert [row.p_value for row in sorted(results)] == [1 / 200, 1, 1, 1]
