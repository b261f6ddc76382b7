import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallynet.operators import sampling
from tallynet.operators.counts import (
    cardinalities,
    count_assignments,
    compute_empirical_joint,
    compute_checksum,
)
from tallynet.operators.observations import flatten, pack
from tallynet.operators.packing import Packing
from tests.examples import CHAIN_ROWS, generate_correlated_rows
from tests.support import assert_rows_equal, create_counts_df, frame

CODES = st.integers(-(2**31), 2**31 - 1)


def test_counts_exclude_rows_with_null_codes(spark):
    counts = create_counts_df(
        spark,
        [(None, 0, 1), (None, 0, 1), (None, -1, 1), (5, 2, 2), (5, None, 2)],
        grouped=True,
    )
    assert_rows_equal(
        compute_empirical_joint(counts),
        [(None, 0, 1, 2, 2 / 3), (None, -1, 1, 1, 1 / 3), (5, 2, 2, 1, 1.0)],
    )
    assert_rows_equal(cardinalities(counts), [(None, [2, 1], 3), (5, [1, 1], 1)])


def test_flatten_and_pack_round_trip(spark):
    rows = [([1, None], 3), ([-1, 2], None)]
    flat_df = flatten(frame(spark, rows, "features ARRAY<INT>, target INT"), 3).drop(
        "features", "target"
    )
    assert_rows_equal(pack(flat_df, flat_df.columns), rows)
    assert_rows_equal(
        pack(flat_df, flat_df.columns, split_target=False),
        [([1, None, 3],), ([-1, 2, None],)],
    )


@given(st.lists(st.tuples(CODES, CODES).map(sorted), min_size=1, max_size=40))
def test_bit_fields_fit_code_ranges_without_overlap(bounds):
    packing = Packing.for_ranges(
        range(min_code, max_code + 1) for min_code, max_code in bounds
    )
    used_bits = [0] * len(packing.words)
    for field, (min_code, max_code) in zip(packing.fields, bounds):
        assert (max_code - min_code) << field.shift <= field.mask < 2**63
        assert not used_bits[field.word] & field.mask
        used_bits[field.word] |= field.mask


def test_bit_packing_preserves_extreme_codes(spark):
    counts = create_counts_df(
        spark, [(7, -1, *row) for row in generate_correlated_rows(1, 50, 3)]
    )
    assert_rows_equal(
        counts.packed.selectExpr(*counts.packing.unpack(counts.variables), "n"),
        counts.frame.collect(),
    )


def test_sample_by_key_is_deterministic_for_fixed_seed(spark):
    ids_df = spark.range(2000)
    sampled_rows = sampling.sample_by_key(ids_df, "id", 0.5, seed=1).collect()
    assert_rows_equal(
        sampling.sample_by_key(ids_df.repartition(7), "id", 0.5, seed=1), sampled_rows
    )
    assert set(sampling.sample_by_key(ids_df, "id", 0.5, seed=2).collect()) != set(
        sampled_rows
    )
    assert sampling.sample_by_key(ids_df, "id").count() == 2000
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_by_key(ids_df, "id", 80)


def test_duplicates_are_sampled_independently_regardless_of_partitioning(spark):
    weighted_df = frame(spark, [(0, 995_001), (1, 4_999)], "code INT, weight LONG")
    sample, repartitioned_sample = (
        sampling.sample_counts(
            count_assignments(df, ["code"], weight="weight"), 0.8, seed=4
        )
        for df in (weighted_df, weighted_df.repartition(3))
    )
    assert sample.total == pytest.approx(800_000, abs=1500)
    assert compute_checksum(sample) == compute_checksum(repartitioned_sample)


def test_bootstrap_resample_sizes_vary_around_input_size(spark):
    resamples = sampling.bootstrap_counts(create_counts_df(spark, CHAIN_ROWS), 20)
    sizes = [row.row_count for row in cardinalities(resamples).collect()]
    assert len(sizes) == 20 and len(set(sizes)) > 5
    assert resamples.total == pytest.approx(20 * len(CHAIN_ROWS), rel=0.05)
