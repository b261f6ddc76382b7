from pathlib import Path

import pytest

from tallynet.plans import dependence, dependence_sql
from tests.brute_force import chi_square_upper_tail
from tests.support import assert_matches_sql, assert_rows_equal, scalar


@pytest.mark.parametrize(
    "job, sql",
    [
        (dependence.dependence_scores, dependence_sql.REQUEST_SCORES),
        (dependence.unseen_assignments, dependence_sql.UNSEEN_COMBINATIONS),
        (dependence.complete_cells, dependence_sql.COMPLETED_CELLS),
        (dependence.zero_cell_scores, dependence_sql.SCORES_WITH_ZERO_CELLS),
        (dependence.trimmed_scores, dependence_sql.SCORES_WITHOUT_OUTLIERS),
        (dependence.pairwise_dependence, dependence_sql.PAIR_SCORES),
        (dependence.noise_control, dependence_sql.NOISE_SCORES),
        (dependence.assignment_space, dependence_sql.ALL_COMBINATIONS),
        (dependence.expected_counts, dependence_sql.CELL_COUNTS),
        (dependence.rescore_live_edges, dependence_sql.PERIOD_EDGE_SCORES),
    ],
)
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_cells_are_partitioned_by_test_and_invalid_requests_reported(
    spark, data_dir, duck, out
):
    cells = dependence.dump_test_cells(spark, data_dir, out)
    assert_matches_sql(cells, duck, dependence_sql.LABELLED_CELLS)
    valid_requests = (
        cells.select("test_id", "x", "set1_label", "set2_label").distinct().collect()
    )
    assert all(
        Path(out, f"cells/x={x}/set1={set1}/set2={set2}").is_dir()
        for _, x, set1, set2 in valid_requests
    )
    invalid_count = spark.read.parquet(f"{out}/invalid_requests").count()
    assert len(valid_requests) + invalid_count == scalar(
        duck, "SELECT count(*) FROM test_requests"
    )


def test_chi_square_significance_returns_p_value_and_cdf(spark, data_dir, duck):
    rows = dependence.chi_square_significance(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        duck.sql(dependence_sql.CHI_SQUARE_OF_COUNTS).fetchall(),
    )
    for row in rows:
        upper_tail = chi_square_upper_tail(row.chi, row.dof)
        assert row.p_value == pytest.approx(
            upper_tail if upper_tail >= 1e-12 else 0, rel=1e-8, abs=0
        )
        assert row.cdf == pytest.approx(1 - upper_tail, abs=1e-9)
        assert row.significant == (upper_tail < 0.02)


def test_permutation_significance_uses_chi_square_statistic(spark, data_dir, duck):
    rows = dependence.permutation_significance(
        spark, data_dir, permutations=99
    ).collect()
    expected = duck.sql(dependence_sql.CHI_SQUARE_OF_COUNTS).fetchall()
    assert_rows_equal([row[:2] for row in rows], [row[:2] for row in expected])
    assert all(
        0.01 <= row.p_value <= 1 and row.significant == (row.p_value < 0.02)
        for row in rows
    )
    assert {row.significant for row in rows} == {True, False}
