import pytest

from tallynet.operators import dependence, tallies, unseen
from tallynet.operators.dependence import DependenceTestBatch
from tallynet.workspace import BROADCAST_THRESHOLD_SETTING, MAX_GROUP_ROWS_SETTING
from tests import brute_force
from tests.events import EventLogReader
from tests.examples import CHAIN_ROWS, IDENTICAL_VARIABLE_ROWS, generate_correlated_rows
from tests.support import assert_rows_equal, create_counts_df, frame, settings

TESTS_SCHEMA = "test_id LONG, x INT, set1 ARRAY<INT>, set2 ARRAY<INT>"


def clip_codes(rows):
    return [tuple(max(-1, min(code, 1)) for code in row) for row in rows]


def test_scores_are_unchanged_when_all_rows_are_duplicated(spark):
    tests = frame(
        spark, [(1, 2, [], [1]), (2, 3, [], [2]), (3, 3, [2], [1, 2])], TESTS_SCHEMA
    )
    for rows in (CHAIN_ROWS, CHAIN_ROWS * 2):
        scores = (
            dependence.compute_dependence_scores(
                DependenceTestBatch(create_counts_df(spark, rows), tests)
            )
            .orderBy("test_id")
            .collect()
        )
        assert [(row.cells, row.actual_sum, row.domain_size) for row in scores] == [
            (4, 200, 4)
        ] * 2 + [(8, 400, 8)]
        assert [row.chi for row in scores] == pytest.approx(
            [127.999744, 71.999856, 0], abs=1e-6
        )
        assert [row.score for row in scores] == pytest.approx(
            [6.531966, 4.898975, 0.000019], abs=1e-6
        )


def test_supports_per_group_dependence_tests(spark, any_size):
    groups = {
        None: generate_correlated_rows(1, 200, 4),
        2: generate_correlated_rows(2, 30, 4),
    }
    counts = create_counts_df(
        spark, [(g, *row) for g, rows in groups.items() for row in rows], grouped=True
    )
    tests = [(None, 1, 3, [0], [0, 1, 2]), (2, 1, 0, [], [3]), (2, 2, 1, [], [])]
    scores = dependence.compute_dependence_scores(
        DependenceTestBatch(counts, frame(spark, tests, f"g INT, {TESTS_SCHEMA}"))
    )
    expected = [
        (g, test_id, brute_force.score(groups[g], *test)) for g, test_id, *test in tests
    ]
    assert_rows_equal(scores.select("g", "test_id", "score"), expected)


def test_large_batch_avoids_per_cell_shuffle(spark):
    rows = clip_codes(generate_correlated_rows(3, 3000, 14))
    tests = [
        (x, [*range(7)], [*range(7), src]) for x in range(8, 14) for src in range(7, x)
    ]
    with settings(
        spark, {MAX_GROUP_ROWS_SETTING: "1000000", BROADCAST_THRESHOLD_SETTING: "10m"}
    ):
        batch = DependenceTestBatch(
            create_counts_df(spark, rows),
            frame(
                spark,
                [(test_id, *test) for test_id, test in enumerate(tests)],
                TESTS_SCHEMA,
            ),
        )
        events = EventLogReader(spark)
        scores = (
            dependence.compute_dependence_scores(batch)
            .select("test_id", "score")
            .collect()
        )
    assert_rows_equal(
        scores,
        [
            (test_id, brute_force.score(rows, *test))
            for test_id, test in enumerate(tests)
        ],
    )
    assert events.total("shuffle.write.recordsWritten") < 2 * len(rows)


def test_aggregates_are_independent_of_chunking_bucketing_and_code_range(
    spark, monkeypatch
):
    int32_bounds = (-(2**31), 2**31 - 1)
    rows = [
        (*row, int32_bounds[i % 2], int32_bounds[i % 3 > 0])
        for i, row in enumerate(clip_codes(generate_correlated_rows(4, 900, 5)))
    ]
    tests = [
        (1, 4, [0, 1], [0, 1, 2, 3]),
        (2, 0, [], []),
        (3, 5, [0], [0, 1]),
        (4, 0, [5, 6], [1, 5, 6]),
    ]
    monkeypatch.setattr(tallies, "CHUNK_ROWS", 20)
    monkeypatch.setattr(tallies, "BUCKET_CELLS", 30)
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with settings(
        spark,
        {
            MAX_GROUP_ROWS_SETTING: "1000000",
            BROADCAST_THRESHOLD_SETTING: "10m",
            **small_batch_settings,
        },
    ):
        batch = DependenceTestBatch(
            create_counts_df(spark, rows), frame(spark, tests, TESTS_SCHEMA)
        )
        assert sorted(tally.test_id for tally in batch.tallies()) == [1, 2, 3]
        expected = dependence.compute_chi_square(
            dependence.observed_cells(batch, 1000), ["test_id"], 0.5
        )
        assert_rows_equal(
            dependence.compute_dependence_scores(batch, 1000, 0.5).select(
                expected.columns
            ),
            expected.collect(),
        )


def test_zero_cells_for_identical_variables(spark):
    batch = DependenceTestBatch(
        create_counts_df(spark, IDENTICAL_VARIABLE_ROWS),
        frame(spark, [(7, 1, [], [0])], TESTS_SCHEMA),
    )
    cells = unseen.densify_cells(batch).select(
        "context", "code", "expected", "actual", "observed"
    )
    expected = [
        ([0], 0, 50, 100, True),
        ([1], 1, 50, 100, True),
        ([0], 1, 50, 0, False),
        ([1], 0, 50, 0, False),
    ]
    assert_rows_equal(cells, expected)
    assert dependence.compute_dependence_scores(batch).first().score == pytest.approx(
        5.773508
    )
    assert unseen.compute_zero_cell_scores(batch).first().score == pytest.approx(
        8.164958
    )


def test_large_state_space_is_scored_but_enumeration_raises(spark):
    counts = create_counts_df(spark, [(code,) * 7 for code in range(100)])
    batch = DependenceTestBatch(
        counts,
        frame(spark, [(1, 1, [], [0]), (42, 6, [], list(range(6)))], TESTS_SCHEMA),
    )
    assert_rows_equal(
        unseen.compute_zero_cell_scores(batch).select("test_id", "zero_cells"),
        [(1, 9900), (42, 100**7 - 100)],
    )
    with pytest.raises(unseen.SpaceTooLargeError, match="request 42 "):
        unseen.find_unseen_assignments(batch, limit=10_000)


def test_densifies_large_state_space_with_few_feasible_cells(spark, any_size):
    counts = create_counts_df(spark, [(code % 2, *(code,) * 6) for code in range(100)])
    cells = unseen.densify_cells(
        DependenceTestBatch(
            counts,
            frame(spark, [(1, 6, [1, 2, 3, 4, 5], list(range(6)))], TESTS_SCHEMA),
        )
    )
    expected = [
        ([first_code, *(code,) * 5], code, first_code == code % 2)
        for code in range(100)
        for first_code in (0, 1)
    ]
    assert_rows_equal(cells.select("context", "code", "observed"), expected)


def test_zero_cell_count_is_exact_beyond_64_bits(spark):
    counts = create_counts_df(spark, [(code,) * 11 for code in range(99)])
    batch = DependenceTestBatch(
        counts, frame(spark, [(1, 10, [], [*range(10)])], TESTS_SCHEMA)
    )
    assert unseen.compute_zero_cell_scores(batch).first().zero_cells == 99**11 - 99


def test_trim_outliers_drops_five_percent_breaking_ties_by_lowest_code(spark, any_size):
    rows = [
        (size, [code], 0, 50, 60 if code > 7 else 50)
        for size in (19, 20, 40)
        for code in range(size)
    ]
    cells = frame(
        spark,
        rows,
        "test_id INT, context ARRAY<INT>, code INT, expected INT, actual INT",
    )
    trimmed_df = dependence.trim_outliers(cells, ["test_id"]).select(cells.columns)
    assert_rows_equal(
        trimmed_df,
        [row for row in rows if row[:2] not in [(20, [8]), (40, [8]), (40, [9])]],
    )


def test_validate_requests_reports_each_error_type(spark):
    tests_by_error = {
        None: (2, [1, 1], [1, 0]),
        "null_value": (2, [], [None]),
        "unknown_variable": (3, [], [0]),
        "set1_outside_set2": (2, [1], [0]),
        "x_inside_set2": (2, [], [2]),
    }
    requests = frame(
        spark,
        [(test_id, *test) for test_id, test in enumerate(tests_by_error.values())],
        TESTS_SCHEMA,
    )
    assert_rows_equal(
        dependence.validate_requests(requests, 3).select("test_id", "problem"),
        enumerate(tests_by_error),
    )
