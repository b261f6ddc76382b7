import math
from collections import Counter

import pytest

from tallynet.plans import probabilities, probabilities_sql
from tallynet.sources.model_files import read_models, save_model
from tallynet.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_counts_df,
    fetch_search_rows,
    text,
)


def get_live_model_parents(duck):
    return [
        parents
        for (parents,) in duck.sql(
            "SELECT parents FROM live_model ORDER BY node_idx"
        ).fetchall()
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (probabilities.empirical_joint, probabilities_sql.EMPIRICAL_PROBABILITIES),
        (
            probabilities.marginalize_probabilities,
            probabilities_sql.ORIGIN_DEVICE_MARGINALS,
        ),
        (probabilities.capped_odds, probabilities_sql.POOLED_AND_EXACT_ODDS),
        (
            probabilities.score_with_saved_tables,
            probabilities_sql.PROBABILITIES_UNDER_TRAINING_TABLES,
        ),
    ],
)
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_network_query_writes_features_and_probability(spark, data_dir, duck, out):
    assert_matches_sql(
        probabilities.query_network(spark, data_dir, out),
        duck,
        probabilities_sql.NETWORK_PROBABILITIES,
    )
    assert spark.read.parquet(f"{out}/probabilities").dtypes == [
        ("features", "array<int>"),
        ("probability", "double"),
    ]


@pytest.mark.parametrize(
    "job", [probabilities.query_network, probabilities.empirical_joint]
)
def test_incomplete_rows_are_quarantined(spark, data_dir, duck, out, job):
    job(spark, data_dir, out)
    is_complete = (
        "len(features) = 8 AND list_count(features) = 8 AND target IS NOT NULL"
    )
    sql = f"SELECT obs_id FROM observations WHERE ({is_complete}) IS NOT TRUE"
    assert_matches_sql(
        spark.read.parquet(f"{out}/quarantine").select("obs_id"), duck, sql
    )


def test_graph_is_learned_only_when_no_model_path_is_given(spark, data_dir, out):
    rows = [(0, 0, 0)] * 30 + [(1, 0, 1)] * 20 + [(1, 1, 1)] * 25 + [(0, 1, 0)] * 35
    counts = create_counts_df(spark, rows)
    expected = brute_force.compute_joint_probabilities(
        rows, brute_force.learn(rows)
    ).items()
    assert_rows_equal(
        probabilities.compute_network_probabilities(counts, "abc", None), expected
    )
    save_model(read_table(spark, data_dir, "live_model"), out)
    with pytest.raises(ValueError, match="3 variables"):
        probabilities.compute_network_probabilities(counts, "abc", out)


def test_odds_are_stored_as_nested_entries_by_period(spark, data_dir, duck, out):
    assert_matches_sql(
        probabilities.validate_odds(spark, data_dir, out),
        duck,
        probabilities_sql.STORED_ODDS,
    )
    dtypes = dict(spark.read.parquet(f"{out}/scores").dtypes)
    assert (dtypes["entry"], dtypes["score"]) == (
        "struct<features:array<int>,probability:double>",
        "double",
    )
    quarantine_reasons = {
        row.problem for row in spark.read.parquet(f"{out}/quarantine").collect()
    }
    assert quarantine_reasons == {"bad_codes", "bad_probability"}


def test_conditional_tables_are_saved_with_their_graph(spark, data_dir, duck, out):
    assert_matches_sql(
        probabilities.conditional_tables(spark, data_dir, out),
        duck,
        probabilities_sql.CPT_ENTRIES,
    )
    assert_matches_sql(
        read_models(spark, f"{out}/model"), duck, "SELECT * FROM live_model"
    )


def test_sampled_query_computes_probabilities_from_sample_counts(spark, data_dir, duck):
    result = probabilities.sampled_network_query(spark, data_dir).collect()
    for dt, rows in fetch_search_rows(duck, "dt").items():
        period_results = {
            tuple(map(int, row.assignment.split(","))): row
            for row in result
            if row.dt == dt
        }
        sample = Counter({codes: row.sampled for codes, row in period_results.items()})
        assert sample <= Counter(rows)
        assert abs(sample.total() - 0.8 * len(rows)) <= 3 * math.sqrt(len(rows)) + 2
        for variable in range(9):
            sample_counts = brute_force.count_assignments(
                list(sample.elements()), [variable]
            )
            for value, size in brute_force.count_assignments(rows, [variable]).items():
                assert abs(sample_counts[value] - 0.8 * size) <= 3 * math.sqrt(size) + 2
        expected = brute_force.compute_joint_probabilities(
            list(sample.elements()), get_live_model_parents(duck)
        )
        assert_rows_equal(
            [(codes, row.probability) for codes, row in period_results.items()],
            expected.items(),
        )


def test_expectation_maximisation_matches_brute_force(spark, data_dir, duck):
    sql = (
        "SELECT list_append(features, target) FROM observations WHERE len(features) = 8"
    )
    rows = [tuple(codes) for (codes,) in duck.sql(sql).fetchall()]
    entries = brute_force.expectation_maximisation(
        rows, get_live_model_parents(duck), iterations=5
    )
    expected = [
        (node, text(values), code, weight, p)
        for node, values, code, weight, p in entries
        if weight >= 1e-6
    ]
    assert_rows_equal(probabilities.fit_tables_with_missing(spark, data_dir), expected)
