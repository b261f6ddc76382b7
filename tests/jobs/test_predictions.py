from operator import itemgetter
from statistics import fmean, median

import pytest

from tallynet.plans import predictions, predictions_sql
from tallynet.plans.inputs import NEW_SEASON, in_season, read_players
from tallynet.plans.inputs_sql import encoded_players_cte
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize(
    "job, sql",
    [
        (predictions.predict_unlabelled, predictions_sql.MAJORITY_PREDICTIONS),
        (predictions.partial_evidence_posterior, predictions_sql.TARGET_POSTERIORS),
        (
            predictions.network_target_marginals,
            predictions_sql.SINGLE_FEATURE_MARGINALS,
        ),
        (predictions.unlikely_observations, predictions_sql.ANOMALOUS_SEARCHES),
        (
            predictions.independent_features_baseline,
            predictions_sql.NAIVE_BAYES_PREDICTIONS,
        ),
    ],
)
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_imputation_selects_a_most_probable_assignment(spark, data_dir, duck):
    expected = duck.sql(predictions_sql.BEST_COMPLETIONS).fetchall()
    result = predictions.impute_missing_codes(spark, data_dir).collect()
    assert_rows_equal(
        map(itemgetter(0, 1, 3), result), map(itemgetter(0, 1, 3), expected)
    )
    best_assignments = {obs_id: assignments for obs_id, _, assignments, _ in expected}
    assert all(row.assignment in best_assignments[row.obs_id] for row in result)


def test_predicted_minutes_mae_is_at_most_half_of_median_baseline(
    spark, data_dir, duck, out
):
    sql = f"WITH {encoded_players_cte()} SELECT row_id, target, season FROM coded WHERE target IS NOT NULL"
    labelled_rows = duck.sql(sql).fetchall()
    train_targets = [
        target for _, target, season in labelled_rows if season != NEW_SEASON
    ]
    result = predictions.predict_minutes(spark, data_dir, out).collect()
    assert_rows_equal(
        [row[:2] for row in result],
        [row[:2] for row in labelled_rows if row[2] == NEW_SEASON],
    )
    assert {row.predicted for row in result} <= set(train_targets)
    baseline = median(train_targets)
    mae = fmean(abs(row.predicted - row.target) for row in result)
    assert mae <= fmean(abs(baseline - row.target) for row in result) / 2

    new_season_df = read_players(spark, data_dir, "row_id", "season").where(
        in_season(NEW_SEASON)
    )
    saved_model_predictions = dict(
        predictions.apply_regressor(new_season_df.drop("mins"), out, "row_id").collect()
    )
    assert all(saved_model_predictions[row.row_id] == row.predicted for row in result)
