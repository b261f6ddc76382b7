from pathlib import Path

import pytest

from tallynet.plans import evaluation, evaluation_sql
from tallynet.plans.inputs import HOLDOUT_PERIOD, TRAINING_PERIOD
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (evaluation.model_vs_empirical, evaluation_sql.PERIOD_DIVERGENCES),
        (evaluation.holdout_calibration, evaluation_sql.CALIBRATION_BINS),
        (evaluation.holdout_auc, evaluation_sql.AREAS_UNDER_CURVE),
        (evaluation.rolling_backtest, evaluation_sql.DAILY_BACKTESTS),
        (evaluation.cross_validate_pruning, evaluation_sql.HELD_OUT_LIKELIHOODS),
        (evaluation.score_archived_models, evaluation_sql.ARCHIVE_LIKELIHOODS),
        (evaluation.period_drift, evaluation_sql.PERIOD_DISTANCES),
    ],
)
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_confusion_matrix_matches_sql_and_output_is_partitioned(
    spark, data_dir, duck, out
):
    assert_matches_sql(
        evaluation.holdout_confusion(spark, data_dir, out),
        duck,
        evaluation_sql.CONFUSION_COUNTS,
    )
    assert Path(out, f"probabilities/dt={TRAINING_PERIOD}/dest=velmarra").is_dir()
    assert Path(out, f"validation/dt={HOLDOUT_PERIOD}").is_dir()
