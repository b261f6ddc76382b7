"""Jobs that evaluate a network's fit and predictive performance, and detect when it needs retraining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallynet.operators import forecasts, periods
from tallynet.operators.joins import null_safe_join
from tallynet.operators.likelihood import score_models
from tallynet.operators.network import compute_divergence, compute_joint_probability
from tallynet.operators.observations import unpack
from tallynet.operators.odds import predict_most_likely_target, marginalize
from tallynet.plans.inputs import (
    HOLDOUT_PERIOD,
    SEARCH_COLUMNS,
    SEARCH_WIDTH,
    TRAINING_PERIOD,
    read_complete_searches,
    live_model,
    load_production_network,
    count_searches,
)
from tallynet.plans.probabilities import to_storage_format
from tallynet.sources.folders import get_period_path, write_and_reload
from tallynet.sources.tables import read_table
from tallynet.workspace import resolve_output_dir


def model_vs_empirical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the divergence between the production network and the empirical joint distribution per period."""
    return compute_divergence(
        count_searches(spark, data_dir, ["dt"]), live_model(spark, data_dir)
    )


def holdout_confusion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: str = TRAINING_PERIOD,
    holdout: str = HOLDOUT_PERIOD,
) -> DataFrame:
    """Compute the holdout confusion matrix per region, predicting the most likely target from the training period.

    ``predicted`` is null for feature combinations absent from the region's training data.
    """
    output_dir = resolve_output_dir(spark, out_dir, "holdout_confusion")
    counts = count_searches(spark, data_dir, ["dest"], training)
    joint = compute_joint_probability(counts, live_model(spark, data_dir))
    stored = write_and_reload(
        to_storage_format(joint, counts),
        get_period_path(f"{output_dir}/probabilities", training),
        ["dest"],
    )

    _, *features, target = SEARCH_COLUMNS
    key_columns = ["dest", *features]
    predictions = predict_most_likely_target(
        marginalize(unpack(stored, SEARCH_WIDTH), [*key_columns, target]),
        key_columns,
        target,
        "probability",
    )
    holdout_counts = (
        read_complete_searches(spark, data_dir)
        .where(col("dt") == holdout)
        .groupBy(*key_columns, "target")
        .count()
    )
    holdout_predictions = null_safe_join(
        holdout_counts, predictions, key_columns, "left"
    )
    confusion_counts = holdout_predictions.groupBy("dest", "target", "predicted").agg(
        F.sum("count").alias("n")
    )
    return write_and_reload(
        confusion_counts, get_period_path(f"{output_dir}/validation", holdout)
    )


def _split_test_and_training(
    spark: SparkSession, data_dir: str, training: str, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    searches = read_complete_searches(spark, data_dir).where(col("dt") >= training)
    outcome_counts = forecasts.count_outcomes(
        searches, load_production_network(spark, data_dir), by
    )
    return outcome_counts.where(col("dt") > training), outcome_counts.where(
        col("dt") == training
    )


def holdout_calibration(
    spark: SparkSession, data_dir: str, *, training: str = TRAINING_PERIOD
) -> DataFrame:
    """Compare predicted outcome probabilities with observed rates for each period after ``training``."""
    by = ["dt"]
    return forecasts.calibration(
        *_split_test_and_training(spark, data_dir, training, by), by
    )


def holdout_auc(
    spark: SparkSession, data_dir: str, *, training: str = TRAINING_PERIOD
) -> DataFrame:
    """Compute the one-vs-rest AUC per outcome and region for each period after ``training``."""
    by = ["dt", "dest"]
    return forecasts.compute_auc(
        *_split_test_and_training(spark, data_dir, training, by), by
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, *, days: int = forecasts.TRAINING_DAYS
) -> DataFrame:
    """Backtest each day's searches using a network trained on the preceding ``days`` days."""
    timestamped = read_complete_searches(spark, data_dir).where(
        "event_time IS NOT NULL"
    )
    searches = timestamped.withColumn("day", to_date("event_time"))
    daily_counts = forecasts.count_outcomes(
        searches, load_production_network(spark, data_dir), ["day"]
    )
    return forecasts.rolling_backtest(daily_counts, days)


def cross_validate_pruning(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = (4.5, 5, 6, 10, 20),
) -> DataFrame:
    """Cross-validate pruning thresholds for the production graph by log-likelihood on held-out periods."""
    return periods.cross_validate(
        count_searches(spark, data_dir, ["dt"]), live_model(spark, data_dir), thresholds
    )


def score_archived_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived search model against current data to identify rollback candidates."""
    scores = score_models(
        count_searches(spark, data_dir), read_table(spark, data_dir, "model_nodes")
    )
    return scores.withColumn("parameters", col("parameters").cast("long"))


def period_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each variable's marginal and conditional distributions between consecutive periods."""
    return periods.compute_drift(
        count_searches(spark, data_dir, ["dt"]), live_model(spark, data_dir)
    )
