"""Forecast the target from its parents in the graph, and evaluate the forecasts.

A row's *context* is its codes for the target's parents. These operators work on *outcome counts*,
``(..., context, target, n)``, so the observations are aggregated once and never joined or sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    log,
    row_number,
    try_divide,
    when,
)

from tallynet.functions.statistics import odds
from tallynet.operators.joins import cross_join_items, join_lookup
from tallynet.operators.network import Network
from tallynet.operators.totals import with_running_totals
from tallynet.workspace import checkpoint

CALIBRATION_BINS = 10
TRAINING_DAYS = 14


def with_context(df: DataFrame, network: Network) -> DataFrame:
    """Add ``context`` to flattened observations."""
    return df.withColumn("context", network.parent_values(network.target))


def count_outcomes(
    df: DataFrame, network: Network, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate flattened complete observations into checkpointed ``(*by, context, target, n)`` counts."""
    return checkpoint(
        with_context(df, network)
        .groupBy(*by, "context", "target")
        .agg(count("*").alias("n"))
    )


def compute_positive_rates(outcomes: DataFrame) -> DataFrame:
    """Return the rate of positive targets per context as ``(context, support, probability, odds)``."""
    counts = outcomes.groupBy("context").agg(
        F.sum("n").alias("support"), expr("sum(if(target > 0, n, 0)) AS hits")
    )
    return _with_odds(counts)


def _with_odds(counts: DataFrame) -> DataFrame:
    hits, support = col("hits"), col("support")
    rate_columns = {
        "probability": try_divide(hits, support),
        "odds": when(support > 0, odds(hits, support - hits)),
    }
    return counts.withColumns(rate_columns).drop("hits")


def _compute_majority_class(train_df: DataFrame, by: Sequence[str]) -> DataFrame:
    class_counts = train_df.groupBy(*by, "target").agg(F.sum("n").alias("n"))
    vote_sql = "struct(min(struct(-n, target)).target AS predicted, max(n) AS hits, coalesce(sum(n), 0) AS support)"
    return class_counts.groupBy(*by).agg(expr(vote_sql).alias("vote"))


def predict_majority(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the majority class of each row's context, with ``probability``, ``odds`` and ``support``.

    Ties resolve to the lowest target. Unseen contexts use the whole training set and are flagged as ``fallback``.
    """
    global_majority = _compute_majority_class(train_df, []).scalar()
    predictions = join_lookup(
        df, _compute_majority_class(train_df, ["context"]), ["context"], "left"
    ).select(
        *df.columns,
        col("vote").isNull().alias("fallback"),
        coalesce("vote", global_majority).alias("vote"),
    )
    return _with_odds(predictions.select(*df.columns, "fallback", "vote.*"))


def compute_forecasts(
    test_df: DataFrame, train_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per group, context and target value seen in training.

    ``positives`` and ``negatives`` count the test rows with and without that value. ``support`` counts the training
    rows in the context (null if unseen), and ``hits`` counts those with the value. ``prior`` is the value's
    relative frequency across all training rows.
    """
    hit_counts = train_df.groupBy("context", col("target").alias("value")).agg(
        F.sum("n").alias("hits")
    )
    support_counts = train_df.groupBy("context").agg(F.sum("n").alias("support"))
    class_frequency = F.sum("n") / train_df.agg(F.sum("n")).scalar()
    priors = train_df.groupBy(col("target").alias("value")).agg(
        class_frequency.alias("prior")
    )
    outcomes = (
        cross_join_items(test_df, priors)
        .groupBy(*by, "context", "value", "prior")
        .agg(
            expr("sum(if(target = value, n, 0)) AS positives"),
            expr("sum(if(target != value, n, 0)) AS negatives"),
        )
    )
    with_support = join_lookup(outcomes, support_counts, ["context"], "left")
    with_hits = join_lookup(
        with_support, hit_counts, ["context", "value"], "left"
    ).fillna(0, ["hits"])
    return with_hits.withColumnRenamed("value", "target")


def calibration(
    test_df: DataFrame,
    train_df: DataFrame,
    by: Sequence[str],
    bins: int = CALIBRATION_BINS,
) -> DataFrame:
    """Return calibration bins ``(*by, target, bin, n, mean_forecast, observed_rate)`` for contexts seen in training."""
    return (
        compute_forecasts(test_df, train_df, by)
        .where("support IS NOT NULL")
        .selectExpr(
            "*",
            f"int(least({bins - 1}, {bins} * hits div support)) AS bin",
            "positives + negatives AS rows",
        )
        .groupBy(*by, "target", "bin")
        .agg(
            F.sum("rows").alias("n"),
            expr("sum(rows * (hits / support)) / sum(rows) AS mean_forecast"),
            expr("sum(positives) / sum(rows) AS observed_rate"),
        )
    )


def compute_auc(
    test_df: DataFrame, train_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``(*by, target, positives, negatives, auc)``, using the prior as the forecast for unseen contexts.

    To avoid forming pairs, each distinct forecast's positives are weighted by the running total of negatives below it.
    """
    group_keys = [*by, "target"]
    counts_by_forecast = (
        compute_forecasts(test_df, train_df, by)
        .groupBy(*group_keys, expr("coalesce(hits / support, prior) AS forecast"))
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    u_statistic_sql = "sum(positives * (negatives_running - negatives / 2))"
    return (
        with_running_totals(
            counts_by_forecast,
            group_keys,
            ["forecast"],
            {"negatives": col("negatives")},
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            expr(
                f"try_divide({u_statistic_sql}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def rolling_backtest(
    daily_counts: DataFrame, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Compute ``(test_day, train_rows, test_rows, accuracy, log_loss)`` from outcome counts by ``day``.

    Each day is predicted by the majority class of the preceding ``training_days``, with add-one smoothing for the
    loss. Daily counts are exploded to the test days that use them to avoid a range join.
    """
    window_counts = (
        daily_counts.selectExpr("*", f"explode(sequence(0, {training_days})) AS age")
        .groupBy(date_add("day", "age").alias("test_day"), "context", "target")
        .agg(
            expr("sum(if(age > 0, n, 0)) AS trained"),
            expr("sum(if(age = 0, n, 0)) AS tested"),
        )
    )
    num_classes = daily_counts.agg(count_distinct("target")).scalar()

    def score_predictions(counts: DataFrame, *partition_keys: str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            desc("trained"), "target"
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = counts.withColumns(
            {
                "peers": F.sum("trained").over(full_window),
                "place": row_number().over(rank_window),
            }
        )
        return ranked.withColumns(
            {
                "correct": expr("if(place = 1, tested, 0)"),
                "loss": -col("tested")
                * log((col("trained") + 1) / (col("peers") + num_classes)),
            }
        )

    # Test rows whose context has no training rows are scored against the whole training window instead.
    by_target = (
        score_predictions(window_counts, "test_day", "context")
        .groupBy("test_day", "target")
        .agg(
            F.sum("trained").alias("trained"),
            F.sum("tested").alias("all_tested"),
            expr("sum(if(peers = 0, tested, 0)) AS tested"),
            expr("sum(if(peers > 0, correct, 0)) AS correct_in_context"),
            expr("sum(if(peers > 0, loss, 0)) AS loss_in_context"),
        )
    )
    return (
        score_predictions(by_target, "test_day")
        .groupBy("test_day")
        .agg(
            F.sum("trained").alias("train_rows"),
            F.sum("all_tested").alias("test_rows"),
            expr(
                "try_divide(sum(correct + correct_in_context), sum(all_tested)) AS accuracy"
            ),
            expr(
                "try_divide(sum(loss + loss_in_context), sum(all_tested)) AS log_loss"
            ),
        )
        .where("train_rows > 0 AND test_rows > 0")
    )
