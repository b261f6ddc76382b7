"""Marginalize probability tables and compute the odds of each target value against its alternatives.

An assignment's *alternatives* differ from it only in the target. The window functions here run over tables with one
row per assignment, so the size of a window partition is bounded by the target's cardinality.

The product of many factors underflows a double. When a table has ``log_probability`` as well as ``probability``,
sums and odds are therefore computed relative to a common scale, and remain correct even if ``probability`` is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    lit,
    log,
    min_by,
    struct,
    try_divide,
    when,
)

from tallynet.functions.statistics import odds
from tallynet.operators.counts import CountTable, compute_empirical_joint
from tallynet.operators.joins import join_lookup
from tallynet.operators.observations import has_codes
from tallynet.workspace import materialize_with_metrics

ALTERNATIVE_POOL_SIZE = 10_000
TIE_TOLERANCE = 1e-9
LOG_PROBABILITY_COLUMN = "log_probability"

# Scale factors are powers of e**300. A weight within one step of its scale leaves ample range for sums and ratios.
_SCALE_STEP = 300


def probability_rejection_reason(width: int) -> Column:
    """Return why a stored row of ``features`` (including the target) and ``probability`` is invalid, or null."""
    in_range = coalesce(col("probability").between(0, 1), lit(False))
    return when(~has_codes(width), "bad_codes").when(~in_range, "bad_probability")


def marginalize(joint_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum out all variables except ``keys``, without renormalizing.

    Returns ``(*keys, probability, source_rows)``, plus ``log_probability`` if the input has it.
    """
    if LOG_PROBABILITY_COLUMN not in joint_df.columns:
        return joint_df.groupBy(*keys).agg(
            F.sum("probability").alias("probability"), count("*").alias("source_rows")
        )
    # Rows with the same scale are combined map-side, leaving a few partial sums per group regardless of its size.
    partial_sums_df = (
        _with_scaled_probability(joint_df.withColumn("_scale", _log_scale()))
        .groupBy(*keys, "_scale")
        .agg(F.sum("_weight").alias("_weight"), count("*").alias("source_rows"))
        .withColumn("_top", F.max("_scale").over(Window.partitionBy(*keys)))
    )
    total_weight = F.sum(col("_weight") * exp(col("_scale") - col("_top")))
    return partial_sums_df.groupBy(*keys).agg(
        coalesce(total_weight * exp(F.max("_top")), lit(0.0)).alias("probability"),
        F.sum("source_rows").alias("source_rows"),
        (F.max("_top") + log(total_weight)).alias(LOG_PROBABILITY_COLUMN),
    )


def _log_scale() -> Column:
    """Round the log probability up to a multiple of ``_SCALE_STEP``. The result is null for zero probability."""
    return _SCALE_STEP * ceil(
        coalesce(LOG_PROBABILITY_COLUMN, log("probability")) / _SCALE_STEP
    )


def _with_scaled_probability(df: DataFrame) -> DataFrame:
    """Add ``_weight``, the probability divided by ``exp(_scale)``. At scale 0 it equals ``probability`` exactly."""
    scaled = exp(coalesce(LOG_PROBABILITY_COLUMN, log("probability")) - col("_scale"))
    return df.withColumn(
        "_weight", coalesce(when(col("_scale") != 0, scaled), "probability")
    )


def with_target_odds(
    joint_df: DataFrame, given: Sequence[str], target_column: str
) -> DataFrame:
    """Add ``odds``, each row's probability divided by the total probability of its alternatives.

    The alternatives with lower and higher target values are summed directly. Subtracting the row from the group total
    would cause catastrophic cancellation when they are many orders of magnitude smaller.
    """
    window = Window.partitionBy(*given)
    weighted_df = joint_df.withColumn("_weight", col("probability"))
    if LOG_PROBABILITY_COLUMN in joint_df.columns:
        weighted_df = _with_scaled_probability(
            joint_df.withColumn("_scale", F.max(_log_scale()).over(window))
        )
    sum_below, sum_above = (
        F.sum("_weight").over(
            window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        )
        for order in (asc(target_column), desc(target_column))
    )
    return (
        weighted_df.withColumns({"_below": sum_below, "_above": sum_above})
        .withColumn(
            "odds",
            odds(col("_weight"), expr("coalesce(_below + _above, _below, _above)")),
        )
        .drop("_scale", "_weight", "_below", "_above")
    )


def predict_odds(
    joint_df: DataFrame,
    variables: Sequence[str],
    by: Sequence[str] = (),
    noise_indices: Sequence[int] = (0,),
) -> DataFrame:
    """Return ``(*by, features, probability, odds)`` after marginalizing out the variables at ``noise_indices``."""
    *given, target_column = (
        name for position, name in enumerate(variables) if position not in noise_indices
    )
    scored_df = with_target_odds(
        marginalize(joint_df, [*by, *given, target_column]),
        [*by, *given],
        target_column,
    )
    return scored_df.select(
        *by, array(*given, target_column).alias("features"), "probability", "odds"
    )


def score_rows(
    df: DataFrame, joint_df: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Add ``probability`` and ``odds`` to each row, using a probability table fitted on other data.

    The last of the ``variables`` is the target, and unlisted variables are marginalized out. An assignment missing
    from the table has probability 0; its odds are 0, or null if all its alternatives also have probability 0.
    """
    # A single join key for all features keeps query planning fast for wide networks.
    context = array(*variables[:-1]).cast("array<int>")
    join_keys = ["_context", variables[-1]]
    is_nonzero = (
        f"{LOG_PROBABILITY_COLUMN} IS NOT NULL"
        if LOG_PROBABILITY_COLUMN in joint_df.columns
        else "probability > 0"
    )
    marginal_df = marginalize(joint_df.withColumn("_context", context), join_keys)
    lookup = materialize_with_metrics(
        with_target_odds(marginal_df, ["_context"], variables[-1]).where(is_nonzero)
    )
    contexts_df = (
        lookup.frame.select("_context").distinct().withColumn("_outweighed", lit(0.0))
    )
    scored_df = join_lookup(
        df.withColumn("_context", context),
        lookup.select(*join_keys, "probability", "odds"),
        join_keys,
        "left",
    )
    filled_df = join_lookup(scored_df, contexts_df, ["_context"], "left").withColumn(
        "odds", coalesce("odds", "_outweighed")
    )
    return filled_df.drop("_context", "_outweighed").fillna(0.0, ["probability"])


def capped_odds(
    counts: CountTable, pool_size: int = ALTERNATIVE_POOL_SIZE
) -> DataFrame:
    """Return the empirical joint distribution with ``exact_odds`` and ``capped_odds``.

    Capped odds only count alternatives among the ``pool_size`` most frequent assignments. Pool membership is tested by
    comparing sort keys with the pool's last row, which avoids a join.
    """
    if counts.by:
        raise ValueError("the pool of rivals is drawn from an ungrouped count table")
    sort_key = struct((-col("n")).alias("rarity"), *counts.variables)
    pool_df = counts.frame.orderBy(desc("n"), *counts.variables).limit(pool_size)
    count_in_pool = when(
        sort_key <= pool_df.agg(F.max(sort_key)).scalar(), col("n")
    ).otherwise(0)
    features_window = Window.partitionBy(*counts.variables[:-1])
    return (
        compute_empirical_joint(counts)
        .withColumn("_pooled", count_in_pool)
        .withColumns(
            {
                "capped_odds": odds(
                    col("n"), F.sum("_pooled").over(features_window) - col("_pooled")
                ),
                "exact_odds": odds(
                    col("n"), F.sum("n").over(features_window) - col("n")
                ),
            }
        )
        .drop("_pooled")
    )


def predict_most_likely_target(
    weights_df: DataFrame, given: Sequence[str], target_column: str, weight_column: str
) -> DataFrame:
    """Return ``(*given, predicted, posterior)``: the target with the highest weight, and its normalized weight.

    Ties within ``TIE_TOLERANCE`` are broken by the lowest target value.
    """
    is_max_weight = col(weight_column) >= F.max(weight_column).over(
        Window.partitionBy(*given)
    ) * (1 - TIE_TOLERANCE)
    return (
        weights_df.withColumn("_leader", when(is_max_weight, col(target_column)))
        .groupBy(*given)
        .agg(
            F.min("_leader").alias("predicted"),
            try_divide(min_by(weight_column, "_leader"), F.sum(weight_column)).alias(
                "posterior"
            ),
        )
    )
