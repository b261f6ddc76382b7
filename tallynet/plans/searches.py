"""Jobs that profile and summarise the search and click data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, lit

from tallynet.operators import dependence
from tallynet.operators.clicks import current_clicks, compute_window_conversions
from tallynet.operators.counts import profile_codes
from tallynet.operators.forecasts import (
    count_outcomes,
    compute_positive_rates,
    with_context,
)
from tallynet.operators.joins import join_lookup
from tallynet.operators.observations import flatten
from tallynet.operators.sampling import sample_by_key
from tallynet.plans.inputs import (
    SAMPLE_RATE,
    SEARCH_COLUMNS,
    SEARCH_WIDTH,
    read_complete_searches,
    load_production_network,
)
from tallynet.sources.tables import read_table
from tallynet.workspace import checkpoint


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all stored observations, including malformed ones, to one column per variable."""
    flat_df = flatten(read_table(spark, data_dir, "observations"), SEARCH_WIDTH)
    return flat_df.select(
        "obs_id", array_size("features").alias("width"), *SEARCH_COLUMNS
    )


def variable_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each variable's distinct codes per period and overall, and flag whether they are contiguous from zero."""
    return profile_codes(
        flatten(read_table(spark, data_dir, "observations"), SEARCH_WIDTH),
        SEARCH_COLUMNS,
        "dt",
    )


def sample_observations(
    spark: SparkSession, data_dir: str, *, rate: float = SAMPLE_RATE, seed: int = 0
) -> DataFrame:
    """Return a deduplicated sample of observations that is deterministic for a given seed."""
    observations = read_table(spark, data_dir, "observations").select(
        "obs_id", "dt", "dest", "target"
    )
    return sample_by_key(observations, "obs_id", rate, seed).distinct()


def conditional_percent(
    spark: SparkSession, data_dir: str, *, context: Sequence[int] = (2, 4, 7)
) -> DataFrame:
    """Return the frequency of each search's target value as an integer percentage: overall, by context and by hotel.

    ``context`` lists the indices of the variables to condition on. Searches with a null hotel form one group.
    """
    context_cols = [SEARCH_COLUMNS[variable] for variable in context]
    searches = read_complete_searches(spark, data_dir).select(
        "obs_id", "hotel_id", "target", *context_cols
    )
    counts = checkpoint(searches.groupBy(*context_cols, "target").count())
    overall = dependence.compute_conditional_percent(
        counts, "target", [], "overall_percent", col("count")
    )
    by_context = dependence.compute_conditional_percent(
        counts, "target", context_cols, "context_percent", col("count")
    )
    by_hotel = dependence.compute_conditional_percent(
        searches, "target", ["hotel_id"], "hotel_percent", lit(1)
    )

    searches = join_lookup(
        searches,
        join_lookup(by_context, overall, ["target"]),
        [*context_cols, "target"],
    )
    searches = join_lookup(searches, by_hotel, ["hotel_id", "target"])
    return searches.select(
        "obs_id", "target", "overall_percent", "context_percent", "hotel_percent"
    )


def hotel_expected_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotel's actual bookings with the number that the production network predicts from its searches."""
    network = load_production_network(spark, data_dir)
    searches = read_complete_searches(spark, data_dir)
    rates = compute_positive_rates(count_outcomes(searches, network)).select(
        "context", "probability"
    )
    hotel_searches = (
        with_context(searches, network)
        .where("hotel_id IS NOT NULL")
        .select("hotel_id", "context", "target")
    )
    totals = (
        join_lookup(hotel_searches, rates, ["context"])
        .groupBy("hotel_id")
        .agg(
            count("*").alias("searches"),
            count_if(col("target") > 0).alias("booked"),
            F.sum("probability").alias("expected"),
        )
    )
    return totals.join(
        read_table(spark, data_dir, "hotels"), "hotel_id", "left"
    ).selectExpr(
        "hotel_id",
        "hotel_name",
        "searches",
        "booked",
        "expected",
        "try_divide(booked, expected) AS lift",
    )


def window_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks and bookings within the look-back window of each hotel and market."""
    clicks = read_table(spark, data_dir, "partner_clicks").select(
        "click_id", "revision", "hotel_id", "origin_code", "clickdate", "outcome"
    )
    return compute_window_conversions(
        read_table(spark, data_dir, "click_windows"), current_clicks(clicks)
    )
