"""Backfill jobs that replay a stored table through a stream and return the stream's result.

The table is replayed as several batches of files, and the stream restarts from its checkpoint between them.
After the backfill, the same stream can continue processing new files in ``<out_dir>/inbox``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallynet.functions.labels import join_codes
from tallynet.functions.statistics import meets_threshold
from tallynet.operators.encoding import fit_encoder
from tallynet.operators.forecasts import count_outcomes, compute_positive_rates
from tallynet.operators.joins import join_lookup
from tallynet.operators.structure import EDGE_THRESHOLD
from tallynet.plans.inputs import (
    NEW_SEASON,
    PLAYERS,
    SEARCH_WIDTH,
    TRAINING_PERIOD,
    read_complete_searches,
    in_season,
    live_model,
    load_production_network,
    read_players,
)
from tallynet.sources.csv_files import csv_writer
from tallynet.sources.encoders import load_encoder, save_encoder
from tallynet.sources.folders import write_and_reload
from tallynet.sources.tables import read_table
from tallynet.streaming import searches
from tallynet.streaming.arrivals import replay
from tallynet.streaming.clicks import ClickOutcomeStream
from tallynet.streaming.raw_files import FileEncodingStream
from tallynet.workspace import resolve_output_dir


def _backfill(stream: searches.ObservationStream, data_dir: str) -> DataFrame:
    replay(
        read_table(stream.spark, data_dir, "observations"),
        "loaded_at",
        stream.out,
        stream.consume,
    )
    return stream.current()


def stream_empirical_joint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each period's empirical joint distribution from deduplicated observations."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_empirical_joint")
    joint_df = _backfill(
        searches.JointCountStream(spark, output_dir, SEARCH_WIDTH), data_dir
    )
    return joint_df.select(
        "dt", join_codes("codes").alias("assignment"), "n", "probability"
    )


def stream_conditional_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each region's conditional probability tables (CPTs) for the production graph."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_conditional_tables")
    cpt_df = _backfill(
        searches.RegionalCptStream(
            spark, output_dir, load_production_network(spark, data_dir)
        ),
        data_dir,
    )
    return cpt_df.withColumn("parent_values", join_codes("parent_values"))


def stream_score_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: str = TRAINING_PERIOD,
) -> DataFrame:
    """Fit and save a booking rate table, then use it to score incoming searches with their booking odds."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_score_observations")
    network = load_production_network(spark, data_dir)
    outcomes_df = count_outcomes(
        read_complete_searches(spark, data_dir).where(col("dt") == training), network
    )
    rates_df = write_and_reload(
        compute_positive_rates(outcomes_df), f"{output_dir}/rates"
    )
    return _backfill(
        searches.BookingScoreStream(spark, output_dir, network, rates_df), data_dir
    )


def stream_edge_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: int = searches.WINDOW_DAYS,
    threshold: float = EDGE_THRESHOLD,
) -> DataFrame:
    """Rescore the production graph's edges over sliding windows, and flag those that fall below the threshold."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_edge_monitor")
    scores_df = _backfill(
        searches.EdgeScoreStream(
            spark, output_dir, live_model(spark, data_dir), SEARCH_WIDTH, days
        ),
        data_dir,
    )
    return scores_df.withColumn("weak", ~meets_threshold(col("score"), threshold))


def stream_period_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    late_hours: int = searches.ALLOWED_LATENESS_HOURS,
) -> DataFrame:
    """Write observations to daily partitions, route late and malformed rows to side tables, and count each status."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_period_landing")
    stored_df = _backfill(
        searches.PeriodLandingStream(spark, output_dir, SEARCH_WIDTH, late_hours),
        data_dir,
    )
    return stored_df.groupBy(col("dt").alias("day_label"), "dest", "status").agg(
        count("*").alias("n")
    )


def stream_click_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each hotel's label counts as bookings are added or retracted."""
    stream = ClickOutcomeStream(
        spark, resolve_output_dir(spark, out_dir, "stream_click_outcomes")
    )
    replay(
        read_table(spark, data_dir, "partner_clicks"),
        "received_at",
        stream.out,
        stream.consume,
    )
    regions_df = read_table(spark, data_dir, "hotels").select("hotel_id", "dest")
    return join_lookup(stream.current(), regions_df, ["hotel_id"], "left").select(
        "partner", "hotel_id", "dest", "click_count", "booked", "unlabelled", "revised"
    )


def stream_encode_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    season: str = NEW_SEASON,
) -> DataFrame:
    """Encode player files with an encoder fitted without ``season``, and count missing and out-of-range values."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_encode_files")
    training_df = read_players(spark, data_dir, "season").where(~in_season(season))
    save_encoder(fit_encoder(training_df, PLAYERS.features), f"{output_dir}/encoder")

    raw_df = PLAYERS.with_headers(read_table(spark, data_dir, "player_stats"))
    stream = FileEncodingStream(
        spark,
        output_dir,
        PLAYERS,
        raw_df.columns,
        load_encoder(spark, f"{output_dir}/encoder"),
        ["row_id", "season"],
    )
    replay(raw_df, "row_id", output_dir, stream.consume, writer=csv_writer)
    return stream.misfits("season")
