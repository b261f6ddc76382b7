"""Jobs that profile raw tables and encode them as observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallynet.functions.dates import day_diff, parse_long_date
from tallynet.functions.draws import random_bit
from tallynet.functions.labels import join_codes
from tallynet.functions.text import is_empty
from tallynet.operators import encoding
from tallynet.operators.clicks import current_clicks
from tallynet.operators.counts import approx_prefix_counts
from tallynet.operators.joins import join_lookup
from tallynet.operators.observations import pack
from tallynet.plans.inputs import (
    NEW_SEASON,
    PLAYERS,
    SEARCH_VARIABLES,
    load_encoded_players,
    in_season,
    read_players,
)
from tallynet.sources.csv_files import RawLayout, csv_writer
from tallynet.sources.encoders import load_encoder, save_encoder
from tallynet.sources.folders import write_and_reload, write_folder
from tallynet.sources.tables import read_table
from tallynet.workspace import (
    checkpoint,
    resolve_output_dir,
    delete_scratch_tables,
    scratch_table,
    ensure_min_partitions,
)

CLICK_FEATURES = encoding.FeatureSpec(
    columns=("origin", "destination", "device", "stars", "stay", "lead_time"),
    categories=("origin", "destination", "device"),
)


def export_players(spark: SparkSession, data_dir: str, path: str) -> None:
    """Export the player table in its interchange format, CSV with a header row."""
    csv_writer(
        PLAYERS.with_headers(
            ensure_min_partitions(read_table(spark, data_dir, "player_stats"))
        )
    ).save(path)


def encode_csv(
    spark: SparkSession,
    layout: RawLayout,
    source: str,
    destination: str,
    quarantine: str,
    encoder: encoding.Encoder | None = None,
) -> encoding.Encoder:
    """Encode a raw CSV, write the observations (with ``row_id`` if present), and return the encoder used.

    The CSV is parsed once into a columnar scratch table, on which an encoder is fitted unless one is provided.
    Rows without a valid target are included in fitting but written to the ``quarantine`` directory.
    """
    raw_df = scratch_table(layout.read(spark, source))
    target = encoding.target_code(layout.target)
    write_folder(raw_df.where(target.isNull()), quarantine)
    encoder = encoder or encoding.fit_encoder(raw_df, layout.features)
    id_columns = ["row_id"] if "row_id" in raw_df.columns else []
    encoded_df = encoding.encode(raw_df.where(target.isNotNull()), encoder)
    write_folder(
        encoded_df.select(*id_columns, "features", target.alias("target")), destination
    )
    delete_scratch_tables(raw_df)
    return encoder


def extract_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the player CSV as integer features and an integer target, and write the result.

    Numeric features are bucketed by exact deciles and categories are indexed by descending frequency.
    Unparseable numbers are encoded as -1.
    """
    output_dir = resolve_output_dir(spark, out_dir, "extract_features")
    export_players(spark, data_dir, f"{output_dir}/raw")
    encode_csv(
        spark,
        PLAYERS,
        f"{output_dir}/raw",
        f"{output_dir}/features",
        f"{output_dir}/quarantine",
    )
    encoded_df = spark.read.parquet(f"{output_dir}/features")
    return encoded_df.select(
        col("row_id").cast("long"), join_codes("features").alias("features"), "target"
    )


def enrich_clicks(partner_clicks: DataFrame, hotels: DataFrame) -> DataFrame:
    """Join the latest revision of each click with its hotel's attributes and derive the unencoded features."""
    clicks = current_clicks(partner_clicks.drop("search_text", "received_at"))
    return join_lookup(
        clicks,
        hotels.select("hotel_id", "destination_code", "star_rating"),
        ["hotel_id"],
        "left",
    ).select(
        "click_id",
        "revision",
        "partner",
        "clickdate",
        col("origin_code").alias("origin"),
        "default_dates",
        col("destination_code").alias("destination"),
        "device",
        col("star_rating").alias("stars"),
        day_diff(col("checkin"), col("checkout")).alias("stay"),
        day_diff(col("clickdate"), col("checkin")).alias("lead_time"),
        "outcome",
    )


def encode_click_features(clicks: DataFrame, encoder: encoding.Encoder) -> DataFrame:
    """Replace the feature columns from :func:`enrich_clicks` with their encoded values."""
    encoded_columns = {
        name: col("features")[index]
        for index, name in enumerate(CLICK_FEATURES.columns)
    }
    encoded_columns["default_dates"] = coalesce(
        col("default_dates").cast("int"), lit(encoding.MISSING_CODE)
    )
    return (
        encoding.encode(clicks, encoder).withColumns(encoded_columns).drop("features")
    )


def extract_click_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Join the latest revision of each click with its hotel and encode it as a training observation.

    Clicks with no outcome yet are quarantined. ``noise`` is a seeded random bit used as a control: a learned
    edge from it indicates that the threshold is too low.
    """
    output_dir = resolve_output_dir(spark, out_dir, "extract_click_features")
    raw_df = checkpoint(
        enrich_clicks(
            *(
                read_table(spark, data_dir, name)
                for name in ("partner_clicks", "hotels")
            )
        )
    )
    write_folder(raw_df.where("outcome IS NULL"), f"{output_dir}/quarantine")

    labelled_df = raw_df.where("outcome IS NOT NULL").withColumn(
        "noise", random_bit(seed, "click_id")
    )
    encoded_df = encode_click_features(
        labelled_df, encoding.fit_encoder(labelled_df, CLICK_FEATURES)
    )
    stored_df = write_and_reload(
        pack(encoded_df, SEARCH_VARIABLES).select("click_id", "features", "target"),
        f"{output_dir}/features",
    )
    feature_exprs = (
        f"features[{index}] AS {name}"
        for index, name in enumerate(SEARCH_VARIABLES[:-1])
    )
    return stored_df.selectExpr("click_id", *feature_exprs, "target")


def apply_fitted_encoder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    season: str = NEW_SEASON,
) -> DataFrame:
    """Fit and save an encoder on the other seasons, then apply it to ``season`` so that codes stay comparable."""
    encoder_path = (
        f"{resolve_output_dir(spark, out_dir, 'apply_fitted_encoder')}/encoder"
    )
    raw_df = read_players(spark, data_dir, "row_id", "season")
    save_encoder(
        encoding.fit_encoder(raw_df.where(~in_season(season)), PLAYERS.features),
        encoder_path,
    )
    encoded_df = encoding.encode(
        raw_df.where(in_season(season)), load_encoder(spark, encoder_path)
    )
    target = encoding.target_code(PLAYERS.target)
    return encoded_df.select(
        "row_id", join_codes("features").alias("features"), target.alias("target")
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric player columns before encoding, reporting how many values parse as numbers."""
    return encoding.profile_numeric_columns(
        read_players(spark, data_dir), [*PLAYERS.features.numeric, PLAYERS.target]
    )


def approx_quantile_splits(
    spark: SparkSession, data_dir: str, *, accuracy: int = encoding.QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the deciles of all numeric player features in a single pass, without sorting."""
    return encoding.approx_quantiles(
        read_players(spark, data_dir), PLAYERS.features.numeric, accuracy=accuracy
    )


def bucket_histogram(
    spark: SparkSession, data_dir: str, *, buckets: int = encoding.NUM_BUCKETS
) -> DataFrame:
    """Return the bounds and row counts of the exact decile buckets for every numeric player feature."""
    return encoding.compute_bucket_sizes(
        read_players(spark, data_dir), PLAYERS.features.numeric, buckets
    )


def probability_deciles(
    spark: SparkSession, data_dir: str, *, buckets: int = encoding.NUM_BUCKETS
) -> DataFrame:
    """Bucket the stored probabilities (a continuous column) into exact deciles to show what counts as a rare search."""
    return encoding.compute_bucket_sizes(
        read_table(spark, data_dir, "stored_probabilities"), ["probability"], buckets
    )


def category_index(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = (*PLAYERS.features.categories, "birth_place", "player"),
) -> DataFrame:
    """Build frequency-ranked category indexes for string columns, including high-cardinality ones."""
    return encoding.fit_category_codes(
        encoding.count_raw_values(read_table(spark, data_dir, "player_stats"), columns)
    )


def approx_context_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct value combinations of the first 1, 2, ... player features.

    As this cardinality approaches the row count, the data becomes too sparse for tests to detect dependence.
    """
    return approx_prefix_counts(
        load_encoded_players(spark, data_dir), len(PLAYERS.features.columns)
    )


def parse_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the players' long-form birth dates, marking each as ``parsed``, ``missing`` or ``invalid``."""
    raw_date = col("birthdate")
    status = (
        when(is_empty(raw_date), "missing")
        .when(col("birth_date").isNull(), "invalid")
        .otherwise("parsed")
    )
    parsed_df = read_table(spark, data_dir, "player_stats").withColumn(
        "birth_date", parse_long_date(raw_date)
    )
    return parsed_df.select("row_id", "birth_date", status.alias("status"))
