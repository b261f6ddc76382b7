"""Input datasets for the jobs: encoded hotel searches and a wide table of player statistics."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tallynet.functions.labels import join_codes
from tallynet.operators.counts import (
    CountTable,
    count_observations,
    build_unaggregated_counts,
)
from tallynet.operators.encoding import (
    FeatureSpec,
    encode,
    encode_table,
    fit_encoder,
    target_code,
)
from tallynet.operators.network import Network
from tallynet.operators.observations import (
    validate_width,
    get_complete_rows,
    get_incomplete_rows,
    variable_columns,
)
from tallynet.sources.csv_files import RawLayout
from tallynet.sources.folders import write_folder
from tallynet.sources.schemas import check_observations
from tallynet.sources.tables import FolderTableSource, read_table
from tallynet.workspace import checkpoint, ensure_min_partitions

# Search variables in encoded order. The first is a random control and the last is the target.
SEARCH_VARIABLES = (
    "noise",
    "origin",
    "default_dates",
    "destination",
    "device",
    "stars",
    "stay",
    "lead_time",
    "outcome",
)
SEARCH_WIDTH = len(SEARCH_VARIABLES)
SEARCH_COLUMNS = variable_columns(SEARCH_WIDTH)
TRAINING_PERIOD = "20230112-20230125"
HOLDOUT_PERIOD = "20230126-20230126"
SAMPLE_RATE = 0.8

# Player features in encoded order, and a mapping for the CSV headers that differ from their column names.
PLAYERS = RawLayout(
    features=FeatureSpec(
        columns=tuple(
            "pts fgm fga fg_pct tpm tpa tp_pct ftm fta ft_pct oreb dreb reb ast stl blk tov pf eff ast_tov "
            "age college experience height pos team weight bmi".split()
        ),
        categories=("college", "pos", "team"),
    ),
    target="mins",
    headers={
        "FG%": "fg_pct",
        "3PM": "tpm",
        "3PA": "tpa",
        "3P%": "tp_pct",
        "FT%": "ft_pct",
        "AST/TOV": "ast_tov",
        "Collage": "college",
        "MIN": "mins",
    },
)
NEW_SEASON = "2022-23"


def assignment() -> Column:
    """Return a column that concatenates a flattened search's codes into a string."""
    return join_codes(array(*SEARCH_COLUMNS)).alias("assignment")


def read_complete_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete observations, flattened to one column per variable."""
    return get_complete_rows(read_table(spark, data_dir, "observations"), SEARCH_WIDTH)


def count_searches(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = (),
    period: str | None = None,
) -> CountTable:
    """Build a count table of the complete observations, optionally filtered to one period."""
    observations = read_table(spark, data_dir, "observations")
    return count_observations(
        observations.where(col("dt") == period) if period else observations,
        SEARCH_WIDTH,
        by,
    )


def read_stored_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations with their on-disk schema and validate that it is the schema of encoded rows."""
    return check_observations(
        FolderTableSource(spark, data_dir).required("observations")
    )


def count_and_quarantine(
    observations: DataFrame,
    width: int,
    quarantine_dir: str,
    by: Sequence[str] = (),
    refuse: bool = True,
) -> CountTable:
    """Count the complete observations and write all incomplete ones to ``quarantine_dir``.

    If ``refuse`` is set, raise before writing when every row has the wrong width. Clean data is read only once.
    """
    counts = count_observations(observations, width, by)
    row_count = observations.count()
    if refuse and row_count and not counts.total:
        validate_width(observations, width)
    write_folder(
        get_incomplete_rows(
            observations if counts.total < row_count else observations.limit(0), width
        ),
        quarantine_dir,
    )
    return counts


def live_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nodes of the production graph."""
    return read_table(spark, data_dir, "live_model")


def load_production_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.from_nodes(live_model(spark, data_dir), SEARCH_WIDTH)


def read_players(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read ``extra_columns``, followed by the features and target, from the player table."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "player_stats").select(
            *extra_columns, *PLAYERS.variables
        )
    )


def in_season(season: str) -> Column:
    return col("season").eqNullSafe(season)


def _encode_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_table(
        read_players(spark, data_dir), PLAYERS.features, PLAYERS.target
    ).select("features", "target")


def load_encoded_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``features`` and ``target`` for labelled player rows, using an encoder fitted on all rows."""
    return checkpoint(_encode_players(spark, data_dir))


def count_players(spark: SparkSession, data_dir: str) -> CountTable:
    return count_observations(
        load_encoded_players(spark, data_dir), len(PLAYERS.variables)
    )


def load_unaggregated_player_counts(spark: SparkSession, data_dir: str) -> CountTable:
    """Return the encoded players without pre-aggregation, for operators that aggregate them only once or twice."""
    return build_unaggregated_counts(
        _encode_players(spark, data_dir), len(PLAYERS.variables)
    )


class EncodedInput(NamedTuple):
    """A dataset of possibly incomplete ``features`` and ``target`` rows, with its variable names."""

    name: str
    rows: DataFrame
    variables: Sequence[str]


def load_encoded_inputs(spark: SparkSession, data_dir: str) -> list[EncodedInput]:
    """Load the encoded search and player datasets, for jobs that support any number of variables."""
    searches = read_table(spark, data_dir, "observations")
    raw_players = read_players(spark, data_dir)
    encoded_players = encode(
        raw_players, fit_encoder(raw_players, PLAYERS.features)
    ).withColumn("target", target_code(PLAYERS.target))
    return [
        EncodedInput(
            "searches", searches.select("features", "target"), SEARCH_VARIABLES
        ),
        EncodedInput(
            "players",
            checkpoint(encoded_players.select("features", "target")),
            PLAYERS.variables,
        ),
    ]
