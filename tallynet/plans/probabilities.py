"""Jobs that estimate assignment probabilities and convert them to odds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, struct

from tallynet.functions.labels import join_codes
from tallynet.operators import counts as counting
from tallynet.operators import network, odds
from tallynet.operators.counts import CountTable
from tallynet.operators.gaps import EM_ITERATIONS, fit_with_missing
from tallynet.operators.inference import FittedNetwork
from tallynet.operators.observations import (
    get_complete_rows,
    flatten,
    pack,
    unpack,
    variable_columns,
)
from tallynet.operators.sampling import sample_counts
from tallynet.operators.structure import learn_structure
from tallynet.plans.inputs import (
    SAMPLE_RATE,
    SEARCH_VARIABLES,
    SEARCH_WIDTH,
    TRAINING_PERIOD,
    assignment,
    live_model,
    load_production_network,
    count_and_quarantine,
    count_searches,
    read_stored_searches,
)
from tallynet.sources.folders import write_and_reload, write_folder
from tallynet.sources.model_files import read_models, save_model
from tallynet.sources.schemas import check_probabilities
from tallynet.sources.tables import FolderTableSource, read_table
from tallynet.workspace import resolve_output_dir

LIVE_MODEL = "live"
NEGLIGIBLE_WEIGHT = 0.000001

# Every factor is at least 2**-63 regardless of row count, so a product of this many cannot underflow a double.
MAX_WIDTH_WITHOUT_UNDERFLOW = 16


def to_storage_format(
    joint_df: DataFrame, counts: CountTable, *extra: str
) -> DataFrame:
    """Convert probabilities to the storage schema ``(*by, features, probability)``, with the target last in ``features``.

    Networks wide enough for their products to underflow also store ``log_probability``.
    """
    if (
        counts.width > MAX_WIDTH_WITHOUT_UNDERFLOW
        and odds.LOG_PROBABILITY_COLUMN in joint_df.columns
    ):
        extra = (odds.LOG_PROBABILITY_COLUMN, *extra)
    return pack(joint_df, counts.variables, split_target=False).select(
        *counts.by, "features", "probability", *extra
    )


def compute_network_probabilities(
    counts: CountTable, names: Sequence[str], model_path: str | None
) -> DataFrame:
    """Compute ``(features, probability)`` using the graph at ``model_path``, or a learned graph if it is ``None``."""
    if model_path is None:
        nodes_df = learn_structure(counts, names)
    else:
        nodes_df = read_models(counts.frame.sparkSession, model_path)
        network.Network.from_nodes(nodes_df, counts.width)
    return to_storage_format(
        network.compute_joint_probability(counts, nodes_df), counts
    )


def select_valid_probabilities(probabilities_df: DataFrame, width: int) -> DataFrame:
    """Return the valid probability rows, unpacked to one column per variable."""
    return unpack(
        probabilities_df.where(odds.probability_rejection_reason(width).isNull()), width
    )


def unusable_probabilities(probabilities_df: DataFrame, width: int) -> DataFrame:
    """Return the invalid probability rows, with the rejection reason in ``problem``."""
    return probabilities_df.withColumn(
        "problem", odds.probability_rejection_reason(width)
    ).where("problem IS NOT NULL")


def compute_odds_entries(
    probabilities_df: DataFrame,
    width: int,
    by: Sequence[str] = (),
    noise: Sequence[int] = (0,),
) -> DataFrame:
    """Compute odds in the storage schema ``(*by, entry STRUCT<features, probability>, score)``."""
    scored_df = odds.predict_odds(
        select_valid_probabilities(probabilities_df, width),
        variable_columns(width),
        by,
        noise,
    )
    return scored_df.select(
        *by,
        struct("features", "probability").alias("entry"),
        col("odds").alias("score"),
    )


def score_holdout_observations(
    observations: DataFrame,
    probabilities_df: DataFrame,
    width: int,
    keep: Sequence[str] = (),
    noise: Sequence[int] = (0,),
) -> DataFrame:
    """Return ``(*keep, entry, score)`` for each complete observation, using probabilities estimated on other data."""
    variables = [
        name
        for position, name in enumerate(variable_columns(width))
        if position not in noise
    ]
    complete_df = get_complete_rows(observations, width).select(*keep, *variables)
    scored_df = odds.score_rows(
        complete_df, select_valid_probabilities(probabilities_df, width), variables
    )
    entry = struct(array(*variables).alias("features"), "probability")
    return scored_df.select(*keep, entry.alias("entry"), col("odds").alias("score"))


def build_odds_report(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flatten stored odds entries to ``(*by, assignment, probability, odds)``."""
    return entries.select(
        *by,
        join_codes("entry.features").alias("assignment"),
        "entry.probability",
        col("score").alias("odds"),
    )


def with_empirical_probabilities(
    report_df: DataFrame, empirical: DataFrame, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Join the empirical probabilities, with variable 0 marginalised out, to the output of :func:`build_odds_report`."""
    assignments_df = empirical.withColumn(
        "assignment", join_codes(F.slice("features", 2, width - 1))
    )
    marginals_df = odds.marginalize(
        assignments_df, [*by, "assignment"]
    ).withColumnRenamed("probability", "empirical")
    return report_df.join(marginals_df, [*by, "assignment"]).select(
        *by, "assignment", "probability", "empirical", "odds"
    )


def query_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str | None = LIVE_MODEL,
) -> DataFrame:
    """Compute and save the probability of each distinct observed search under a saved graph.

    ``model`` is the path of a model file. By default, the production model is exported to a file and used. Pass
    ``None`` to learn the graph from the searches instead.
    """
    output_path = resolve_output_dir(spark, out_dir, "query_network")
    if model == LIVE_MODEL:
        model = f"{output_path}/model"
        save_model(live_model(spark, data_dir), model)
    counts = count_and_quarantine(
        read_stored_searches(spark, data_dir), SEARCH_WIDTH, f"{output_path}/quarantine"
    )
    probabilities_df = write_and_reload(
        compute_network_probabilities(counts, SEARCH_VARIABLES, model),
        f"{output_path}/probabilities",
    )
    return probabilities_df.select(
        join_codes("features").alias("assignment"), "probability"
    )


def empirical_joint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and save the relative frequency of each distinct search, as the ground truth for model evaluation."""
    output_path = resolve_output_dir(spark, out_dir, "empirical_joint")
    counts = count_and_quarantine(
        read_stored_searches(spark, data_dir),
        SEARCH_WIDTH,
        f"{output_path}/quarantine",
        refuse=False,
    )
    probabilities_df = write_and_reload(
        to_storage_format(counting.compute_empirical_joint(counts), counts, "n"),
        f"{output_path}/probabilities",
    )
    return probabilities_df.select(
        join_codes("features").alias("assignment"), "n", "probability"
    )


def sampled_network_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rate: float = SAMPLE_RATE,
    seed: int = 0,
) -> DataFrame:
    """Compute and save the production network's probabilities per period on a reproducible random sample."""
    output_path = resolve_output_dir(spark, out_dir, "sampled_network_query")
    sampled_counts = sample_counts(count_searches(spark, data_dir, ["dt"]), rate, seed)
    joint_df = network.compute_joint_probability(
        sampled_counts, live_model(spark, data_dir)
    )
    probabilities_df = write_and_reload(
        to_storage_format(joint_df, sampled_counts, "n"),
        f"{output_path}/probabilities",
        ["dt"],
    )
    return probabilities_df.select(
        "dt",
        join_codes("features").alias("assignment"),
        col("n").alias("sampled"),
        "probability",
    )


def validate_odds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    noise: Sequence[int] = (0,),
) -> DataFrame:
    """Marginalise the ``noise`` variables out of each run's stored probabilities and save the odds of each target."""
    output_path = resolve_output_dir(spark, out_dir, "validate_odds")
    probabilities_df = check_probabilities(
        FolderTableSource(spark, data_dir).required("stored_probabilities")
    )
    write_folder(
        unusable_probabilities(probabilities_df, SEARCH_WIDTH),
        f"{output_path}/quarantine",
    )
    run_keys = ["run_id", "dt", "dest"]
    return build_odds_report(
        write_and_reload(
            compute_odds_entries(probabilities_df, SEARCH_WIDTH, run_keys, noise),
            f"{output_path}/scores",
            ["dt"],
        ),
        run_keys,
    )


def marginalize_probabilities(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: Sequence[str] = ("origin", "device", "target"),
) -> DataFrame:
    """Compute each run's marginal distribution over the ``keep`` variables from its stored joint probabilities."""
    names = [*SEARCH_VARIABLES[:-1], "target"]
    if unknown_names := set(keep) - set(names):
        raise ValueError(
            f"unknown variables {sorted(unknown_names)}; choose from {names}"
        )
    valid_df = select_valid_probabilities(
        read_table(spark, data_dir, "stored_probabilities"), SEARCH_WIDTH
    )
    renamed_df = valid_df.withColumnsRenamed(
        dict(zip(variable_columns(SEARCH_WIDTH), names))
    )
    return odds.marginalize(renamed_df, ["run_id", *keep])


def capped_odds(
    spark: SparkSession, data_dir: str, *, pool_size: int = odds.ALTERNATIVE_POOL_SIZE
) -> DataFrame:
    """Show how much the odds inflate when alternatives are limited to the ``pool_size`` most frequent assignments."""
    scored_df = odds.capped_odds(count_searches(spark, data_dir), pool_size)
    return scored_df.select(assignment(), "probability", "capped_odds", "exact_odds")


def _save_fitted_network(tables: DataFrame, nodes: DataFrame, out: str) -> DataFrame:
    save_model(nodes, f"{out}/model")
    return write_and_reload(tables, f"{out}/tables").withColumn(
        "parent_values", join_codes("parent_values")
    )


def load_fitted_network(spark: SparkSession, folder: str, width: int) -> FittedNetwork:
    """Load the graph and conditional probability tables (CPTs) saved under ``folder``."""
    graph = network.Network.from_nodes(read_models(spark, f"{folder}/model"), width)
    return FittedNetwork(graph, spark.read.parquet(f"{folder}/tables"))


def conditional_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a CPT for each node of the production graph, and save the graph and CPTs for scoring other data."""
    nodes_df = live_model(spark, data_dir)
    cpt_df = network.fit_conditional_tables(count_searches(spark, data_dir), nodes_df)
    return _save_fitted_network(
        cpt_df, nodes_df, resolve_output_dir(spark, out_dir, "conditional_tables")
    )


def score_with_saved_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fitted: str | None = None,
) -> DataFrame:
    """Score each period's assignments with saved CPTs instead of refitting per period.

    ``fitted`` is a folder written by :func:`conditional_tables` or :func:`fit_tables_with_missing`. By default,
    the CPTs are first fitted on the training period. A probability of 0 indicates a combination unseen in training.
    """
    if fitted is None:
        fitted = resolve_output_dir(spark, out_dir, "score_with_saved_tables")
        nodes_df = live_model(spark, data_dir)
        training_counts = count_searches(spark, data_dir, period=TRAINING_PERIOD)
        _save_fitted_network(
            network.fit_conditional_tables(training_counts, nodes_df), nodes_df, fitted
        )
    scored_df = load_fitted_network(spark, fitted, SEARCH_WIDTH).probability(
        count_searches(spark, data_dir, ["dt"]).frame
    )
    return scored_df.select("dt", assignment(), "n", "probability")


def fit_tables_with_missing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    iterations: int = EM_ITERATIONS,
) -> DataFrame:
    """Fit and save the CPTs using expectation-maximisation, so that searches with missing values also contribute."""
    searches_df = read_table(spark, data_dir, "observations").where(
        array_size("features") == SEARCH_WIDTH - 1
    )
    cpt_df = fit_with_missing(
        flatten(searches_df, SEARCH_WIDTH),
        load_production_network(spark, data_dir),
        iterations,
    )
    saved_cpt_df = _save_fitted_network(
        cpt_df,
        live_model(spark, data_dir),
        resolve_output_dir(spark, out_dir, "fit_tables_with_missing"),
    )
    return saved_cpt_df.where(col("weight") >= NEGLIGIBLE_WEIGHT)
