"""Jobs that apply a saved model to data it was not trained on."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count_if, desc, element_at, lit

from tallynet.functions.labels import join_codes
from tallynet.functions.statistics import meets_threshold
from tallynet.operators.counts import count_observations, compute_empirical_joint
from tallynet.operators.encoding import fit_encoder
from tallynet.operators.graph import (
    PRUNE_THRESHOLD,
    build_absent_edge_tests,
    collect_parent_lists,
    prune_edges,
)
from tallynet.operators.network import Network, compute_joint_probability
from tallynet.operators.observations import WidthMismatchError, pack, infer_width
from tallynet.operators.structure import EDGE_THRESHOLD, learn_structure
from tallynet.operators.synthesis import sample_assignments, build_sampling_tables
from tallynet.plans.dependence import run_tests
from tallynet.plans.features import CLICK_FEATURES, enrich_clicks, encode_click_features
from tallynet.plans.inputs import (
    HOLDOUT_PERIOD,
    SEARCH_VARIABLES,
    TRAINING_PERIOD,
    EncodedInput,
    load_encoded_inputs,
    live_model,
    count_and_quarantine,
    count_searches,
)
from tallynet.plans.probabilities import (
    score_holdout_observations,
    compute_network_probabilities,
    to_storage_format,
)
from tallynet.sources.encoders import load_encoder, save_encoder
from tallynet.sources.filesystem import Storage
from tallynet.sources.folders import (
    parse_period_label,
    get_period_path,
    write_and_reload,
    write_folder,
)
from tallynet.sources.model_files import read_models, save_model
from tallynet.sources.schemas import check_observations
from tallynet.sources.tables import read_table
from tallynet.workspace import materialize_with_metrics, resolve_output_dir


def query_model(
    spark: SparkSession,
    model: str,
    observations: str,
    out: str,
    width: int | None = None,
) -> DataFrame:
    """Apply the graph saved at ``model`` to the encoded Parquet data at ``observations``, which may have any width.

    Nodes map to variables by position. ``width`` is the number of variables and defaults to the most common row width.
    Overwrites ``network``, ``empirical`` and ``quarantine`` under ``out``, unless the graph is invalid or its width
    does not match. Returns the saved results as ``(features, probability, empirical)``, plus ``log_probability``
    for wide networks.
    """
    storage = Storage(spark)
    nodes = read_models(spark, storage.require(model))
    if (node_count := nodes.count()) < 1:
        raise ValueError(f"the model {model} has no nodes")
    Network.from_nodes(nodes, node_count)
    observations_df = check_observations(
        spark.read.parquet(storage.require(observations))
    )
    if (width := width or infer_width(observations_df) or node_count) != node_count:
        raise WidthMismatchError({None: width}, node_count)
    counts = count_and_quarantine(
        observations_df, width, f"{out}/quarantine", refuse=False
    )
    network_df = write_and_reload(
        to_storage_format(compute_joint_probability(counts, nodes), counts),
        f"{out}/network",
    )
    empirical_df = write_and_reload(
        to_storage_format(compute_empirical_joint(counts), counts), f"{out}/empirical"
    )
    return network_df.join(
        empirical_df.withColumnRenamed("probability", "empirical"), "features"
    )


def _iter_inputs_with_latest_model(
    spark: SparkSession, data_dir: str, out: str
) -> Iterator[tuple[EncodedInput, int, str]]:
    """Save each input that has a compatible model with the latest one, and yield ``(input, model_id, directory)``."""
    nodes = read_table(spark, data_dir, "model_nodes")
    runs = read_table(spark, data_dir, "model_runs")
    for dataset in load_encoded_inputs(spark, data_dir):
        compatible_runs = runs.join(
            collect_parent_lists(nodes, len(dataset.variables)), "model_id", "left_semi"
        )
        for latest_run in compatible_runs.orderBy(
            desc("dt"), desc("saved_at"), desc("model_id")
        ).take(1):
            dataset_dir = f"{out}/{dataset.name}"
            save_model(
                nodes.where(col("model_id") == latest_run.model_id).distinct(),
                f"{dataset_dir}/model",
            )
            write_folder(dataset.rows, f"{dataset_dir}/input")
            yield dataset, latest_run.model_id, dataset_dir


def query_chosen_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Query the search and player datasets, each with the latest archived model of matching width."""
    out = resolve_output_dir(spark, out_dir, "query_chosen_model")
    schema = "input_name STRING, model_id BIGINT, assignment STRING, probability DOUBLE, empirical DOUBLE"
    reports = [spark.createDataFrame([], schema).limit(0)]
    for dataset, model_id, dataset_dir in _iter_inputs_with_latest_model(
        spark, data_dir, out
    ):
        result = query_model(
            spark,
            f"{dataset_dir}/model",
            f"{dataset_dir}/input",
            dataset_dir,
            len(dataset.variables),
        )
        key_cols = lit(dataset.name), lit(model_id), join_codes("features")
        reports.append(result.select(*key_cols, "probability", "empirical"))
    return reduce(DataFrame.union, reports)


def find_missing_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = EDGE_THRESHOLD,
) -> DataFrame:
    """Test each edge absent from the latest archived models, given the child's parents, on data of matching width.

    ``missing`` flags edges that score at least ``threshold``, which structure learning would therefore keep.
    """
    out = resolve_output_dir(spark, out_dir, "find_missing_edges")
    result_schema = (
        "cells BIGINT, chi DOUBLE, domain_size DOUBLE, score DOUBLE, missing BOOLEAN"
    )
    reports = [
        spark.createDataFrame(
            [], f"input_name STRING, model_id BIGINT, src INT, dst INT, {result_schema}"
        ).limit(0)
    ]
    for dataset, model_id, dataset_dir in _iter_inputs_with_latest_model(
        spark, data_dir, out
    ):
        tests = build_absent_edge_tests(read_models(spark, f"{dataset_dir}/model"))
        scores = run_tests(
            spark, f"{dataset_dir}/input", tests, dataset_dir, len(dataset.variables)
        )
        key_cols = (lit(dataset.name), lit(model_id), "src", "x")
        is_missing = meets_threshold(col("score"), threshold)
        reports.append(
            scores.select(*key_cols, "cells", "chi", "domain_size", "score", is_missing)
        )
    return reduce(DataFrame.union, reports)


def train_prune_validate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: str = TRAINING_PERIOD,
    holdout: str = HOLDOUT_PERIOD,
    threshold: float = PRUNE_THRESHOLD,
) -> DataFrame:
    """Fit an encoder and a pruned graph on clicks from the training period, then score every holdout click.

    Periods use the format ``yyyyMMdd-yyyyMMdd``. Each step reads the previous step's output from its period directory.
    A click gets the training probability of its assignment, or 0 if unseen. Its odds are against other target values.
    """
    out = resolve_output_dir(spark, out_dir, "train_prune_validate")
    variables = SEARCH_VARIABLES[1:]

    def get_output_path(name: str, period: str = training) -> str:
        return get_period_path(f"{out}/{name}", period)

    period_filters = {
        period: col("clickdate").between(*parse_period_label(period))
        for period in (training, holdout)
    }
    enriched_df = enrich_clicks(
        read_table(spark, data_dir, "partner_clicks"),
        read_table(spark, data_dir, "hotels"),
    )
    labelled_df = enriched_df.where("outcome IS NOT NULL").where(
        period_filters[training] | period_filters[holdout]
    )
    clicks = materialize_with_metrics(
        labelled_df,
        **{period: count_if(condition) for period, condition in period_filters.items()},
    )
    if empty_periods := [
        period for period, row_count in clicks.metrics.items() if not row_count
    ]:
        raise ValueError(f"there are no clicks with an outcome in {empty_periods}")

    save_encoder(
        fit_encoder(clicks.frame.where(period_filters[training]), CLICK_FEATURES),
        get_output_path("encoder"),
    )
    encoded_df = pack(
        encode_click_features(
            clicks.frame, load_encoder(spark, get_output_path("encoder"))
        ),
        variables,
    )
    features_by_period = {
        period: write_and_reload(
            encoded_df.where(condition).select("click_id", "features", "target"),
            get_output_path("features", period),
        )
        for period, condition in period_filters.items()
    }

    counts = count_observations(features_by_period[training], len(variables))
    learned_nodes = save_model(
        learn_structure(counts, variables), get_output_path("model")
    )
    save_model(prune_edges(learned_nodes, threshold), get_output_path("pruned"))
    probabilities = write_and_reload(
        compute_network_probabilities(counts, variables, get_output_path("pruned")),
        get_output_path("probabilities"),
    )

    scores = score_holdout_observations(
        features_by_period[holdout],
        probabilities,
        len(variables),
        ["click_id"],
        noise=(),
    )
    return write_and_reload(scores, get_output_path("scores", holdout)).select(
        "click_id",
        join_codes(F.slice("entry.features", 1, len(variables) - 1)).alias("features"),
        element_at("entry.features", -1).alias("target"),
        "entry.probability",
        col("score").alias("odds"),
    )


def draw_from_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    draws: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample and save synthetic searches from the production network. ``draws`` defaults to the real search count.

    The samples can be shared in place of real searches, or used to test structure learning on a known graph.
    """
    counts = count_searches(spark, data_dir)
    samples = sample_assignments(
        counts,
        live_model(spark, data_dir),
        counts.total if draws is None else draws,
        seed,
    )
    saved_df = write_and_reload(
        pack(samples, counts.variables),
        f"{resolve_output_dir(spark, out_dir, 'draw_from_network')}/observations",
    )
    return saved_df.select(
        "draw_id",
        join_codes(array_append("features", col("target"))).alias("assignment"),
    )


def export_sampling_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the production network as alias tables, so others can sample synthetic searches without the real data.

    To sample a node, pick one of the ``slots`` for its ``parent_values`` at random, then take that slot's ``code`` with
    probability ``share`` and its ``alias`` otherwise. Null ``parent_values`` are the fallback for unseen combinations.
    """
    out = resolve_output_dir(spark, out_dir, "export_sampling_tables")
    nodes = live_model(spark, data_dir)
    save_model(nodes, f"{out}/model")
    alias_tables = write_and_reload(
        build_sampling_tables(count_searches(spark, data_dir), nodes), f"{out}/tables"
    )
    return alias_tables.withColumn("parent_values", join_codes("parent_values"))
