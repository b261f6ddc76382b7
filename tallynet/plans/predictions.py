"""Jobs that run row-level inference with a fitted network."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, array_size, coalesce, col, lit

from tallynet.functions.labels import join_codes
from tallynet.operators.counts import count_assignments
from tallynet.operators.encoding import FeatureSpec, encode, fit_encoder, target_code
from tallynet.operators.forecasts import count_outcomes, predict_majority, with_context
from tallynet.operators.inference import FittedNetwork, compute_feature_marginals
from tallynet.operators.joins import join_lookup
from tallynet.operators.naive_bayes import compute_class_weights, build_star_graph
from tallynet.operators.network import (
    Network,
    fit_conditional_tables,
    compute_surprise_scores,
)
from tallynet.operators.observations import (
    flatten,
    has_codes,
    is_complete,
    unpack,
    variable_columns,
)
from tallynet.operators.odds import predict_most_likely_target
from tallynet.operators.totals import weighted_median
from tallynet.plans.inputs import (
    NEW_SEASON,
    PLAYERS,
    SEARCH_COLUMNS,
    SEARCH_VARIABLES,
    SEARCH_WIDTH,
    TRAINING_PERIOD,
    read_complete_searches,
    in_season,
    live_model,
    load_production_network,
    read_players,
    count_searches,
)
from tallynet.sources.encoders import load_encoder, save_encoder
from tallynet.sources.folders import write_folder
from tallynet.sources.model_files import read_models, save_model
from tallynet.sources.tables import read_table
from tallynet.workspace import checkpoint, resolve_output_dir

FEATURE_COUNT = SEARCH_WIDTH - 1


def _fit_live_network(spark: SparkSession, data_dir: str) -> FittedNetwork:
    cpt_df = fit_conditional_tables(
        count_searches(spark, data_dir), live_model(spark, data_dir)
    )
    return FittedNetwork(load_production_network(spark, data_dir), cpt_df)


def _build_evidence(
    spark: SparkSession, data_dir: str, condition: Column, target: Column
) -> DataFrame:
    """Return distinct ``(obs_id, evidence)`` rows for searches of the expected width that match ``condition``."""
    searches_df = read_table(spark, data_dir, "observations").where(
        array_size("features") == FEATURE_COUNT
    )
    evidence = array(*SEARCH_COLUMNS[:-1], target).alias("evidence")
    return checkpoint(
        unpack(searches_df.where(condition), FEATURE_COUNT)
        .select("obs_id", evidence)
        .distinct()
    )


def predict_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the outcome and its odds for each unlabelled search."""
    network = load_production_network(spark, data_dir)
    unlabelled_df = read_table(spark, data_dir, "observations").where(
        has_codes(FEATURE_COUNT) & col("target").isNull()
    )
    contexts_df = (
        with_context(flatten(unlabelled_df, SEARCH_WIDTH), network)
        .select("obs_id", "context")
        .distinct()
    )
    predictions_df = predict_majority(
        contexts_df, count_outcomes(read_complete_searches(spark, data_dir), network)
    )
    return predictions_df.select(
        "obs_id", "predicted", "probability", "odds", "support", "fallback"
    )


def partial_evidence_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target posterior for searches with missing codes by marginalising out the missing variables."""
    evidence_df = _build_evidence(
        spark, data_dir, ~has_codes(FEATURE_COUNT), target=lit(None)
    )
    posteriors_df = _fit_live_network(spark, data_dir).target_posterior(
        evidence_df.select("evidence").distinct()
    )
    return join_lookup(evidence_df, posteriors_df.drop("weight"), ["evidence"]).drop(
        "evidence"
    )


def impute_missing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each search's missing codes and label with the most probable completion under the network."""
    evidence_df = _build_evidence(
        spark, data_dir, ~is_complete(SEARCH_WIDTH), col("target")
    )
    completions_df = _fit_live_network(spark, data_dir).most_probable(
        evidence_df.select("evidence").distinct()
    )
    return join_lookup(evidence_df, completions_df, ["evidence"], "left").select(
        "obs_id",
        (SEARCH_WIDTH - array_size(array_compact("evidence"))).alias("gaps"),
        join_codes("completion").alias("assignment"),
        coalesce("weight", lit(0.0)).alias("probability"),
    )


def network_target_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's target probabilities conditioned on each feature value, along with the observed rates."""
    counts = count_searches(spark, data_dir)
    fitted_network = FittedNetwork(
        load_production_network(spark, data_dir),
        fit_conditional_tables(counts, live_model(spark, data_dir)),
    )
    return compute_feature_marginals(counts, fitted_network)


def unlikely_observations(
    spark: SparkSession, data_dir: str, *, z_limit: float = 3.0
) -> DataFrame:
    """Flag searches as possible bad traffic when their surprise z-score within the period exceeds ``z_limit``."""
    scores_df = compute_surprise_scores(
        count_searches(spark, data_dir, ["dt"]), live_model(spark, data_dir)
    )
    searches_df = read_complete_searches(spark, data_dir).select(
        "obs_id", "hotel_id", "dt", *SEARCH_COLUMNS
    )
    anomalies_df = join_lookup(
        searches_df, scores_df.where(col("z") > z_limit), ["dt", *SEARCH_COLUMNS]
    )
    return anomalies_df.select("obs_id", "dt", "hotel_id", "surprise", "z").distinct()


def independent_features_baseline(
    spark: SparkSession, data_dir: str, *, training: str = TRAINING_PERIOD
) -> DataFrame:
    """Predict outcomes after the ``training`` period with naive Bayes, excluding the noise variable.

    This is the baseline that a learned graph must outperform.
    """
    counts = count_searches(spark, data_dir, period=training)
    cpt_df = checkpoint(
        fit_conditional_tables(counts, build_star_graph(counts, SEARCH_VARIABLES))
    )
    holdout_df = (
        read_complete_searches(spark, data_dir)
        .where(col("dt") > training)
        .select("obs_id", "target", "features")
    )
    weights_df = compute_class_weights(
        holdout_df.select("features").distinct(), cpt_df, range(1, FEATURE_COUNT)
    )
    predictions_df = predict_most_likely_target(
        weights_df, ["features"], "target", "weight"
    )
    return (
        join_lookup(holdout_df, predictions_df, ["features"], "left")
        .drop("features")
        .distinct()
    )


def train_regressor(raw_df: DataFrame, features: FeatureSpec, folder: str) -> None:
    """Fit and save a naive Bayes network that predicts the integer column ``target`` of a raw table.

    The target is discretised into quantile buckets like any numeric feature. Each bucket is represented by its median.
    """
    spec = replace(features, columns=(*features.columns, "target"))
    encoder = fit_encoder(raw_df, spec)
    save_encoder(replace(encoder, spec=features), f"{folder}/encoder")

    variables = variable_columns(len(spec.columns))
    encoded_df = unpack(
        checkpoint(encode(raw_df, encoder).select("features", "target")), len(variables)
    )
    counts = count_assignments(encoded_df, variables)
    graph = save_model(build_star_graph(counts, spec.columns), f"{folder}/model")
    write_folder(fit_conditional_tables(counts, graph), f"{folder}/tables")
    target_counts_df = encoded_df.groupBy(
        col(variables[-1]).alias("band"), "target"
    ).count()
    write_folder(
        weighted_median(target_counts_df, ["band"], "target", "count"),
        f"{folder}/bands",
    )


def apply_regressor(
    raw_df: DataFrame, folder: str, *passthrough_cols: str
) -> DataFrame:
    """Apply a saved regressor and return ``(*passthrough_cols, predicted)``.

    The prediction is the posterior median, which minimises absolute error.
    """
    spark = raw_df.sparkSession
    encoder = load_encoder(spark, f"{folder}/encoder")
    encoded_df = checkpoint(
        encode(raw_df, encoder).select(*passthrough_cols, "features")
    )
    graph = Network.from_nodes(
        read_models(spark, f"{folder}/model"), len(encoder.spec.columns) + 1
    )
    target_children = [
        node for node, parents in enumerate(graph.parents) if graph.target in parents
    ]
    weights_df = compute_class_weights(
        encoded_df.select("features").distinct(),
        spark.read.parquet(f"{folder}/tables"),
        target_children,
    )
    bucket_medians_df = spark.read.parquet(f"{folder}/bands").selectExpr(
        "band AS median", "double(median) AS predicted"
    )
    predictions_df = join_lookup(
        weighted_median(weights_df, ["features"], "target", "weight"),
        bucket_medians_df,
        ["median"],
    )
    return join_lookup(encoded_df, predictions_df, ["features"], "left").select(
        *passthrough_cols, "predicted"
    )


def predict_minutes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    season: str = NEW_SEASON,
    buckets: int = 12,
) -> DataFrame:
    """Train and save a discrete network on all other seasons, then predict minutes played in ``season``."""
    output_path = resolve_output_dir(spark, out_dir, "predict_minutes")
    players_df = read_players(spark, data_dir, "row_id", "season")
    labelled_df = players_df.withColumn("target", target_code(PLAYERS.target)).where(
        "target IS NOT NULL"
    )
    train_regressor(
        labelled_df.where(~in_season(season)),
        replace(PLAYERS.features, buckets=buckets),
        output_path,
    )
    return apply_regressor(
        labelled_df.where(in_season(season)), output_path, "row_id", "target"
    )
