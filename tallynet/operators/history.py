"""Track how the graphs of a series change as it is retrained.

``runs`` has one row per model: ``(model_id, series_id, dt, saved_at)``. Models without nodes are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct, when

from tallynet.operators.graph import edges
from tallynet.operators.joins import join_lookup
from tallynet.operators.totals import with_rank
from tallynet.workspace import checkpoint, materialize_with_metrics

# Sort key that orders models from oldest to newest.
RECENCY_COLUMNS = ["dt", "saved_at", "model_id"]


def _filter_runs_with_nodes(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    return runs.select("series_id", *RECENCY_COLUMNS).join(
        nodes.select("model_id").distinct(), "model_id", "left_semi"
    )


def compute_edge_stability(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(series_id, src, dst, with_edge, models, median_score, consensus)`` for every edge of a series.

    The median is computed from a distributed ranking, so no task holds all the scores of a long series.
    """
    model_series = materialize_with_metrics(
        _filter_runs_with_nodes(runs, nodes).select("model_id", "series_id")
    )
    group_keys = ["series_id", "src", "dst"]
    median_rows = with_rank(
        join_lookup(edges(nodes), model_series, ["model_id"]),
        group_keys,
        ["score", "model_id"],
    ).where("rank IN ((group_size + 1) div 2, group_size div 2 + 1)")
    medians = median_rows.groupBy(*group_keys).agg(
        F.max("group_size").cast("int").alias("with_edge"),
        avg("score").alias("median_score"),
    )
    model_counts = model_series.frame.groupBy("series_id").agg(
        count("*").cast("int").alias("models")
    )
    return join_lookup(medians, model_counts, ["series_id"]).selectExpr(
        *group_keys,
        "with_edge",
        "models",
        "median_score",
        "with_edge > models / 2 AS consensus"
    )


def diff_consecutive_models(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges that each model ``added``, ``removed`` or ``rescored`` relative to the previous model."""
    ranked = checkpoint(
        with_rank(_filter_runs_with_nodes(runs, nodes), ["series_id"], RECENCY_COLUMNS)
    )
    previous = ranked.selectExpr(
        "series_id", "rank + 1 AS rank", "model_id AS previous_model_id"
    )
    pair_keys = ["series_id", "model_id", "previous_model_id"]
    # A model is the new side of one pair and the old side of the next, so a single join covers both.
    pair_members = ranked.join(previous, ["series_id", "rank"]).selectExpr(
        *pair_keys, "explode(array(model_id, previous_model_id)) AS owner"
    )
    old_score = col("old_score")
    new_score = col("new_score")
    change_type = (
        when(old_score.isNull(), "added")
        .when(new_score.isNull(), "removed")
        .otherwise("rescored")
    )
    return (
        join_lookup(
            edges(nodes).withColumnRenamed("model_id", "owner"), pair_members, ["owner"]
        )
        .groupBy(*pair_keys, "src", "dst")
        .agg(
            expr("max(if(owner = previous_model_id, score, NULL)) AS old_score"),
            expr("max(if(owner = model_id, score, NULL)) AS new_score"),
        )
        .where(~old_score.eqNullSafe(new_score))
        .select(
            *pair_keys,
            "src",
            "dst",
            change_type.alias("change"),
            "old_score",
            "new_score"
        )
    )


def upsert_latest(registry: DataFrame, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the registry with ``runs`` upserted, keeping the node rows of the latest model in each series.

    Older models are ignored, so late or replayed batches are safe. Duplicate node rows are allowed.
    """
    candidates = registry.select("series_id", *RECENCY_COLUMNS).unionByName(
        _filter_runs_with_nodes(runs, nodes)
    )
    latest = F.max(struct(*RECENCY_COLUMNS)).alias("newest")
    latest_models = (
        candidates.groupBy("series_id").agg(latest).select("series_id", "newest.*")
    )
    all_nodes = registry.select(nodes.columns).unionByName(nodes)
    return (
        join_lookup(all_nodes, latest_models, ["model_id"])
        .select(registry.columns)
        .distinct()
    )
