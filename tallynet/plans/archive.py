"""Jobs that process the model archive and uploaded model files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallynet.functions.labels import join_codes
from tallynet.operators import graph, history, paths, uploads
from tallynet.operators.dependence import filter_valid_requests
from tallynet.operators.sampling import batch_number
from tallynet.plans.inputs import SEARCH_WIDTH
from tallynet.sources.folders import write_and_reload, write_folder
from tallynet.sources.model_files import save_archive
from tallynet.sources.schemas import TABLE_SCHEMAS
from tallynet.sources.snapshots import SnapshotTable
from tallynet.sources.tables import read_table
from tallynet.workspace import checkpoint, resolve_output_dir


def _read_archived_nodes(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated node rows. If ``columns`` are given, select only those and the node key."""
    nodes = read_table(spark, data_dir, "model_nodes")
    return (nodes.select(*graph.NODE_KEY, *columns) if columns else nodes).distinct()


def prune_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = graph.PRUNE_THRESHOLD,
) -> DataFrame:
    """Drop edges that score below ``threshold`` from every archived model, and write the models as JSON Lines."""
    out = resolve_output_dir(spark, out_dir, "prune_models")
    pruned_nodes = save_archive(
        graph.prune_edges(_read_archived_nodes(spark, data_dir), threshold),
        f"{out}/models",
    )
    return graph.explode_parents(
        pruned_nodes, "model_id", "node_idx", "node_name", "cardinality"
    )


def export_model_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = graph.PRUNE_THRESHOLD,
) -> DataFrame:
    """Prune each archived model, write it as Graphviz DOT, and return the remaining edges with node names."""
    out = resolve_output_dir(spark, out_dir, "export_model_edges")
    pruned_nodes = checkpoint(
        graph.prune_edges(_read_archived_nodes(spark, data_dir), threshold)
    )
    write_folder(graph.render_dot_graphs(pruned_nodes), f"{out}/dot")
    return graph.get_named_edges(pruned_nodes)


def load_model_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploaded model files into a nodes table and an edges table, and quarantine rejected lines."""
    out = resolve_output_dir(spark, out_dir, "load_model_files")
    parsed_uploads = uploads.read_uploads(read_table(spark, data_dir, "model_lines"))
    write_folder(parsed_uploads.rejected, f"{out}/quarantine")
    nodes = write_and_reload(
        parsed_uploads.nodes.select("file_id", "node_idx", "node_name", "cardinality"),
        f"{out}/nodes",
    )
    exploded_df = parsed_uploads.nodes.selectExpr(
        "file_id", "node_idx", "scores", "posexplode(parents) AS (slot, parent_idx)"
    )
    edges = write_and_reload(
        exploded_df.withColumn("score", expr("scores[slot]")).drop("scores"),
        f"{out}/edges",
    )
    return nodes.join(edges, ["file_id", "node_idx"], "left")


def audit_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploaded model files are usable graphs: well formed, acyclic and with no unknown parents."""
    return uploads.audit_uploads(
        uploads.read_uploads(read_table(spark, data_dir, "model_lines"))
    )


def model_registry(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table that holds the node rows of the latest model in each series."""
    schema = f"series_id BIGINT, dt STRING, saved_at TIMESTAMP_NTZ, {TABLE_SCHEMAS['model_nodes']}"
    return SnapshotTable(spark, path, schema)


def publish_latest_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Upsert archived models, in batches ordered by ``saved_at``, into a registry of the latest model per series.

    A backfill of an earlier period never overwrites the model for a later period, regardless of when it was saved.
    """
    registry = model_registry(
        spark, f"{resolve_output_dir(spark, out_dir, 'publish_latest_models')}/registry"
    )
    runs = read_table(spark, data_dir, "model_runs")
    batched_runs = checkpoint(
        runs.withColumn("batch", batch_number(runs, "saved_at", batches))
    )
    nodes = read_table(spark, data_dir, "model_nodes")
    for batch_id in range(batches):
        registry.commit(
            history.upsert_latest(
                registry.read(), batched_runs.where(col("batch") == batch_id), nodes
            ),
            batch_id,
        )
    return (
        registry.read()
        .groupBy("series_id", "model_id", "dt", "saved_at")
        .agg(
            expr("int(count(*)) AS nodes"),
            expr("int(sum(array_size(parents))) AS edges"),
        )
    )


def node_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived node's parents, in-degree, out-degree, highest-scoring parent and model size."""
    profiles = graph.profile_nodes(
        _read_archived_nodes(spark, data_dir, "node_name", "parents", "scores")
    )
    return profiles.withColumn("parents", join_codes("parents")).select(
        *graph.NODE_KEY,
        "node_name",
        "parents",
        "in_degree",
        "out_degree",
        "top_parent",
        "top_score",
        "model_size",
    )


def factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archived model's factors with their labels and the size of their probability tables."""
    return graph.factors(
        _read_archived_nodes(spark, data_dir, "cardinality", "parents", "scores")
    )


def match_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested edit matches an edge in the archive."""
    matches = graph.match_edges(
        read_table(spark, data_dir, "edge_edits"),
        read_table(spark, data_dir, "model_nodes"),
    )
    return matches.select("edit_id", "matched", "stored_score")


def remove_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the requested edge removals, and write the edited models and any unmatched edits."""
    out = resolve_output_dir(spark, out_dir, "remove_edges")
    edits = read_table(spark, data_dir, "edge_edits")
    matches = checkpoint(
        graph.match_edges(edits, read_table(spark, data_dir, "model_nodes"))
    )
    write_folder(matches.where("NOT matched").drop("matched"), f"{out}/unmatched_edits")
    edited_nodes = save_archive(
        graph.remove_edges(_read_archived_nodes(spark, data_dir), matches),
        f"{out}/models",
    )
    return graph.explode_parents(edited_nodes, *graph.NODE_KEY)


def edge_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure edge stability across retraining runs. Edges in a majority of a series' models form its consensus."""
    runs = read_table(spark, data_dir, "model_runs")
    return history.compute_edge_stability(
        runs, _read_archived_nodes(spark, data_dir, "parents", "scores")
    )


def model_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges added, removed or rescored by each retraining run."""
    runs = read_table(spark, data_dir, "model_runs")
    return history.diff_consecutive_models(
        runs, _read_archived_nodes(spark, data_dir, "parents", "scores")
    )


def node_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archived node's ancestors, with the highest pruning threshold that preserves a path from each."""
    closure = paths.transitive_closure(
        graph.edges(read_table(spark, data_dir, "model_nodes"))
    )
    return closure.selectExpr(
        "model_id", "src AS ancestor_idx", "dst AS node_idx", "hops", "strength"
    )


def markov_blankets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived node's Markov blanket: the only variables needed to predict it."""
    return graph.find_markov_blankets(read_table(spark, data_dir, "model_nodes"))


def graph_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate d-separation for each valid request and archived graph, for comparison with the empirical tests."""
    tests = filter_valid_requests(
        read_table(spark, data_dir, "test_requests"), SEARCH_WIDTH
    )
    return paths.evaluate_d_separation(
        read_table(spark, data_dir, "model_nodes"), tests, SEARCH_WIDTH
    )
