from collections import defaultdict

import pytest

from tallynet.operators.history import upsert_latest
from tallynet.plans import archive, archive_sql
from tallynet.plans.inputs_sql import VALID_REQUESTS_CTE
from tallynet.sources.tables import read_table
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows_equal, scalar


@pytest.mark.parametrize(
    "job, sql",
    [
        (archive.prune_models, archive_sql.PRUNED_MODELS),
        (archive.node_profiles, archive_sql.NODE_DEGREES),
        (archive.factor_table, archive_sql.FACTOR_SIZES),
        (archive.match_edges, archive_sql.EDIT_MATCHES),
        (archive.edge_stability, archive_sql.CONSENSUS_EDGES),
        (archive.model_changes, archive_sql.EDGE_CHANGES),
        (archive.node_ancestors, archive_sql.ANCESTOR_PATHS),
        (archive.markov_blankets, archive_sql.BLANKET_MEMBERS),
    ],
)
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_export_returns_edges_and_writes_dot_graph_per_model(
    spark, data_dir, duck, out
):
    edges = archive.export_model_edges(spark, data_dir, out)
    assert_matches_sql(edges, duck, archive_sql.NAMED_EDGES)
    dot_graphs = [row.dot for row in spark.read.parquet(f"{out}/dot").collect()]
    assert len(dot_graphs) == scalar(
        duck, "SELECT count(DISTINCT model_id) FROM model_nodes"
    )
    assert sum(dot.count(" -> ") for dot in dot_graphs) == edges.count()


def test_remove_edges_writes_unmatched_edits_separately(spark, data_dir, duck, out):
    assert_matches_sql(
        archive.remove_edges(spark, data_dir, out), duck, archive_sql.EDITED_MODELS
    )
    unmatched_df = spark.read.parquet(f"{out}/unmatched_edits").select("edit_id")
    assert_matches_sql(
        unmatched_df,
        duck,
        f"SELECT edit_id FROM ({archive_sql.EDIT_MATCHES}) WHERE NOT matched",
    )


def test_registry_stores_latest_models_and_upsert_is_idempotent(
    spark, data_dir, duck, out
):
    assert_matches_sql(
        archive.publish_latest_models(spark, data_dir, out),
        duck,
        archive_sql.NEWEST_MODELS,
    )
    registry_df = archive.model_registry(spark, f"{out}/registry").read()
    runs, nodes = (
        read_table(spark, data_dir, name) for name in ("model_runs", "model_nodes")
    )
    assert_rows_equal(upsert_latest(registry_df, runs, nodes), registry_df.collect())


@pytest.fixture(scope="module")
def uploaded(duck):
    """Return each file's nodes by index (first occurrence kept) and its counts of malformed and duplicate lines."""
    files = defaultdict(lambda: {"nodes": {}, "bad": 0, "repeated": 0})
    for file_id, _, line in duck.sql(
        "SELECT * FROM model_lines ORDER BY line_no"
    ).fetchall():
        file = files[file_id]
        node = brute_force.parse_node(line)
        if node is None:
            file["bad"] += line.strip(" ") != ""
        elif node[0] in file["nodes"]:
            file["repeated"] += 1
        else:
            file["nodes"][node[0]] = node
    return files


def test_every_uploaded_line_is_loaded_or_quarantined(
    spark, data_dir, duck, uploaded, out
):
    expected = [
        (file_id, node_idx, name, cardinality, *edge)
        for file_id, file in uploaded.items()
        for node_idx, cardinality, name, parents, scores in file["nodes"].values()
        for edge in list(zip(range(len(parents)), parents, scores))
        or [(None, None, None)]
    ]
    assert_rows_equal(archive.load_model_files(spark, data_dir, out), expected)
    written_count = sum(
        spark.read.parquet(f"{out}/{name}").count() for name in ("nodes", "quarantine")
    )
    assert written_count == scalar(duck, "SELECT count(*) FROM model_lines")


def test_audit_reports_error_counts_and_usability_per_file(spark, data_dir, uploaded):
    expected = []
    for file_id, file in uploaded.items():
        graph = {
            node_idx: parents for node_idx, _, _, parents, _ in file["nodes"].values()
        }
        error_counts = (
            file["bad"],
            file["repeated"],
            sum(node[1] < 1 for node in file["nodes"].values()),
            sum(len(set(parents) - set(graph)) for parents in graph.values()),
            sum(node in brute_force.ancestors(graph, node) for node in graph),
        )
        is_usable = (
            bool(graph)
            and sorted(graph) == list(range(len(graph)))
            and not any(error_counts)
        )
        expected.append((file_id, len(graph), *error_counts, is_usable))
    assert_rows_equal(archive.audit_model_files(spark, data_dir), expected)


def test_d_separation_matches_brute_force(spark, data_dir, duck):
    graphs = defaultdict(dict)
    for model_id, node, parents in duck.sql(
        "SELECT model_id, node_idx, parents FROM model_nodes"
    ).fetchall():
        graphs[model_id][node] = parents
    requests = duck.sql(f"WITH {VALID_REQUESTS_CTE} SELECT * FROM requests").fetchall()
    expected = [
        (
            model_id,
            test_id,
            brute_force.d_separated(graph, x, set(set2) - set(set1), set1),
        )
        for model_id, graph in graphs.items()
        if sorted(graph) == list(range(9))
        for test_id, x, set1, set2 in requests
    ]
    assert {is_separated for *_, is_separated in expected} == {True, False}
    assert_rows_equal(archive.graph_separation(spark, data_dir), expected)
