import random

from pyspark.sql.functions import spark_partition_id

from tallynet.operators import graph, paths
from tallynet.operators.joins import tiled_join
from tallynet.workspace import MAX_GROUP_ROWS_SETTING, SHUFFLE_PARTITIONS_SETTING
from tests import brute_force
from tests.events import EventLogReader
from tests.support import assert_rows_equal, frame, settings

NODES_SCHEMA = "model_id LONG, node_idx INT, node_name STRING, parents ARRAY<INT>, scores ARRAY<DOUBLE>"
REQUESTS_SCHEMA = "test_id INT, x INT, set1 ARRAY<INT>, set2 ARRAY<INT>"
EDGES_SCHEMA = "model_id LONG, src INT, dst INT, score DOUBLE"


def test_pruning_keeps_all_nodes_and_edges_at_threshold(spark):
    nodes = frame(
        spark,
        [
            (1, 0, 'a "b"', [], []),
            (1, 2, "c", [0, 1], [4.99, 5.0]),
            (1, 1, "c", [0], [1.0]),
        ],
        NODES_SCHEMA,
    )
    (rendered,) = graph.render_dot_graphs(graph.prune_edges(nodes, 5)).collect()
    assert rendered.dot.splitlines() == [
        "digraph network {",
        r'  0 [label="a \"b\""];',
        '  1 [label="c"];',
        '  2 [label="c"];',
        '  1 -> 2 [label="5.00"];',
        "}",
    ]


def test_widest_path_can_be_longer_than_shortest_path(spark):
    edges = [(1, 0, 5, 1.0), *((1, node, node + 1, 9.0 - node) for node in range(5))]
    assert_rows_equal(
        paths.transitive_closure(frame(spark, edges, EDGES_SCHEMA)).where(
            "src = 0 AND dst = 5"
        ),
        [(1, 0, 5, 1, 5.0)],
    )


def test_detects_cycles_in_random_graphs(spark, any_size):
    rng = random.Random(8)
    graphs = [
        {node: rng.sample(range(10), rng.randrange(3)) for node in range(10)}
        for _ in range(60)
    ]
    edges = [
        (model_id, src, dst, 0.0)
        for model_id, g in enumerate(graphs)
        for dst in g
        for src in g[dst]
    ]
    expected = [
        (model_id, node)
        for model_id, g in enumerate(graphs)
        for node in g
        if node in brute_force.ancestors(g, node)
    ]
    assert_rows_equal(paths.cyclic_nodes(frame(spark, edges, EDGES_SCHEMA)), expected)


def test_conditioning_on_descendant_unblocks_collider(spark):
    parent_lists = [[], [], [0, 1], [2]]
    nodes = frame(
        spark,
        [
            (1, node, "x", parents, [9.0] * len(parents))
            for node, parents in enumerate(parent_lists)
        ],
        NODES_SCHEMA,
    )
    tests = [
        (1, 0, [], [1]),
        (2, 0, [3], [1, 3]),
        (3, 3, [2], [0, 1, 2]),
        (4, 3, [], [0]),
    ]
    requests = frame(spark, tests, REQUESTS_SCHEMA)
    assert_rows_equal(
        paths.evaluate_d_separation(nodes, requests, 4),
        [(1, 1, True), (1, 2, False), (1, 3, True), (1, 4, False)],
    )


def test_detects_long_cycle_without_transitive_closure(spark):
    cycle_edges = spark.range(50_000).selectExpr(
        "1L AS model_id", "int(id) AS src", "int((id + 1) % 50000) AS dst"
    )
    assert paths.cyclic_nodes(cycle_edges).count() == 50_000


def test_detects_cycle_exceeding_task_row_limit_without_transitive_closure(spark):
    size = 3000
    cycle_and_tail_edges = [
        *((1, node, (node + 1) % size, 0.0) for node in range(size)),
        (1, 5, -1, 0.0),
    ]
    events = EventLogReader(spark)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "599"}):
        assert_rows_equal(
            paths.cyclic_nodes(frame(spark, cycle_and_tail_edges, EDGES_SCHEMA)),
            [(1, node) for node in range(size)],
        )
    assert 0 < events.total("shuffle.write.recordsWritten") < size * size / 8


def count_pairs_per_partition(pairs):
    return [
        row["count"]
        for row in pairs.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]


def test_high_degree_node_does_not_skew_partitions(spark, monkeypatch):
    hub = [(1, 1000, "hub", list(range(1000)), [1.0] * 1000)]
    nodes = frame(
        spark,
        [*hub, *((1, node, "child", [1000], [2.0]) for node in range(1001, 2001))],
        NODES_SCHEMA,
    )
    join_partition_sizes = []

    def tiled_join_spy(*args):
        join_partition_sizes.append(
            count_pairs_per_partition(pairs := tiled_join(*args))
        )
        return pairs

    monkeypatch.setattr(paths, "tiled_join", tiled_join_spy)
    with settings(spark, {SHUFFLE_PARTITIONS_SETTING: "8"}):
        closure = paths.transitive_closure(graph.edges(nodes))
        assert_rows_equal(
            closure.groupBy("hops", "strength").count(),
            [(1, 1.0, 1000), (1, 2.0, 1000), (2, 1.0, 10**6)],
        )
        family_partition_sizes = count_pairs_per_partition(
            graph.explode_family_pairs(nodes)
        )
    assert (
        sum(join_partition_sizes[0]) == 10**6
        and sum(family_partition_sizes) == 1001 * 1000 + 2000
    )
    assert max(*join_partition_sizes[0], *family_partition_sizes) < 10**6 / 3


def test_d_separation_supports_more_than_64_nodes(spark):
    chain = [(1, node, "x", [node - 1][:node], [9.0][:node]) for node in range(70)]
    requests = frame(spark, [(1, 69, [], [0]), (2, 69, [66], [0, 66])], REQUESTS_SCHEMA)
    assert_rows_equal(
        paths.evaluate_d_separation(frame(spark, chain, NODES_SCHEMA), requests, 70),
        [(1, 1, False), (1, 2, True)],
    )
