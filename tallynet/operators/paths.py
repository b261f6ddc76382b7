"""Path queries on graphs stored as DataFrames: ancestors, cycles and d-separation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    struct,
)

from tallynet.functions.cycles import find_cycle_nodes
from tallynet.operators.components import find_cycle_edges
from tallynet.operators.graph import EDGE_KEY, collect_parent_lists
from tallynet.operators.joins import cross_join_items, join_lookup, tiled_join
from tallynet.workspace import (
    checkpoint,
    get_max_group_rows,
    materialize_with_metrics,
    delete_scratch_tables,
    scratch_table,
    ensure_min_partitions,
)

OPEN_PAIR_RATIO_THRESHOLD = 0.25
# Within a node index range this small, no node can join enough paths to cause a straggler task.
HUB_FREE_SPAN = 128


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``(model_id, src, dst, hops, strength)`` for every pair of nodes connected by a directed path.

    ``hops`` is the length of the shortest path. ``strength`` is the highest threshold at which some path
    survives pruning. Each iteration doubles the maximum path length, so the number of shuffles is logarithmic
    in the depth of the deepest model. A pair stays ``open`` for extension only while its strongest path has
    the current maximum length, since any other prefix has a shorter alternative that is at least as strong.
    """
    candidate_paths = edges.selectExpr(
        *EDGE_KEY, "1 AS hops", "score AS strength", "true AS open"
    )
    converged_paths, stale_tables = [], []
    while True:
        best_paths = candidate_paths.groupBy(*EDGE_KEY).agg(
            F.min("hops").alias("hops"),
            F.max("strength").alias("strength"),
            expr("NOT max(strength) <=> max(if(open, NULL, strength)) AS open"),
        )
        span = expr("bigint(max(greatest(src, dst))) - min(least(src, dst))")
        materialized = materialize_with_metrics(
            best_paths, scratch_table, open=count_if("open"), span=span
        )
        delete_scratch_tables(*stale_tables)
        paths = materialized.frame
        stale_tables = [materialized.frame]
        if not materialized.metrics["open"]:
            return reduce(DataFrame.unionByName, converged_paths, paths).drop("open")

        if materialized.metrics["open"] < OPEN_PAIR_RATIO_THRESHOLD * materialized.rows:
            # Split off converged models so that a few deep ones do not force a reshuffle of the whole dataset.
            active_models = (
                paths.where("open")
                .select("model_id")
                .distinct()
                .withColumn("deep", lit(True))
            )
            flagged_paths = join_lookup(paths, active_models, ["model_id"], "left")
            converged_paths.append(flagged_paths.where("deep IS NULL").drop("deep"))
            paths = flagged_paths.where("deep").drop("deep")
            stale_tables = []
        prefixes = materialized.frame.where("open").selectExpr(
            "model_id",
            "src AS start",
            "dst AS src",
            "hops AS prefix_hops",
            "strength AS prefix_strength",
        )
        join_fn = (
            tiled_join
            if materialized.metrics["span"] > HUB_FREE_SPAN
            else DataFrame.join
        )
        extended_paths = join_fn(prefixes, paths, ["model_id", "src"]).selectExpr(
            "model_id",
            "start AS src",
            "dst",
            "prefix_hops + hops AS hops",
            "least(prefix_strength, strength) AS strength",
            "open",
        )
        candidate_paths = paths.withColumn("open", lit(False)).unionByName(
            extended_paths
        )


def cyclic_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(model_id, node_idx)`` for every node on a directed cycle.

    A cycle must leave its highest node and enter its lowest through backward edges. Only the index range
    spanned by such edges is searched, so topologically numbered graphs need no search. Each remaining subgraph
    is searched in a single task if its edge count is within the group size limit, and across all tasks otherwise.
    """
    spans = (
        edges.where("src >= dst")
        .groupBy("model_id")
        .agg(F.min("dst").alias("low"), F.max("src").alias("high"))
    )
    candidate_edges = join_lookup(edges, spans, ["model_id"]).where(
        "src BETWEEN low AND high AND dst BETWEEN low AND high"
    )
    materialized = materialize_with_metrics(candidate_edges.select(*EDGE_KEY))
    max_group_rows = get_max_group_rows(edges.sparkSession)

    def detect_cycles_per_model(graphs: DataFrame) -> DataFrame:
        edge_lists = graphs.groupBy("model_id").agg(
            collect_list(struct("src", "dst")).alias("edges")
        )
        return edge_lists.select(
            "model_id",
            explode(find_cycle_nodes(col("edges.src"), col("edges.dst"))).alias(
                "node_idx"
            ),
        )

    if materialized.rows <= max_group_rows:
        return detect_cycles_per_model(materialized.frame)
    edges_with_counts = join_lookup(
        materialized.frame, materialized.frame.groupBy("model_id").count(), ["model_id"]
    )
    large_graph_cycle_nodes = (
        find_cycle_edges(edges_with_counts.where(col("count") > max_group_rows))
        .select("model_id", "dst")
        .distinct()
    )
    return detect_cycles_per_model(
        edges_with_counts.where(col("count") <= max_group_rows)
    ).union(large_graph_cycle_nodes)


def _is_d_separated(width: int) -> Column:
    """Check whether ``given`` separates ``x`` from ``others`` in the moral graph of their ancestors.

    This is equivalent to d-separation (Lauritzen et al., 1990). In the moral graph each family is a clique,
    so the search expands one family at a time. Parents must have lower indices than their children.
    """
    ancestors = f"""aggregate(sequence({width - 1}, 0), array_union(array(x), given || others), (found, node) ->
                              if(array_contains(found, node), array_union(found, parents[node]), found))"""
    cliques = f"transform({ancestors}, node -> array_except(array_append(parents[node], node), given))"
    repeated_cliques = f"""transform(array(filter({cliques}, clique -> array_size(clique) > 1)),
                           linking -> flatten(array_repeat(linking, array_size(linking))))[0]"""
    reachable = f"""aggregate({repeated_cliques}, array(x), (reached, clique) ->
                            if(arrays_overlap(reached, clique), array_union(reached, clique), reached))"""
    return expr(f"NOT arrays_overlap({reachable}, others)")


def evaluate_d_separation(nodes: DataFrame, tests: DataFrame, width: int) -> DataFrame:
    """Return ``(model_id, test_id, separated)``: whether ``x`` is d-separated from ``set2`` given ``set1``.

    Only models whose nodes are exactly 0 to ``width - 1`` are evaluated. Each is aggregated into one row of
    parent lists, so all tests run without another shuffle.
    """
    queries = tests.selectExpr(
        "test_id", "x", "set1 AS given", "array_except(set2, set1) AS others"
    )
    graphs = ensure_min_partitions(checkpoint(collect_parent_lists(nodes, width)))
    return cross_join_items(graphs, queries).select(
        "model_id", "test_id", _is_d_separated(width).alias("separated")
    )
