"""Distributed connected components and cycle detection, with state linear in the number of edges."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, inline, isnull

from tallynet.workspace import (
    materialize_with_metrics,
    delete_scratch_tables,
    scratch_table,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Each iteration makes a node's smallest neighbour its
    parent, shortcuts the node to its grandparent, and redirects the other edges to the parents (Liu and Tarjan, 2019).
    The number of iterations is polylogarithmic. High-degree nodes are only aggregated with a map-side combine or
    joined with skew handling.
    """
    src_col, dst_col = edges.columns
    edges = scratch_table(
        _orient_edges(
            edges.select(col(src_col).alias("one"), col(dst_col).alias("other"))
        )
    )
    while True:
        endpoints = edges.select(
            inline(expr("array((node, lower), (lower AS node, NULL AS lower))"))
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("lower").alias("root"),
            F.max("lower").alias("highest"),
            bool_or(isnull("lower")).alias("is_hook"),
        )
        unconverged_count = count_if(col("is_hook") | (col("root") != col("highest")))
        materialized = materialize_with_metrics(
            node_stats.where("root IS NOT NULL"),
            scratch_table,
            unsettled=unconverged_count,
        )
        parents = materialized.select("node", "root")
        if not parents.metrics["unsettled"]:
            return parents.frame
        lower_parents = parents.select(
            col("node").alias("lower"), col("root").alias("lower_root")
        )
        redirected_edges = (
            edges.join(parents.hinted, "node")
            .join(lower_parents.hinted, "lower", "left")
            .selectExpr(
                "if(lower = root, node, root) AS one",
                "coalesce(lower_root, lower) AS other",
            )
        )
        previous_edges = edges
        edges = scratch_table(_orient_edges(redirected_edges).distinct())
        delete_scratch_tables(previous_edges, materialized.frame)


def _orient_edges(pairs: DataFrame) -> DataFrame:
    return pairs.where("one <> other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS lower"
    )


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the edges ``(model_id, src, dst)`` on a directed cycle in their model. Node IDs must be 32-bit integers.

    Nodes are ranked randomly, then labelled with their minimum-rank ancestor and descendant. All nodes on a cycle
    share both labels, so edges whose endpoints have different labels are dropped. If the ancestor and descendant are
    the same node, the edge is in that node's strongly connected component. The few remaining edges are processed
    again with a new ranking.
    """
    unresolved = materialize_with_metrics(
        edges.select("model_id", "src", "dst"), scratch_table
    )
    cycle_edges = []
    for seed in count():
        if not unresolved.rows:
            return reduce(DataFrame.union, cycle_edges, unresolved.frame)
        labels = _propagate_min_labels(unresolved.frame, seed)
        label_pair = expr(
            "struct(max(if(forward, label, NULL)) AS above, max(if(forward, NULL, label)) AS below)"
        )
        node_labels = labels.groupBy("model_id", "node").agg(label_pair)
        candidate_edges = scratch_table(
            unresolved.frame.join(
                node_labels.toDF("model_id", "src", "mark"), ["model_id", "src"]
            )
            .join(
                node_labels.toDF("model_id", "dst", "mark"), ["model_id", "dst", "mark"]
            )
            .selectExpr("model_id", "src", "dst", "mark.above = mark.below AS closed")
        )
        delete_scratch_tables(labels, unresolved.frame)
        cycle_edges.append(candidate_edges.where("closed").drop("closed"))
        unresolved = materialize_with_metrics(
            candidate_edges.where("NOT closed").drop("closed"), scratch_table
        )


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(model_id, forward, node, label)`` with the minimum label reaching each node in each direction.

    A label packs a hash into its high 32 bits and the node ID into its low 32 bits. Labels propagate along edges and
    by pointer jumping, from a node to all nodes carrying its label, so paths and cycles converge in a logarithmic
    number of iterations.
    """
    keys = ["model_id", "forward", "node"]
    arcs = edges.selectExpr(
        "model_id", "stack(2, true, src, dst, false, dst, src) AS (forward, node, next)"
    )
    nodes = arcs.selectExpr(
        "model_id", "forward", "explode(array(node, next)) AS node"
    ).distinct()
    initial_label_sql = (
        f"shiftleft(bigint(hash({seed}, node)), 32) | (node & 4294967295L) AS label"
    )
    labels = scratch_table(nodes.selectExpr("*", initial_label_sql))
    while True:
        shortcuts = labels.selectExpr(
            "model_id", "forward", "int(shiftright(shiftleft(label, 32), 32))", "node"
        )
        messages = (
            arcs.union(shortcuts)
            .join(labels, keys)
            .selectExpr("model_id", "forward", "next AS node", "label")
        )
        candidates = labels.withColumn("before", col("label")).unionByName(
            messages, allowMissingColumns=True
        )
        min_labels = candidates.groupBy(*keys).agg(
            F.min("label").alias("label"), expr("min(label) < min(before) AS changed")
        )
        materialized = materialize_with_metrics(
            min_labels,
            lambda df: scratch_table(df.drop("changed")),
            changed=count_if("changed"),
        )
        delete_scratch_tables(labels)
        labels = materialized.frame
        if not materialized.metrics["changed"]:
            return labels
