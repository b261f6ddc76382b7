"""Operators on tables of graphs, applied to every model at once.

A node row is ``(model_id, node_idx, cardinality, node_name, parents, scores)``, with one score per parent.
An edge row is ``(model_id, src, dst, score)``. Node rows must be distinct unless stated otherwise.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_prepend,
    array_size,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    flatten,
    format_string,
    lit,
    product,
    regexp_replace,
    sort_array,
    struct,
    zip_with,
)

from tallynet.functions.labels import factor_label, score_label
from tallynet.operators.joins import TILE_SIDE, join_lookup
from tallynet.workspace import deal_out

PRUNE_THRESHOLD = 5.0

NODE_KEY = ["model_id", "node_idx"]
EDGE_KEY = ["model_id", "src", "dst"]
BLANKET_RELATIONS = ["parent", "child", "co_parent"]


def edges(nodes: DataFrame, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Return one edge row per parent of each node."""
    return nodes.selectExpr(
        *by, "node_idx AS dst", "inline(arrays_zip(parents, scores)) AS (src, score)"
    ).select(*by, "src", "dst", "score")


def build_absent_edge_tests(nodes: DataFrame) -> DataFrame:
    """Build a test ``(src, x, set1, set2)`` for adding each absent edge from a lower-indexed node in a single graph."""
    candidates = nodes.selectExpr(
        "*", "explode(array_except(sequence(0, int(node_idx)), parents)) AS src"
    )
    return candidates.where("src < node_idx").selectExpr(
        "src",
        "int(node_idx) AS x",
        "parents AS set1",
        "array_append(parents, src) AS set2",
    )


def explode_parents(nodes: DataFrame, *columns: str) -> DataFrame:
    """Return ``(*columns, parent_idx, score)`` for each edge, and a row with nulls for each node without parents."""
    return nodes.selectExpr(
        *columns, "inline_outer(arrays_zip(parents, scores)) AS (parent_idx, score)"
    )


def collect_parent_lists(nodes: DataFrame, width: int) -> DataFrame:
    """Return ``(model_id, parents)`` for models whose nodes are exactly 0 to ``width - 1``.

    ``parents`` holds one list per node. Out-of-range nodes are never collected, which keeps rows small.
    Duplicate node rows are allowed.
    """
    in_range = f"node_idx BETWEEN 0 AND {width - 1}"
    parent_lists = expr(
        f"sort_array(collect_set(if({in_range}, struct(node_idx, parents), NULL))).parents AS parents"
    )
    models = nodes.groupBy("model_id").agg(
        parent_lists, expr(f"every({in_range}) AS within")
    )
    return models.where(f"within AND array_size(parents) = {width}").drop("within")


def _filter_edges(
    nodes: DataFrame, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Filter ``parents`` and ``scores`` together by a predicate on the parent and the score."""
    filtered_edges = F.filter(
        arrays_zip("parents", "scores"),
        lambda edge: predicate(edge["parents"], edge["scores"]),
    )
    return nodes.withColumns(
        {"parents": filtered_edges["parents"], "scores": filtered_edges["scores"]}
    )


def prune_edges(
    nodes: DataFrame, threshold: Column | float = PRUNE_THRESHOLD
) -> DataFrame:
    """Keep the edges that score at least ``threshold``. All nodes are retained and scores are not recomputed."""
    return _filter_edges(nodes, lambda _, score: score >= threshold)


def match_edges(edits: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the referenced edge's ``stored_score`` and a ``matched`` flag to each edit.

    An edit with a null score matches any score. Duplicate node rows are allowed.
    """
    referenced_edges = edges(nodes).join(
        edits.select(EDGE_KEY).dropna().distinct(), EDGE_KEY, "left_semi"
    )
    joined = join_lookup(
        edits,
        referenced_edges.distinct().withColumnRenamed("score", "stored_score"),
        EDGE_KEY,
        "left",
    )
    return joined.withColumn(
        "matched",
        expr("stored_score IS NOT NULL AND (score IS NULL OR score = stored_score)"),
    )


def remove_edges(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove the edges that were matched in the result of :func:`match_edges`."""
    removals = (
        matches.where("matched")
        .groupBy("model_id", col("dst").alias("node_idx"))
        .agg(collect_set("src").alias("removed"))
    )
    joined = nodes.join(removals, NODE_KEY, "left")
    return _filter_edges(
        joined, lambda parent, _: ~array_contains("removed", parent).eqNullSafe(True)
    ).drop("removed")


def get_named_edges(nodes: DataFrame) -> DataFrame:
    """Return ``(model_id, src, dst, src_name, dst_name, label)``, where the label is the score to two decimals."""
    names = nodes.selectExpr("model_id", "node_idx AS src", "node_name AS src_name")
    return join_lookup(
        edges(nodes, ["model_id", "node_name"]), names, ["model_id", "src"]
    ).select(
        *EDGE_KEY,
        "src_name",
        col("node_name").alias("dst_name"),
        score_label(col("score")).alias("label"),
    )


def render_dot_graphs(nodes: DataFrame) -> DataFrame:
    """Render each model in Graphviz DOT as ``(model_id, dot)``. Node IDs are indices, since names may not be unique."""
    escaped_name = regexp_replace("node_name", r'(["\\])', r"\\$1")
    edge_lines = zip_with(
        "parents",
        "scores",
        lambda parent, score: format_string(
            '  %d -> %d [label="%s"];', parent, "node_idx", score_label(score)
        ),
    )
    lines = array_prepend(
        edge_lines, format_string('  %d [label="%s"];', "node_idx", escaped_name)
    )
    body = flatten(
        sort_array(collect_list(struct("node_idx", lines.alias("lines"))))["lines"]
    )
    return nodes.groupBy("model_id").agg(
        concat_ws("\n", lit("digraph network {"), body, lit("}")).alias("dot")
    )


def profile_nodes(nodes: DataFrame) -> DataFrame:
    """Add ``in_degree``, ``out_degree``, ``top_parent``, ``top_score`` and ``model_size`` to each node."""
    out_degrees = (
        edges(nodes)
        .groupBy("model_id", col("src").alias("node_idx"))
        .agg(count("*").alias("out_degree"))
    )
    model_sizes = nodes.groupBy("model_id").agg(
        count("*").cast("int").alias("model_size")
    )
    top_parent = (
        "array_min(filter(parents, (parent, slot) -> scores[slot] = top_score))"
    )
    return (
        join_lookup(nodes, model_sizes, ["model_id"])
        .join(out_degrees, NODE_KEY, "left")
        .withColumn("top_score", array_max("scores"))
        .withColumns(
            {
                "in_degree": array_size("parents"),
                "out_degree": expr("int(coalesce(out_degree, 0))"),
                "top_parent": expr(top_parent),
            }
        )
    )


def factors(nodes: DataFrame) -> DataFrame:
    """Return ``(model_id, node_idx, label, table_size)``. The size is a double, since it can overflow a long."""
    cardinalities = nodes.selectExpr("model_id", "node_idx AS src", "cardinality")
    context_counts = (
        join_lookup(edges(nodes), cardinalities, ["model_id", "src"])
        .groupBy("model_id", col("dst").alias("node_idx"))
        .agg(product("cardinality").alias("contexts"))
    )
    return nodes.join(context_counts, NODE_KEY, "left").select(
        *NODE_KEY,
        factor_label(col("node_idx"), col("parents")).alias("label"),
        expr("cardinality * coalesce(contexts, 1D) AS table_size"),
    )


def explode_family_pairs(nodes: DataFrame) -> DataFrame:
    """Return ``(model_id, node_idx, child, member_idx)`` for every ordered pair of members of each child's family.

    A node row contains its whole family, so no join is needed. To avoid skew, large families are split into chunks
    and repartitioned before their members are paired.
    """
    families = nodes.selectExpr(
        "model_id", "node_idx AS child", "array_append(parents, node_idx) AS family"
    )
    is_large = array_size("family") > TILE_SIDE
    chunks = families.withColumn(
        "first", expr(f"explode(sequence(1, array_size(family), {TILE_SIDE}))")
    )
    balanced = chunks.where(~is_large).union(
        deal_out(chunks.where(is_large), "model_id", "child", "first")
    )
    return balanced.selectExpr(
        "*", f"explode(slice(family, first, {TILE_SIDE})) AS node_idx"
    ).selectExpr(
        *NODE_KEY, "child", "explode(array_remove(family, node_idx)) AS member_idx"
    )


def find_markov_blankets(nodes: DataFrame) -> DataFrame:
    """Return each node's parents, children and co-parents as ``(model_id, node_idx, member_idx, relation)``.

    Duplicate node rows are allowed.
    """
    relation_index = expr(
        "min(CASE child WHEN node_idx THEN 0 WHEN member_idx THEN 1 ELSE 2 END)"
    )
    return (
        explode_family_pairs(nodes)
        .groupBy(*NODE_KEY, "member_idx")
        .agg(lit(BLANKET_RELATIONS)[relation_index].alias("relation"))
    )
