"""Learn the optimal tree-structured network (Chow and Liu, 1968): the spanning tree maximizing mutual information.

It uses only pairwise statistics, so it remains reliable when large conditioning sets are too sparse to test.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tallynet.functions.constants import typed_literal
from tallynet.operators.counts import CountTable, cardinalities
from tallynet.operators.dependence import compute_pairwise_dependence
from tallynet.operators.structure import validate_names

TIE_TOLERANCE = 1e-12

VariablePair = tuple[int, int]


def find_maximum_spanning_tree(
    weights: Mapping[VariablePair, float], root: int
) -> dict[int, int]:
    """Return each variable's parent in the maximum spanning tree rooted at ``root``, breaking ties by lowest pair."""
    components = {variable: variable for edge in weights for variable in edge}
    neighbours: dict[int, list[int]] = {
        variable: [] for variable in (*components, root)
    }
    while candidate_edges := [
        edge for edge in weights if components[edge[0]] != components[edge[1]]
    ]:
        max_weight = max(weights[edge] for edge in candidate_edges)
        src, dst = min(
            edge
            for edge in candidate_edges
            if max_weight - weights[edge] < TIE_TOLERANCE
        )
        neighbours[src].append(dst)
        neighbours[dst].append(src)
        components = {
            v: components[src] if c == components[dst] else c
            for v, c in components.items()
        }

    parents, queue = {}, [root]
    for node in queue:
        children = [
            neighbour
            for neighbour in neighbours[node]
            if neighbour != parents.get(node)
        ]
        parents.update(dict.fromkeys(children, node))
        queue.extend(children)
    return parents


def learn_chow_liu_tree(counts: CountTable, names: Sequence[str]) -> DataFrame:
    """Return the model nodes of the Chow-Liu tree rooted at the target, scoring edges by mutual information.

    Spark aggregates the table to one weight per pair of columns, and only those weights are collected to the driver.
    """
    validate_names(names, counts)
    if counts.by:
        raise ValueError("a tree is learned from an ungrouped count table")
    pairs = (
        compute_pairwise_dependence(counts)
        .select("src", "dst", "mutual_information")
        .collect()
    )
    weights = {(src, dst): weight for src, dst, weight in pairs}
    nodes = [
        {"node_idx": node, "node_name": name, "parents": [], "scores": []}
        for node, name in enumerate(names)
    ]
    for node, parent in find_maximum_spanning_tree(
        weights, root=counts.width - 1
    ).items():
        nodes[node].update(
            parents=[parent], scores=[weights[min(node, parent), max(node, parent)]]
        )

    schema = "array<struct<node_idx: int, node_name: string, parents: array<int>, scores: array<double>>>"
    return (
        cardinalities(counts)
        .select("cardinalities", inline(typed_literal(nodes, schema)))
        .selectExpr(
            "node_idx",
            "int(cardinalities[node_idx]) AS cardinality",
            "node_name",
            "parents",
            "scores",
        )
    )
