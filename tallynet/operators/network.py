"""Fit conditional probability tables for a graph and compute the joint probability of assignments.

A graph is a table of nodes ``(node_idx, parents)``. If it includes the count table's grouping columns, each group
has its own graph; otherwise all groups share one.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from graphlib import CycleError, TopologicalSorter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    log,
    product,
    try_divide,
    when,
)

from tallynet.operators import products
from tallynet.operators.counts import CountTable, with_relative_frequency
from tallynet.operators.joins import null_safe_join, join_lookup
from tallynet.operators.observations import variable_columns
from tallynet.workspace import broadcast_limit, checkpoint, materialize_with_metrics

# A standard deviation of log probabilities below this threshold is treated as floating-point noise.
NEGLIGIBLE_DEVIATION = 1e-12


@dataclass(frozen=True)
class Network:
    """The structure of a single DAG, used to plan joins along its edges. The last node is the target."""

    parents: tuple[tuple[int, ...], ...]

    def __post_init__(self) -> None:
        if unknown := {
            parent for parent_set in self.parents for parent in parent_set
        } - set(range(self.width)):
            raise ValueError(
                f"the model names parents that are not among its nodes: {sorted(unknown, key=str)}"
            )
        try:
            TopologicalSorter(dict(enumerate(self.parents))).prepare()
        except CycleError as error:
            raise ValueError(
                f"the model has a cycle through the nodes {error.args[1]}"
            ) from None

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame, width: int) -> "Network":
        """Build a network, validating that ``nodes_df`` is a single DAG over exactly ``width`` variables."""
        rows = nodes_df.select("node_idx", "parents").take(width + 1)
        parents = {
            node: tuple(parent_set)
            for node, parent_set in rows
            if parent_set is not None
        }
        if len(rows) != width or set(parents) != set(range(width)):
            raise ValueError(
                f"the data has {width} variables, but the model's nodes are not exactly 0 to {width - 1}"
            )
        return cls(tuple(parents[node] for node in range(width)))

    @property
    def width(self) -> int:
        return len(self.parents)

    @property
    def target(self) -> int:
        return self.width - 1

    def order(self) -> list[int]:
        """Return the nodes in topological order, breaking ties by lowest index."""
        ordered: list[int] = []
        while remaining := [node for node in range(self.width) if node not in ordered]:
            ordered.append(
                next(
                    node
                    for node in remaining
                    if set(self.parents[node]) <= set(ordered)
                )
            )
        return ordered

    def _parent_values(self, node: int) -> str:
        columns = variable_columns(self.width)
        return f"CAST(array({', '.join(columns[parent] for parent in sorted(self.parents[node]))}) AS ARRAY<INT>)"

    def parent_values(self, node: int) -> Column:
        """Return an array of the node's parent codes from a flattened row, in ascending variable order."""
        return expr(self._parent_values(node))

    def families(self, nodes: Sequence[int] | None = None) -> Column:
        """Explode a flattened row into ``(node_idx, parent_values, code)`` for the given nodes (default: all)."""
        columns = variable_columns(self.width)
        struct_exprs = (
            f"struct({node} AS node_idx, {self._parent_values(node)} AS parent_values, {columns[node]} AS code)"
            for node in nodes or range(self.width)
        )
        return expr(f"inline(array({', '.join(struct_exprs)}))")


def validate_graphs(nodes_df: DataFrame, counts: CountTable) -> None:
    """Raise ``ValueError`` unless every group of a grouped count table has a DAG with exactly one node per variable."""
    valid_idx = when(col("node_idx").between(0, counts.width - 1), col("node_idx"))
    node_counts_df = nodes_df.groupBy(*counts.by).agg(
        count("*").alias("rows"), count_distinct(valid_idx).alias("numbers")
    )
    complete_df = node_counts_df.where(
        (col("rows") == counts.width) & (col("numbers") == counts.width)
    )
    for group in null_safe_join(
        counts.frame.select(*counts.by).distinct(), complete_df, counts.by, "left_anti"
    ).take(1):
        raise ValueError(
            f"the model of {group.asDict()} does not have exactly the nodes 0 to {counts.width - 1}"
        )
    # A graph whose parents all precede their children is acyclic, so only the other graphs are checked on the driver.
    is_ordered = expr(
        "forall(parents, parent -> parent BETWEEN 0 AND node_idx - 1) <=> true"
    )
    unverified_df = null_safe_join(
        nodes_df,
        null_safe_join(
            nodes_df.where(~is_ordered), complete_df, counts.by, "left_semi"
        ),
        counts.by,
        "left_semi",
    )
    graphs_df = unverified_df.groupBy(*counts.by).agg(
        expr("sort_array(collect_list(struct(node_idx, parents))).parents")
    )
    for *_, parents in graphs_df.toLocalIterator():
        Network(
            tuple(
                (None,) if parent_set is None else tuple(parent_set)
                for parent_set in parents
            )
        )


def _join_nodes(
    assignments_df: DataFrame, by: Sequence[str], nodes_df: DataFrame, *exprs: str
) -> DataFrame:
    join_keys = [column for column in by if column in nodes_df.columns]
    return join_lookup(
        assignments_df,
        nodes_df.selectExpr(*join_keys, "int(node_idx) AS node_idx", *exprs),
        join_keys,
    )


def compute_family_counts(
    counts: CountTable, nodes_df: DataFrame, label_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the counts for each family as ``(*by, *label_columns, node_idx, parent_values, code, n)``.

    ``label_columns`` are columns of ``nodes_df`` that distinguish multiple parent sets of the same node.
    """
    packing = counts.packing
    keys = [*counts.by, *label_columns, "node_idx"]
    mask_expr = f"{packing.mask('array_append(parents, int(node_idx))')} AS mask"
    return (
        _join_nodes(
            counts.packed,
            counts.by,
            nodes_df,
            *label_columns,
            "sort_array(parents) AS parents",
            mask_expr,
        )
        .selectExpr(*keys, "parents", *packing.project("mask"), "n")
        .groupBy(*keys, "parents", *packing.words)
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            *keys,
            f"{packing.codes('parents')} AS parent_values",
            f"{packing.code('node_idx')} AS code",
            "n",
        )
    )


def normalize(family_counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each code's ``probability`` given its parent values. Each window partition holds one variable's codes."""
    total = F.sum("n").over(Window.partitionBy(*by, "node_idx", "parent_values"))
    return family_counts_df.withColumn("probability", try_divide("n", total))


def fit_conditional_tables(counts: CountTable, nodes_df: DataFrame) -> DataFrame:
    """Return unsmoothed conditional tables as ``(*by, node_idx, parent_values, code, n, probability)``."""
    return normalize(compute_family_counts(counts, nodes_df), counts.by)


def _join_factors(
    df: DataFrame, factors_df: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Join factors to ``df``, broadcasting as many nodes as fit so that only the largest nodes need a shuffle."""
    count_exprs = ", ".join(f"count_if(node_idx = {node})" for node in range(width))
    lookup = materialize_with_metrics(factors_df, entries=expr(f"array({count_exprs})"))
    if lookup.fits_broadcast:
        return join_lookup(df, lookup, keys)
    rows_per_node = lookup.metrics["entries"]
    nodes_by_size = sorted(range(width), key=rows_per_node.__getitem__)
    cumulative_sizes = accumulate(
        rows_per_node[node] * lookup.size_bytes // max(lookup.rows, 1)
        for node in nodes_by_size
    )
    broadcast_sizes = [
        size for size in cumulative_sizes if size <= broadcast_limit(df.sparkSession)
    ]
    is_broadcast = col("node_idx").isin(nodes_by_size[: len(broadcast_sizes)])
    shuffle_joined_df = join_lookup(
        df.where(~is_broadcast), lookup.where(~is_broadcast), keys
    )
    if not broadcast_sizes:
        return shuffle_joined_df
    broadcast_lookup = replace(
        lookup.where(is_broadcast), size_bytes=broadcast_sizes[-1]
    )
    return join_lookup(df.where(is_broadcast), broadcast_lookup, keys).unionByName(
        shuffle_joined_df
    )


def compute_joint_probability(
    counts: CountTable, nodes_df: DataFrame, pooled: bool = False
) -> DataFrame:
    """Add the product of each assignment's factors as ``probability`` and ``log_probability``.

    The factors are fitted on the assignment's own group or, if ``pooled``, on all groups together. All nodes
    share one join, so the query plan does not grow with the graph. To score rows against tables fitted on
    other data, use :class:`tallynet.operators.inference.FittedNetwork`.

    That join shuffles the assignments once per node that is too large to broadcast, so large ungrouped count tables
    fetch their factors as arrays instead (see :mod:`tallynet.operators.products`).
    """
    use_arrays = not counts.by and counts.rows > products.CHUNK_ROWS
    families = nodes_df.select("node_idx", "parents").collect() if use_arrays else []
    packed_df = (
        products.compute_factor_products(counts, families)
        if families
        else _multiply_factors_via_join(counts, nodes_df, pooled)
    )
    variable_exprs = counts.packing.unpack(counts.variables)
    return packed_df.selectExpr(
        *counts.by, *variable_exprs, "n", "probability", "log_probability"
    )


def _multiply_factors_via_join(
    counts: CountTable, nodes_df: DataFrame, pooled: bool
) -> DataFrame:
    packing = counts.packing
    assignment_columns = [*counts.by, *packing.words, "n"]
    mask_exprs = (
        f"{packing.mask('parents')} AS parent_mask",
        f"{packing.mask('array(node_idx)')} AS own_mask",
    )
    expanded_df = _join_nodes(
        counts.packed, counts.by, nodes_df, *mask_exprs
    ).selectExpr(
        *assignment_columns,
        "node_idx",
        *packing.project("parent_mask", "parent_"),
        f"{packing.isolate('own_mask')} AS own",
    )
    context_keys = [
        *(() if pooled else counts.by),
        "node_idx",
        *(f"parent_{word}" for word in packing.words),
    ]
    factor = F.sum("n") / F.sum(F.sum("n")).over(Window.partitionBy(*context_keys))
    factors_df = expanded_df.groupBy(*context_keys, "own").agg(factor.alias("factor"))
    return (
        _join_factors(expanded_df, factors_df, [*context_keys, "own"], counts.width)
        .groupBy(*assignment_columns)
        .agg(
            product("factor").alias("probability"),
            F.sum(log("factor")).alias("log_probability"),
        )
    )


def compute_divergence(counts: CountTable, nodes_df: DataFrame) -> DataFrame:
    """Compute per-group KL divergence and total variation distance between the empirical joint and the network.

    Probability mass on unobserved assignments counts as error.
    """
    return (
        with_relative_frequency(
            compute_joint_probability(counts, nodes_df), counts, "share"
        )
        .groupBy(*counts.by)
        .agg(
            count("*").alias("assignments"),
            F.sum("probability").alias("model_mass"),
            expr(
                "greatest(0D, sum(share * (ln(share) - log_probability))) AS kl_divergence"
            ),
            expr(
                "(sum(abs(share - probability)) + greatest(0D, 1 - sum(probability))) / 2 AS total_variation"
            ),
        )
    )


def compute_surprise_scores(counts: CountTable, nodes_df: DataFrame) -> DataFrame:
    """Compute each assignment's ``surprise`` under tables fitted on all groups, and its within-group z-score ``z``.

    Surprise is the negative log probability. Groups with negligible variance in surprise are excluded.
    """
    joint_df = compute_joint_probability(counts, nodes_df, pooled=True)
    scored_df = checkpoint(
        joint_df.selectExpr(
            *counts.by, *counts.variables, "n", "-log_probability AS surprise"
        )
    )
    means_df = scored_df.groupBy(*counts.by).agg(
        expr("sum(n * surprise) / sum(n) AS mean")
    )
    centered_df = join_lookup(scored_df, means_df, counts.by).withColumn(
        "excess", expr("surprise - mean")
    )
    stddev_df = centered_df.groupBy(*counts.by).agg(
        expr("sqrt(sum(n * excess * excess) / sum(n)) AS deviation")
    )
    return join_lookup(
        centered_df, stddev_df.where(col("deviation") > NEGLIGIBLE_DEVIATION), counts.by
    ).selectExpr(*counts.by, *counts.variables, "surprise", "excess / deviation AS z")
