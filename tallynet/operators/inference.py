"""Exact inference with missing codes, using variable elimination implemented as joins.

*Evidence* is an array with one code per variable, null where the code is unknown. Nodes are visited in
topological order. Joining a node's factors multiplies in one entry if its code is known and branches into all
possible codes otherwise. A variable is eliminated as soon as no later node needs it. The cost therefore depends
on the graph's width rather than the number of completions, and each distinct evidence array is processed once.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, expr, lit, struct, try_divide

from tallynet.operators.counts import CountTable, explode_variables
from tallynet.operators.joins import cross_join_items, join_lookup
from tallynet.operators.network import Network
from tallynet.operators.observations import variable_columns
from tallynet.workspace import (
    Measured,
    checkpoint,
    deal_out,
    materialize_with_metrics,
    scratch_table,
)

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def _sum_weights(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("weight").alias("weight"))


class FittedNetwork:
    """A graph with its conditional probability tables ``(node_idx, parent_values, code, probability)``."""

    def __init__(self, network: Network, tables: DataFrame):
        self.network = network
        self.variables = variable_columns(network.width)
        # Key each entry twice, by its code and by null, so that one equi-join handles both known and
        # unknown codes. The node is part of the join key, so all joins share one copy of the table.
        keyed_entries = tables.where("probability > 0").selectExpr(
            "*", "explode(array(code, NULL)) AS known"
        )
        factors = keyed_entries.selectExpr(
            "concat(array(node_idx, known), parent_values) AS entry",
            "code AS taken",
            "probability AS factor",
        )
        self.factors = materialize_with_metrics(factors, scratch_table)
        self._own_factors: dict[int, Measured] = {}

    def _factors_of(self, node: int) -> Measured:
        """Return all factors if they can be broadcast, otherwise only this node's, materialized separately."""
        if self.factors.fits_broadcast:
            return self.factors
        if node not in self._own_factors:
            self._own_factors[node] = materialize_with_metrics(
                self.factors.frame.where(col("entry")[0] == node), scratch_table
            )
        return self._own_factors[node]

    def _stretches(
        self, query_nodes: Sequence[int]
    ) -> Iterator[tuple[list[int], list[str]]]:
        """Yield segments of nodes that end where a variable can be eliminated, with the columns still required."""
        order, segment, active = self.network.order(), [], set()
        for position, node in enumerate(order, start=1):
            segment.append(node)
            required = {
                *query_nodes,
                *(
                    parent
                    for child in order[position:]
                    for parent in self.network.parents[child]
                ),
            }
            if position == len(order) or not active.union(segment) <= required:
                active = active.union(segment) & required
                yield segment, [self.variables[index] for index in sorted(active)]
                segment = []

    def _entry(self, node: int) -> Column:
        return concat(
            expr(f"array({node}, evidence[{node}])"), self.network.parent_values(node)
        )

    def _extend(self, rows: DataFrame, nodes: Sequence[int]) -> DataFrame:
        """Join each node's factors, adding its code column and multiplying ``weight`` by the factor."""
        for node in nodes:
            passthrough_columns = [
                column for column in rows.columns if column != "weight"
            ]
            factors = self._factors_of(node)
            rows = join_lookup(
                rows.withColumn("entry", self._entry(node)), factors, ["entry"]
            ).selectExpr(
                *passthrough_columns,
                f"taken AS {self.variables[node]}",
                "weight * factor AS weight",
            )
            if not factors.fits_broadcast:
                # A shuffled lookup reads its input twice, so materialize to avoid recomputing the earlier joins.
                rows = scratch_table(rows)
        return rows

    def _eliminate(
        self, evidence: DataFrame, query_nodes: Sequence[int], merge: MergeFunction
    ) -> DataFrame:
        """Run variable elimination, using ``merge`` to reduce the rows to one per key after each segment."""
        # Every merge is keyed by the evidence, so with broadcast factors this is the only shuffle.
        rows = deal_out(checkpoint(evidence), "evidence").withColumn("weight", lit(1.0))
        for nodes, required_columns in self._stretches(query_nodes):
            rows = merge(
                self._extend(rows, nodes), [*evidence.columns, *required_columns]
            )
        return rows

    def marginal(self, evidence: DataFrame, query_nodes: Sequence[int]) -> DataFrame:
        """Return the joint ``weight`` of each assignment of ``query_nodes`` with each distinct ``evidence`` row.

        Assignments with zero probability are omitted.
        """
        return self._eliminate(evidence, query_nodes, _sum_weights)

    def probability(self, assignments: DataFrame) -> DataFrame:
        """Add the ``probability`` of complete rows with one column per variable; 0 if a factor is unseen."""
        evidence = assignments.select(
            array(*self.variables).alias("evidence"), lit(1.0).alias("weight")
        )
        joint_weights = self._extend(evidence.distinct(), self.network.order())
        scored = join_lookup(
            assignments, joint_weights.drop("evidence"), self.variables, "left"
        )
        return scored.withColumnRenamed("weight", "probability").fillna(
            0.0, ["probability"]
        )

    def expected_counts(
        self, evidence: DataFrame, merge_early: bool = True
    ) -> DataFrame:
        """Return expected family counts, distributing each distinct evidence row's ``n`` over its completions.

        A forward pass computes the branch weights of each segment of nodes. A backward pass propagates each merged
        row's count to its source branches. Without ``merge_early`` there is a single segment, which enumerates
        all completions but runs the fewest jobs.
        """
        rows = evidence.select("evidence", lit(1.0).alias("weight"))
        forward_steps = []
        for nodes, required_columns in (
            self._stretches([]) if merge_early else [(self.network.order(), [])]
        ):
            keys = ["evidence", *required_columns]
            branches = checkpoint(self._extend(rows, nodes))
            forward_steps.append((nodes, keys, branches))
            rows = deal_out(_sum_weights(branches, keys), *keys)

        counts, family_counts = evidence, []
        for nodes, keys, branches in reversed(forward_steps):
            combined = branches.select(*keys, "weight").unionByName(
                counts.select(*keys, "n"), allowMissingColumns=True
            )
            scales = combined.groupBy(*keys).agg(
                expr("try_divide(sum(n), sum(weight)) AS scale")
            )
            counts = join_lookup(branches, scales, keys).withColumn(
                "n", expr("weight * scale")
            )
            family_counts.append(counts.select(self.network.families(nodes), "n"))
        return reduce(DataFrame.union, family_counts)

    def target_posterior(self, evidence: DataFrame) -> DataFrame:
        """Return ``weight`` and ``posterior`` for every ``target``. The posterior is null for impossible evidence."""
        node, keys = self.network.target, evidence.columns
        joint_weights = self.marginal(evidence, [node]).withColumnRenamed(
            self.variables[node], "target"
        )
        entries = self.factors.frame.where(f"entry[0] = {node}")
        targets = entries.selectExpr("taken AS target", "0D AS weight").distinct()
        weights = _sum_weights(
            joint_weights.unionByName(cross_join_items(evidence, targets)),
            [*keys, "target"],
        )
        return weights.withColumn(
            "posterior",
            try_divide("weight", F.sum("weight").over(Window.partitionBy(*keys))),
        )

    def most_probable(self, evidence: DataFrame) -> DataFrame:
        """Return the most probable ``completion`` and its ``weight`` for each distinct evidence row.

        Impossible evidence is omitted.
        """

        def select_max_weight(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
            eliminated = [
                name
                for name in self.variables
                if name in rows.columns and name not in keys
            ]
            return (
                rows.groupBy(*keys)
                .agg(F.max(struct("weight", *eliminated)).alias("best"))
                .select(*keys, "best.*")
            )

        best_assignments = self._eliminate(evidence, [], select_max_weight)
        return best_assignments.select(
            *evidence.columns, array(*self.variables).alias("completion"), "weight"
        )


def compute_feature_marginals(counts: CountTable, model: FittedNetwork) -> DataFrame:
    """Return ``(variable, code, target, joint, conditional, observed_rate)`` for every value of every feature."""
    observed = checkpoint(
        counts.frame.select(
            explode_variables(counts.variables[:-1]),
            col(counts.target).alias("target"),
            "n",
        )
        .groupBy("variable", "code", "target")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "observed_rate",
            col("n") / F.sum("n").over(Window.partitionBy("variable", "code")),
        )
    )
    single_feature_evidence = expr(
        f"transform(sequence(0, {counts.width - 1}), v -> if(v = variable, code, NULL))"
    )
    evidence = (
        observed.select("variable", "code")
        .distinct()
        .withColumn("evidence", single_feature_evidence)
    )
    keys = ["variable", "code", "target"]
    return (
        model.target_posterior(evidence)
        .join(observed, keys, "left")
        .selectExpr(
            *keys,
            "weight AS joint",
            "posterior AS conditional",
            "coalesce(observed_rate, 0) AS observed_rate",
        )
    )
