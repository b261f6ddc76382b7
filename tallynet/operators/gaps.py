"""Fit conditional probability tables on rows with missing codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, lit

from tallynet.functions.statistics import domain_size
from tallynet.operators.counts import explode_variables
from tallynet.operators.inference import FittedNetwork
from tallynet.operators.network import Network, normalize
from tallynet.operators.observations import variable_columns
from tallynet.workspace import (
    checkpoint,
    deal_out,
    get_max_group_rows,
    materialize_with_metrics,
)

EM_ITERATIONS = 5

# Up to this average number of completions per evidence row, enumerating them is cheaper than merging them early.
FEW_COMPLETIONS = 200


class _UniformNetwork(FittedNetwork):
    """A network with uniform tables. They ignore the parents, so one row per variable and value is enough."""

    def __init__(self, network: Network, domains: DataFrame):
        entries = domains.selectExpr(
            "variable AS node_idx",
            "array() AS parent_values",
            "code",
            "1D AS probability",
        )
        super().__init__(network, entries)

    def _entry(self, node: int) -> Column:
        return expr(f"array({node}, evidence[{node}])")


def _sum_family_counts(family_counts: DataFrame) -> DataFrame:
    return family_counts.groupBy("node_idx", "parent_values", "code").agg(
        F.sum("n").alias("n")
    )


def fit_with_missing(
    rows: DataFrame, network: Network, iterations: int = EM_ITERATIONS
) -> DataFrame:
    """Fit ``(node_idx, parent_values, code, weight, probability)`` by expectation-maximisation from uniform tables.

    ``rows`` has one column per variable, null where a code is missing. Complete rows are counted once. Each
    iteration recomputes expected counts only for the distinct incomplete rows.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    variables = variable_columns(network.width)
    patterns = checkpoint(
        rows.groupBy(*variables).agg(count("*").cast("double").alias("n"))
    )
    has_missing = expr(" OR ".join(f"{name} IS NULL" for name in variables))
    complete_counts = checkpoint(
        _sum_family_counts(patterns.where(~has_missing).select(network.families(), "n"))
    )

    sizes_sql = ", ".join(
        f"count_if(variable = {variable})" for variable in range(network.width)
    )
    domains = materialize_with_metrics(
        patterns.select(explode_variables(variables)).dropna().distinct(),
        sizes=expr(f"array({sizes_sql})"),
    )
    missing_variables = expr(
        f"filter(sequence(0, {network.width - 1}), v -> evidence[v] IS NULL)"
    )
    num_completions = domain_size(missing_variables, lit(domains.metrics["sizes"]))
    evidence = materialize_with_metrics(
        deal_out(
            patterns.where(has_missing).select(
                array(*variables).alias("evidence"), "n"
            ),
            "evidence",
        ),
        many=(avg(num_completions) > FEW_COMPLETIONS)
        | (F.max(num_completions) > get_max_group_rows(rows.sparkSession)),
    )
    merge_early = bool(evidence.metrics["many"])

    tables = None
    for _ in range(iterations):
        model = (
            _UniformNetwork(network, domains.frame)
            if tables is None
            else FittedNetwork(network, tables)
        )
        tables = normalize(
            _sum_family_counts(
                model.expected_counts(evidence.frame, merge_early).unionByName(
                    complete_counts
                )
            )
        )
    return tables.withColumnRenamed("n", "weight")
