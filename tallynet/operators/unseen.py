"""Find unobserved value combinations and compute their contribution to dependence tests.

A test's *space* is the Cartesian product of its variables' domains. An unseen combination is *viable* if
its ``set1`` and ``x`` values are observed together. It then forms a *zero cell*, whose expected percentage
is that of those values and whose actual percentage is 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    expr,
    get,
    lit,
    max_by,
)

from tallynet.functions.statistics import chi_term, domain_size, exact_domain_size
from tallynet.operators.dependence import (
    DependenceTestBatch,
    observed_cells,
    with_score,
)
from tallynet.operators.joins import null_safe_join, join_lookup
from tallynet.workspace import (
    Measured,
    checkpoint,
    deal_out,
    get_max_group_rows,
    materialize_with_metrics,
)

MAX_SPACE_SIZE = 1_000_000_000


class SpaceTooLargeError(ValueError):
    """Raised when a test has more value combinations than the enumeration limit allows."""


def enumerate_assignment_space(
    batch: DependenceTestBatch, limit: float = MAX_SPACE_SIZE
) -> DataFrame:
    """Return ``(*keys, base, context, code)`` for every combination in each test's space.

    Space sizes are checked against ``limit`` before enumeration starts.
    """
    tests = _prepare_enumeration(batch, "array_append(set2, x)")
    if (largest_size := tests.metrics["largest"]) > limit:
        raise SpaceTooLargeError(
            f"request {tests.metrics['largest_id']} has {largest_size:.0f} combinations; the limit is {limit:.0f}"
        )
    space_df = _expand_combinations(tests.frame, tests, batch)
    return batch.describe(space_df).selectExpr(
        *batch.keys,
        "transform(set1, v -> cell[array_position(set2, v) - 1]) AS base",
        "slice(cell, 1, array_size(set2)) AS context",
        "element_at(cell, -1) AS code",
    )


def _prepare_enumeration(batch: DependenceTestBatch, members_sql: str) -> Measured:
    """Materialize the tests with a ``members`` column listing the variables to enumerate."""
    return materialize_with_metrics(
        batch.domain_sizes().selectExpr(
            *batch.keys, "domain_size", f"{members_sql} AS members"
        ),
        largest=expr("coalesce(max(domain_size), 0)"),
        largest_id=max_by("test_id", "domain_size"),
        longest=expr("coalesce(max(array_size(members)), 0)"),
    )


def _expand_combinations(
    df: DataFrame, tests: Measured, batch: DependenceTestBatch
) -> DataFrame:
    """Expand each row into one row per value combination (``cell``) of its ``members``.

    Each step adds one variable by joining the domain table on the variable index. Large enumerations are
    repartitioned before each step.
    """
    counts = batch.counts
    expanded_df = deal_out(df, *df.columns).withColumn(
        "cell", array().cast("array<int>")
    )
    domains_df = counts.domains.select(
        *counts.by, "variable", col("code").alias("value")
    )
    for position in range(tests.metrics["longest"]):
        if position and tests.metrics["largest"] > get_max_group_rows(df.sparkSession):
            expanded_df = checkpoint(deal_out(expanded_df, *expanded_df.columns))
        expanded_df = (
            join_lookup(
                expanded_df.withColumn("variable", get("members", position)),
                domains_df,
                [*counts.by, "variable"],
                "left",
            )
            .where("variable IS NULL OR value IS NOT NULL")
            .selectExpr(
                *df.columns,
                "if(variable IS NULL, cell, array_append(cell, value)) AS cell",
            )
        )
    return expanded_df


def _materialize_observed_cells(batch: DependenceTestBatch) -> Measured:
    return materialize_with_metrics(
        observed_cells(batch).select(
            *batch.keys, "base", "context", "code", "expected", "actual"
        )
    )


def _exclude_observed(
    combinations_df: DataFrame, observed: Measured, batch: DependenceTestBatch
) -> DataFrame:
    return null_safe_join(
        combinations_df, observed.hinted, [*batch.keys, "context", "code"], "left_anti"
    )


def _get_viable_pairs(observed: Measured, batch: DependenceTestBatch) -> DataFrame:
    return observed.frame.select(*batch.keys, "base", "code", "expected").distinct()


def find_unseen_assignments(
    batch: DependenceTestBatch, limit: float = MAX_SPACE_SIZE
) -> DataFrame:
    """Return each test's unobserved combinations with a ``viable`` flag and, where viable, ``expected``."""
    space_df = enumerate_assignment_space(batch, limit)
    observed = _materialize_observed_cells(batch)
    unseen_df = _exclude_observed(space_df, observed, batch)
    with_expected_df = join_lookup(
        unseen_df,
        _get_viable_pairs(observed, batch),
        [*batch.keys, "base", "code"],
        "left",
    )
    return with_expected_df.withColumn("viable", col("expected").isNotNull())


def zero_cells(batch: DependenceTestBatch, observed: Measured) -> DataFrame:
    """Return the zero cells, expanding only observed ``set1`` and ``x`` values rather than the full space."""
    tests = _prepare_enumeration(batch, "array_except(set2, set1)")
    expanded_df = _expand_combinations(
        join_lookup(_get_viable_pairs(observed, batch), tests, batch.keys), tests, batch
    )
    context_sql = "transform(set2, v -> concat(base, cell)[array_position(concat(set1, members), v) - 1]) AS context"
    viable_df = batch.describe(expanded_df).selectExpr(
        *batch.keys, "base", context_sql, "code", "expected", "0 AS actual"
    )
    return _exclude_observed(viable_df, observed, batch)


def densify_cells(batch: DependenceTestBatch) -> DataFrame:
    """Return the union of observed cells and zero cells, distinguished by the ``observed`` flag."""
    observed = _materialize_observed_cells(batch)
    zero_cells_df = zero_cells(batch, observed)
    return observed.frame.withColumn("observed", lit(True)).unionByName(
        zero_cells_df.withColumn("observed", lit(False))
    )


def compute_zero_cell_scores(batch: DependenceTestBatch) -> DataFrame:
    """Compute ``observed_cells``, ``zero_cells``, ``chi`` and ``score`` per test over observed and zero cells.

    The space is never enumerated. An observed ``(base, code)`` pair has one cell for each combination of the
    variables in ``set2`` but not in ``set1``, and all its zero cells contribute equally. The zero cell count is
    an exact decimal, or null if it exceeds 38 digits; this overflow does not affect the score.
    """
    expected = col("expected")
    actual = col("actual")
    pairs_df = (
        observed_cells(batch)
        .groupBy(*batch.keys, "base", "code", "expected")
        .agg(
            count("*").alias("seen"),
            F.sum(actual).alias("actual_sum"),
            F.sum(chi_term(expected, actual)).alias("chi"),
        )
    )
    domain_args = array_except("set2", "set1"), col("cardinalities")
    size_columns = domain_size(*domain_args).alias("combinations"), exact_domain_size(
        *domain_args
    ).alias("exactly")
    unseen_count = col("combinations") - col("seen")
    sums_df = (
        join_lookup(
            pairs_df,
            batch.domain_sizes().select(*batch.keys, *size_columns),
            batch.keys,
        )
        .groupBy(*batch.keys)
        .agg(
            F.sum("seen").alias("observed_cells"),
            expr("try_multiply(max(exactly), count(*)) - sum(seen) AS zero_cells"),
            F.sum("actual_sum").alias("actual_sum"),
            F.sum(col("chi") + unseen_count * chi_term(expected, lit(0))).alias("chi"),
        )
    )
    totals_df = null_safe_join(
        batch.domain_sizes(), sums_df, batch.keys, "left"
    ).fillna(0, ["observed_cells", "actual_sum", "chi"])
    return with_score(totals_df).withColumn(
        "zero_cells", expr("if(observed_cells = 0, 0, zero_cells)")
    )
