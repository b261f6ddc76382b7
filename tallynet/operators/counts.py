"""Count tables, which store the frequency of each distinct assignment.

Every statistic of a discrete network can be derived from its count table. Raw rows are therefore read once,
aggregated map-side and never shuffled; all downstream work scales with the number of distinct assignments.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    xxhash64,
)

from tallynet.operators.joins import join_lookup
from tallynet.operators.observations import (
    get_complete_rows,
    flatten,
    unpack,
    variable_columns,
)
from tallynet.operators.packing import Packing
from tallynet.workspace import Measured, materialize_with_metrics, ensure_min_partitions

# 2**16 HyperLogLog registers give a standard error of about 0.4 percent.
SKETCH_BITS = 16


@dataclass(frozen=True)
class CountTable:
    """Checkpointed rows of ``(*by, f0, f1, ..., n)``. Each ``by`` group is an independent dataset."""

    frame: DataFrame
    by: tuple[str, ...]
    ranges: tuple[range, ...]
    rows: int
    total: int

    @property
    def width(self) -> int:
        return len(self.ranges)

    @property
    def variables(self) -> list[str]:
        return variable_columns(self.width)

    @property
    def target(self) -> str:
        return self.variables[-1]

    def where(self, condition: Column) -> "CountTable":
        """Filter the groups. Ranges and sizes are not recomputed and remain upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    @cached_property
    def packing(self) -> Packing:
        return Packing.for_ranges(self.ranges)

    @cached_property
    def packed(self) -> DataFrame:
        """The table with bit-packed variables, partitioned across cores because its rows fan out downstream."""
        return ensure_min_partitions(self.frame).selectExpr(
            *self.by, *self.packing.pack(self.variables), "n"
        )

    @cached_property
    def domains(self) -> Measured:
        """The materialized result of :func:`value_counts`, computed once."""
        return materialize_with_metrics(value_counts(self))


def count_assignments(
    df: DataFrame,
    variables: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> CountTable:
    """Count the rows per assignment of the integer columns ``variables``, skipping rows where any is null.

    Variables are numbered in the order given. ``weight`` optionally names a column holding the number of
    observations each row represents.
    """
    names = variable_columns(len(variables))
    code_exprs = (
        f"CAST(`{column}` AS INT) AS {name}" for column, name in zip(variables, names)
    )
    grouped = (
        df.selectExpr(
            *by,
            *code_exprs,
            f"CAST(`{weight}` AS BIGINT) AS n" if weight else "1L AS n",
        )
        .where(" AND ".join(f"{name} IS NOT NULL" for name in names))
        .groupBy(*by, *names)
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
    )
    return _stored(grouped, names, by)


def _stored(df: DataFrame, names: Sequence[str], by: Sequence[str]) -> CountTable:
    bounds_sql = ", ".join(
        f"array(coalesce(min({name}), 0), coalesce(max({name}), 0))" for name in names
    )
    table = materialize_with_metrics(
        df, total=expr("coalesce(sum(n), 0)"), extremes=expr(f"array({bounds_sql})")
    )
    ranges = tuple(
        range(min_code, max_code + 1)
        for min_code, max_code in table.metrics["extremes"]
    )
    return CountTable(
        table.frame, tuple(by), ranges, table.rows, table.metrics["total"]
    )


def build_unaggregated_counts(complete_rows: DataFrame, width: int) -> CountTable:
    """Build a count table with ``n = 1`` per complete observation, keeping duplicate assignments.

    Wide rows are nearly all distinct, so aggregating them wastes a shuffle when only sums over them are needed.
    """
    # Pass the codes through a generator so they are evaluated once rather than once per variable.
    df = complete_rows.selectExpr(
        "explode(array(features)) AS features", "target", "1L AS n"
    )
    return _stored(
        flatten(df, width).select(*variable_columns(width), "n"),
        variable_columns(width),
        (),
    )


def count_observations(
    observations: DataFrame, width: int, by: Sequence[str] = ()
) -> CountTable:
    """Build a count table from the complete rows of stored observations."""
    return count_assignments(
        get_complete_rows(observations, width), variable_columns(width), by
    )


def explode_variables(variables: Sequence[str]) -> Column:
    """Return a generator expression that unpivots the columns into ``(variable, code)`` rows."""
    return expr(f"posexplode(array({', '.join(variables)})) AS (variable, code)")


def value_counts(counts: CountTable) -> DataFrame:
    """Return ``(*by, variable, code, n)`` with the frequency of each value of each variable."""
    cells = counts.frame.select(*counts.by, "n", explode_variables(counts.variables))
    return cells.groupBy(*counts.by, "variable", "code").agg(F.sum("n").alias("n"))


def cardinalities(counts: CountTable) -> DataFrame:
    """Return ``(*by, cardinalities, row_count)``, where the array holds each variable's number of distinct codes."""
    cardinalities_sql = ", ".join(
        f"count_if(variable = {variable})" for variable in range(counts.width)
    )
    return (
        value_counts(counts)
        .groupBy(*counts.by)
        .agg(
            expr(f"array({cardinalities_sql}) AS cardinalities"),
            expr("sum(if(variable = 0, n, 0)) AS row_count"),
        )
    )


def compute_checksum(counts: CountTable) -> str:
    """Compute a checksum of the table's contents that is independent of row order."""
    (checksum,) = counts.frame.agg(bit_xor(xxhash64(*counts.frame.columns))).first()
    return f"{counts.width}:{counts.rows}:{counts.total}:{checksum}"


def with_relative_frequency(
    df: DataFrame, counts: CountTable, output_col: str
) -> DataFrame:
    """Add ``output_col`` as ``n`` divided by the total observation count of the row's group in ``counts``."""
    if not counts.by:
        return df.withColumn(output_col, col("n") / counts.total)
    totals = counts.frame.groupBy(*counts.by).agg(F.sum("n").alias("_total"))
    return (
        join_lookup(df, totals, counts.by)
        .withColumn(output_col, expr("n / _total"))
        .drop("_total")
    )


def compute_empirical_joint(counts: CountTable) -> DataFrame:
    """Return the empirical joint distribution as ``(*by, f0, ..., n, probability)``."""
    return with_relative_frequency(counts.frame, counts, "probability")


def profile_codes(df: DataFrame, variables: Sequence[str], by: str) -> DataFrame:
    """Profile each variable's cardinality, code range and null count per ``by`` group and overall (null ``by``)."""
    code_counts = (
        df.select(by, explode_variables(variables))
        .groupBy(by, "variable", "code")
        .count()
    )
    grouping_sets = [[by, "variable", "code"], ["variable", "code"]]
    rollup_counts = code_counts.groupingSets(grouping_sets, by, "variable", "code").agg(
        F.sum("count").alias("n")
    )
    return (
        rollup_counts.groupBy(by, "variable")
        .agg(
            count("code").cast("int").alias("cardinality"),
            F.min("code").alias("lowest"),
            F.max("code").alias("highest"),
            expr("sum(if(code IS NULL, n, 0)) AS missing"),
        )
        .withColumn("zero_based", expr("lowest <=> 0 AND highest <=> cardinality - 1"))
    )


def approx_prefix_counts(encoded: DataFrame, max_width: int) -> DataFrame:
    """Return ``(width, contexts, n)``, estimating the number of distinct combinations of the first ``width`` features.

    Only one small HyperLogLog sketch per width and task is shuffled, regardless of cardinality.
    """
    hashes_sql = ", ".join(
        f"xxhash64({', '.join(variable_columns(width + 1))})"
        for width in range(max_width)
    )
    prefixes = unpack(encoded, max_width).selectExpr(
        f"posexplode(array({hashes_sql})) AS (position, prefix)"
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("prefix", SKETCH_BITS))
    return prefixes.groupBy((col("position") + 1).alias("width")).agg(
        least(estimate, count("*")).alias("contexts"), count("*").alias("n")
    )
