"""Run any number of conditional dependence tests in a single job.

A test ``(test_id, x, set1, set2)`` checks whether ``x`` depends on ``set2`` given its subset ``set1``. Each
observed combination of ``set2`` and ``x`` is a contingency table *cell*, with these columns:

- ``context`` and ``base``: the codes of ``set2`` and ``set1`` respectively; ``code``: the code of ``x``;
- ``expected`` and ``actual``: the integer percentage of that code given the base and the context respectively.

The score is a smoothed chi-square sum over the cells, which are not weighted by frequency. It has its own
scale and is not Pearson's statistic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    sort_array,
)

from tallynet.functions.gamma import chi_square_tails
from tallynet.functions.statistics import (
    PERCENT_SCALE,
    SMOOTHING,
    chi_term,
    domain_size,
    expected_count,
    normalized_score,
    whole_percent,
)
from tallynet.operators.counts import CountTable, cardinalities
from tallynet.operators.joins import cross_join_items, null_safe_join, join_lookup
from tallynet.operators.tallies import Tally, plan_tallies, compute_tally_sums
from tallynet.operators.totals import with_rank, with_totals
from tallynet.workspace import (
    Measured,
    checkpoint,
    materialize_with_metrics,
    ensure_min_partitions,
)

TRIM_PERCENT = 5
SIGNIFICANCE_LEVEL = 0.02
NEGLIGIBLE_TAIL = 1e-12

_MASKS = {
    "base_mask": "set1",
    "context_mask": "set2",
    "cell_mask": "array_append(set2, x)",
}


def validate_requests(requests: DataFrame, width: int) -> DataFrame:
    """Sort and deduplicate each request's variable sets, and add ``problem``, which is null for valid requests."""
    variables_sql = "concat(array(x), set1, set2)"
    validation_error = expr(f"""
        CASE WHEN set1 IS NULL OR set2 IS NULL OR exists({variables_sql}, v -> v IS NULL) THEN 'null_value'
             WHEN exists({variables_sql}, v -> v NOT BETWEEN 0 AND {width - 1}) THEN 'unknown_variable'
             WHEN array_size(array_except(set1, set2)) > 0 THEN 'set1_outside_set2'
             WHEN array_contains(set2, x) THEN 'x_inside_set2'
        END""")
    normalized_sets = {
        name: sort_array(array_distinct(name)) for name in ("set1", "set2")
    }
    return requests.withColumns({"problem": validation_error, **normalized_sets})


def filter_valid_requests(requests: DataFrame, width: int) -> DataFrame:
    """Return the valid requests with their variable sets sorted and deduplicated."""
    return validate_requests(requests, width).where("problem IS NULL").drop("problem")


class DependenceTestBatch:
    """A batch of dependence tests and the count table they run on.

    If ``tests`` has the table's grouping columns, each test runs in its own group; otherwise it runs in every group.
    """

    def __init__(self, counts: CountTable, tests: DataFrame):
        self.counts = counts
        self.keys = [*counts.by, "test_id"]
        self.scope = [column for column in counts.by if column in tests.columns]
        range_sizes = expr(
            f"array({', '.join(f'{len(codes)}L' for codes in counts.ranges)})"
        )
        masks = (
            f"{counts.packing.mask(variables_sql)} AS {name}"
            for name, variables_sql in _MASKS.items()
        )
        self.tests: Measured = materialize_with_metrics(
            tests.selectExpr(*self.scope, "test_id", "x", "set1", "set2", *masks),
            cells_per_base=F.max(
                domain_size(
                    expr("array_append(array_except(set2, set1), x)"), range_sizes
                )
            ),
        )

    def for_each_test(self, df: DataFrame) -> DataFrame:
        """Join each row to every test that applies to its group."""
        return join_lookup(df, self.tests, self.scope)

    def describe(self, df: DataFrame) -> DataFrame:
        """Add ``x``, ``set1``, ``set2`` and their masks to rows that have a ``test_id``."""
        return join_lookup(df, self.tests, [*self.scope, "test_id"])

    def domain_sizes(self) -> DataFrame:
        """Return one row per test and group, with ``cardinalities``, ``row_count`` and ``domain_size``."""
        size = domain_size(expr("array_append(set2, x)"), col("cardinalities"))
        return (
            self.for_each_test(cardinalities(self.counts))
            .withColumn("domain_size", size)
            .drop(*_MASKS)
        )

    def tallies(self) -> list[Tally]:
        """Plan the tests that need no row per cell. The list is sent to every task and requires unique integer IDs."""
        tests = self.tests.frame.select("test_id", "x", "set1", "set2")
        if (
            self.counts.by
            or not self.tests.fits_broadcast
            or dict(tests.dtypes)["test_id"] not in ("int", "bigint")
        ):
            return []
        test_rows = tests.collect()
        has_unique_ids = len({test.test_id for test in test_rows} - {None}) == len(
            test_rows
        )
        return plan_tallies(self.counts, test_rows) if has_unique_ids else []


def cell_codes() -> Column:
    """Return a cell's ``set2`` codes in ascending variable order, followed by its ``x`` code."""
    return array_append("context", col("code"))


def with_percentages(
    cells: DataFrame,
    base_cols: Sequence[str],
    context_cols: Sequence[str],
    cells_per_base: float,
    scale: int = PERCENT_SCALE,
) -> DataFrame:
    """Add marginal totals and percentages to cells that have a ``code`` and a count ``n``.

    ``base_cols`` identify a test and its ``set1`` values; ``context_cols`` identify the ``set2`` values within them.
    """
    marginal_keys = {
        "n_base": base_cols,
        "n_context": [*base_cols, *context_cols],
        "n_base_code": [*base_cols, "code"],
    }
    return with_totals(cells, "n", marginal_keys, cells_per_base).withColumns(
        {
            "expected": whole_percent(col("n_base_code"), col("n_base"), scale),
            "actual": whole_percent(col("n"), col("n_context"), scale),
        }
    )


def observed_cells(batch: DependenceTestBatch, scale: int = PERCENT_SCALE) -> DataFrame:
    """Return the observed cells of all tests, each with its test's ``x``, ``set1`` and ``set2``.

    Assignments are projected and partially aggregated before the shuffle. They stay bit-packed until the final
    projection, and are never unpacked if only the percentages are used.
    """
    packing = batch.counts.packing
    packed_cells = (
        batch.for_each_test(batch.counts.packed)
        .selectExpr(*batch.keys, *packing.project("cell_mask"), "n")
        .groupBy(*batch.keys, *packing.words)
        .agg(F.sum("n").alias("n"))
    )
    cells = batch.describe(packed_cells).selectExpr(
        "*",
        *packing.project("base_mask", "base_"),
        *packing.project("context_mask", "context_"),
        f"{packing.code('x')} AS code",
    )
    base_cols, context_cols = (
        [f"{prefix}_{word}" for word in packing.words] for prefix in ("base", "context")
    )
    cells_per_base = min(batch.counts.rows, batch.tests.metrics["cells_per_base"] or 0)
    return (
        with_percentages(
            cells.drop(*_MASKS),
            [*base_cols, *batch.keys],
            context_cols,
            cells_per_base,
            scale,
        )
        .selectExpr(
            "*",
            f"{packing.codes('set1')} AS base",
            f"{packing.codes('set2')} AS context",
        )
        .drop(*packing.words, *base_cols, *context_cols)
    )


def compute_chi_square(
    cells: DataFrame, keys: Sequence[str], smoothing: float = SMOOTHING
) -> DataFrame:
    """Aggregate ``expected`` and ``actual`` values into ``(*keys, cells, actual_sum, chi)``."""
    return cells.groupBy(*keys).agg(
        count("*").alias("cells"),
        F.sum("actual").alias("actual_sum"),
        F.sum(chi_term(col("expected"), col("actual"), smoothing)).alias("chi"),
    )


def with_score(sums: DataFrame) -> DataFrame:
    """Add the normalized ``score``, computed from ``chi``, ``domain_size`` and ``actual_sum``."""
    return sums.withColumn(
        "score", normalized_score(col("chi"), col("domain_size"), col("actual_sum"))
    )


def join_sums_to_tests(batch: DependenceTestBatch, sums: DataFrame) -> DataFrame:
    """Left join the tests' domain sizes to their cell sums, filling in 0 for tests without cells."""
    sum_cols = [column for column in sums.columns if column not in batch.keys]
    return null_safe_join(batch.domain_sizes(), sums, batch.keys, "left").fillna(
        0, sum_cols
    )


def compute_dependence_scores(
    batch: DependenceTestBatch, scale: int = PERCENT_SCALE, smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute ``cells``, ``actual_sum``, ``chi``, ``domain_size`` and ``score`` for each test.

    Only tests that :mod:`tallynet.operators.tallies` cannot handle fall back to one row per cell.
    """

    def compute_fallback_sums(tests: DependenceTestBatch) -> DataFrame:
        return compute_chi_square(observed_cells(tests, scale), tests.keys, smoothing)

    tallies = batch.tallies()
    sums = (
        compute_tally_sums(batch.counts, tallies, scale, smoothing)
        if tallies
        else compute_fallback_sums(batch)
    )
    if 0 < len(tallies) < batch.tests.rows:
        fallback_tests = batch.tests.frame.where(
            f"test_id NOT IN ({', '.join(str(tally.test_id) for tally in tallies)})"
        )
        sums = sums.unionByName(
            compute_fallback_sums(DependenceTestBatch(batch.counts, fallback_tests))
        )
    return with_score(join_sums_to_tests(batch, sums))


def trim_outliers(
    cells: DataFrame, keys: Sequence[str], percent: int = TRIM_PERCENT
) -> DataFrame:
    """Drop the top ``percent`` of each test's cells by deviation, dropping lower codes first on ties.

    The remaining cells include the ``dropped`` count. Deviations are integer percentages, so a histogram is enough
    to find the cutoff. Only cells tied at the cutoff need to be ranked.
    """
    deviation = F.abs(col("expected") - col("actual")).alias("deviation")
    bin_keys = [*keys, "deviation"]
    columns = [*keys, "context", "code", "expected", "actual"]
    checkpointed = checkpoint(cells.select(*columns, deviation))
    test_window = Window.partitionBy(*keys)
    histogram = (
        checkpointed.groupBy(*bin_keys)
        .agg(count("*").alias("tied"))
        .withColumn(
            "dropped",
            call_function("div", F.sum("tied").over(test_window) * percent, lit(100)),
        )
        .withColumn(
            "spared",
            F.sum("tied").over(test_window.orderBy(desc("deviation"))) - col("dropped"),
        )
    )
    retained_bins = materialize_with_metrics(histogram.where("spared > 0"))
    below_cutoff, at_cutoff = (
        join_lookup(checkpointed, retained_bins.where(f"spared {op} tied"), bin_keys)
        for op in (">=", "<")
    )
    retained_ties = with_rank(at_cutoff, keys, [desc("context"), desc("code")]).where(
        "rank <= spared"
    )
    return below_cutoff.select(*columns, "dropped").union(
        retained_ties.select(*columns, "dropped")
    )


def compute_trimmed_scores(
    batch: DependenceTestBatch, percent: int = TRIM_PERCENT
) -> DataFrame:
    """Score tests as in :func:`compute_dependence_scores` after applying :func:`trim_outliers` to their cells."""
    trimmed_cells = trim_outliers(observed_cells(batch), batch.keys, percent)
    return with_score(
        join_sums_to_tests(
            batch, compute_chi_square(trimmed_cells, [*batch.keys, "dropped"])
        )
    )


def compute_cell_frequencies(batch: DependenceTestBatch) -> DataFrame:
    """Return the cells with ``expected`` and ``actual`` as row counts instead of percentages."""
    expected = expected_count(col("n_context"), col("n_base_code"), col("n_base"))
    return observed_cells(batch).withColumns({"expected": expected, "actual": col("n")})


def compute_significance(
    batch: DependenceTestBatch, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute ``chi``, ``dof``, ``cdf``, ``p_value`` and ``significant`` from counts instead of percentages.

    The test's domain size is used as the degrees of freedom, which makes the test conservative. For p-values
    that do not require degrees of freedom, see :mod:`tallynet.operators.permutations`.
    """
    sums = join_sums_to_tests(
        batch, compute_chi_square(compute_cell_frequencies(batch), batch.keys)
    )
    tails = {
        name: expr(f"if(tails.{name} < {NEGLIGIBLE_TAIL}D, 0, tails.{name})")
        for name in ("cdf", "p_value")
    }
    return (
        sums.selectExpr(*batch.keys, "chi", "domain_size AS dof")
        .withColumn("tails", chi_square_tails(col("chi"), col("dof")))
        .withColumns(tails)
        .withColumn("significant", coalesce(col("p_value") < alpha, lit(False)))
        .drop("tails")
    )


def compute_pairwise_dependence(counts: CountTable) -> DataFrame:
    """Return ``(*by, src, dst, cells, score, mutual_information)`` per variable pair. Mutual information is in nats."""
    by = counts.by
    pairs = (
        ensure_min_partitions(counts.frame)
        .selectExpr(*by, "n", f"array({', '.join(counts.variables)}) AS codes")
        .selectExpr("*", "posexplode(codes) AS (dst, dst_code)")
        .selectExpr(
            *by,
            "n",
            "dst",
            "dst_code",
            "posexplode(slice(codes, 1, dst)) AS (src, src_code)",
        )
    )
    cells = pairs.groupBy(*by, "src", "dst", "src_code", "dst_code").agg(
        F.sum("n").alias("n")
    )

    domains = counts.domains
    variable_stats = domains.frame.groupBy(*by, "variable").agg(
        count("*").alias("size"), F.sum("n").alias("total")
    )
    marginals = materialize_with_metrics(
        null_safe_join(domains.frame, variable_stats, [*by, "variable"])
    )
    for endpoint in ("src", "dst"):
        prefixed_cols = (
            col(column).alias(f"{endpoint}_{column}")
            for column in ("code", "n", "size", "total")
        )
        marginal = marginals.select(
            *by, col("variable").alias(endpoint), *prefixed_cols
        )
        cells = join_lookup(cells, marginal, [*by, endpoint, f"{endpoint}_code"])

    expected = whole_percent(col("dst_n"), col("dst_total"))
    actual = whole_percent(col("n"), col("src_n"))
    sums = cells.groupBy(*by, "src", "dst").agg(
        count("*").alias("cells"),
        F.sum(actual).alias("actual_sum"),
        F.sum(chi_term(expected, actual)).alias("chi"),
        expr("max(double(src_size) * dst_size) AS domain_size"),
        expr(
            "greatest(0D, sum(n / dst_total * ln((n / src_n) / (dst_n / dst_total)))) AS mutual_information"
        ),
    )
    return with_score(sums).select(
        *by, "src", "dst", "cells", "score", "mutual_information"
    )


def compute_edge_scores(
    families: DataFrame, nodes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``(*by, src, dst, score)`` for each graph edge, conditioning on the child's other parents.

    The cells of these tests are the graph's family counts, so the assignments are not needed.
    """
    family_counts = materialize_with_metrics(families)
    edges = materialize_with_metrics(
        nodes.selectExpr(
            "int(node_idx) AS dst",
            "parents",
            "posexplode(sort_array(parents)) AS (slot, src)",
        )
    )
    keys = [*by, "src", "dst"]
    cells = join_lookup(
        ensure_min_partitions(family_counts.frame).withColumnRenamed("node_idx", "dst"),
        edges,
        ["dst"],
    ).selectExpr(
        *keys,
        "filter(parent_values, (v, place) -> place != slot) AS base",
        "parent_values AS context",
        "code",
        "n",
    )
    node_cardinalities = (
        family_counts.frame.groupBy(*by, "node_idx")
        .agg(count_distinct("code").alias("codes"))
        .groupBy(*by)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(node_idx, codes))) AS cardinalities"
            )
        )
    )
    size = domain_size(expr("array_append(parents, dst)"), col("cardinalities"))
    tests = cross_join_items(node_cardinalities, edges).select(
        *keys, size.alias("domain_size")
    )
    sums = compute_chi_square(
        with_percentages(cells, [*keys, "base"], ["context"], family_counts.rows), keys
    )
    return with_score(null_safe_join(sums, tests, keys)).select(*keys, "score")


def compute_conditional_percent(
    df: DataFrame, x: str, given: Sequence[str], output_col: str, weight: Column
) -> DataFrame:
    """Return ``(*given, x, output_col)`` with the integer percentage of each ``x`` value within each ``given`` group.

    Null is treated as a regular value. Each window partition holds only the distinct values of ``x``.
    """
    cells = df.groupBy(*given, x).agg(F.sum(weight).alias("n"))
    total = (
        F.sum("n").over(Window.partitionBy(*given))
        if given
        else cells.agg(F.sum("n")).scalar()
    )
    return cells.select(*given, x, whole_percent(col("n"), total).alias(output_col))
