"""Learn dependency graphs by backward elimination.

Each variable starts with all its predecessors as parents. Candidates are tested in order, each conditioned on
the remaining parents, and any candidate scoring below the threshold is permanently removed. Retained edges are
not rescored. The result is acyclic and depends on the variable order.

Only tests for the same child depend on each other, so one *pass* processes a block of candidates for every
child in every group and search (see :mod:`tallynet.operators.lookahead`). The state between passes is a table
with one row per child, so any number of graphs can be learned at once.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from math import prod
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    count_if,
    element_at,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallynet.functions.constants import typed_literal
from tallynet.functions.statistics import (
    PERCENT_SCALE,
    domain_size,
    normalized_score,
    meets_threshold,
)
from tallynet.operators.block_cells import (
    Block,
    compute_bucketed_sums,
    compute_shared_prefix_sums,
)
from tallynet.operators.counts import CountTable, cardinalities
from tallynet.operators.dependence import (
    DependenceTestBatch,
    compute_chi_square,
    observed_cells,
)
from tallynet.operators.joins import join_lookup
from tallynet.operators.lookahead import (
    SINGLETON_CHI,
    SINGLETON_ZERO_CELL_CHI,
    SUM_COLUMN_TYPES,
    SUMS_SCHEMA,
    branch_sums,
)
from tallynet.operators.stripping import with_shared_prefix_length
from tallynet.operators.unseen import compute_zero_cell_scores
from tallynet.workspace import (
    Measured,
    deal_out,
    get_max_group_rows,
    local_table,
    materialize_with_metrics,
    delete_scratch_tables,
    scratch_table,
)

EDGE_THRESHOLD = 4.5

# A block of d candidates costs one shuffle instead of d, but 2**d - 1 tests instead of d.
BLOCK_SIZE = 5

# Number of assignments sampled to choose partition keys that let many tests share one shuffle.
PROBE_ROWS = 1024

# Target assignments per task. Each expands to cells for many tests, which the task should be able to sort in memory.
TASK_ROWS = 100_000

_IN_BLOCK_CONDITION = "array_size(block) > 0 AND NOT single"
_CELL_COUNT_COLUMNS = ("observed_cells", "zero_cells")
_LOG_TYPE = (
    "array<struct<candidate: int, given: array<int>, score: double, kept: boolean, "
    "observed_cells: long, zero_cells: long>>"
)

STATE_SCHEMA = (
    "cardinalities array<long>, search int, threshold double, child int, "
    f"waiting array<int>, given array<int>, log {_LOG_TYPE}"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for one structure search. Edges follow the variable ``order``, which defaults to ascending."""

    threshold: float = EDGE_THRESHOLD
    order: tuple[int, ...] | None = None


class BackwardElimination:
    """Multi-pass structure search over one count table.

    The state has one row per group, search and child, holding the remaining parents (``given``), the untested
    candidates (``waiting``) and the completed tests (``log``). With ``zero_cells``, viable but unobserved
    combinations also count as evidence (see :mod:`tallynet.operators.unseen`).
    """

    def __init__(
        self,
        counts: CountTable,
        searches: Sequence[SearchConfig] = (SearchConfig(),),
        zero_cells: bool = False,
    ):
        if counts.width < 2:
            raise ValueError("learning a graph needs at least two variables")
        for search in searches:
            if search.order is not None and sorted(search.order) != list(
                range(counts.width)
            ):
                raise ValueError(
                    f"the order {search.order} must list each of the {counts.width} variables once"
                )
        self.counts = counts
        self.searches = searches
        self.zero_cells = zero_cells
        self._sums = [
            name
            for name in SUM_COLUMN_TYPES
            if zero_cells or name not in _CELL_COUNT_COLUMNS
        ]
        self._walk = _traverse_block(zero_cells)
        self._largest_groups: dict[tuple[int, ...], int] = {}

    def start(self) -> Measured:
        """Build the initial search state."""
        children = [
            {
                "search": search_idx,
                "threshold": search.threshold,
                "child": child,
                "waiting": order[:position],
            }
            for search_idx, search in enumerate(self.searches)
            for order in [list(search.order or range(self.counts.width))]
            for position, child in enumerate(order)
        ]
        children_array = typed_literal(
            children,
            "array<struct<search: int, threshold: double, child: int, waiting: array<int>>>",
        )
        state = (
            cardinalities(self.counts)
            .drop("row_count")
            .select("*", inline(children_array))
        )
        return self.prepare(
            state.withColumns(
                {"given": sort_array("waiting"), "log": array().cast(_LOG_TYPE)}
            )
        )

    def prepare(self, state: DataFrame) -> Measured:
        """Select each child's next block of candidates and materialize the state.

        All cells that differ only in the block and child variables must fit in one task, so this selects the
        longest block whose cardinalities guarantee that. If even one candidate exceeds the limit, the test is
        flagged ``single`` and runs separately using regular aggregations and joins.

        Children can share a shuffle only while they advance in lockstep. A block therefore keeps its full length,
        regardless of cardinalities, if its tests condition on variables whose measured group sizes are within the limit.
        """
        planned_state = self._store(state.withColumns(self._next_block))
        if not planned_state.metrics["shortened"] or not planned_state.fits_broadcast:
            return planned_state
        partition_variables = self._scattering(
            planned_state.metrics["longest"][BLOCK_SIZE:]
        )
        if not partition_variables or self._largest_group(
            tuple(partition_variables)
        ) > get_max_group_rows(state.sparkSession):
            return planned_state
        full_block = F.slice("waiting", 1, BLOCK_SIZE)
        fits_in_task = _is_conditioned_on(partition_variables, full_block)
        block_columns = {
            "block": when(fits_in_task, full_block).otherwise(col("block")),
            "single": col("single") & ~fits_in_task,
        }
        extended_state = self._store(planned_state.frame.withColumns(block_columns))
        if self.counts.by:
            delete_scratch_tables(planned_state.frame)
        return extended_state

    def _store(self, planned_df: DataFrame) -> Measured:
        return materialize_with_metrics(
            planned_df.withColumns(self._block_masks),
            # Ungrouped state is small: one row per search and variable.
            scratch_table if self.counts.by else local_table,
            depth=expr("max(array_size(block))"),
            blocks=expr(f"count_if({_IN_BLOCK_CONDITION})"),
            singles=count_if("single"),
            later=expr(
                "max_by(array_except(waiting, block), array_size(waiting) - array_size(block))"
            ),
            longest=expr("max_by(waiting, array_size(waiting))"),
            shortened=expr(
                f"count_if(array_size(block) < least(array_size(waiting), {BLOCK_SIZE}))"
            ),
        )

    def _largest_group(self, variables: tuple[int, ...]) -> int:
        """Return the size of the largest group when assignments are grouped by ``variables``."""
        if variables not in self._largest_groups:
            counts = self.counts
            group_sizes_df = counts.frame.groupBy(
                *counts.by, *(counts.variables[variable] for variable in variables)
            ).count()
            self._largest_groups[variables] = (
                group_sizes_df.agg(F.max("count")).first()[0] or 0
            )
        return self._largest_groups[variables]

    @cached_property
    def _next_block(self) -> dict[str, Column]:
        max_group_rows = get_max_group_rows(self.counts.frame.sparkSession)

        def fits_in_task(length: Column) -> Column:
            if self.counts.rows <= max_group_rows:
                return lit(True)
            variables = array_append(F.slice("waiting", 1, length), col("child"))
            return domain_size(variables, col("cardinalities")) <= max_group_rows

        return {
            "test_id": monotonically_increasing_id(),
            "block": F.filter(
                F.slice("waiting", 1, BLOCK_SIZE),
                lambda _, index: (index == 0) | fits_in_task(index + 1),
            ),
            "single": (array_size("waiting") > 0) & ~fits_in_task(lit(1)),
        }

    @cached_property
    def _block_masks(self) -> dict[str, Column]:
        mask = self.counts.packing.mask
        return {
            "cell_mask": expr(mask("array_append(given, child)")),
            "group_mask": expr(mask("array_except(given, block)")),
            "child_mask": expr(mask("array(child)")),
            "block_sizes": expr(
                "transform(block, candidate -> cardinalities[candidate])"
            ),
            "block_masks": expr(
                f"transform(block, candidate -> {mask('array(candidate)')})"
            ),
        }

    @cached_property
    def _probe(self) -> list[tuple[int, ...]]:
        df = self.counts.frame
        return (
            df.orderBy(xxhash64(*df.columns))
            .limit(PROBE_ROWS)
            .select(*self.counts.variables)
            .collect()
        )

    def _scattering(self, later: Sequence[int]) -> Sequence[int]:
        """Return the shortest prefix of ``later`` that is a suitable partition key, or an empty list if none is.

        The key must distinguish most assignments and keep every group small enough for one task. It is chosen from
        a sample, so it affects only the plan, never the result. Sampling can underestimate skew, hence the 2x headroom.
        """
        counts = self.counts
        for prefix in (later[:length] for length in range(1, len(later) + 1)):
            if (
                prod(len(counts.ranges[variable]) for variable in prefix) >= PROBE_ROWS
                and counts.rows
            ):
                key_counts = Counter(map(itemgetter(*prefix), self._probe))
                estimated_max_rows = (
                    (max(key_counts.values()) - 1) / key_counts.total() * counts.rows
                )
                if 2 * len(
                    key_counts
                ) >= key_counts.total() and 2 * estimated_max_rows <= get_max_group_rows(
                    counts.frame.sparkSession
                ):
                    return prefix
        return []

    @staticmethod
    def finished(state: Measured) -> bool:
        return not state.metrics["depth"]

    def advance(self, state: Measured) -> Measured:
        """Run one pass: score each child's block and apply the results to the state."""
        scorers = {"blocks": self._block_sums, "singles": self._single_sums}
        sums_df = reduce(
            DataFrame.unionByName,
            (scorer(state) for kind, scorer in scorers.items() if state.metrics[kind]),
        )
        traversed_df = state.frame.join(sums_df, "test_id", "left").withColumn(
            "walk", self._walk
        )
        return self.prepare(
            traversed_df.selectExpr(
                *self.counts.by,
                "cardinalities",
                "search",
                "threshold",
                "child",
                "array_except(waiting, block) AS waiting",
                "walk.given",
                "walk.log",
            )
        )

    def run(self) -> DataFrame:
        """Run the search to completion and return the final state."""
        state = self.start()
        while not self.finished(state):
            previous_state, state = state, self.advance(state)
            if self.counts.by:
                delete_scratch_tables(previous_state.frame)
        return state.frame

    def _block_cells(
        self, blocks: Measured, depth: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Build the cells of each block's first test for :func:`branch_sums`, with each group in one partition.

        Tests with few contexts use map-side aggregation. That saves nothing on a wide table, but there most tests
        condition on the candidates after the block and can share one shuffle keyed on those variables. The shuffle
        also identifies singletons (assignments that are alone in their group). These are excluded from the cells,
        and only their count per test is returned, in the ``lone`` column.
        """
        counts = self.counts
        packing = self.counts.packing
        by = self.counts.by
        repartition = partial(deal_out, min_tasks=counts.rows // TASK_ROWS)

        def project_cells(joined_df: DataFrame, *passthrough_columns: str) -> DataFrame:
            return joined_df.selectExpr(
                *passthrough_columns, "test_id", *packing.project("cell_mask"), "n"
            )

        def aggregate_cells(df: DataFrame) -> DataFrame:
            return df.groupBy(*df.columns[:-1]).agg(F.sum("n").alias("n"))

        def apply_block_masks(cells_df: DataFrame) -> DataFrame:
            masks = blocks.select(
                "test_id", "group_mask", "block_masks", "child_mask", "block_sizes"
            )
            return join_lookup(cells_df, masks, ["test_id"]).selectExpr(
                "test_id",
                *(
                    f"coalesce(get(block_sizes, {slot}), 1) AS size{slot}"
                    for slot in range(depth * self.zero_cells)
                ),
                *packing.project("group_mask"),
                *(
                    f"coalesce({packing.isolate(f'get(block_masks, {slot})')}, 0) AS c{slot}"
                    for slot in range(depth)
                ),
                f"{packing.isolate('child_mask')} AS x",
                "n",
            )

        def shuffle_per_test(assignments_df: DataFrame, tests: Measured) -> DataFrame:
            joined_df = join_lookup(
                assignments_df, tests.select(*by, "test_id", "cell_mask"), by
            )
            return repartition(
                apply_block_masks(aggregate_cells(project_cells(joined_df))),
                "test_id",
                *packing.words,
            )

        partition_variables = (
            self._scattering(blocks.metrics["later"]) if blocks.fits_broadcast else []
        )
        if not partition_variables:
            return shuffle_per_test(counts.packed, blocks), None
        shares_shuffle = _is_conditioned_on(partition_variables, col("block"))
        assignments_df = self._parts(partition_variables)
        later = blocks.metrics["later"]
        tests = blocks.where(shares_shuffle).select(
            *by,
            "test_id",
            "cell_mask",
            "block_sizes",
            _conditioned_prefix_length(later),
        )
        with_prefix_df = with_shared_prefix_length(
            assignments_df, packing, later, "part"
        )
        joined_df = join_lookup(
            with_prefix_df.where(col("shared") >= len(partition_variables)), tests, by
        )
        cells_df = project_cells(joined_df.where("shared >= prefix"), "part")
        if counts.rows > get_max_group_rows(assignments_df.sparkSession):
            # Only a group's distinct cells are guaranteed to fit in one task. Aggregating them needs no extra shuffle.
            cells_df = aggregate_cells(cells_df)
        return apply_block_masks(cells_df).union(
            shuffle_per_test(assignments_df, blocks.where(~shares_shuffle))
        ), self._lone(with_prefix_df, tests)

    def _parts(self, partition_variables: Sequence[int]) -> DataFrame:
        """Pack the assignments and repartition by ``part``, a hash of the group keys and ``partition_variables``."""
        counts = self.counts
        partition_key = xxhash64(
            *counts.by,
            *(counts.variables[variable] for variable in partition_variables),
        ).alias("part")
        packed_df = counts.frame.select(
            partition_key,
            *counts.by,
            *map(expr, counts.packing.pack(counts.variables)),
            "n",
        )
        return deal_out(packed_df, "part", min_tasks=counts.rows // TASK_ROWS)

    def _lone(self, with_prefix_df: DataFrame, tests: Measured) -> DataFrame:
        """Count the singleton assignments for each test in ``tests``."""
        # Reference every column to prevent column pruning, so Spark reuses the shuffle written for the cells.
        is_present = least("n", *self.counts.packing.words) >= 0
        prefix_counts_df = with_prefix_df.groupBy(*self.counts.by, "shared").agg(
            count_if(is_present).alias("lone")
        )
        return join_lookup(prefix_counts_df, tests, self.counts.by).where(
            "shared < prefix"
        )

    def _sums_from_rows(
        self, blocks: Measured, depth: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Compute partial sums and singleton counts with one row per cell. Supports any number of groups and tests."""
        cells_df, singletons_df = self._block_cells(blocks, depth)
        group_keys = ["test_id", *self.counts.packing.words]
        # Sorting by a hash first lets Spark resolve nearly every comparison from the sort prefix.
        sorted_df = cells_df.sortWithinPartitions(xxhash64(*group_keys), *group_keys)
        return (
            sorted_df.mapInArrow(
                partial(branch_sums, depth=depth, zero_cells=self.zero_cells),
                SUMS_SCHEMA,
            ),
            singletons_df,
        )

    def _sums_from_arrays(self, blocks: Measured) -> tuple[DataFrame, DataFrame | None]:
        """Compute partial sums and singleton counts for an ungrouped table without creating a row per cell.

        There are few blocks, so they are sent to every task. Blocks that share a shuffle of the assignments build
        their cells after that shuffle; the others shuffle arrays of cells.
        """
        counts = self.counts
        later = blocks.metrics["later"]
        partition_variables = self._scattering(later)
        max_group_rows = get_max_group_rows(counts.frame.sparkSession)
        fits_in_task = bool(partition_variables) and (
            counts.rows <= max_group_rows
            or self._largest_group(tuple(partition_variables)) <= max_group_rows
        )
        shares_shuffle = (
            col("prefix") >= len(partition_variables) if fits_in_task else lit(False)
        )
        tests = blocks.select("*", _conditioned_prefix_length(later))
        planned_tests = (
            tests.frame.withColumn("sharing", shares_shuffle).drop("log").collect()
        )
        partial_sums, singletons_df = [], None
        if bucketed_blocks := [
            Block.of(test, counts.rows) for test in planned_tests if not test.sharing
        ]:
            partial_sums.append(
                compute_bucketed_sums(counts, bucketed_blocks, self.zero_cells)
            )
        if shared_prefix_blocks := [
            (Block.of(test, counts.rows), test.prefix)
            for test in planned_tests
            if test.sharing
        ]:
            with_prefix_df = with_shared_prefix_length(
                self._parts(partition_variables), counts.packing, later, "part"
            )
            partial_sums.append(
                compute_shared_prefix_sums(
                    with_prefix_df.where(col("shared") >= len(partition_variables)),
                    shared_prefix_blocks,
                    self.zero_cells,
                )
            )
            singletons_df = self._lone(
                with_prefix_df,
                tests.where(shares_shuffle).select("test_id", "block_sizes", "prefix"),
            )
        return reduce(DataFrame.union, partial_sums), singletons_df

    def _block_sums(self, state: Measured) -> DataFrame:
        depth = state.metrics["depth"]
        blocks = state.where(_IN_BLOCK_CONDITION)
        sums_df, singletons_df = (
            self._sums_from_rows(blocks, depth)
            if self.counts.by
            else self._sums_from_arrays(blocks)
        )
        if singletons_df is not None:
            sums_df = sums_df.unionByName(self._lone_sums(singletons_df, depth))
        aggregates = (
            expr(
                f"array({', '.join(f'sum(get({name}, {branch}))' for branch in range(2**depth - 1))}) AS {name}"
            )
            for name in self._sums
        )
        return sums_df.groupBy("test_id").agg(*aggregates)

    def _lone_sums(self, singletons_df: DataFrame, depth: int) -> DataFrame:
        """Compute the contribution of the excluded singleton cells to each branch."""
        slots = typed_literal(
            [branch.bit_length() - 1 for branch in range(1, 2**depth)], "array<int>"
        )
        zero_count_sql = (
            "coalesce(get(block_sizes, slot), 1) - 1" if self.zero_cells else "0"
        )
        return singletons_df.withColumn("slots", slots).selectExpr(
            "test_id",
            f"transform(slots, slot -> lone * ({SINGLETON_CHI}D + ({zero_count_sql}) * {SINGLETON_ZERO_CELL_CHI}D)) AS chi",
            f"array_repeat(lone * {PERCENT_SCALE}D, {2**depth - 1}) AS actual_sum",
            f"array_repeat(lone, {2**depth - 1}) AS observed_cells",
            f"transform(slots, slot -> lone * ({zero_count_sql})) AS zero_cells",
        )

    def _single_sums(self, state: Measured) -> DataFrame:
        tests_df = state.frame.where("single").selectExpr(
            *self.counts.by,
            "test_id",
            "child AS x",
            "array_except(given, block) AS set1",
            "given AS set2",
        )
        batch = DependenceTestBatch(self.counts, tests_df)
        sums_df = (
            compute_zero_cell_scores(batch)
            if self.zero_cells
            else compute_chi_square(observed_cells(batch), ["test_id"])
        )
        return sums_df.selectExpr(
            "test_id",
            *(
                f"array(CAST({name} AS {SUM_COLUMN_TYPES[name]})) AS {name}"
                for name in self._sums
            ),
        )


def _is_conditioned_on(variables: Sequence[int], block: Column) -> Column:
    """Return whether all tests in a block condition on ``variables``."""
    return array_size(array_except(lit(variables), array_except("given", block))) == 0


def _conditioned_prefix_length(later: Sequence[int]) -> Column:
    """Return the length of the longest prefix of ``later`` that all tests in a block condition on."""
    conditioning_set = array_except("given", "block")
    is_conditioned = transform(
        typed_literal([*later, -1], "array<int>"),
        lambda variable: array_contains(conditioning_set, variable),
    )
    return (array_position(is_conditioned, False) - 1).alias("prefix")


def _traverse_block(include_cell_counts: bool) -> Column:
    """Traverse the block's tree of scored branches, logging each test and dropping failed candidates."""

    def evaluate_candidate(acc: Column, candidate: Column) -> Column:
        branch, parents = acc["branch"], acc["given"]
        size = (
            domain_size(parents, col("cardinalities"))
            * col("cardinalities")[col("child")]
        )
        score = normalized_score(
            element_at("chi", branch), size, element_at("actual_sum", branch)
        )
        keep_edge = meets_threshold(score, col("threshold"))
        fields = {
            "candidate": candidate,
            "given": parents,
            "score": score,
            "kept": keep_edge,
        }
        for name in _CELL_COUNT_COLUMNS:
            fields[name] = (
                element_at(name, branch)
                if include_cell_counts
                else lit(None).cast("long")
            )
        log_entry = struct(*(value.alias(name) for name, value in fields.items()))
        return struct(
            (2 * branch + keep_edge.cast("int")).alias("branch"),
            when(keep_edge, parents)
            .otherwise(array_remove(parents, candidate))
            .alias("given"),
            concat(acc["log"], array(log_entry)).alias("log"),
        )

    return aggregate(
        "block", struct(lit(1).alias("branch"), "given", "log"), evaluate_candidate
    )


def extract_search_log(
    state: DataFrame, by: Sequence[str] = (), cell_counts: bool = False
) -> DataFrame:
    """Return one ``(*by, search, threshold, child, candidate, given, score, kept)`` row per completed test.

    ``cell_counts`` adds ``observed_cells`` and ``zero_cells``, which are populated only if the search used zero cells.
    """
    log_df = state.select(*by, "search", "threshold", "child", inline("log"))
    return log_df if cell_counts else log_df.drop(*_CELL_COUNT_COLUMNS)


def extract_learned_nodes(
    state: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Convert the final state of a single search to model nodes, with one graph per group."""
    edges_sql = "sort_array(transform(filter(log, test -> test.kept), test -> struct(test.candidate, test.score)))"
    return state.withColumn("edges", expr(edges_sql)).select(
        *by,
        col("child").alias("node_idx"),
        expr("CAST(cardinalities[child] AS INT) AS cardinality"),
        typed_literal(list(names), "array<string>")[col("child")].alias("node_name"),
        col("edges.candidate").alias("parents"),
        col("edges.score").alias("scores"),
    )


def validate_names(names: Sequence[str], counts: CountTable) -> None:
    """Check that there is one name per variable. Cardinalities are computed per variable, so they need no check."""
    if len(names) != counts.width:
        raise ValueError(f"{len(names)} names were given for {counts.width} variables")


def learn_structure(
    counts: CountTable,
    names: Sequence[str],
    threshold: float = EDGE_THRESHOLD,
    zero_cells: bool = False,
) -> DataFrame:
    """Learn one graph per group and return ``(*by, node_idx, cardinality, node_name, parents, scores)``."""
    validate_names(names, counts)
    return extract_learned_nodes(
        BackwardElimination(counts, [SearchConfig(threshold)], zero_cells).run(),
        names,
        counts.by,
    )
