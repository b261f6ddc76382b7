"""Log likelihood and BIC scoring for families and graphs. A *family* is a node together with one parent set.

With ``H(S)`` the sum of ``n ln n`` over the value combinations of the variables ``S``, a family's log likelihood is
``H(parents and node) - H(parents)``. ``H`` is computed once per subset, and only for subsets required by a family.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations, count
from math import comb, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, expr, inline

from tallynet.functions.constants import typed_literal
from tallynet.functions.statistics import domain_size, exact_domain_size
from tallynet.operators.counts import CountTable, cardinalities
from tallynet.operators.graph import collect_parent_lists
from tallynet.operators.joins import join_lookup
from tallynet.workspace import Measured, materialize_with_metrics, scratch_table

AGGREGATION_STAGES = 3
FAMILIES_IN_FIRST_PASS = 1024
TIE_TOLERANCE = 1e-12

# Decimal sums are independent of row order, so equivalent families get identical scores.
_EXACT_DECIMAL_TYPE = "decimal(38,18)"


def sum_n_log_n_by_subset(counts: CountTable, masks: Measured) -> DataFrame:
    """Return ``(mask, n_log_n)`` for each variable subset, identified by its packed ``mask``.

    Aggregation runs in stages to avoid replicating every assignment once per subset. Each stage retains or
    marginalizes a third of the variables. Subsets that match on the variables processed so far share rows,
    which are aggregated before the next join fans them out.
    """
    packing = counts.packing
    mask_cols = [f"kept_{word}" for word in packing.words]

    def build_mask_exprs(pending_vars: Sequence[int], prefix: str) -> list[str]:
        return [
            f"mask[{i}] | {bits}L AS {prefix}{mask_cols[i]}"
            for i, bits in enumerate(packing.mask_of(pending_vars))
        ]

    vars_by_range_desc = sorted(
        range(counts.width), key=lambda variable: -len(counts.ranges[variable])
    )
    cells_df = counts.packed
    vars_per_stage = -(-counts.width // AGGREGATION_STAGES)
    for start in range(0, counts.width, vars_per_stage):
        join_key_exprs = (
            build_mask_exprs(vars_by_range_desc[start:], "") if start else []
        )
        stage_masks_df = masks.frame.selectExpr(
            *join_key_exprs,
            *build_mask_exprs(vars_by_range_desc[start + vars_per_stage :], "next_"),
        )
        masked_word_exprs = (
            f"{word} & next_{key} AS {word}"
            for word, key in zip(packing.words, mask_cols)
        )
        cells_df = (
            join_lookup(
                cells_df,
                replace(masks, frame=stage_masks_df.distinct()),
                mask_cols if start else [],
            )
            .selectExpr(
                *(f"next_{key} AS {key}" for key in mask_cols), *masked_word_exprs, "n"
            )
            .groupBy(*mask_cols, *packing.words)
            .agg(F.sum("n").alias("n"))
        )
    grouped_by_mask = (
        cells_df.groupBy(*mask_cols, "n")
        .count()
        .groupBy(array(*mask_cols).alias("mask"))
    )
    return grouped_by_mask.agg(
        expr(f"sum(CAST(count * n * ln(n) AS {_EXACT_DECIMAL_TYPE})) AS n_log_n")
    )


class FamilyScorer:
    """Scores ``(node_idx, parents)`` rows against an ungrouped count table with any number of variables."""

    def __init__(self, counts: CountTable):
        if counts.by:
            raise ValueError("families are scored against an ungrouped count table")
        self.counts = counts
        self.sizes = typed_literal(
            cardinalities(counts).first().cardinalities, "array<long>"
        )

    def free_codes(self) -> Column:
        return self.sizes[col("node_idx")] - 1

    def penalty(self) -> Column:
        return (
            self.free_codes()
            * domain_size(col("parents"), self.sizes)
            * log(max(self.counts.total, 1))
            / 2
        )

    def scores(self, families_df: DataFrame) -> DataFrame:
        """Return each family with its ``log_likelihood`` and ``bic``."""
        mask = self.counts.packing.mask
        subsets_expr = f"stack(2, {mask('array_append(parents, node_idx)')}, true, {mask('parents')}, false) AS (mask, whole)"
        terms = materialize_with_metrics(
            families_df.selectExpr("node_idx", "parents", subsets_expr)
        )
        return (
            join_lookup(sum_n_log_n_by_subset(self.counts, terms), terms, ["mask"])
            .groupBy("node_idx", "parents")
            .agg(expr("double(sum(if(whole, n_log_n, -n_log_n))) AS log_likelihood"))
            .withColumn("bic", col("log_likelihood") - self.penalty())
        )


def find_best_parent_sets(counts: CountTable) -> DataFrame:
    """Return ``(node_idx, parents, bic)`` with each node's best parent set among the lower-indexed variables.

    Ties are broken by fewest parents, then by lowest indices. The search is exact and proceeds by parent set size.
    A log likelihood is at most 0, so a set whose penalty alone is worse than the node's best score so far is
    pruned along with all its supersets (de Campos and Ji, 2011).
    """
    scorer = FamilyScorer(counts)
    num_vars = counts.width
    num_initial_levels = next(
        k
        for k in count(1)
        if k == num_vars or comb(num_vars, k + 1) > FAMILIES_IN_FIRST_PASS
    )
    initial_families = [
        {"node_idx": node, "parents": parents}
        for num_parents in range(num_initial_levels)
        for *parents, node in combinations(range(num_vars), num_parents + 1)
    ]
    families_literal = typed_literal(
        initial_families, "array<struct<node_idx: int, parents: array<int>>>"
    )
    scores_df = scorer.scores(
        counts.frame.sparkSession.range(1, numPartitions=1).select(
            inline(families_literal)
        )
    )
    for num_parents in count(num_initial_levels):
        materialized = materialize_with_metrics(scores_df, scratch_table)
        best_scores = replace(
            materialized,
            frame=materialized.frame.groupBy("node_idx").agg(
                F.max("bic").alias("best")
            ),
        )
        with_best_df = join_lookup(materialized.frame, best_scores, ["node_idx"])
        best_families_df = with_best_df.where(
            f"best - bic <= {TIE_TOLERANCE}D * abs(best)"
        ).drop("best")
        candidates_df = _extend_parent_sets(
            with_best_df.where(array_size("parents") == num_parents - 1), scorer
        )
        if num_parents >= num_vars or candidates_df.isEmpty():
            tie_breaker = expr(
                "min(struct(array_size(parents), parents, bic)) AS winner"
            )
            return (
                best_families_df.groupBy("node_idx")
                .agg(tie_breaker)
                .select("node_idx", "winner.parents", "winner.bic")
            )
        scores_df = scorer.scores(candidates_df).unionByName(best_families_df)


def _extend_parent_sets(families_df: DataFrame, scorer: FamilyScorer) -> DataFrame:
    """Extend each parent set by one variable, pruning candidates that cannot improve on the best score.

    Each set is generated once, from the subset without its highest index. Constant variables are skipped
    because they never improve the score.
    """
    return (
        families_df.withColumn(
            "added",
            expr("explode(sequence(coalesce(array_max(parents), -1) + 1, node_idx))"),
        )
        .where((col("added") < col("node_idx")) & (scorer.sizes[col("added")] > 1))
        .withColumn("parents", expr("array_append(parents, added)"))
        .where(-scorer.penalty() > col("best"))
    )


def score_models(counts: CountTable, nodes: DataFrame) -> DataFrame:
    """Return ``(model_id, log_likelihood, parameters, bic)`` for models whose nodes are the count table's variables.

    ``parameters`` is an exact decimal, or null if it exceeds 38 digits. This overflow does not affect the score.
    """
    scorer = FamilyScorer(counts)
    families_df = scratch_table(
        collect_parent_lists(nodes, counts.width).selectExpr(
            "model_id", "posexplode(parents) AS (node_idx, parents)"
        )
    )
    scores_df = scorer.scores(families_df.drop("model_id").distinct())
    num_parameters = exact_domain_size(
        col("parents"), scorer.sizes, scorer.free_codes()
    )
    return (
        join_lookup(
            families_df,
            scores_df.withColumn("parameters", num_parameters),
            ["node_idx", "parents"],
        )
        .groupBy("model_id")
        .agg(
            expr(
                f"double(sum(CAST(log_likelihood AS {_EXACT_DECIMAL_TYPE}))) AS log_likelihood"
            ),
            expr(
                "if(every(parameters IS NOT NULL), try_sum(parameters), NULL) AS parameters"
            ),
            expr(
                "aggregate(sort_array(collect_list(bic)), 0D, (total, each) -> total + each) AS bic"
            ),
        )
    )
