"""Compare the periods of a count table that is grouped by ``dt``."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, inline, when

from tallynet.functions.constants import typed_literal
from tallynet.operators.counts import CountTable
from tallynet.operators.graph import prune_edges
from tallynet.operators.joins import join_lookup
from tallynet.operators.network import compute_family_counts
from tallynet.workspace import checkpoint


def list_periods(df: DataFrame) -> list[str]:
    """Collect the distinct ``dt`` values in ascending order. Each is a partition directory, so there are few."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())


def compute_drift(counts: CountTable, nodes: DataFrame) -> DataFrame:
    """Return ``(dt, previous_dt, node_idx, marginal_drift, conditional_drift)`` using total variation distance.

    Conditional drift is averaged over the parent values that occur in both periods, weighted by their row counts
    in the later period. Marginal drift is the same metric without conditioning on the node's parents.
    """
    periods = list_periods(counts.frame)
    pairs_by_period = {period: [] for period in periods}
    for earlier, later in pairwise(periods):
        pairs_by_period[earlier].append({"earlier": earlier, "later": later})
        pairs_by_period[later].append({"earlier": earlier, "later": later})
    period_pairs = typed_literal(
        pairs_by_period, "map<string, array<struct<earlier: string, later: string>>>"
    )[col("dt")]

    families = nodes.selectExpr(
        "node_idx", "parents", "explode(array(true, false)) AS conditional"
    ).withColumn("parents", expr("if(conditional, parents, array())"))
    context_keys = ["later", "earlier", "node_idx", "conditional", "parent_values"]
    context_window = Window.partitionBy(*context_keys)
    drift_terms = (
        compute_family_counts(counts, families, ["conditional"])
        .select("*", inline(period_pairs))
        .groupBy(*context_keys, "code")
        .agg(
            expr("sum(if(dt = earlier, n, 0)) AS old"),
            expr("sum(if(dt = later, n, 0)) AS new"),
        )
        .withColumns(
            {
                "old_total": F.sum("old").over(context_window),
                "new_total": F.sum("new").over(context_window),
            }
        )
        .where("old_total > 0 AND new_total > 0")
        .withColumn(
            "moved", expr("new_total * abs(new / new_total - old / old_total) / 2")
        )
    )
    return drift_terms.groupBy(
        col("later").alias("dt"), col("earlier").alias("previous_dt"), "node_idx"
    ).agg(
        expr(
            "sum(moved) FILTER (WHERE NOT conditional) / sum(new) FILTER (WHERE NOT conditional) AS marginal_drift"
        ),
        expr(
            "sum(moved) FILTER (WHERE conditional) / sum(new) FILTER (WHERE conditional) AS conditional_drift"
        ),
    )


def cross_validate(
    counts: CountTable, nodes: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Return ``(threshold, dt, edges, test_rows, mean_log_likelihood)`` with each period held out in turn.

    A fold's training counts are the totals minus its held-out counts, so all folds come from one aggregation.
    Families that are identical across thresholds are counted once. The probability tables use add-one smoothing.
    """
    candidates = nodes.withColumn(
        "threshold", explode(typed_literal(sorted(set(thresholds)), "array<double>"))
    )
    pruned = prune_edges(candidates, col("threshold")).selectExpr(
        "threshold", "int(node_idx) AS node_idx", "parents AS family"
    )
    families = pruned.select(
        "node_idx", "family", col("family").alias("parents")
    ).distinct()

    context_keys = ["node_idx", "family", "parent_values"]
    cells = checkpoint(compute_family_counts(counts, families, ["family"]))
    cardinalities = cells.groupBy("node_idx").agg(count_distinct("code").alias("codes"))
    context_total, fold_total, code_total = (
        F.sum("n").over(Window.partitionBy(*context_keys, *extra_keys))
        for extra_keys in ([], ["dt"], ["code"])
    )
    train_counts = cells.withColumns(
        {"support": context_total - fold_total, "hits": code_total - col("n")}
    )
    log_likelihoods = (
        join_lookup(train_counts, cardinalities, ["node_idx"])
        .groupBy("node_idx", "family", "dt")
        .agg(
            F.sum("n").alias("rows"),
            expr("sum(n * ln((hits + 1) / (support + codes))) AS log_likelihood"),
        )
    )
    return (
        log_likelihoods.join(pruned, ["node_idx", "family"])
        .groupBy("threshold", "dt")
        .agg(
            expr("int(sum(array_size(family))) AS edges"),
            F.max("rows").alias("test_rows"),
            expr("sum(log_likelihood) / max(rows) AS mean_log_likelihood"),
        )
    )


def score_on_later_period(
    counts: CountTable, nodes: DataFrame, train_period: str, test_period: str
) -> DataFrame:
    """Return ``(model_id, edges, fit)``, where ``fit`` is the graph's mean log likelihood on ``test_period``.

    The probability tables are fitted on ``train_period``, with add-one smoothing over the codes in either period.
    """
    train_count, test_count = (
        F.sum(when(col("dt") == period, col("n")).otherwise(0))
        for period in (train_period, test_period)
    )
    node_keys = ["model_id", "node_idx"]
    cells = checkpoint(
        compute_family_counts(
            counts.where(col("dt").isin(train_period, test_period)), nodes, ["model_id"]
        )
        .groupBy(*node_keys, "parent_values", "code")
        .agg(train_count.alias("trained"), test_count.alias("judged"))
    )
    return (
        join_lookup(
            cells,
            cells.groupBy(*node_keys).agg(count_distinct("code").alias("codes")),
            node_keys,
        )
        .withColumn(
            "context",
            F.sum("trained").over(Window.partitionBy(*node_keys, "parent_values")),
        )
        .groupBy(*node_keys)
        .agg(
            expr("max(array_size(parent_values)) AS edges"),
            expr(
                "sum(judged * ln((trained + 1) / (context + codes))) / sum(judged) AS fit"
            ),
        )
        .groupBy("model_id")
        .agg(F.sum("edges").cast("int").alias("edges"), F.sum("fit").alias("fit"))
    )
