"""Naive Bayes with Laplace (add-one) smoothing: the target is the only parent of every feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, exp, explode, expr, posexplode

from tallynet.functions.constants import typed_literal
from tallynet.operators.counts import CountTable, cardinalities
from tallynet.operators.joins import cross_join_items, join_lookup
from tallynet.operators.structure import validate_names
from tallynet.workspace import checkpoint, deal_out

# The class prior is stored as a pseudo-feature present in every row, so a single join fetches all terms.
_PRIOR_INDEX = -1


def build_star_graph(counts: CountTable, names: Sequence[str]) -> DataFrame:
    """Build model nodes with an unscored edge from the target to each feature."""
    validate_names(names, counts)
    target_idx = counts.width - 1
    return (
        cardinalities(counts)
        .select(*counts.by, posexplode("cardinalities").alias("node_idx", "size"))
        .select(
            *counts.by,
            "node_idx",
            col("size").cast("int").alias("cardinality"),
            typed_literal(list(names), "array<string>")[col("node_idx")].alias(
                "node_name"
            ),
            expr(f"array_remove(array({target_idx}), node_idx) AS parents"),
        )
        .withColumn("scores", expr("transform(parents, parent -> 0D)"))
    )


def compute_class_weights(
    features_df: DataFrame, cpt_df: DataFrame, feature_indices: Sequence[int]
) -> DataFrame:
    """Return ``(features, target, weight)`` for distinct feature vectors, using a star graph's conditional tables.

    Only the features at ``feature_indices`` are used. The weight of a class observed ``t`` times is ``t`` times the
    product of ``(m + 1) / (t + c)``, where ``m`` is the number of its rows with the feature's code and ``c`` is the
    feature's cardinality. The denominators are folded into the class prior, so only codes observed with the class
    need a table entry. Weights are relative to the largest class weight to prevent underflow in long products.
    """
    feature_counts_df = cpt_df.where(col("node_idx").isin(*feature_indices))
    class_counts_df = cpt_df.where("array_size(parent_values) = 0").selectExpr(
        "code AS target", "n"
    )
    priors_df = (
        cross_join_items(
            class_counts_df,
            feature_counts_df.groupBy("node_idx").agg(
                count_distinct("code").alias("codes")
            ),
        )
        .groupBy("target", "n")
        .agg(expr("ln(n) - sum(ln(n + codes)) AS term"))
        .selectExpr(f"{_PRIOR_INDEX} AS node_idx", "0 AS code", "target", "term")
    )
    terms_df = feature_counts_df.selectExpr(
        "node_idx", "code", "parent_values[0] AS target", "ln(n + 1) AS term"
    ).unionByName(priors_df)

    exploded_df = (
        deal_out(checkpoint(features_df), "features")
        .withColumn(
            "node_idx",
            explode(typed_literal([_PRIOR_INDEX, *feature_indices], "array<int>")),
        )
        .withColumn(
            "code", expr(f"if(node_idx = {_PRIOR_INDEX}, 0, features[node_idx])")
        )
    )
    matched_df = join_lookup(exploded_df, terms_df, ["node_idx", "code"])
    log_weights_df = matched_df.groupBy("features", "target").agg(
        F.sum("term").alias("log_weight")
    )
    max_log_weight = F.max("log_weight").over(Window.partitionBy("features"))
    return log_weights_df.select(
        "features", "target", exp(col("log_weight") - max_log_weight).alias("weight")
    )
