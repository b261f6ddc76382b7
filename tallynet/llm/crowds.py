"""Resolve similarity within a near-duplicate cluster in linear time by comparing each text with the cluster centroid.

The centroid is the set of shingles found in a majority of a small sample of members. If a text lacks ``m`` of the
centroid's ``c`` shingles and has ``e`` others, its *deviation* at threshold ``t`` is ``(m + t * e) / c``. Two texts
share at least ``c - m1 - m2`` of at most ``c + e1 + e2`` shingles, so they are similar if their deviations sum to less
than ``1 - t``. This holds for any centroid: a poor one only leaves more pairs to compare.

An upper bound rules out texts that only share boilerplate. A text's *difference ratio* is the number of its shingles
found in no other clustered text, divided by the number of its remaining shingles. Two texts have a similarity of at
most ``1 / (1 + r1 + r2)``, so they are dissimilar if their ratios sum to more than ``1 / t - 1``.

A page with several versions has few unique shingles. The bound also holds for its *prefix*, the rarest shingles needed
to exceed half of that limit, unless the other text contains one of them. Texts connected through prefixes form a
*prefix group* (the ``family`` column), and two texts with a prefix can be similar only within the same group.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, pmod, xxhash64

from tallynet.llm.blocks import (
    SOURCE_ROW,
    group_bounds,
    map_blocks,
    map_groups,
    get_texts,
)
from tallynet.llm.corpus import ROW_KEY, bloom_join_distinct_texts
from tallynet.llm.minhash import Similarity
from tallynet.llm.words import get_parent_indices
from tallynet.operators.components import connected_components
from tallynet.operators.joins import join_lookup
from tallynet.workspace import Measured, checkpoint, materialize_with_metrics

_CENTROID_SAMPLE_SIZE = 7
_EPSILON = 1e-9


def find_cluster_cores(
    members: Measured, texts: DataFrame, similarity: Similarity, all_linked: bool
) -> Measured:
    """Return the ``members`` (row key, cluster id ``crowd`` and any other columns) in the core of their cluster.

    With ``all_linked``, all texts in a core are pairwise similar. Otherwise the core is larger and only guaranteed
    to be connected: all its texts are similar to the one closest to the centroid.
    """
    sample_keys = members.frame.groupBy(
        "crowd", pmod(xxhash64(ROW_KEY), lit(_CENTROID_SAMPLE_SIZE))
    ).agg(F.min(ROW_KEY).alias(ROW_KEY))
    sample_texts = bloom_join_distinct_texts(
        texts, materialize_with_metrics(sample_keys.select("crowd", ROW_KEY)), ROW_KEY
    )
    centroids = materialize_with_metrics(
        map_groups(
            sample_texts,
            ["crowd"],
            partial(_compute_centroids, similarity),
            "centre BINARY",
            ["crowd"],
        )
    )
    if not centroids.rows:
        return materialize_with_metrics(members.frame.limit(0))
    candidates = materialize_with_metrics(
        join_lookup(members.frame, centroids.frame.select("crowd"), ["crowd"])
    )
    candidate_texts = join_lookup(
        bloom_join_distinct_texts(texts, candidates, ROW_KEY), centroids, ["crowd"]
    )
    columns = members.frame.columns
    deviations = checkpoint(
        map_blocks(
            candidate_texts,
            partial(_compute_deviations, similarity),
            "deviation DOUBLE",
            columns,
        )
    )
    other_deviation = col("deviation")
    if not all_linked:
        deviations = join_lookup(
            deviations,
            deviations.groupBy("crowd").agg(F.min("deviation").alias("closest")),
            ["crowd"],
        )
        other_deviation = col("closest")
    is_core = col("deviation") + other_deviation < 1 - similarity.threshold - _EPSILON
    return materialize_with_metrics(deviations.where(is_core).select(*columns))


def find_dissimilar_texts(
    members: Measured, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node, isolated`` for a pairwise dissimilar subset of ``members``.

    An isolated text is also dissimilar to every member outside that subset.
    """
    member_texts = bloom_join_distinct_texts(
        texts, members.select(ROW_KEY, "node", "size"), ROW_KEY
    )
    shingles = map_blocks(
        member_texts,
        partial(_count_shingle_documents, similarity),
        "shingle LONG, holders LONG",
        ["node", "size"],
    )
    node_aggs = (F.min(name).alias(name) for name in ("node", "size"))
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), *node_aggs
    )
    unique_counts = doc_frequencies.where("holders = 1").groupBy("node", "size").count()
    return unique_counts.where(_exceeds_difference_bound(similarity, 0.5)).select(
        "node", _exceeds_difference_bound(similarity, 1).alias("isolated")
    )


def find_prefix_groups(
    members: Measured, texts: DataFrame, similarity: Similarity, max_doc_frequency: int
) -> DataFrame:
    """Return ``node, has_own_prefix, family`` for the ``members`` with a prefix; ``family`` is null if ungrouped.

    Prefix shingles occur in at most ``max_doc_frequency`` texts. ``has_own_prefix`` means they are all unique to the
    text. Two texts with unique prefixes are dissimilar, even within a group.
    """
    member_texts = bloom_join_distinct_texts(
        texts, members.select(ROW_KEY, "node", "size"), ROW_KEY
    )
    shingle_sets = checkpoint(
        map_blocks(
            member_texts,
            partial(_compute_shingle_sets, similarity),
            "shingles ARRAY<LONG>",
            ["node", "size"],
        )
    )
    shingles = shingle_sets.select("node", "size", explode("shingles").alias("shingle"))
    rare_shingles = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where(col("holders") <= max_doc_frequency)
    )
    postings = checkpoint(join_lookup(shingles, rare_shingles, ["shingle"]))

    running_count = expr("sum(count) OVER (PARTITION BY node ORDER BY holders)")
    cumulative_counts = (
        postings.groupBy("node", "size", "holders")
        .count()
        .withColumn("count", running_count)
    )
    prefixes = materialize_with_metrics(
        cumulative_counts.where(_exceeds_difference_bound(similarity, 0.5))
        .groupBy("node")
        .agg(F.min("holders").alias("reach"))
    )
    shared_postings = postings.where("holders > 1").join(prefixes.hinted, "node")
    min_prefix_node = expr(
        "min(if(holders <= reach, node, NULL)) OVER (PARTITION BY shingle) AS eldest"
    )
    edges = checkpoint(
        shared_postings.select("node", min_prefix_node)
        .where("node <> eldest")
        .distinct()
    )
    components = connected_components(edges).toDF("node", "family")
    groups = components.union(components.select("family", "family")).distinct()
    return prefixes.frame.join(groups, "node", "left").selectExpr(
        "node", "reach = 1 AS has_own_prefix", "family"
    )


def _exceeds_difference_bound(similarity: Similarity, fraction: float) -> Column:
    """Check whether ``count / (size - count)`` exceeds ``fraction`` of a similar pair's difference ratio limit."""
    return col("count") > fraction * (1 / similarity.threshold - 1 + _EPSILON) * (
        col("size") - col("count")
    )


def _compute_shingle_sets(similarity: Similarity, block: pa.RecordBatch) -> dict:
    return {
        "shingles": [
            shingle_set.view(np.int64)
            for shingle_set in similarity.shingle_sets(get_texts(block))
        ]
    }


def _count_shingle_documents(similarity: Similarity, block: pa.RecordBatch) -> dict:
    shingle_sets = similarity.shingle_sets(get_texts(block))
    shingles, first_indices, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_index=True, return_counts=True
    )
    row_indices = get_parent_indices([len(shingle_set) for shingle_set in shingle_sets])
    return {
        SOURCE_ROW: row_indices[first_indices],
        "shingle": shingles.view(np.int64),
        "holders": doc_frequencies,
    }


def centroid_deviation(
    shingles: np.ndarray, centroid: np.ndarray, threshold: float
) -> float:
    """Return a shingle set's deviation from a non-empty centroid; at most ``1 - threshold`` if they are similar."""
    overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
    return (len(centroid) - overlap + threshold * (len(shingles) - overlap)) / len(
        centroid
    )


def _compute_centroids(similarity: Similarity, block: pa.RecordBatch) -> dict:
    """Return the centroids similar to at least two of their sampled texts. Texts sharing only a passage have none."""
    shingle_sets = similarity.shingle_sets(get_texts(block))
    threshold = similarity.threshold
    centroids = {}
    for start, end in pairwise(group_bounds(block, ["crowd"]).tolist()):
        shingles, counts = np.unique(
            np.concatenate(shingle_sets[start:end]), return_counts=True
        )
        centroid = shingles[2 * counts > end - start]
        if (
            len(centroid)
            and sum(
                centroid_deviation(shingle_set, centroid, threshold) <= 1 - threshold
                for shingle_set in shingle_sets[start:end]
            )
            >= 2
        ):
            centroids[start] = centroid.tobytes()
    return {SOURCE_ROW: list(centroids), "centre": list(centroids.values())}


def _compute_deviations(similarity: Similarity, block: pa.RecordBatch) -> dict:
    centroids = (
        np.frombuffer(buffer, np.uint64) for buffer in block["centre"].to_pylist()
    )
    shingle_sets = similarity.shingle_sets(get_texts(block))
    return {
        "deviation": [
            centroid_deviation(shingle_set, centroid, similarity.threshold)
            for shingle_set, centroid in zip(shingle_sets, centroids)
        ]
    }
