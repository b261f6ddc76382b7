"""Near-duplicate detection by an n-gram Jaccard self-join, with Bayesian candidate pruning.

1. Texts with identical shingle sets are deduplicated into one *node*.
2. Nodes whose MinHash signatures match in a band share an LSH bucket. Buckets with the same minimum node form a group,
   so similar nodes are compared once rather than once per band. Each group is split into blocks of bounded size, and
   each pair of blocks is a *tile*.
3. A tile receives only signatures, and prunes each candidate as soon as it is unlikely to reach the threshold. A pair
   that appears in several tiles is owned by the tile of its first matching band.
4. Shingles are sent to a tile only for nodes with a remaining candidate pair, and those pairs are verified exactly.

Pairs are stored only as bitmaps within a tile. Each tile emits a link count and one spanning edge per node.

A group that spans several blocks is a *large cluster* (the ``crowd`` column). Pairs in its core (see
:mod:`tallynet.llm.crowds`) are verified in bulk and skip tiling, and so do pairs of texts with too much unique content
to be similar. Versions of pages built from one template are compared only within their prefix group (``family``). The
cost of a large cluster grows with its size times the number of members that none of these shortcuts resolve.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallynet.llm.blocks import (
    SOURCE_ROW,
    group_bounds,
    map_blocks,
    map_groups,
    get_texts,
)
from tallynet.llm.corpus import (
    ROW_KEY,
    keeps_all_columns,
    bloom_anti_join,
    bloom_join_distinct_texts,
    with_row_key,
)
from tallynet.llm.crowds import (
    find_cluster_cores,
    find_prefix_groups,
    find_dissimilar_texts,
)
from tallynet.llm.minhash import Similarity
from tallynet.llm.words import mix_hash64
from tallynet.operators.components import connected_components
from tallynet.operators.joins import join_lookup
from tallynet.workspace import (
    Measured,
    checkpoint,
    materialize_with_metrics,
    ensure_min_partitions,
)

_TILE_KEYS = ["anchor", "low_block", "high_block"]
_DIGEST_COLUMNS = ["digest", "second_digest"]
_BLOCK_SHINGLES = 1 << 19
_NO_CORE = -1
# Mutually dissimilar texts need no comparison with each other, so tiling treats them as an extra core.
_DISSIMILAR_CORE = -2
# Up to this many blocks of unresolved texts, direct comparison is faster than building prefix groups.
_SMALL_GROUP_BLOCKS = 4


def similarity_join(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, is_representative`` for every document.

    Texts are lowercased and split on ASCII whitespace. ``n_links`` counts all other documents similar to this one,
    including exact duplicates. A class is a connected component, identified by its representative: the document with
    the smallest id. Blocks hold about ``block_size`` nodes, which affects the plan but not the result.

    Null and blank texts match nothing. Texts are never truncated. Repeated rows count as duplicates of each other and
    get the same result; null ids sort first. Other columns are ignored, and empty input gives empty output.
    """
    return _find_duplicate_classes(
        docs, similarity, block_size, count_links=True
    ).select(
        f"{ROW_KEY}.doc_id",
        col("root.doc_id").alias("class_id"),
        "n_links",
        (col("root") == col(ROW_KEY)).alias("is_representative"),
    )


@keeps_all_columns
def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 256
) -> DataFrame:
    """Keep one representative row per :func:`similarity_join` class, with all its columns."""
    classes = _find_duplicate_classes(docs, similarity, block_size, count_links=False)
    representative_counts = classes.groupBy(ROW_KEY).agg(
        count_if(col("root") == col(ROW_KEY)).alias("_times_chosen")
    )
    duplicate_keys = materialize_with_metrics(
        representative_counts.where("_times_chosen <> 1"),
        repeated=count_if(col("_times_chosen") > 1),
    )
    keyed_docs = with_row_key(docs)
    deduplicated = bloom_anti_join(keyed_docs, duplicate_keys, ROW_KEY).drop(ROW_KEY)
    if duplicate_keys.metrics["repeated"]:
        deduplicated = deduplicated.union(
            bloom_join_distinct_texts(
                keyed_docs,
                duplicate_keys.where("_times_chosen > 1").select(ROW_KEY),
                ROW_KEY,
            ).drop(ROW_KEY)
        )
    return deduplicated


def _find_duplicate_classes(
    docs: DataFrame, similarity: Similarity, block_size: int, count_links: bool
) -> DataFrame:
    """Return each document's row key, ``root`` and ``n_links`` (an upper bound unless ``count_links`` is set)."""
    texts = with_row_key(ensure_min_partitions(docs.select("doc_id", "text"))).select(
        ROW_KEY, "text"
    )
    schema = "size LONG, digest LONG, second_digest LONG, signature BINARY"
    sketches = checkpoint(
        map_blocks(
            texts,
            partial(_compute_signatures, similarity),
            schema,
            keep=[ROW_KEY],
            block_bytes=1 << 19,
        )
    )
    by_digest = sketches.where("size > 0").groupBy(*_DIGEST_COLUMNS, "size")
    nodes = materialize_with_metrics(
        by_digest.agg(
            F.min(ROW_KEY).alias(ROW_KEY),
            F.min("signature").alias("signature"),
            count("*").alias("copies"),
        ).select("*", monotonically_increasing_id().alias("node"))
    )
    links = checkpoint(_find_links(nodes, texts, similarity, block_size, count_links))

    roots = connected_components(links.select(ROW_KEY, "least")).toDF(ROW_KEY, "root")
    node_records = (
        links.select(ROW_KEY, "links")
        .unionByName(roots, True)
        .unionByName(nodes.frame, True)
    )
    per_node = node_records.groupBy(ROW_KEY).agg(
        *(F.max(name).alias(name) for name in _DIGEST_COLUMNS),
        coalesce(F.min("root"), col(ROW_KEY)).alias("root"),
        expr("coalesce(sum(links), 0) + sum(copies) - 1 AS n_links"),
    )
    linked_nodes = materialize_with_metrics(per_node.where("n_links > 0").drop(ROW_KEY))
    return sketches.join(linked_nodes.hinted, _DIGEST_COLUMNS, "left").select(
        ROW_KEY,
        coalesce("root", ROW_KEY).alias("root"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_signatures(similarity: Similarity, block: pa.RecordBatch) -> dict:
    shingle_sets = similarity.shingle_sets(get_texts(block))
    sizes = np.array([len(s) for s in shingle_sets])
    shingles = np.concatenate(
        [s if len(s) else np.zeros(1, np.uint64) for s in shingle_sets]
    )
    starts = np.cumsum(np.maximum(sizes, 1)) - np.maximum(sizes, 1)
    return {
        "size": sizes,
        "digest": np.add.reduceat(shingles, starts).view(np.int64),
        "second_digest": np.add.reduceat(mix_hash64(shingles), starts).view(np.int64),
        "signature": [row.tobytes() for row in similarity.signatures(shingles, starts)],
    }


def _find_links(
    nodes: Measured,
    texts: DataFrame,
    similarity: Similarity,
    block_size: int,
    count_links: bool,
) -> DataFrame:
    """Return each node's linked document count (``links``) and minimum connected node (``least``) per tile or core."""
    members = checkpoint(_assign_groups(nodes, similarity))
    group_sizes = members.groupBy("anchor").agg(
        count("*").alias("nodes"), _count_blocks(block_size)
    )
    large_clusters = materialize_with_metrics(group_sizes.where("load > 1"))
    if not large_clusters.rows:
        single_tile = dict.fromkeys(("block", "other"), lit(0))
        return _compared(
            members.withColumns({**single_tile, "core": lit(_NO_CORE)}),
            nodes,
            texts,
            similarity,
        )

    largest_cluster = F.max(struct("nodes", "anchor"))["anchor"].alias("crowd")
    assignments = (
        join_lookup(members, large_clusters, ["anchor"])
        .groupBy("node")
        .agg(largest_cluster)
    )
    cluster_nodes = materialize_with_metrics(
        assignments.join(nodes.select("node", ROW_KEY, "copies", "size").hinted, "node")
    )
    cores = find_cluster_cores(cluster_nodes, texts, similarity, all_linked=count_links)
    core_totals = cores.frame.groupBy("crowd").agg(
        F.sum("copies").alias("total"), F.min(ROW_KEY).alias("least")
    )
    core_links = join_lookup(cores.frame, core_totals, ["crowd"]).select(
        ROW_KEY, expr("total - copies AS links"), "least"
    )
    labelled = members.join(
        cores.select("node", col("crowd").alias("core")).hinted, "node", "left"
    )
    if cluster_nodes.rows - cores.rows > block_size:
        labelled = join_lookup(
            labelled, large_clusters.select("anchor", "load"), ["anchor"], "left"
        )
        dissimilar = materialize_with_metrics(
            find_dissimilar_texts(cluster_nodes, texts, similarity)
        )
        labelled = (
            labelled.join(dissimilar.hinted, "node", "left")
            .where("load IS NULL OR isolated IS NOT TRUE")
            .withColumn(
                "core",
                expr(f"coalesce(core, if(isolated IS NULL, NULL, {_DISSIMILAR_CORE}))"),
            )
        )
        non_core = cluster_nodes.frame.join(cores.hinted, "node", "left_anti").join(
            dissimilar.hinted, "node", "left"
        )
        unresolved = (
            non_core.where("isolated IS NULL")
            .groupBy("crowd")
            .agg(_count_blocks(block_size))
        )
        if not unresolved.where(col("load") > _SMALL_GROUP_BLOCKS).isEmpty():
            families = find_prefix_groups(
                materialize_with_metrics(non_core.where("isolated IS NOT TRUE")),
                texts,
                similarity,
                block_size,
            )
            labelled = _by_family(labelled, materialize_with_metrics(families))
    tiles = _assign_tiles(
        checkpoint(
            labelled.select(*members.columns, "core").fillna(_NO_CORE, ["core"])
        ),
        block_size,
    )
    return _compared(tiles, nodes, texts, similarity).unionByName(core_links)


def _by_family(members: DataFrame, families: Measured) -> DataFrame:
    """Mark large-cluster texts that have a prefix as dissimilar, and add them to a separate group per ``family``."""
    joined = members.join(families.hinted, "node", "left")
    should_regroup = expr("load IS NOT NULL AND has_own_prefix IS NOT NULL")
    relabelled = joined.withColumn(
        "core", when(should_regroup, _DISSIMILAR_CORE).otherwise(col("core"))
    )
    family_columns = {
        "anchor": xxhash64("anchor", "family"),
        "core": when(col("has_own_prefix"), _DISSIMILAR_CORE),
    }
    return relabelled.unionByName(
        joined.where(should_regroup & col("family").isNotNull()).withColumns(
            family_columns
        )
    )


def _assign_groups(nodes: Measured, similarity: Similarity) -> DataFrame:
    """Assign each node that shares an LSH bucket to its groups. ``bands`` is a bitmask of its buckets in the group."""
    width = 2 * similarity.band_rows
    band = explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    entries = nodes.frame.select("node", "size", "signature", band).select(
        "node",
        "size",
        "band",
        expr(
            f"xxhash64(band, substring(signature, band * {width} + 1, {width})) AS bucket"
        ),
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("nodes")
    )
    shared_buckets = materialize_with_metrics(
        bucket_sizes.where("nodes > 1").drop("nodes")
    )
    band_mask = expr("bit_or(shiftleft(1L, band)) AS bands")
    return (
        entries.join(shared_buckets.hinted, "bucket")
        .groupBy("anchor", "node", "size")
        .agg(band_mask)
    )


def _count_blocks(block_size: int) -> Column:
    """Return an aggregate expression for the fractional number of blocks the nodes fill."""
    return greatest(count("*") / block_size, F.sum("size") / _BLOCK_SHINGLES).alias(
        "load"
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each member to a ``block`` and replicate it for every ``other`` block it must be compared with.

    A group's largest core fills the inner blocks, which are numbered after the outer ones and compared only with those.
    """
    core_loads = members.groupBy("anchor", "core").agg(_count_blocks(block_size))
    largest_core = F.max(when(col("core") != _NO_CORE, struct("load", "core"))).alias(
        "main"
    )
    groups = core_loads.groupBy("anchor").agg(largest_core, F.sum("load").alias("load"))
    block_counts = groups.where("load > 1").selectExpr(
        "anchor",
        "main.core AS main",
        "ceil(main.load) AS n_inner",
        "ceil(load - coalesce(main.load, 0)) AS n_outer",
    )
    joined = join_lookup(members, block_counts, ["anchor"], "left").fillna(
        {"n_inner": 0, "n_outer": 1}
    )
    return joined.where("n_outer > 0").selectExpr(
        *members.columns,
        "if(core = main, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer)) AS block",
        "explode(sequence(0L, n_outer + if(core = main, 0, n_inner) - 1)) AS other",
    )


def _compared(
    tiles: DataFrame, nodes: Measured, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find the links in each tile by pruning its candidate pairs and verifying the rest."""
    tile_signatures = (
        tiles.join(nodes.select("node", ROW_KEY, "copies", "signature").hinted, "node")
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(*_TILE_KEYS, "block", "bands", "core", ROW_KEY, "copies", "signature")
    )
    keep_columns = [*_TILE_KEYS, ROW_KEY, "copies"]
    candidates = checkpoint(
        map_groups(
            tile_signatures,
            _TILE_KEYS,
            partial(_prune_candidates, similarity),
            "partners BINARY",
            keep_columns,
            [ROW_KEY],
        )
    )
    candidate_texts = bloom_join_distinct_texts(
        texts, materialize_with_metrics(candidates.select(ROW_KEY).distinct()), ROW_KEY
    )
    shingles = map_blocks(
        candidate_texts,
        partial(_serialize_shingles, similarity),
        "shingles BINARY",
        keep=[ROW_KEY],
    )
    schema = f"links LONG, least {texts.schema[ROW_KEY].dataType.simpleString()}"
    with_shingles = candidates.join(shingles.hint("merge"), ROW_KEY)
    return map_groups(
        with_shingles,
        _TILE_KEYS,
        partial(_verify_candidates, similarity),
        schema,
        [ROW_KEY],
        [ROW_KEY],
    ).where("links > 0")


def _prune_candidates(similarity: Similarity, block: pa.RecordBatch) -> dict:
    """Return the nodes left after pruning, each with a bitmap of its partners among its tile's remaining nodes."""
    signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), "<u2").reshape(
        block.num_rows, -1
    )
    bands, block_ids, low, high = (
        block[name].to_numpy() for name in ("bands", "block", "low_block", "high_block")
    )
    core = block["core"].to_numpy()
    rows = []
    partners = []
    for start, end in pairwise(group_bounds(block, _TILE_KEYS)):
        common_bands = bands[start:end, None] & bands[start:end]
        in_tile = (block_ids[start:end, None] != block_ids[start:end]) | (
            low[start] == high[start]
        )
        unresolved = (core[start:end, None] != core[start:end]) | (
            core[start:end] == _NO_CORE
        )
        candidates = np.nonzero(np.triu(in_tile & unresolved & (common_bands != 0), 1))
        left, right, band_masks = similarity.prune(signatures[start:end], *candidates)
        owned_by_tile = (band_masks & -band_masks & common_bands[left, right]) != 0
        paired_rows, inverse = np.unique(
            [left[owned_by_tile], right[owned_by_tile]], return_inverse=True
        )
        adjacency = np.zeros((len(paired_rows), len(paired_rows)), bool)
        adjacency[tuple(inverse.reshape(2, -1))] = True
        rows += (start + paired_rows).tolist()
        partners += [bits.tobytes() for bits in np.packbits(adjacency, axis=1)]
    return {SOURCE_ROW: rows, "partners": partners}


def _serialize_shingles(similarity: Similarity, block: pa.RecordBatch) -> dict:
    return {
        "shingles": [
            shingle_set.tobytes()
            for shingle_set in similarity.shingle_sets(get_texts(block))
        ]
    }


def _verify_candidates(similarity: Similarity, block: pa.RecordBatch) -> dict:
    shingle_sets = [
        np.frombuffer(buffer, np.uint64) for buffer in block["shingles"].to_pylist()
    ]
    partners = block["partners"].to_pylist()
    copies = block["copies"].to_numpy()
    link_counts = np.zeros(block.num_rows, np.int64)
    roots = np.arange(block.num_rows)
    for start, end in pairwise(group_bounds(block, _TILE_KEYS)):
        bits = np.frombuffer(b"".join(partners[start:end]), np.uint8).reshape(
            end - start, -1
        )
        left, right = np.nonzero(np.unpackbits(bits, axis=1))
        similar = similarity.reaches_threshold(shingle_sets[start:end], left, right)
        src = start + np.append(left[similar], right[similar])
        dst = start + np.append(right[similar], left[similar])
        np.add.at(link_counts, src, copies[dst])
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[roots[dst]])
    return {"links": link_counts, "least": block[ROW_KEY].take(roots)}
