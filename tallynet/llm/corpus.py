"""Corpus table access, and the row key and join helpers used to match results back to documents."""

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    struct,
    xxhash64,
)

from tallynet.sources.tables import FolderTableSource
from tallynet.workspace import Measured, broadcast_limit

ROW_KEY = "_tallynet_row"
_KEYS_PER_FILTER_ROW = 4
_FILTER_ROW_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return FolderTableSource(spark, data_dir).required(name)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add :data:`ROW_KEY`, a non-null struct of the id and text hash that distinguishes texts sharing an id."""
    return docs.withColumn(
        ROW_KEY, struct("doc_id", xxhash64("text").alias("text_hash"))
    )


def keeps_all_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a pass-through operator to temporarily rename input columns that could collide with internal ones."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        temp_names = {
            name: uuid.uuid4().hex
            for name in docs.columns
            if name.lower().startswith("_tallynet_")
        }
        result = operator(docs.withColumnsRenamed(temp_names), *args, **kwargs)
        return result.withColumnsRenamed(
            {temp_name: name for name, temp_name in temp_names.items()}
        )

    return wrapper


def join_distinct_texts(texts: DataFrame, lookup: Measured, key: str) -> DataFrame:
    """Join ``lookup`` to the texts, deduplicated on the join key.

    If the lookup can be broadcast, join first so that only matching texts are shuffled. Otherwise deduplicate first,
    which drops duplicates on the map side.
    """
    if lookup.fits_broadcast:
        return texts.join(lookup.hinted, key).dropDuplicates([key])
    return texts.dropDuplicates([key]).join(lookup.hinted, key)


def bloom_join_distinct_texts(
    texts: DataFrame, lookup: Measured, key: str
) -> DataFrame:
    """Like :func:`join_distinct_texts`, for selective joins.

    If the lookup is too large to broadcast, a Bloom filter drops most unmatched texts before the shuffle.
    """
    return join_distinct_texts(
        texts if lookup.fits_broadcast else bloom_prefilter(texts, lookup, key),
        lookup,
        key,
    )


def bloom_anti_join(texts: DataFrame, excluded: Measured, key: str) -> DataFrame:
    """Return the texts whose key is not in ``excluded``.

    If ``excluded`` is too large to broadcast, only the texts that match its Bloom filter are shuffled.
    """
    excluded_keys = excluded.select(col(key).alias("_tallynet_listed")).hinted
    join_condition = col(key) == col("_tallynet_listed")
    if excluded.fits_broadcast:
        return texts.join(excluded_keys, join_condition, "left_anti")
    candidates, unmatched = _split_by_bloom_filter(texts, excluded, key)
    return unmatched.union(candidates.join(excluded_keys, join_condition, "left_anti"))


def bloom_prefilter(texts: DataFrame, lookup: Measured, key: str) -> DataFrame:
    """Return all texts whose key is in ``lookup``, plus any Bloom filter false positives."""
    return _split_by_bloom_filter(texts, lookup, key)[0]


def _split_by_bloom_filter(
    texts: DataFrame, lookup: Measured, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the texts into possible matches and definite non-matches for the keys in ``lookup``.

    The Bloom filter sets three bits in a single word per key. Its size is capped at the session's broadcast
    threshold, beyond which more keys only raise the false positive rate.
    """
    num_words = min(
        1 + lookup.rows // _KEYS_PER_FILTER_ROW,
        broadcast_limit(texts.sparkSession) // _FILTER_ROW_BYTES,
    )
    if num_words < 1:
        return texts, texts.limit(0)
    word_index = expr(f"pmod(shiftright(xxhash64({key}), 18), {num_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = lookup.frame.groupBy(word_index.alias("_tallynet_word")).agg(
        bit_or(bitmask).alias("_tallynet_bits")
    )
    might_contain = (word_index == col("_tallynet_word")) & (
        bitmask.bitwiseAND(col("_tallynet_bits")) == bitmask
    )
    return texts.join(broadcast(bloom), might_contain, "left_semi"), texts.join(
        broadcast(bloom), might_contain, "left_anti"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``num_folds``, is ``fold``. A null id is in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))
