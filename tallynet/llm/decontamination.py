"""Find benchmark passages in a corpus using a positional inverted index.

The index is partitioned by document: each segment holds the postings for a few megabytes of text. A frequent word
therefore has a short posting list per segment instead of one huge list, and neither indexing nor searching shuffles
postings. A persisted index can be reused for any number of benchmarks.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    collect_set,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallynet.llm.blocks import map_blocks, chunk_ranges, share, get_texts
from tallynet.llm.corpus import (
    ROW_KEY,
    keeps_all_columns,
    bloom_anti_join,
    with_row_key,
)
from tallynet.llm.words import Words, merge_spans, get_parent_indices, ranges
from tallynet.sources.filesystem import Storage
from tallynet.workspace import (
    checkpoint,
    materialize_with_metrics,
    new_scratch_dir,
    ensure_min_partitions,
)

SEGMENT_BYTES = 2 << 20
QUERY_BLOCK_BYTES = 4 << 20
BLOCKS_PER_SCAN = 16
_CANDIDATE_BATCH_SIZE = 1 << 19
_POSITION_BITS = 32
# Segments are large rows, so Parquet must check sizes after every row to keep its pages and row groups small.
_SEGMENT_FILE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )


def _tokenize(block: pa.RecordBatch) -> tuple[Words, pa.DictionaryArray]:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased."""
    words = Words.of(pc.ascii_lower(get_texts(block)), _is_word_byte)
    return words, words.strings().dictionary_encode()


def build_index(
    docs: DataFrame, index_dir: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write the index of all documents to a new ``index_dir`` (in shared storage by default) and read it back.

    Each row is a segment with its ``documents``, their ``word_counts`` and its space-separated ``terms``. The term
    ``frequencies`` and the word ``positions`` in the segment (ascending, grouped by term) are packed 32-bit integers.
    """
    spark = docs.sparkSession
    keyed_docs = with_row_key(
        ensure_min_partitions(docs.select("doc_id", "text"))
    ).select(ROW_KEY, "text")
    schema = (
        f"documents ARRAY<{keyed_docs.schema[ROW_KEY].dataType.simpleString()}>, word_counts ARRAY<LONG>, "
        "terms STRING, frequencies BINARY, positions BINARY"
    )
    index_dir = index_dir or new_scratch_dir(spark)
    segments = map_blocks(
        keyed_docs, _index_segment, schema, keep=[], block_bytes=segment_bytes
    )
    segments.write.options(**_SEGMENT_FILE_OPTIONS).parquet(index_dir)
    return spark.read.schema(schema).parquet(index_dir)


def _index_segment(block: pa.RecordBatch) -> dict:
    words, encoded = _tokenize(block)
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
    return {
        "documents": pa.ListArray.from_arrays([0, block.num_rows], block[ROW_KEY]),
        "word_counts": [words.counts],
        "terms": pc.binary_join(
            pa.ListArray.from_arrays([0, len(encoded.dictionary)], encoded.dictionary),
            " ",
        ),
        "frequencies": [np.bincount(term_ids).astype("<u4").tobytes()],
        "positions": [postings.astype("<u4").tobytes()],
    }


@dataclass(frozen=True)
class _Phrases:
    """Sliding windows over a block of benchmark items. Each is a range of ``words``, which index into ``terms``."""

    item_ids: list
    terms: pa.Array
    words: np.ndarray
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, items: pa.RecordBatch, window: int) -> "_Phrases":
        words, encoded = _tokenize(items)
        lengths = np.minimum(words.counts, window)
        window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_indices = get_parent_indices(window_counts)
        starts = ranges(words.bounds[:-1], window_counts)
        int32_columns = (
            column.astype(np.int32)
            for column in (item_indices, starts, lengths[item_indices])
        )
        return cls(
            items["item_id"].to_pylist(),
            encoded.dictionary,
            encoded.indices.to_numpy(),
            *int32_columns,
        )


class _IndexSegment:
    """One row of the index. A posting packs the term id into the high bits and the position into the low bits."""

    def __init__(self, row: pa.RecordBatch):
        self.frequencies = np.frombuffer(
            row["frequencies"][0].as_buffer(), "<u4"
        ).astype(np.int64)
        self.terms = pc.split_pattern(row["terms"], " ").flatten()[
            : len(self.frequencies)
        ]
        self.list_starts = np.cumsum(self.frequencies) - self.frequencies
        self.positions = np.frombuffer(row["positions"][0].as_buffer(), "<u4")
        postings = (
            get_parent_indices(self.frequencies) << _POSITION_BITS | self.positions
        )
        self.postings = np.concatenate([[-(1 << 62)], postings, [1 << 62]])
        self.bounds = np.append(0, np.cumsum(row["word_counts"].flatten().to_numpy()))

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value far past the segment if none."""
        base = term_ids << _POSITION_BITS
        return self.postings[np.searchsorted(self.postings, base + positions)] - base

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, first position and last position of each match.

        Posting lists are shifted by their term's offset in the phrase and intersected, rarest first.
        """
        offsets_by_frequency = np.argsort(
            self.frequencies[phrases], axis=1, kind="stable"
        )
        rarest_terms = phrases[np.arange(len(phrases)), offsets_by_frequency[:, 0]]
        phrase_ids = get_parent_indices(self.frequencies[rarest_terms])
        starts = (
            self.positions[
                ranges(self.list_starts[rarest_terms], self.frequencies[rarest_terms])
            ]
            - offsets_by_frequency[phrase_ids, 0]
        )
        for offsets in offsets_by_frequency.T[1:]:
            expected = starts + offsets[phrase_ids]
            is_match = (
                self.next_position(
                    phrases[phrase_ids, offsets[phrase_ids]], expected - slop
                )
                <= expected + slop
            )
            phrase_ids = phrase_ids[is_match]
            starts = starts[is_match]

        # The first word can be up to `slop` positions before the start implied by the rarest term.
        candidates = np.unique(
            (phrase_ids << _POSITION_BITS)[:, None]
            + np.maximum(starts[:, None] - np.arange(slop + 1), 0)
        )
        phrase_ids, first = np.divmod(candidates, 1 << _POSITION_BITS)
        last = first - 1
        for offset, term_ids in enumerate(phrases.T):
            last = self.next_position(term_ids[phrase_ids], last + 1)
            is_match = last - first <= (offset + slop if offset else 0)
            phrase_ids = phrase_ids[is_match]
            first = first[is_match]
            last = last[is_match]
        return phrase_ids, first, last


def _search_segment(queries: Broadcast, slop: int, row: pa.RecordBatch) -> dict:
    segment = _IndexSegment(row)
    block_matches = [_find_matches(phrases, segment, slop) for phrases in queries.value]
    start, end, doc_indices, _, exact = np.hstack(block_matches)
    item_ids = [
        phrases.item_ids[item_index]
        for phrases, matches in zip(queries.value, block_matches)
        for item_index in matches[3]
    ]
    documents = row["documents"].flatten().take(doc_indices)
    return {
        ROW_KEY: documents,
        "start": start,
        "end": end,
        "item_id": item_ids,
        "exact": exact.astype(bool),
    }


def _find_matches(phrases: _Phrases, segment: _IndexSegment, slop: int) -> np.ndarray:
    """Return an array with one column per match and rows for start, end, document index, item index and exact."""
    query_term_ids = pc.index_in(segment.terms, phrases.terms).fill_null(-1).to_numpy()
    segment_term_ids = np.full(len(phrases.terms), -1)
    segment_term_ids[query_term_ids[query_term_ids >= 0]] = np.flatnonzero(
        query_term_ids >= 0
    )
    words = segment_term_ids[phrases.words]
    cumulative_missing = np.append(0, np.cumsum(words < 0))
    has_all_terms = (
        cumulative_missing[phrases.start + phrases.length]
        == cumulative_missing[phrases.start]
    )

    results = [np.empty((5, 0), np.int64)]
    for length in np.unique(phrases.length[has_all_terms]):
        windows = np.flatnonzero(has_all_terms & (phrases.length == length))
        term_ids = words[phrases.start[windows, None] + np.arange(length)]
        for low, high in chunk_ranges(
            segment.frequencies[term_ids].min(axis=1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_ids, first, last = segment.occurrences(term_ids[low:high], slop)
            doc_indices = np.searchsorted(segment.bounds, first, "right") - 1
            start = first - segment.bounds[doc_indices]
            end = last + 1 - segment.bounds[doc_indices]
            matches = np.array(
                [
                    start,
                    end,
                    doc_indices,
                    phrases.item[windows[low + phrase_ids]],
                    end - start == length,
                ]
            )
            results.append(
                np.array(
                    merge_spans(*matches[:, last < segment.bounds[doc_indices + 1]])
                )
            )
    return np.array(merge_spans(*np.hstack(results)))


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search for the ``benchmark`` (``item_id, text``) and return the row key and ``start, end, item_id, exact``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. An exact match contains
    the window as a phrase; a proximity match contains its words in order with 1 to ``slop`` other words in between.
    Overlapping or adjacent matches of the same item and type are merged into one half-open range of word positions.

    The benchmark is split into blocks of about ``block_bytes``. Each index scan handles 16 blocks, or 64 MB of text
    by default. A larger benchmark needs more scans, and each broadcast is destroyed before the next is created.
    """
    items = materialize_with_metrics(benchmark.select("item_id", "text").distinct())
    num_blocks = math.ceil(items.size_bytes / block_bytes)
    schema = (
        f"{ROW_KEY} {index.schema['documents'].dataType.elementType.simpleString()}, start INT, end INT, "
        f"item_id {items.frame.schema['item_id'].dataType.simpleString()}, exact BOOLEAN"
    )
    scan_results = []
    block_id_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    for first_block in range(0, num_blocks, BLOCKS_PER_SCAN):
        block_ids = range(first_block, min(first_block + BLOCKS_PER_SCAN, num_blocks))
        tables = (
            items.frame.where(block_id_col == block_id).toArrow()
            for block_id in block_ids
        )
        batches = (
            batch
            for table in tables
            for batch in table.combine_chunks().to_batches()
            if batch.num_rows
        )
        if not (phrases := [_Phrases.of(batch, window) for batch in batches]):
            continue
        queries = share(index.sparkSession, phrases)
        matches = map_blocks(
            index,
            partial(_search_segment, queries, slop),
            schema,
            keep=[],
            block_bytes=1,
        )
        if num_blocks > BLOCKS_PER_SCAN:
            matches = checkpoint(matches)
            queries.destroy()
        scan_results.append(matches)
    return (
        reduce(DataFrame.union, scan_results)
        if scan_results
        else index.sparkSession.createDataFrame([], schema)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    index_dir: str | None = None,
    **search_options,
) -> DataFrame:
    """Return ``doc_id, n_words, matches`` for every document. See :func:`search_index` for options and match rules.

    Null and empty texts have no words, in either input. Texts are indexed in full regardless of length. Duplicate
    documents each get a row, benchmark items are deduplicated, and null ids are kept. Other columns are ignored.
    An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    index = build_index(docs, index_dir)
    matches_agg = sort_array(
        collect_set(struct("start", "end", "item_id", "exact"))
    ).alias("matches")
    matches = (
        search_index(index, benchmark, **search_options)
        .groupBy(ROW_KEY)
        .agg(matches_agg)
    )
    word_counts = index.select(inline(arrays_zip("documents", "word_counts"))).toDF(
        ROW_KEY, "n_words"
    )
    return word_counts.join(matches, ROW_KEY, "left").select(
        f"{ROW_KEY}.doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


@keeps_all_columns
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that contain an exact match of any benchmark window, preserving all columns.

    Nulls, empty texts and duplicates are handled as in :func:`find_contamination`. The index is temporary.
    """
    index_dir = new_scratch_dir(docs.sparkSession)
    contaminated_keys = materialize_with_metrics(
        search_index(build_index(docs, index_dir), benchmark, window, slop=0)
        .select(ROW_KEY)
        .distinct()
    )
    Storage(docs.sparkSession).delete(index_dir)
    return bloom_anti_join(with_row_key(docs), contaminated_keys, ROW_KEY).drop(ROW_KEY)
