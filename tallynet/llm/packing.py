"""Pack tokenised documents into fixed-capacity sequences by best-two-fit bin packing (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so packing is planned on the length histogram, which has at most
``capacity`` entries regardless of corpus size. Each chunk is then placed by its rank among chunks of the same length.
The result matches a single sequential run over the whole corpus, and no text is shuffled.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    row_number,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tallynet.llm.blocks import SOURCE_ROW, map_blocks, share, get_texts
from tallynet.llm.tokens import TokenEncoder
from tallynet.workspace import (
    checkpoint,
    materialize_with_metrics,
    ensure_min_partitions,
    get_num_partitions,
)

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per chunk: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, optionally ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are split:
    the first chunk takes the remainder and the rest are full. A null or empty text gives one chunk of just ``end_id``.
    Every row is packed, including duplicates and rows with null ids. Chunks of equal length are ordered
    deterministically by id and content. Other columns are ignored, and empty input gives empty output.
    """
    return place_pieces(
        chunk_documents(docs, tokenizer_path, capacity, end_id, with_ids), capacity
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool
) -> DataFrame:
    """Tokenise and chunk documents. ``ids_crc32`` is the CRC-32 of a chunk's ids as little-endian 32-bit integers."""
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = share(docs.sparkSession, TokenEncoder(tokenizer_path))
    schema = "piece INT, start LONG, length LONG, ids_crc32 LONG" + (
        ", ids ARRAY<INT>" if with_ids else ""
    )
    kernel = partial(_tokenize_and_chunk, encoder, capacity, end_id)
    return map_blocks(
        ensure_min_partitions(docs.select("doc_id", "text")),
        kernel,
        schema,
        keep=["doc_id"],
    )


def _tokenize_and_chunk(
    encoder: Broadcast, capacity: int, end_id: int, block: pa.RecordBatch
) -> dict:
    chunks, end_token = [], np.array([end_id], "<u4")
    for row, tokens in enumerate(encoder.value.encode(get_texts(block))):
        ids = np.concatenate([tokens, end_token], dtype="<u4").view("<i4")
        bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for chunk_index, (start, end) in enumerate(pairwise(bounds)):
            chunks.append(
                (
                    row,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                    ids[start:end],
                )
            )
    return dict(
        zip((SOURCE_ROW, "piece", "start", "length", "ids_crc32", "ids"), zip(*chunks))
    )


def place_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`chunk_documents`."""
    spark = chunks.sparkSession
    # Lengths can be heavily skewed, so each length is ranked in hash-range buckets.
    chunk_hash = shiftrightunsigned(xxhash64("doc_id", "piece", "ids_crc32"), 32)
    bucketed = checkpoint(
        chunks.withColumns(
            {
                "_draw": chunk_hash,
                "_slice": shiftright(chunk_hash * get_num_partitions(spark), 32),
            }
        )
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("_slice")
    ) - col("count")
    bucket_counts = materialize_with_metrics(
        bucketed.groupBy("length", "_slice").count().withColumn("_earlier", rank_offset)
    )
    bucket_window = Window.partitionBy("length", "_slice").orderBy(
        "_draw", "doc_id", "piece", "start", "ids_crc32"
    )
    ranked = bucketed.join(bucket_counts.hinted, ["length", "_slice"]).withColumn(
        "_rank", col("_earlier") + row_number().over(bucket_window) - 1
    )

    histogram = dict(
        bucket_counts.frame.groupBy("length").agg(F.sum("count")).collect()
    )
    placement_rows = np.array(list(_places(histogram, capacity)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements = spark.createDataFrame(
        pa.table(dict(zip(_PLACEMENT_COLUMNS, placement_rows.T)))
    )
    return (
        ranked.join(broadcast(placements), "length")
        .where("_rank >= first_rank AND _rank < end_rank")
        .select(
            *chunks.columns,
            expr(
                "first_sequence + (_rank - first_rank) DIV per_sequence AS sequence_id"
            ),
            expr(
                "first_offset + (_rank - first_rank) % per_sequence * length AS offset"
            ),
        )
    )


def _places(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield placement rows that map rank ranges of each chunk length to sequences."""
    next_rank, first_sequence = Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, first_sequence, offset
            next_rank[length] += count * repeats
            offset += count * length
        first_sequence += repeats


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield bin patterns in order, as ``(chunk count per length, number of consecutive bins)``.

    Each bin is filled greedily with the longest chunks that fit. Its shortest chunk is then swapped for the
    best-fitting pair of unpacked chunks, if that wastes less space. A pattern repeats until too few chunks of one of
    its lengths remain, so the number of patterns depends on the capacity, not on the number of chunks.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        pattern = np.zeros_like(unpacked)
        free_space = capacity
        shortest = capacity + 1
        while len(
            fitting_lengths := np.flatnonzero(unpacked[: min(free_space + 1, shortest)])
        ):
            shortest = fitting_lengths[-1]
            pattern[shortest] = min(unpacked[shortest], free_space // shortest)
            free_space -= pattern[shortest] * shortest
        greedy_pattern = pattern.copy()
        if pair := _find_best_fit_pair(
            unpacked - pattern, shortest, shortest + free_space
        ):
            pattern[shortest] -= 1
            np.add.at(pattern, list(pair), 1)
        lengths = np.flatnonzero(pattern)
        repeats = (
            int(
                (
                    (unpacked - np.maximum(greedy_pattern, pattern))[lengths]
                    // pattern[lengths]
                ).min()
            )
            + 1
        )
        unpacked -= repeats * pattern
        yield Counter(dict(zip(lengths.tolist(), pattern[lengths].tolist()))), repeats


def _find_best_fit_pair(
    unpacked: np.ndarray, lower: int, upper: int
) -> tuple[int, int] | None:
    """Find the two lengths with the largest sum in ``(lower, upper]``, the most even on ties to save short chunks."""
    lengths = np.repeat(np.arange(upper), np.minimum(unpacked[:upper], 2))
    partner = np.searchsorted(lengths, upper - lengths, "right") - 1
    totals = np.where(partner > np.arange(len(lengths)), lengths + lengths[partner], 0)
    if totals.max(initial=0) <= lower:
        return None
    best = np.flatnonzero(totals == totals.max())[-1]
    return lengths[best], lengths[partner[best]]


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks that were packed ``with_ids`` into training sequences, returning ``sequence_id, ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        flatten(sorted_chunks["ids"]).alias("ids")
    )
