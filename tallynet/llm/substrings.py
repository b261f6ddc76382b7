"""Remove the byte strings that a corpus repeats, by sorting its suffixes through a prefix-free parse.

A suffix is *repeated* if it shares its first bytes with a neighbour in sorted order. The suffixes that begin in one
phrase (see :mod:`tallynet.llm.prefix_free`) form a *stretch*. They can match only those whose phrase is closed by the
same trigger, so the triggers cut the order into buckets that are sorted apart, and only as far as necessary:

1. A trigger that occurs once has a bucket to itself. Its suffixes are unique.
2. The other stretches are merged by a fingerprint of their bytes. However often a passage recurs, one copy of it is
   left, and a bucket that holds nothing but merged stretches needs no sorting.
3. The remaining buckets fetch their bytes, and combine the suffix arrays of their dictionary and their parse.
4. A bucket too large for one task is sorted in parts, and what is unique in its part is then looked for in the others.

Documents are told which of their suffixes are unique, not which are repeated. Such a message has a single addressee,
so frequent strings meet only in aggregations, where they are combined on the map side. The joins with the texts
are in one plan and share one shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    first,
    make_valid_utf8,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallynet.llm.arrays import (
    remove_byte_ranges,
    extract_byte_ranges,
    build_struct_lists,
)
from tallynet.llm.blocks import SOURCE_ROW, map_blocks, map_groups, run_bounds
from tallynet.llm.corpus import ROW_KEY, with_row_key
from tallynet.llm.prefix_free import PrefixFreeParser, Segments
from tallynet.llm.words import merge_spans, to_utf8_buffer
from tallynet.workspace import ensure_min_partitions

_RANGE_SCHEMA = "start INT, end INT"
_FINGERPRINT_COLUMNS = ["high", "low"]
_PARSE_BYTES = 1 << 18
_SORT_BYTES = 1 << 17


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, bucket_stretches: int = 4096
) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans, kept, text`` for every document, with its repeated strings cut out.

    A byte is removed if it lies in a string of ``min_bytes`` bytes of UTF-8 that also starts somewhere else, in any
    document; occurrences may overlap, and none is spared. ``spans`` are the longest half-open ranges of removed bytes,
    and ``kept`` is what is left. ``text`` is the same as a string, with U+FFFD where a cut went through a character.
    Copies are merged by 128-bit fingerprints. A task sorts about ``bucket_stretches`` stretches of a bucket at most,
    which changes the plan but not the result.

    A null text stays null; it and an empty text have no bytes. Texts of any length are handled whole. Repeated rows
    repeat each other, and each gets its row, as do null ids. Other columns are ignored; no rows give no rows.
    """
    if bucket_stretches < 1:
        raise ValueError("a bucket holds at least one stretch")
    parser = PrefixFreeParser(min_bytes)
    texts = with_row_key(ensure_min_partitions(docs.select("doc_id", "text"))).select(
        ROW_KEY, col("text").cast("binary")
    )

    triggers = map_blocks(
        texts,
        partial(_extract_triggers, parser),
        "suffixes LONG, trigger LONG",
        [ROW_KEY],
        _PARSE_BYTES,
    )
    parsed = _join_messages(
        texts, _select_unique_suffixes(triggers, ["trigger"]), "alone"
    )

    layout = "suffixes LONG, trigger LONG, high LONG, low LONG"
    recurring = map_blocks(
        parsed,
        partial(_fingerprint_candidate_segments, parser),
        layout,
        [ROW_KEY],
        _PARSE_BYTES,
    )
    wanted = _partition_segments_for_sort(
        _deduplicate_with_counts(recurring, ["trigger", *_FINGERPRINT_COLUMNS]),
        bucket_stretches,
    )

    layout = (
        "suffixes LONG, trigger LONG, part LONG, parts LONG, copies LONG, bytes BINARY"
    )
    fetched = map_blocks(
        _join_messages(texts, wanted, "wanted", "inner"),
        partial(_fetch_segment_bytes, parser),
        layout,
        [ROW_KEY],
    )
    layout = "suffixes LONG, copies LONG, high LONG, low LONG"
    unmatched = map_groups(
        fetched,
        ["trigger", "part"],
        partial(_find_unmatched_suffixes, parser),
        layout,
        [ROW_KEY],
        (),
        _SORT_BYTES,
    )

    marked = (
        _join_messages(
            parsed,
            _select_unique_suffixes(unmatched, _FINGERPRINT_COLUMNS),
            "unmatched",
        )
        .select(f"{ROW_KEY}.doc_id", "*")
        .drop(ROW_KEY)
    )
    layout = "n_bytes LONG, n_removed LONG, spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
    cut = map_blocks(
        marked, partial(_remove_repeated_spans, parser), layout, ["doc_id"]
    )
    return cut.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _deduplicate_with_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One of the rows with equal keys, and the number of its ``copies``. A row may already stand for several."""
    # Plain columns keep this a hash aggregation. Each takes its value from the same row, the first of the group.
    fields = {
        "doc_id": f"{ROW_KEY}.doc_id",
        "text_hash": f"{ROW_KEY}.text_hash",
        "suffixes": "suffixes",
    }
    firsts = (first(column).alias(name) for name, column in fields.items())
    copies = F.sum("copies") if "copies" in rows.columns else count("*")
    merged = rows.groupBy(*keys).agg(copies.alias("copies"), *firsts)
    return merged.select(
        *keys, "copies", struct("doc_id", "text_hash").alias(ROW_KEY), "suffixes"
    )


def _select_unique_suffixes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        _deduplicate_with_counts(rows, keys)
        .where("copies = 1")
        .select(ROW_KEY, col("suffixes").alias("message"))
    )


def _join_messages(
    texts: DataFrame, messages: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """The texts, each with the list of the messages that are addressed to it."""
    return texts.join(
        messages.groupBy(ROW_KEY)
        .agg(collect_list("message").alias(name))
        .hint("merge"),
        ROW_KEY,
        how,
    )


def _partition_segments_for_sort(
    stretches: DataFrame, bucket_stretches: int
) -> DataFrame:
    """The distinct stretches of the buckets whose order matters, each with its ``part`` of the bucket's ``parts``."""
    # Both sides of the join use the draw and so need the same columns, which lets them share the work before it.
    drawn = stretches.withColumn("draw", xxhash64(ROW_KEY, "suffixes"))
    buckets = drawn.groupBy("trigger").agg(
        expr("min(draw) < max(draw) AND min(copies) = 1 AS undecided"),
        ceil(count("*") / bucket_stretches).alias("parts"),
    )
    placed = drawn.join(buckets.where("undecided").hint("merge"), "trigger")
    return placed.selectExpr(
        ROW_KEY,
        "struct(suffixes, trigger, pmod(draw, parts) AS part, parts, copies) AS message",
    )


def _pack_suffix_ranges(
    parser: PrefixFreeParser, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """A range of ``suffixes`` as one number. A stretch never has more suffixes than the depth."""
    return starts * parser.depth + counts - 1


def _get_text_bytes(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return to_utf8_buffer(block["text"].cast(pa.binary()).fill_null(b""))


def _unpack_suffix_ranges(
    parser: PrefixFreeParser, suffixes: pa.Array, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, further = np.divmod(suffixes.to_numpy(), parser.depth)
    return origins + starts, origins + starts + further + 1


def _flatten_suffix_ranges(
    parser: PrefixFreeParser, lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ranges in each text's list of ``suffixes``, among the bytes of the whole block."""
    return _unpack_suffix_ranges(
        parser, lists.flatten(), offsets[pc.list_parent_indices(lists).to_numpy()]
    )


def _build_segment_columns(
    parser: PrefixFreeParser, data: np.ndarray, offsets: np.ndarray, found: Segments
) -> dict:
    suffixes = _pack_suffix_ranges(
        parser, found.starts - offsets[found.owners], found.ends - found.starts
    )
    return {
        SOURCE_ROW: found.owners,
        "suffixes": suffixes,
        "trigger": parser.trigger_hashes(data, found.triggers),
    }


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    raw = data.tobytes()
    digests = b"".join(
        [
            xxh3_128_digest(raw[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )
    return dict(
        zip(_FINGERPRINT_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T)
    )


def _extract_triggers(parser: PrefixFreeParser, block: pa.RecordBatch) -> dict:
    data, offsets = _get_text_bytes(block)
    return _build_segment_columns(
        parser, data, offsets, parser.stretches(data, offsets)
    )


def _fingerprint_candidate_segments(
    parser: PrefixFreeParser, block: pa.RecordBatch
) -> dict:
    """The stretches that were not reported to be alone, with a fingerprint of all the bytes that decide about them."""
    data, offsets = _get_text_bytes(block)
    stretches, (alone, _) = parser.stretches(data, offsets), _flatten_suffix_ranges(
        parser, block["alone"], offsets
    )
    shared = ~np.isin(stretches.starts, alone)
    found = Segments(*(column[shared] for column in stretches))
    return _build_segment_columns(parser, data, offsets, found) | _compute_fingerprints(
        data, found.starts, found.ends + parser.depth - 1
    )


def _fetch_segment_bytes(parser: PrefixFreeParser, block: pa.RecordBatch) -> dict:
    data, offsets = _get_text_bytes(block)
    wanted = block["wanted"].flatten()
    rows = pc.list_parent_indices(block["wanted"]).to_numpy()
    fields = {field.name: wanted.field(field.name) for field in wanted.type}
    starts, ends = _unpack_suffix_ranges(parser, fields["suffixes"], offsets[rows])
    return fields | {
        SOURCE_ROW: rows,
        "bytes": extract_byte_ranges(data, starts, ends + parser.depth - 1),
    }


def _find_unmatched_suffixes(parser: PrefixFreeParser, block: pa.RecordBatch) -> dict:
    """The ranges of suffixes that match no neighbour, each with a fingerprint of the bytes of its first.

    A mere part of a bucket reports each of its distinct suffixes on its own, the repeated ones as two ``copies``.
    """
    stretches = block["bytes"].cast(pa.binary())
    order, (data, offsets) = parser.corpus_order(stretches), to_utf8_buffer(stretches)
    copies = block["copies"].to_numpy()
    parts = block["parts"].to_numpy()
    places = offsets[order.stretches] + order.offsets
    repeated = np.zeros(len(data), bool)
    repeated[places] = order.matches_next | (copies[order.stretches] > 1)
    places = np.sort(
        places[
            ~np.roll(order.matches_next, 1)
            & (~repeated[places] | (parts[order.stretches] > 1))
        ]
    )

    rows = np.searchsorted(offsets, places, "right") - 1
    bounds = run_bounds(
        rows, np.where(parts[rows] > 1, places, places - np.arange(len(places)))
    )
    places = places[bounds[:-1]]
    rows = rows[bounds[:-1]]
    starts, _ = _unpack_suffix_ranges(
        parser, block["suffixes"].take(rows), places - offsets[rows]
    )
    found = {
        SOURCE_ROW: rows,
        "suffixes": _pack_suffix_ranges(parser, starts, np.diff(bounds)),
        "copies": 1 + repeated[places],
    }
    return found | _compute_fingerprints(data, places, places + parser.depth)


def _remove_repeated_spans(parser: PrefixFreeParser, block: pa.RecordBatch) -> dict:
    """Cut out the first bytes of every suffix that is long enough and was not reported to be unique."""
    data, offsets = _get_text_bytes(block)
    starts, ends = np.hstack(
        [
            _flatten_suffix_ranges(parser, block[name], offsets)
            for name in ("alone", "unmatched")
        ]
    )
    too_short = np.maximum(offsets[1:] - parser.depth + 1, offsets[:-1])
    after = np.sort(np.concatenate([ends, offsets]))[:-1]
    before = np.sort(np.append(starts, too_short))
    repeated = after < before
    rows = np.searchsorted(offsets, after[repeated], "right") - 1
    starts, ends, rows = merge_spans(
        after[repeated], before[repeated] + parser.depth - 1, rows
    )
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": np.bincount(rows, ends - starts, block.num_rows).astype(np.int64),
        "spans": build_struct_lists(
            rows, block.num_rows, start=starts - offsets[rows], end=ends - offsets[rows]
        ),
        "kept": pc.if_else(
            block["text"].is_valid(),
            remove_byte_ranges(data, offsets, starts, ends),
            None,
        ),
    }
