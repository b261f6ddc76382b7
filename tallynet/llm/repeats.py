"""Remove duplicate passages from a corpus by streaming it through sharded Aho-Corasick automata.

Sending every document to every shard would cost one corpus scan per shard. Instead, each window of words gets an
*anchor* (minimizer): the minimum fingerprint among its shorter n-grams. Equal windows have equal anchors, so:

1. a window whose anchor occurs once in the corpus cannot be a duplicate, and needs no shard;
2. every other anchor is assigned a shard, keyed by the first text section that contains it. Copies of a passage are
   thus routed to the same shard in long *segments*. A frequent anchor's shard is salted into several *cells*;
3. each cell confirms which windows are duplicates, compiles the distinct passages they form into automata, and scans
   its segments with them. The cells of a salted shard first exchange window hashes to find cross-cell duplicates.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from tallynet.llm.blocks import (
    SOURCE_ROW,
    group_bounds,
    map_blocks,
    map_groups,
    chunk_ranges,
    run_bounds,
    get_texts,
)
from tallynet.llm.corpus import ROW_KEY, with_row_key
from tallynet.llm.words import (
    Words,
    merge_spans,
    get_parent_indices,
    sliding_window_reduce,
    hash_ngrams,
)
from tallynet.workspace import (
    checkpoint,
    materialize_with_metrics,
    ensure_min_partitions,
)

_CELL_KEYS = ["shard", "salt"]
_SECTION_WORDS = 2048
_AUTOMATON_BYTES = 1 << 18


def remove_repeats(
    docs: DataFrame, window: int = 35, copies_per_cell: int = 64
) -> DataFrame:
    """Remove repeated passages, returning ``doc_id, n_words, n_removed, spans, text`` for every document.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it lies in a run of
    ``window`` words that also occurs at another position in any document; all occurrences are removed. ``spans`` are
    the half-open ranges of removed word positions, and ``text`` preserves the formatting of the remainder. Within a
    shard, windows are compared by 64-bit fingerprint. A cell gets at most about ``copies_per_cell`` copies of a section.

    A null text stays null; null and empty texts have no words. Texts of any length are processed in full. Duplicate
    rows count as repeats of each other and each produce an output row, as do null ids. Other columns are ignored.
    Empty input produces empty output.
    """
    if window < 1 or copies_per_cell < 1:
        raise ValueError("the window and the copies per cell must be positive")
    texts = with_row_key(ensure_min_partitions(docs.select("doc_id", "text"))).select(
        ROW_KEY, "text"
    )
    segments = _stretches(texts, window, copies_per_cell)
    cells = segments.unionByName(
        _find_cross_cell_duplicates(segments, window), allowMissingColumns=True
    )
    matches = map_groups(
        cells,
        _CELL_KEYS,
        partial(_locate_passages, window),
        "start INT, end INT",
        keep=[ROW_KEY],
        block_bytes=_AUTOMATON_BYTES,
    )
    spans = matches.groupBy(ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    texts_with_spans = texts.join(spans.hint("merge"), ROW_KEY, "left").select(
        f"{ROW_KEY}.doc_id", "text", "spans"
    )
    schema = "n_words LONG, n_removed LONG, spans ARRAY<STRUCT<start: INT, end: INT>>, text STRING"
    return map_blocks(texts_with_spans, _remove_spans, schema)


def _stretches(texts: DataFrame, window: int, copies_per_cell: int) -> DataFrame:
    """Return the candidate duplicate segments, each assigned to a cell. A window belongs to at most one segment."""
    schema = "runs ARRAY<STRUCT<anchor: LONG, start: INT, end: INT>>"
    runs_by_doc = map_blocks(
        texts, partial(_find_anchor_runs, window), schema, keep=[ROW_KEY]
    )
    checkpointed = checkpoint(
        runs_by_doc.select(ROW_KEY, "runs.anchor", "runs.start", "runs.end")
    )
    runs = checkpointed.select(ROW_KEY, inline(arrays_zip("anchor", "start", "end")))

    section_hash = xxhash64(ROW_KEY, expr(f"start DIV {_SECTION_WORDS}"))
    num_salts = F.pow(lit(2), ceil(log2(ceil(col("copies") / copies_per_cell)))).cast(
        "long"
    )
    anchor_counts = runs.groupBy("anchor").agg(
        count("*").alias("copies"), F.min(section_hash).alias("section")
    )
    shards = materialize_with_metrics(
        anchor_counts.where("copies > 1").select(
            "anchor",
            xxhash64("section", num_salts).alias("shard"),
            num_salts.alias("ways"),
        )
    )
    routes_agg = collect_set(struct("start", "end", "shard", "ways")).alias("routes")
    routes_by_doc = runs.join(shards.hinted, "anchor").groupBy(ROW_KEY).agg(routes_agg)
    segments = map_blocks(
        texts.join(routes_by_doc.hint("merge"), ROW_KEY),
        partial(_extract_segments, window),
        "first_word INT, shard LONG, ways LONG, text STRING",
        keep=[ROW_KEY],
    )
    if (
        not checkpointed.groupBy(ROW_KEY)
        .count()
        .where(col("count") > copies_per_cell)
        .isEmpty()
    ):
        # Salting cannot split rows with the same id and text. Two copies are enough to detect the duplication.
        at_most_two_copies = expr("explode(sequence(1, least(count, 2)))")
        segments = (
            segments.groupBy(*segments.columns)
            .count()
            .withColumn("count", at_most_two_copies)
            .drop("count")
        )
    return segments.withColumn("salt", pmod(xxhash64(ROW_KEY, "first_word"), "ways"))


def _find_anchor_runs(window: int, block: pa.RecordBatch) -> dict:
    """Find each text's runs of consecutive windows that share the same anchor occurrence."""
    words = Words.of(get_texts(block))
    ngram_size = (window + 2) // 3
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
    starts = words.window_starts(window)
    anchors = sliding_window_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[
        starts
    ]
    rows = words.owners[starts]
    # Start a new run when an anchor recurs within a window, so repeats within a single text are counted.
    bounds = run_bounds(
        rows, anchors, np.cumsum(ngram_hashes[starts + window - ngram_size] == anchors)
    )
    first_indices = bounds[:-1]
    run_rows = rows[bounds[:-1]]
    run_starts = starts[first_indices] - words.bounds[run_rows]
    fields = {
        "anchor": anchors[first_indices].view(np.int64),
        "start": run_starts,
        "end": run_starts + np.diff(bounds),
    }
    return {"runs": _to_struct_lists(run_rows, block.num_rows, fields)}


def _to_struct_lists(
    row_indices: np.ndarray, num_rows: int, fields: dict[str, np.ndarray]
) -> pa.Array:
    """Build one list of structs per row. Entries must be sorted by row index."""
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), entries
    )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a column of struct lists into one array per field, followed by an array of parent row indices."""
    fields = (field.to_numpy().astype(np.int64) for field in lists.flatten().flatten())
    return *fields, get_parent_indices(lists.value_lengths().fill_null(0).to_numpy())


def _extract_segments(window: int, block: pa.RecordBatch) -> dict:
    words = Words.of(get_texts(block))
    start, end, shard, num_salts, row = _flatten_struct_lists(block["routes"])
    start, end, row, shard, num_salts, _ = merge_spans(
        start, end, row, shard, num_salts, start // _SECTION_WORDS
    )
    byte_starts = words.starts[words.bounds[row] + start]
    byte_ends = words.ends[words.bounds[row] + end + window - 2]
    raw_bytes = words.data.tobytes()
    texts = [
        b" %s " % b" ".join(raw_bytes[low:high].split())
        for low, high in zip(byte_starts, byte_ends)
    ]
    return {
        SOURCE_ROW: row,
        "first_word": start,
        "shard": shard,
        "ways": num_salts,
        "text": texts,
    }


def _find_cross_cell_duplicates(segments: DataFrame, window: int) -> DataFrame:
    """For each cell of a salted shard, find the windows that occur once in it and also occur in another cell."""
    salted = segments.where("ways > 1").select(*_CELL_KEYS, "text")
    window_counts = map_groups(
        salted,
        _CELL_KEYS,
        partial(_count_windows, window),
        "window LONG, copies LONG",
        keep=_CELL_KEYS,
    )
    shared_windows = (
        window_counts.groupBy("shard", "window")
        .count()
        .where("count > 1")
        .drop("count")
    )
    duplicates = window_counts.where("copies = 1").join(
        shared_windows.hint("merge"), ["shard", "window"], "left_semi"
    )
    return duplicates.groupBy(*_CELL_KEYS).agg(
        collect_list("window").alias("elsewhere")
    )


def _count_windows(window: int, block: pa.RecordBatch) -> dict:
    words = Words.of(get_texts(block))
    cell_bounds = group_bounds(block, _CELL_KEYS)
    starts = words.window_starts(window)
    hashes = hash_ngrams(words.hashes(), window)[starts].view(np.int64)
    cell_rows = np.repeat(cell_bounds[:-1], np.diff(cell_bounds))[words.owners[starts]]
    order = np.lexsort((hashes, cell_rows))
    bounds = run_bounds(cell_rows[order], hashes[order])
    first_indices = order[bounds[:-1]]
    return {
        SOURCE_ROW: cell_rows[first_indices],
        "window": hashes[first_indices],
        "copies": np.diff(bounds),
    }


def _locate_passages(window: int, block: pa.RecordBatch) -> dict:
    """Find every occurrence of a repeated passage in a block of cells, as word positions in the source document."""
    words = Words.of(get_texts(block))
    # Latin-1 gives one character per byte. Segments are separated by multiple spaces, so no match can span two.
    stream = words.data.tobytes().decode("latin-1")
    passages = _find_repeated_passages(
        words, stream, window, pc.list_flatten(block["elsewhere"]).to_numpy()
    )
    matches = [
        match
        for automaton in _build_automata(passages)
        for match in automaton.iter(stream)
    ]
    trailing_space_pos, num_words = np.array(matches, np.int64).reshape(-1, 2).T
    last_word = np.searchsorted(words.ends, trailing_space_pos)
    row = words.owners[last_word]
    end = (
        last_word
        + 1
        - words.bounds[row]
        + block["first_word"].fill_null(0).to_numpy()[row]
    )
    start, end, row = merge_spans(end - num_words, end, row)
    return {SOURCE_ROW: row, "start": start, "end": end}


def _find_repeated_passages(
    words: Words, stream: str, window: int, cross_cell_hashes: np.ndarray
) -> list[str]:
    """Return the distinct maximal runs of repeated windows, padded with spaces so they match only whole words."""
    starts = words.window_starts(window)
    hashes = hash_ngrams(words.hashes(), window)[starts].view(np.int64)
    _, inverse, counts = np.unique(
        np.append(hashes, cross_cell_hashes), return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[inverse[: len(starts)]] > 1]
    bounds = run_bounds(
        repeat_starts - np.arange(len(repeat_starts)), words.owners[repeat_starts]
    )
    byte_starts = words.starts[repeat_starts[bounds[:-1]]]
    byte_ends = words.ends[repeat_starts[bounds[1:] - 1] + window - 1]
    return sorted(
        {stream[low - 1 : high + 1] for low, high in zip(byte_starts, byte_ends)}
    )


def _build_automata(passages: list[str]) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that report the word count of each matched passage."""
    for start, end in chunk_ranges(
        np.array([len(passage) for passage in passages], np.int64), _AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage in passages[start:end]:
            automaton.add_word(passage, passage.count(" ") - 1)
        automaton.make_automaton()
        yield automaton


def _remove_spans(block: pa.RecordBatch) -> dict:
    texts = get_texts(block)
    words = Words.of(texts)
    start, end, row = merge_spans(*_flatten_struct_lists(block["spans"]))
    byte_starts = words.starts[words.bounds[row] + start]
    byte_ends = words.ends[words.bounds[row] + end - 1]
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    bounds = run_bounds(row)
    for first, stop in zip(bounds, bounds[1:]):
        text, text_offset = cleaned_texts[row[first]], words.text_starts[row[first]]
        retained_ranges = zip(
            [0, *byte_ends[first:stop] - text_offset],
            [*byte_starts[first:stop] - text_offset, len(text)],
        )
        cleaned_texts[row[first]] = b"".join(
            text[low:high] for low, high in retained_ranges
        ).strip()
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(row, end - start, block.num_rows).astype(np.int64),
        "spans": _to_struct_lists(row, block.num_rows, {"start": start, "end": end}),
        "text": pc.if_else(
            block["text"].is_valid(), pa.array(cleaned_texts, pa.string()), None
        ),
    }
