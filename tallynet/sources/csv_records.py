"""Parse multiline CSV records in parallel, without reading a whole file in a single task.

Whether a line ends inside quotes depends only on its text and its initial quote state. Each line preserves, toggles
or resets that state, so the state at any line is a running parity since the last reset. A task cannot know the
initial state of its split, so it stores its lines in chunks, with record end offsets for both possible states. The
same parity calculation over the chunks then determines which state applies.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    create_map,
    first,
    lit,
    replace,
)

from tallynet.operators.joins import join_lookup
from tallynet.sources.filesystem import Storage
from tallynet.workspace import materialize_with_metrics, scratch_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_PATH_COLUMN = "_metadata.file_path"

Paths = str | list[str]

# A quote only opens a field at the start of that field, and an escaped (doubled) quote does not close it.
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,\r\n]*+'
_HEADER_PATTERN = re.compile(
    rf"(?:\xef\xbb\xbf)?+[\r\n]*+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(\r?\n|\r(?=[^\n]))".encode()
)
_HEADER_READ_SIZES = (1 << 12, 1 << 22)
_CHUNK_KEYS = ["file", "split", "chunk"]
_FILE_WINDOW_SQL = "OVER (PARTITION BY file ORDER BY split, chunk)"


def ends_in_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)


def find_multiline_files(spark: SparkSession, path: Paths) -> DataFrame:
    """Return ``(file, file_bytes, splittable)`` for files with multiline fields. Large files are scanned in splits."""
    return (
        spark.read.text(path)
        .where(ends_in_quotes(col("value")))
        .groupBy(
            col(FILE_PATH_COLUMN).alias("file"),
            col("_metadata.file_size").alias("file_bytes"),
        )
        .agg(
            F.expr(
                "bool_or(_metadata.file_block_length < _metadata.file_size) AS splittable"
            )
        )
    )


def group_by_line_ending(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """Group files by their header's line ending: LF, CRLF or CR. Defaults to LF if none is detected."""
    storage = Storage(spark)
    files_by_ending = defaultdict(list)

    def detect_line_ending(file: str) -> str:
        matches = (
            _HEADER_PATTERN.match(storage.head(unquote(file), length))
            for length in _HEADER_READ_SIZES
        )
        return next((match[1].decode() for match in matches if match), "\n")

    with ThreadPoolExecutor() as pool:
        for file, line_ending in zip(files, pool.map(detect_line_ending, files)):
            files_by_ending[line_ending].append(file)
    return files_by_ending


def read_records(
    spark: SparkSession, path: Paths, files: list[str], line_ending: str
) -> tuple[DataFrame, DataFrame]:
    """Return the files' headers as ``(file, record)`` and their data records as ``(record, labels)``.

    Lines must end in ``line_ending``, which is normalized to LF inside fields, as it is when Spark reads a whole file.
    Blank lines between records are skipped. ``labels`` maps partition column names to their values. Only fragments
    of records that span chunk boundaries are shuffled.
    """
    separator = line_ending[-1]
    text_df = spark.read.text(path, lineSep=separator)
    partition_exprs = (
        expr
        for name in text_df.columns[1:]
        for expr in (lit(name), col(f"`{name}`").cast("string"))
    )
    lines_df = text_df.where(col(FILE_PATH_COLUMN).isin(files)).select(
        col(FILE_PATH_COLUMN).alias("file"),
        col("_metadata.file_block_start").alias("split"),
        create_map(*partition_exprs).cast("map<string, string>").alias("labels"),
        col("value").cast("binary").alias("line"),
        ends_in_quotes(col("value")).alias("if_outside"),
        concat(lit('"'), "value").rlike(_ENDS_IN_QUOTES_PATTERN).alias("if_inside"),
    )
    parse_result_type = "STRUCT<ends_open: BOOLEAN, ends: ARRAY<INT>>"
    chunk_schema = (
        "file STRING, split LONG, chunk LONG, labels MAP<STRING, STRING>, text BINARY"
    )
    chunk_schema += f", if_outside {parse_result_type}, if_inside {parse_result_type}"
    chunks_df = scratch_table(
        lines_df.mapInArrow(partial(_build_chunks, separator.encode()), chunk_schema)
    )

    boundary_states = materialize_with_metrics(
        _with_quote_states(chunks_df).where("starts_open OR ends_open OR before = 0")
    )
    fragments_df = _extract_record_fragments(
        join_lookup(chunks_df, boundary_states, _CHUNK_KEYS, "left").fillna(
            {"starts_open": False, "before": 1}
        )
    )
    partial_records_df = _extract_record_fragments(
        join_lookup(chunks_df, boundary_states, _CHUNK_KEYS)
    ).where("NOT is_whole")
    sorted_fragments_sql = (
        "sort_array(collect_list(struct(split, chunk, record))).record"
    )
    reassembled_df = partial_records_df.groupBy("file", "number").agg(
        array_join(F.expr(sorted_fragments_sql), separator).alias("record"),
        first("labels").alias("labels"),
    )
    reassembled_df = materialize_with_metrics(reassembled_df).frame
    records_df = fragments_df.where("is_whole").unionByName(
        reassembled_df.where("number > 0"), allowMissingColumns=True
    )
    stripped_record = F.expr(
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    normalized_record = (
        stripped_record
        if line_ending == "\n"
        else replace(stripped_record, lit(line_ending), lit("\n"))
    ).alias("record")
    headers_df = reassembled_df.where("number = 0").select("file", normalized_record)
    return headers_df, records_df.select(normalized_record, "labels").where(
        "trim(record) <> ''"
    )


def _build_chunks(
    separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one chunk row per file split in each Arrow batch, skipping blank lines before a header."""
    previous_split_key = None
    for batch_idx, batch in enumerate(filter(len, batches)):
        split_ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in ("file", "split"))
        )
        for start, end in pairwise([0, *split_ends.tolist()]):
            first_row, lines = (
                batch.slice(start, 1),
                batch["line"][start:end].to_pylist(),
            )
            split_key = first_row["file"][0].as_py(), first_row["split"][0].as_py()
            if split_key != previous_split_key and split_key[1] == 0:
                header_idx = next(
                    (i for i, line in enumerate(lines) if line.strip()), 0
                )
                start, lines = start + header_idx, lines[header_idx:]
            line_ends = np.cumsum([len(line) + 1 for line in lines], dtype=np.int32)
            previous_split_key = split_key
            if_outside, if_inside = (
                np.asarray(batch[name][start:end])
                for name in ("if_outside", "if_inside")
            )
            columns = {
                "file": first_row["file"],
                "split": first_row["split"],
                "chunk": [batch_idx],
                "labels": first_row["labels"],
            }
            columns["text"] = pa.array([separator.join(lines)], batch["line"].type)
            for name, starts_in_quotes in (("if_outside", False), ("if_inside", True)):
                quote_states = compute_quote_states(
                    if_outside, if_inside, starts_in_quotes
                )
                fields = [
                    quote_states[-1:],
                    pa.array([line_ends[~quote_states]], pa.list_(pa.int32())),
                ]
                columns[name] = pa.StructArray.from_arrays(
                    fields, ["ends_open", "ends"]
                )
            yield pa.record_batch(columns)


def compute_quote_states(
    if_outside: np.ndarray, if_inside: np.ndarray, starts_in_quotes: bool
) -> np.ndarray:
    """Return whether each consecutive line ends inside quotes, given its end state for both initial states."""
    toggle_counts = starts_in_quotes + np.cumsum(if_outside)
    toggles_before_reset = np.maximum.accumulate(
        np.where(if_outside == if_inside, toggle_counts - if_outside, 0)
    )
    return (toggle_counts - toggles_before_reset) % 2 == 1


def _with_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Resolve the quote states of each file's chunks, using the same logic as :func:`compute_quote_states`.

    ``before`` is the number of records that end before the chunk.
    """
    return (
        chunks_df.selectExpr(
            *_CHUNK_KEYS,
            "int(if_outside.ends_open) AS flip",
            "if_outside.ends_open = if_inside.ends_open AS sets",
            "array(array_size(if_outside.ends), array_size(if_inside.ends)) AS records",
        )
        .selectExpr("*", f"sum(flip) {_FILE_WINDOW_SQL} AS flips")
        .selectExpr(
            "*",
            f"(flips - max(if(sets, flips - flip, 0)) {_FILE_WINDOW_SQL}) % 2 = 1 AS ends_open",
        )
        .selectExpr("*", f"lag(ends_open, 1, false) {_FILE_WINDOW_SQL} AS starts_open")
        .withColumn("records", F.expr("records[int(starts_open)]"))
        .selectExpr(
            *_CHUNK_KEYS,
            "starts_open",
            "ends_open",
            f"sum(records) {_FILE_WINDOW_SQL} - records AS before",
        )
    )


def _extract_record_fragments(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into record fragments. ``is_whole`` marks those that are complete, non-header records."""
    end_offsets_sql = "array_union(closed, array(length(text) + 1))"
    fragment_sql = "substring(text, coalesce(get(ends, at - 1), 0) + 1, end - coalesce(get(ends, at - 1), 0) - 1)"
    return (
        chunks_df.selectExpr(
            "*", "if(starts_open, if_inside.ends, if_outside.ends) AS closed"
        )
        .selectExpr("*", f"{end_offsets_sql} AS ends", "array_size(closed) AS n_closed")
        .selectExpr(
            "*",
            f"posexplode(transform(ends, (end, at) -> string({fragment_sql}))) AS (place, record)",
        )
        .selectExpr(
            *_CHUNK_KEYS,
            "labels",
            "record",
            "before + place AS number",
            "place < n_closed AND (place > 0 OR before > 0 AND NOT starts_open) AS is_whole",
        )
    )
