"""Compute exact counts of all frequent phrases in a corpus using Toivonen's sampling algorithm (1996).

1. Mine a sample at a lowered support threshold to generate *candidate* phrases (``proposals``).
2. In one full pass, count the candidates and their *negative border*: non-candidates whose subphrases are all
   candidates.
3. A frequent phrase in the negative border is a *failure*, since it may be part of frequent phrases that were not
   counted. Add the failures to the candidates and count the new border, repeating until a pass has no failures. These
   passes only need the text segments around the failures, which are materialized first.

Candidates are broadcast as a Bloom filter of bounded size. False positives only cause extra counting, because phrases
are grouped by their words, never by a hash. Each block of texts is pre-aggregated map-side and emits one row per phrase
bucket, so frequent phrases or languages do not skew the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, xxhash64

from tallynet.functions.draws import uniform
from tallynet.llm.blocks import (
    SOURCE_ROW,
    map_blocks,
    map_groups,
    run_bounds,
    share,
    get_texts,
)
from tallynet.llm.phrases import PhraseFilter, Pieces
from tallynet.workspace import (
    Measured,
    materialize_with_metrics,
    delete_scratch_tables,
    scratch_table,
    ensure_min_partitions,
    get_num_partitions,
)

_SCOPE_KEYS = ["scope", "seed"]
_TEXT_BYTES_PER_BUCKET = 2 << 20
_BLOCK_BYTES = 2 << 20

_Levels = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Mining:
    """Mining settings. A phrase of up to ``max_words`` words is frequent if it occurs at least ``min_count`` times.

    The other fields affect performance but never the result. Each document is sampled with probability
    ``sample_rate``, and ``filter_bytes`` limits how much one pass adds to the broadcast. Tasks generate phrases for
    ``section_words`` words at a time, regardless of text or segment length.
    """

    min_count: int = 100
    max_words: int = 5
    sample_rate: float = 0.05
    seed: int = 0
    filter_bytes: int = 64 << 20
    section_words: int = 400_000

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or not 0 <= self.sample_rate <= 1:
            raise ValueError(
                "mining needs a positive count, phrases of two words or more, and a rate from 0 to 1"
            )
        if self.section_words < 1:
            raise ValueError("a section has at least one word")

    @property
    def on_sample(self) -> "Mining":
        """Settings for the sample pass, with the threshold one standard deviation below the expected count.

        Maximum-length phrases are never subphrases, so they do not need to be candidates.
        """
        expected_count = self.sample_rate * self.min_count
        sample_min_count = max(
            1, math.floor(expected_count - math.sqrt(expected_count))
        )
        return replace(
            self, min_count=sample_min_count, max_words=max(2, self.max_words - 1)
        )


def frequent_phrases(docs: DataFrame, by: str, mining: Mining = Mining()) -> DataFrame:
    """Return ``by, phrase, words, n`` for the frequent phrases in each group of documents, keyed by ``by`` as a string.

    ASCII letters are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, and segments into words
    on spaces and tabs. ``n`` is the number of occurrences within segments, including overlapping ones, and ``words``
    is the phrase length. The empty phrase holds the total word count.

    Null and empty texts are ignored, long texts are not truncated, and duplicate rows are counted each time. Nulls in
    ``by`` form their own group. Other columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    size_observation = Observation()
    scope = col(f"`{by}`").cast("string")
    texts = ensure_min_partitions(
        docs.select(
            "doc_id", scope.alias("scope"), xxhash64(scope).alias("seed"), "text"
        )
    )
    observed_df = texts.observe(
        size_observation, expr("coalesce(sum(octet_length(text)), 0) AS bytes")
    )
    sample_df = scratch_table(
        observed_df.where(
            uniform(mining.seed, "doc_id", "text") < mining.sample_rate
        ).drop("doc_id")
    )
    texts = texts.drop("doc_id")
    text_bytes = size_observation.get["bytes"]

    candidates = _count(
        sample_df,
        mining.max_words * mining.sample_rate * text_bytes,
        mining.on_sample,
        None,
    )
    proposals = PhraseFilter().adding(candidates, mining.filter_bytes)
    delete_scratch_tables(sample_df, candidates.frame)

    pass_results = [_count(texts, text_bytes, mining, share(spark, proposals))]
    excerpt_dfs = []
    while n_failures := pass_results[-1].metrics["failures"]:
        proposals = proposals.adding(
            replace(pass_results[-1].where("failed"), rows=n_failures),
            mining.filter_bytes,
        )
        proposals_bc = share(spark, proposals)
        excerpts = materialize_with_metrics(
            map_blocks(
                texts,
                partial(_filter_pending_pieces, mining, proposals_bc),
                "text STRING",
                _SCOPE_KEYS,
            ),
            scratch_table,
        )
        excerpt_dfs.append(texts := excerpts.frame)
        pass_results.append(_count(texts, excerpts.size_bytes, mining, proposals_bc))
    delete_scratch_tables(*excerpt_dfs)
    frequent_df = reduce(DataFrame.union, (result.frame for result in pass_results))
    return frequent_df.select(col("scope").alias(by), "phrase", "words", "n")


def _count(
    texts: DataFrame, text_bytes: float, mining: Mining, proposals: Broadcast | None
) -> Measured:
    """Count the pending phrases in one pass and return the frequent ones, with a ``failures`` count metric."""
    buckets = max(
        get_num_partitions(texts.sparkSession),
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
    )
    schema = "bucket LONG, phrases STRING, counts ARRAY<INT>"
    partial_counts_df = map_blocks(
        texts,
        partial(_count_phrases, mining, proposals, buckets),
        schema,
        _SCOPE_KEYS,
        _BLOCK_BYTES,
    )
    schema = "phrase STRING, words INT, n LONG, fingerprint LONG, failed BOOLEAN"
    totals_df = map_groups(
        partial_counts_df,
        ["bucket"],
        partial(_merge_phrase_counts, mining, proposals),
        schema,
        _SCOPE_KEYS,
        (),
        _BLOCK_BYTES,
    )
    return materialize_with_metrics(
        totals_df, scratch_table, failures=count_if("failed")
    )


def _find_pending_phrases(
    mining: Mining, proposals: Broadcast | None, pieces: Pieces, section: range
) -> _Levels:
    """Yield uncounted candidates and negative border phrases by length. The sample pass yields every phrase."""
    phrase_filter = proposals and proposals.value
    levels = pieces.bordered(
        phrase_filter.holds if phrase_filter else lambda _: True,
        mining.max_words,
        section,
    )
    if not (phrase_filter and phrase_filter.earlier.layers):
        yield from levels
        return
    previous_levels = pieces.bordered(
        phrase_filter.earlier.holds, mining.max_words, section
    )
    for (starts, fingerprints), (counted_starts, _) in zip(levels, previous_levels):
        is_new = np.isin(starts, counted_starts, invert=True, kind="table")
        yield starts[is_new], fingerprints[is_new]


def _split_into_pieces(block: pa.RecordBatch) -> Pieces:
    return Pieces.of(get_texts(block), block["seed"].to_numpy())


def _first_row_per_scope(block: pa.RecordBatch) -> np.ndarray:
    """Map each row to the index of the first row in the block with the same scope."""
    return pc.index_in(block["scope"], block["scope"]).to_numpy()


def _filter_pending_pieces(
    mining: Mining, proposals: Broadcast, block: pa.RecordBatch
) -> dict:
    """Keep the segments that contain a pending phrase. Any frequent phrase found in a later pass must contain one."""
    pieces = _split_into_pieces(block)
    bounds = np.flatnonzero(np.append(True, ~pieces.goes_on))
    has_pending = np.zeros(len(bounds), bool)
    for section in pieces.sections(mining.section_words):
        for starts, _ in _find_pending_phrases(mining, proposals, pieces, section):
            has_pending[np.searchsorted(bounds, starts, "right") - 1] = True
    pending_indices = np.flatnonzero(has_pending)
    word_lists = pa.ListArray.from_arrays(
        bounds.astype(np.int32), pieces.words.strings()
    )
    return {
        SOURCE_ROW: pieces.words.owners[bounds[pending_indices]],
        "text": pc.binary_join(word_lists.take(pending_indices), " "),
    }


def _count_phrases(
    mining: Mining, proposals: Broadcast | None, buckets: int, block: pa.RecordBatch
) -> Iterator[dict]:
    pieces = _split_into_pieces(block)
    words = pieces.words.strings()
    scopes = _first_row_per_scope(block)[pieces.words.owners]
    for section in pieces.sections(mining.section_words):
        yield _serialize_phrase_counts(
            _find_pending_phrases(mining, proposals, pieces, section),
            words,
            scopes,
            block.num_rows,
            buckets,
        )


def _serialize_phrase_counts(
    levels: _Levels, words: pa.Array, scopes: np.ndarray, n_scopes: int, buckets: int
) -> dict:
    """Return one row per scope and bucket, with its distinct phrases as a newline-delimited string and their counts."""
    tables = []
    for length, (starts, fingerprints) in enumerate(levels, 1):
        phrases = pc.binary_join_element_wise(
            *(words.take(starts + offset) for offset in range(length)), " "
        )
        bucket = (fingerprints % np.uint64(buckets)).view(np.int64)
        occurrences = pa.table(
            {"address": bucket * n_scopes + scopes[starts], "phrase": phrases}
        )
        tables.append(
            occurrences.group_by(["address", "phrase"], use_threads=False).aggregate(
                [([], "count_all")]
            )
        )
        if length == 1:
            rows, counts = np.unique(scopes[starts], return_counts=True)
            tables.append(
                pa.table([rows, [""] * len(rows), counts], schema=tables[0].schema)
            )
    partial_counts = pa.concat_tables(tables).sort_by("address")
    group_keys, phrases, counts = (
        column.combine_chunks() for column in partial_counts.columns
    )
    bounds = run_bounds(group_keys.to_numpy()).astype(np.int32)
    bucket, rows = np.divmod(group_keys.to_numpy()[bounds[:-1]], n_scopes)
    serialized_phrases = pc.binary_join(pa.ListArray.from_arrays(bounds, phrases), "\n")
    return {
        SOURCE_ROW: rows,
        "bucket": bucket,
        "phrases": serialized_phrases,
        "counts": pa.ListArray.from_arrays(bounds, counts),
    }


def _merge_phrase_counts(
    mining: Mining, proposals: Broadcast | None, block: pa.RecordBatch
) -> dict:
    phrase_lists = pc.split_pattern(block["phrases"].cast(pa.string()), "\n")
    rows = _first_row_per_scope(block)[pc.list_parent_indices(phrase_lists).to_numpy()]
    partial_counts = pa.table(
        {"row": rows, "phrase": phrase_lists.flatten(), "n": block["counts"].flatten()}
    )
    totals = partial_counts.group_by(["row", "phrase"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    frequent = totals.filter(pc.greater_equal(totals["n_sum"], mining.min_count))
    rows, phrases, counts = (column.combine_chunks() for column in frequent.columns)

    pieces = Pieces.of(phrases, block["seed"].take(rows).to_numpy())
    fingerprints = pieces.fingerprints()
    lengths = pieces.words.counts
    in_negative_border = ~proposals.value.holds(fingerprints) if proposals else False
    is_failure = in_negative_border & (lengths > 0) & (lengths < mining.max_words)
    columns = {
        "phrase": phrases,
        "words": lengths,
        "n": counts,
        "fingerprint": fingerprints.view(np.int64),
    }
    return columns | {SOURCE_ROW: rows.to_numpy(), "failed": is_failure}
