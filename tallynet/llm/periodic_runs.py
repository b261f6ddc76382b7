"""Find periodic runs (consecutive repeats of a word sequence) in a text, and collapse each to its first period.

A run of period ``q`` is a range of positions ``i`` where word ``i`` equals word ``i + q``. If a run needs ``m`` such
positions to qualify, it must contain a point on a grid of step ``m``. The step grows with the period, so the grids for
all periods total about ``n log n`` points. A longest common extension (LCE) query (:mod:`tallynet.llm.extensions`) at a
point finds the end of the run containing it, and a binary search with further LCE queries finds its start.

Runs never cross document boundaries, so the whole job is a single scan with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from tallynet.llm.arrays import remove_byte_ranges, build_struct_lists
from tallynet.llm.blocks import map_blocks, chunk_ranges, run_bounds, get_texts
from tallynet.llm.extensions import DifferenceCover, LceIndex
from tallynet.llm.words import (
    Words,
    merge_spans,
    get_parent_indices,
    ranges,
    to_utf8_buffer,
)
from tallynet.workspace import ensure_min_partitions

_OUTPUT_SCHEMA = "n_words LONG, runs ARRAY<STRUCT<start: LONG, length: LONG, period: LONG>>, text STRING"
_POINT_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` repetitions of its period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run goes through its period at least twice")

    def matches_needed(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods) - periods


def collapse_runs(
    docs: DataFrame,
    rule: RunRule = RunRule(),
    cover: DifferenceCover = DifferenceCover(),
    keep: list[str] | None = None,
) -> DataFrame:
    """Return the columns in ``keep`` (all by default), followed by ``n_words``, ``runs`` and the collapsed ``text``.

    Words are split on ASCII whitespace and compared exactly. ``runs`` lists ``(start, length, period)`` in words,
    sorted by start and period; each run is maximal and has its smallest period. Runs may overlap and nest. A word is
    removed if it falls after the first period of any run; the remaining text keeps its formatting. ``cover`` trades
    index size against lookup time and never affects the result.

    Null texts stay null; null and empty texts have no words and no runs. Texts are never truncated, and every period
    is searched. Rows are independent, so duplicates and null ids pass through. Existing columns with an output
    column's name are replaced, and empty input gives empty output.
    """
    return map_blocks(
        ensure_min_partitions(docs),
        partial(_collapse_block, rule, cover),
        _OUTPUT_SCHEMA,
        keep,
    )


def strongest_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_ratio)


def _collapse_block(
    rule: RunRule, cover: DifferenceCover, block: pa.RecordBatch
) -> dict:
    texts = get_texts(block)
    words = Words.of(texts)
    text_ids, start, length, period = find_runs(words, rule, cover)
    first_word = words.bounds[text_ids] + start
    span_starts, span_ends, span_text_ids = merge_spans(
        first_word + period, first_word + length, text_ids
    )
    # Each removed range starts at the end of the last kept word. Word offsets include one space after every text.
    collapsed = remove_byte_ranges(
        *to_utf8_buffer(texts),
        words.ends[span_starts - 1] - span_text_ids,
        words.ends[span_ends - 1] - span_text_ids
    )
    return {
        "n_words": words.counts,
        "runs": build_struct_lists(
            text_ids, len(texts), start=start, length=length, period=period
        ),
        "text": pc.if_else(block["text"].is_valid(), collapsed, None),
    }


def find_runs(words: Words, rule: RunRule, cover: DifferenceCover) -> np.ndarray:
    """Return one ``(text index, start, length, period)`` column per run, sorted by text, start and period."""
    encoded = pc.dictionary_encode(words.strings())
    counts = words.counts
    # All texts share one index. Each ends in a unique sentinel, so extensions cannot cross text boundaries.
    sentinels = len(encoded.dictionary) + np.arange(len(counts))
    index = LceIndex(
        np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinels) + 1, cover
    )
    text_offsets = words.bounds[:-1] + np.arange(len(counts))

    max_periods = counts // rule.min_repeats
    text_ids = get_parent_indices(max_periods)
    periods = ranges(np.ones_like(max_periods), max_periods)
    steps = rule.matches_needed(periods)
    grid_sizes = (counts[text_ids] - periods) // steps
    run_batches = [np.zeros((4, 0), np.int64)]
    for low, high in chunk_ranges(grid_sizes, _POINT_BATCH_SIZE):
        grid = low + get_parent_indices(grid_sizes[low:high])
        points = (
            text_offsets[text_ids[grid]]
            + steps[grid] * ranges(np.ones(high - low, np.int64), grid_sizes[low:high])
            - 1
        )
        lce_lengths = index.lengths(points, points + periods[grid])
        is_last = (lce_lengths > 0) & (lce_lengths <= steps[grid])
        grid = grid[is_last]
        ends = (points + lce_lengths)[is_last]

        max_starts = ends - steps[grid]
        is_run = index.lengths(max_starts, max_starts + periods[grid]) >= steps[grid]
        run_text_ids = text_ids[grid[is_run]]
        run_periods = periods[grid[is_run]]
        ends = ends[is_run]
        starts = _bisect_run_start(
            index, text_offsets[run_text_ids], max_starts[is_run], run_periods, ends
        )
        run_batches.append(
            np.stack(
                [
                    run_text_ids,
                    starts - text_offsets[run_text_ids],
                    ends + run_periods - starts,
                    run_periods,
                ]
            )
        )

    # Deduplicate: a run is found again, with the same extent, at each multiple of its period (Fine and Wilf, 1965).
    runs = np.hstack(run_batches)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_bounds(*runs[:3])[:-1]]
    return runs[:, np.lexsort(runs[[3, 1, 0]])]


def _bisect_run_start(
    index: LceIndex,
    low: np.ndarray,
    high: np.ndarray,
    periods: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Binary search from ``low`` for the first position whose LCE reaches the run's end, as ``high``'s must."""
    while (low < high).any():
        middle = (low + high) // 2
        reaches_end = middle + index.lengths(middle, middle + periods) >= ends
        low = np.where(reaches_end, low, middle + 1)
        high = np.where(reaches_end, middle, high)
    return low
