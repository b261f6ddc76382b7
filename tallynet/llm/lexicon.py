"""Select a lexicon by greedy set cover without collecting the full table of candidate terms.

A term's score can only decrease as examples are covered. The top-scoring terms are therefore collected to the driver,
and selection continues until an uncollected term could rank higher. All candidates are then rescored against the
uncovered examples. The fetch size affects the number of rounds but never which terms are selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tallynet.llm.blocks import SOURCE_ROW, map_blocks, chunk_ranges, run_bounds, share
from tallynet.llm.words import get_parent_indices, ranges

MAX_HITS_PER_EXAMPLE = 3
_MIN_EVIDENCE = 14.0
_TOURNAMENT_GROUPS = 64
_HIT_BATCH_SIZE = 1 << 19
_TIE_BREAK_ORDER = [
    ("toxic", "descending"),
    ("length", "descending"),
    ("term", "ascending"),
]


def choose_lexicons(
    candidates_df: DataFrame,
    labels: np.ndarray,
    train_masks: Sequence[np.ndarray],
    terms_per_fetch: int = 500,
) -> list[pa.Array]:
    """Select one lexicon per mask in ``train_masks``, using only the labels of the examples that the mask includes.

    ``candidates_df`` has one row per ``term``. ``hits`` holds the example index of each occurrence, with duplicates
    adjacent, and ``toxic`` counts the hits in toxic examples. Ties are broken by higher count, then by longer term.
    """
    covers = pending_covers = [
        _GreedySetCover(labels, train_mask) for train_mask in train_masks
    ]
    while pending_covers:
        hits = _Hits.of(
            _fetch_top_candidates(candidates_df, pending_covers, terms_per_fetch)
        )
        pending_covers = [
            cover for cover in pending_covers if not cover.extend(hits, terms_per_fetch)
        ]
    return [pa.array(cover.chosen, pa.string()) for cover in covers]


@dataclass(frozen=True)
class _Hits:
    """Each hit's index into ``terms``, its example index, and its 1-based occurrence number per term and example."""

    terms: pa.Array
    term: np.ndarray
    example: np.ndarray
    nth: np.ndarray

    @classmethod
    def of(cls, candidates: pa.RecordBatch | pa.Table) -> "_Hits":
        term_ids = get_parent_indices(
            pc.list_value_length(candidates["hits"]).to_numpy()
        )
        example_ids = pc.list_flatten(candidates["hits"]).to_numpy()
        run_lengths = np.diff(run_bounds(term_ids, example_ids))
        return cls(
            candidates["term"],
            term_ids,
            example_ids,
            ranges(np.ones_like(run_lengths), run_lengths).astype(np.int8),
        )

    def where(self, mask: np.ndarray) -> "_Hits":
        return _Hits(self.terms, self.term[mask], self.example[mask], self.nth[mask])

    def per_term(self) -> np.ndarray:
        return np.bincount(self.term, minlength=len(self.terms))


class _GreedySetCover:
    """Greedily select terms to cover the remaining toxic examples until the best score falls below the threshold.

    An example is covered after three hits. This excludes words that only co-occur with a toxic term, such as those in
    many duplicates of one toxic text. The score (``evidence``) is the log-likelihood ratio of the toxic rate among a
    term's hits against the base rate over all examples.
    """

    def __init__(self, labels: np.ndarray, train_mask: np.ndarray):
        self.base = (labels[train_mask].sum() + 1) / (train_mask.sum() + 2)
        self.is_clean = train_mask & (labels == 0)
        self.wanted = np.where(train_mask & (labels == 1), MAX_HITS_PER_EXAMPLE, 0)
        self.chosen: list[str] = []

    def evidence(self, hits: _Hits) -> np.ndarray:
        covering_hits, clean_counts = self._split(hits)
        return self._weigh(covering_hits.per_term(), clean_counts)

    def extend(self, hits: _Hits, top_k: int) -> bool:
        """Select terms from ``hits``, which must include the global ``top_k``. Return whether the cover is complete."""
        covering_hits, clean_counts = self._split(hits)
        scores = self._weigh(covering_hits.per_term(), clean_counts)
        is_complete = np.count_nonzero(scores >= _MIN_EVIDENCE) < top_k
        if not is_complete:
            cutoff_idx = np.argsort(-scores, kind="stable")[top_k - 1]
            cutoff_key = (-scores[cutoff_idx], cutoff_idx)
        while scores.max(initial=0) >= _MIN_EVIDENCE:
            best_idx = scores.argmax()
            if not is_complete and (-scores[best_idx], best_idx) > cutoff_key:
                break
            self.chosen.append(hits.terms[best_idx].as_py())
            self.wanted -= np.bincount(
                covering_hits.example[covering_hits.term == best_idx],
                minlength=len(self.wanted),
            )
            covering_hits = covering_hits.where(
                (covering_hits.term != best_idx)
                & (covering_hits.nth <= self.wanted[covering_hits.example])
            )
            scores = self._weigh(covering_hits.per_term(), clean_counts)
        return is_complete

    def _split(self, hits: _Hits) -> tuple[_Hits, np.ndarray]:
        """Return the hits that would add coverage of toxic examples, and each term's hit count in clean examples."""
        is_selected = np.asarray(
            pc.is_in(hits.terms, pa.array(self.chosen, hits.terms.type)), bool
        )
        covering_hits = hits.where(
            ~is_selected[hits.term] & (hits.nth <= self.wanted[hits.example])
        )
        return covering_hits, hits.where(self.is_clean[hits.example]).per_term()

    def _weigh(self, toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
        base_rate = self.base
        term_rate = (toxic_counts + base_rate) / (toxic_counts + clean_counts + 1)
        return (
            toxic_counts * np.log(term_rate / base_rate)
            + clean_counts * np.log((1 - term_rate) / (1 - base_rate))
        ) * (term_rate > max(base_rate, 0.5))


def _fetch_top_candidates(
    candidates_df: DataFrame, covers: list[_GreedySetCover], top_k: int
) -> pa.Table:
    """Collect the candidates that rank in the ``top_k`` for any cover, sorted in tie-break order."""
    kernel = partial(_score_terms, share(candidates_df.sparkSession, covers))
    scored_df = map_blocks(
        candidates_df, kernel, "cover INT, evidence DOUBLE", ["term", "toxic"]
    )
    # Salt the window to rank each cover in parallel. The top-k rows per bucket are few enough to merge on the driver.
    salted_window = Window.partitionBy(
        "cover", pmod(xxhash64("term"), lit(_TOURNAMENT_GROUPS))
    )
    rank = row_number().over(
        salted_window.orderBy(desc("evidence"), desc("toxic"), desc("length"), "term")
    )
    bucket_top_df = (
        scored_df.withColumn("length", length("term"))
        .withColumn("rank", rank)
        .where(col("rank") <= top_k)
    )
    ranked = bucket_top_df.toArrow().sort_by(
        [("cover", "ascending"), ("evidence", "descending"), *_TIE_BREAK_ORDER]
    )
    starts = np.searchsorted(ranked["cover"].to_numpy(), np.arange(len(covers) + 1))
    top_terms = ranked.select(["term"]).take(
        ranges(starts[:-1], np.minimum(np.diff(starts), top_k))
    )
    top_terms_df = candidates_df.sparkSession.createDataFrame(top_terms)
    top_candidates_df = candidates_df.join(
        broadcast(top_terms_df), "term", "left_semi"
    ).withColumn("length", length("term"))
    return top_candidates_df.toArrow().sort_by(_TIE_BREAK_ORDER)


def _score_terms(covers: Broadcast, block: pa.RecordBatch) -> dict:
    scores = np.zeros((len(covers.value), block.num_rows))
    for start, end in chunk_ranges(
        pc.list_value_length(block["hits"]).to_numpy(), _HIT_BATCH_SIZE
    ):
        hits = _Hits.of(block.slice(start, end - start))
        scores[:, start:end] = [cover.evidence(hits) for cover in covers.value]
    cover, row = np.nonzero(scores >= _MIN_EVIDENCE)
    return {SOURCE_ROW: row, "cover": cover, "evidence": scores[cover, row]}
