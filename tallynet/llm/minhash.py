"""Word shingling, MinHash signatures and Bayesian candidate pruning (Satuluri and Parthasarathy, 2012)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallynet.llm.blocks import run_bounds
from tallynet.llm.words import Words, mix_hash64, hash_ngrams

_BANDS_PER_BATCH = 5


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH settings. Texts are linked if their ``shingle_words``-word shingles reach the Jaccard ``threshold``.

    A pair is a candidate if all ``band_rows`` MinHash values match in any of the ``bands``. With the defaults, a pair
    exactly at the threshold is missed by LSH once in 8 million times, and is pruned about once in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.tolerance < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and the tolerance in [0, 1)"
            )
        if not 1 <= self.bands <= 63 or self.band_rows < 1 or self.shingle_words < 1:
            raise ValueError(
                "there must be 1 to 63 bands, and bands and shingles must not be empty"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words is a single shingle."""
        words = Words.of(pc.utf8_lower(texts))
        hashes = words.hashes()
        ngram_hashes = hash_ngrams(hashes, self.shingle_words)
        sets = []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count < self.shingle_words:
                sets.append(
                    hash_ngrams(hashes[start : start + count], count) + np.uint64(count)
                )
            else:
                shingles = np.sort(
                    ngram_hashes[start : start + count - self.shingle_words + 1]
                )
                sets.append(shingles[run_bounds(shingles)[:-1]])
        return sets

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures, truncated to 16 bits per value, for concatenated non-empty shingle sets."""
        seeds = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
        values = shingles.astype(np.uint32)
        result = np.empty((len(starts), len(seeds)), "<u2")
        for column, multiplier in enumerate(
            mix_hash64(seeds).astype(np.uint32) | np.uint32(1)
        ):
            result[:, column] = np.minimum.reduceat(values * multiplier, starts)
        return result

    def posterior(self, num_compared: int) -> list[float]:
        """Return the probability of reaching the threshold for each number of matching values, with a uniform prior."""
        trials, p = num_compared + 1, self.threshold
        return list(
            accumulate(
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(trials)
            )
        )

    @cached_property
    def looks(self) -> list[tuple[int, int, int]]:
        """The pruning rounds, as ``(start band, end band, minimum cumulative matches)``."""
        ends = [*range(_BANDS_PER_BATCH, self.bands, _BANDS_PER_BATCH), self.bands]
        min_matches = [
            sum(p < self.tolerance for p in self.posterior(end * self.band_rows)[:-1])
            for end in ends
        ]
        return list(zip([0, *ends], ends, min_matches))

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune unlikely pairs in rounds. Return the remaining pairs, each with a bitmask of its matching bands."""
        banded = signatures.reshape(
            len(signatures), self.bands, self.band_rows
        ).transpose(1, 2, 0)
        match_counts = np.zeros(len(left), np.int64)
        band_masks = np.zeros(len(left), np.int64)
        for start, end, min_matches in self.looks:
            equal = banded[start:end].take(left, axis=2) == banded[start:end].take(
                right, axis=2
            )
            match_counts += equal.sum(axis=(0, 1))
            band_masks |= (equal.all(axis=1) << np.arange(start, end)[:, None]).sum(
                axis=0
            )
            keep = match_counts >= min_matches
            left = left[keep]
            right = right[keep]
            match_counts = match_counts[keep]
            band_masks = band_masks[keep]
        return left, right, band_masks

    def reaches_threshold(
        self, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether the exact Jaccard similarity of each pair of sets reaches the threshold."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        overlaps = _intersection_sizes(sets, left, right)
        return overlaps / (sizes[left] + sizes[right] - overlaps) >= self.threshold


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, batch_size: int = 2048
) -> np.ndarray:
    """Count shared shingles per pair: directly for a few pairs, otherwise by batched incidence matrix products."""
    if len(left) <= 2 * len(sets):
        return np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ]
        )
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_bounds(shingles[order]))
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    column = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )
    overlaps = np.zeros((len(sets), len(sets)))
    bounds = run_bounds(column // batch_size)
    for start, end in zip(bounds, bounds[1:]):
        incidence = np.zeros((len(sets), batch_size), np.float32)
        incidence[row[start:end], column[start:end] % batch_size] = 1
        overlaps += incidence @ incidence.T
    return overlaps[left, right]
