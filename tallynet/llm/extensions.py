"""Longest common extension (LCE) queries using a difference-cover sample of suffixes (Puglisi and Turpin, 2008)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallynet.llm.suffixes import RangeMinimum, common_prefix_lengths, rank_tables


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose differences cover every value modulo ``period``. The default samples 8 of every 57 positions."""

    period: int = 57
    residues: tuple[int, ...] = (0, 1, 3, 13, 32, 36, 43, 52)

    def __post_init__(self) -> None:
        valid_residues = [
            residue for residue in range(self.period) if residue in self.residues
        ]
        if (
            not valid_residues
            or valid_residues != list(self.residues)
            or (self._anchors < 0).any()
        ):
            raise ValueError(
                f"{self.residues} is not an ascending difference cover modulo {self.period}"
            )

    @cached_property
    def _anchors(self) -> np.ndarray:
        anchors = np.full(self.period, -1)
        for residue in self.residues:
            anchors[(np.array(self.residues) - residue) % self.period] = residue
        return anchors

    def shift(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an offset smaller than the period that moves both positions to sampled positions."""
        return (self._anchors[(right - left) % self.period] - left) % self.period


class LceIndex:
    """Index for constant-time longest common extension queries over a sequence of positive symbols.

    Only the sampled suffixes are sorted. The first ``period`` symbols of each form a metacharacter. In position
    order, the metacharacters of one residue encode its suffixes, so suffix sorting the much shorter string of
    metacharacters sorts the sample.
    """

    def __init__(self, symbols: np.ndarray, cover: DifferenceCover):
        period = cover.period
        num_periods = len(symbols) // cover.period + 2
        self._cover, self._rounds = cover, num_periods
        self._symbols = np.pad(symbols.astype(np.uint32), (0, 3 * period))
        self._windows = sliding_window_view(self._symbols, period)

        sample_positions = (
            np.array(cover.residues)[:, None] + period * np.arange(num_periods)
        ).ravel()
        metacharacters = (
            self._windows[sample_positions].astype(">u4").view(f"S{4 * period}").ravel()
        )
        tables = list(
            rank_tables(metacharacters, np.full(len(cover.residues), num_periods))
        )
        suffix_array = np.argsort(tables[-1])
        self._places = np.argsort(suffix_array)

        left = suffix_array[:-1].copy()
        right = suffix_array[1:].copy()
        for level, ranks in reversed(list(enumerate(tables))):
            in_bounds = (
                np.maximum(left % num_periods, right % num_periods) + (1 << level)
                < num_periods
            )
            step = (in_bounds & (ranks[left] == ranks[right])) << level
            left, right = left + step, right + step
        lcp_array = period * (left - suffix_array[:-1]) + common_prefix_lengths(
            self._windows, sample_positions[left], sample_positions[right]
        )
        self._common_prefixes = RangeMinimum(lcp_array)

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common extension for each pair of distinct positions."""
        result = np.zeros(len(left), np.int64)
        pairs = np.flatnonzero(self._symbols[left] == self._symbols[right])
        result[pairs] = common_prefix_lengths(self._windows, left[pairs], right[pairs])

        shift = self._cover.shift(left[pairs], right[pairs])
        reaches_sample = result[pairs] >= shift
        pairs = pairs[reaches_sample]
        shift = shift[reaches_sample]
        left_rank = self._place(left[pairs] + shift)
        right_rank = self._place(right[pairs] + shift)
        result[pairs] = shift + self._common_prefixes.between(
            np.minimum(left_rank, right_rank), np.maximum(left_rank, right_rank)
        )
        return result

    def _place(self, sample_positions: np.ndarray) -> np.ndarray:
        """Return the suffix array rank of the suffix at each sampled position."""
        period_index, residue = np.divmod(sample_positions, self._cover.period)
        return self._places[
            np.searchsorted(self._cover.residues, residue) * self._rounds + period_index
        ]
