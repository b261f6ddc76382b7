"""Suffix array primitives for the strings in a single block."""

from collections import deque
from collections.abc import Iterator

import numpy as np

from tallynet.llm.words import pack_byte_prefixes, ranges

_BYTES_PER_KEY = 7


def rank_tables(
    keys: np.ndarray, lengths: np.ndarray, prefix_len: int = 1
) -> Iterator[np.ndarray]:
    """Yield suffix ranks for concatenated strings of the given ``lengths`` by prefix doubling (Manber and Myers, 1993).

    ``keys`` order the suffixes by their first ``prefix_len`` symbols. Each subsequent table doubles the prefix length,
    and the last ranks the full suffixes. Suffixes do not cross string boundaries, and equal suffixes share a rank.
    """
    suffix_lens = suffix_lengths(lengths)
    num_ranks = 0
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        yield ranks
        if len(unique_keys) in (num_ranks, len(keys)) or prefix_len >= lengths.max():
            return
        next_ranks = np.where(
            suffix_lens > prefix_len, np.roll(ranks, -prefix_len) + 1, 0
        )
        keys = ranks * (len(unique_keys) + 1) + next_ranks
        prefix_len = 2 * prefix_len
        num_ranks = len(unique_keys)


def suffix_ranks(
    keys: np.ndarray, lengths: np.ndarray, prefix_len: int = 1
) -> np.ndarray:
    """Return the inverse suffix array, which is the last table from :func:`rank_tables`."""
    return deque(rank_tables(keys, lengths, prefix_len), maxlen=1).pop()


def byte_suffix_ranks(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute :func:`suffix_ranks` for byte strings. The initial sort key packs up to seven bytes, then their count."""
    key_lengths = np.minimum(suffix_lengths(lengths), _BYTES_PER_KEY)
    keys = pack_byte_prefixes(
        data, np.arange(len(data)), key_lengths
    ).byteswap() | key_lengths.view(np.uint64)
    return suffix_ranks(keys, lengths, _BYTES_PER_KEY)


def suffix_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the length of every suffix of each string, in concatenation order."""
    return -ranges(-lengths, lengths)


def common_prefix_lengths(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each ``(left, right)`` pair of rows in ``windows``."""
    mismatches = windows[left] != windows[right]
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), windows.shape[1])


class RangeMinimum:
    """Sparse table (Bender and Farach-Colton, 2000) whose row ``k`` holds the minimum of each ``2**k``-value range."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(
            values.astype(np.int32), (max(len(values).bit_length(), 1), 1)
        )
        for level in range(1, len(self._table)):
            prev_row = self._table[level - 1]
            half = 1 << level - 1
            self._table[level, :-half] = np.minimum(prev_row[:-half], prev_row[half:])

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range. Ranges must be non-empty."""
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._table[level, low], self._table[level, high - (1 << level)]
        )
