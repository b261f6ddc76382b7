"""Suffix sorting based on prefix-free parsing (Boucher et al., 2019).

A *trigger* is a fixed-width string selected by a rolling hash. A *phrase* runs from one trigger to the end of the
next. Each text suffix begins with a phrase suffix that contains a trigger only at its end, so these phrase suffixes
form a prefix-free set. Text suffixes can therefore be sorted by the dictionary rank of their phrase suffixes, with
ties broken by the phrases that follow in the parse.

Triggers are closed syncmers (Edgar, 2021): the minimum hash among their eight-byte substrings (s-mers) belongs to the
first or the last. This test depends only on the trigger itself, yet bounds the distance to the next trigger.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallynet.llm.arrays import extract_byte_ranges
from tallynet.llm.suffixes import (
    RangeMinimum,
    common_prefix_lengths,
    byte_suffix_ranks,
    suffix_ranks,
)
from tallynet.llm.words import (
    mix_hash64,
    get_parent_indices,
    pack_byte_prefixes,
    ranges,
    sliding_window_reduce,
    to_utf8_buffer,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """The text index, range of suffix start positions, and closing trigger of each phrase."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    triggers: np.ndarray


class SortedSuffixes(NamedTuple):
    """Sorted suffixes, each as a segment index, an offset in that segment, and whether it matches the next suffix."""

    stretches: np.ndarray
    offsets: np.ndarray
    matches_next: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser for comparing suffixes on their first ``depth`` bytes. Any window of that size contains a full trigger."""

    depth: int

    def __post_init__(self) -> None:
        if self.depth < 1:
            raise ValueError("a match has at least one byte")

    @property
    def _piece(self) -> int:
        return min(8, (self.depth + 3) // 4)

    @property
    def width(self) -> int:
        """Trigger width in bytes. Consecutive triggers start at most this width minus one s-mer apart."""
        return (self.depth + self._piece + 1) // 2

    def triggers(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of each trigger in the texts delimited by ``offsets``."""
        padded = np.append(data, np.zeros(self.width + 8, np.uint8))
        smers = np.ndarray(len(padded) - 7, "<u8", padded, strides=1) << np.uint64(
            64 - 8 * self._piece
        )
        hashes = (smers * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        last_offset = self.width - self._piece
        min_hashes = sliding_window_reduce(hashes, last_offset + 1, np.minimum)[
            : len(data)
        ]
        starts = np.flatnonzero(
            np.minimum(
                hashes[: len(data)], hashes[last_offset : last_offset + len(data)]
            )
            == min_hashes
        )
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + self.width <= offsets[text_ids + 1]
        return starts[in_bounds], text_ids[in_bounds]

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        """Group the suffixes of at least ``depth`` bytes into segments by their first trigger."""
        triggers, text_ids = self.triggers(data, offsets)
        starts = np.maximum(np.append(0, triggers + 1)[:-1], offsets[text_ids])
        ends = np.minimum(triggers, offsets[text_ids + 1] - self.depth) + 1
        return Segments(
            *(column[starts < ends] for column in (text_ids, starts, ends, triggers))
        )

    def trigger_hashes(self, data: np.ndarray, triggers: np.ndarray) -> np.ndarray:
        """Return a 48-bit hash of each trigger."""
        chunk_offsets = np.arange(0, self.width, 8)
        chunks = pack_byte_prefixes(
            data, triggers[:, None] + chunk_offsets, self.width - chunk_offsets
        )
        return (
            mix_hash64(chunks + mix_hash64(chunk_offsets.view(np.uint64))).sum(axis=1)
            >> np.uint64(16)
        ).view(np.int64)

    def corpus_order(self, segments: pa.Array) -> SortedSuffixes:
        """Sort the suffixes of the segments. Each segment must end ``depth`` bytes after its last suffix starts."""
        data, offsets = to_utf8_buffer(segments)
        triggers, text_ids = self.triggers(data, offsets)
        first_trigger_indices = np.searchsorted(text_ids, np.arange(len(segments)))
        closing_triggers = triggers[first_trigger_indices]

        dictionary = pc.dictionary_encode(
            extract_byte_ranges(data, offsets[:-1], closing_triggers + self.width)
        )
        entries, entry_offsets = to_utf8_buffer(dictionary.dictionary)
        dictionary_ranks = byte_suffix_ranks(entries, np.diff(entry_offsets))

        phrase_ends = np.minimum(
            np.append(triggers[1:], len(data)) + self.width, offsets[text_ids + 1]
        )
        parse = pc.rank(
            extract_byte_ranges(data, triggers, phrase_ends), tiebreaker="dense"
        ).to_numpy()
        parse_order = np.argsort(
            suffix_ranks(parse, np.bincount(text_ids))[first_trigger_indices]
        )
        parse_ranks = np.argsort(parse_order)
        lcp_index = self._common_prefixes(
            data, closing_triggers[parse_order], offsets[1:][parse_order]
        )

        suffix_counts = np.diff(offsets) - self.depth + 1
        segment_ids = get_parent_indices(suffix_counts)
        suffix_offsets = ranges(np.zeros_like(suffix_counts), suffix_counts)
        ranks = dictionary_ranks[
            entry_offsets[dictionary.indices.to_numpy()][segment_ids] + suffix_offsets
        ]
        order = np.argsort(ranks * len(segments) + parse_ranks[segment_ids])
        segment_ids = segment_ids[order]
        suffix_offsets = suffix_offsets[order]
        ranks = ranks[order]

        # Distinct phrase suffixes differ within ``depth`` bytes, so only ties need further comparison in the parse.
        ties = np.flatnonzero(ranks[1:] == ranks[:-1])
        matches_next = np.zeros(len(order), bool)
        bytes_before_trigger = (closing_triggers - offsets[:-1])[
            segment_ids[ties]
        ] - suffix_offsets[ties]
        lcp_from_trigger = lcp_index.between(
            parse_ranks[segment_ids[ties]], parse_ranks[segment_ids[ties + 1]]
        )
        matches_next[ties] = bytes_before_trigger + lcp_from_trigger >= self.depth
        return SortedSuffixes(segment_ids, suffix_offsets, matches_next)

    def _common_prefixes(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> RangeMinimum:
        """Build an index of the longest common prefix (LCP), in bytes, of any two of the sorted parse suffixes."""
        windows = sliding_window_view(np.pad(data, (0, self.depth)), self.depth)
        lengths = ends - starts
        return RangeMinimum(
            np.min(
                [
                    common_prefix_lengths(windows, starts[:-1], starts[1:]),
                    lengths[:-1],
                    lengths[1:],
                ],
                axis=0,
            )
        )
