"""Phrase extraction for a batch of texts, and a Bloom filter for phrase lookups in tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import expr

from tallynet.llm.suffixes import suffix_lengths
from tallynet.llm.words import Words, mix_hash64
from tallynet.workspace import Measured

# Byte lookup tables for piece delimiters, which a phrase cannot span, and for word characters.
_IS_PIECE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_PIECE_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))

_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)
_PHRASES_PER_SLOT = 4
_BIT_SHIFTS = (0, 6, 12, 18)
_SLOT_SHIFT = 24


@dataclass(frozen=True)
class Pieces:
    """Lowercased words and their hashes. ``goes_on`` marks words followed by another in the same delimited piece."""

    words: Words
    hashes: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, seeds: np.ndarray) -> "Pieces":
        """Tokenize and hash the texts. The same phrase gets different fingerprints under different ``seeds``."""
        words = Words.of(pc.ascii_lower(texts), _IS_WORD_BYTE.take)
        is_piece_start = np.zeros(len(words.starts) + 1, bool)
        is_piece_start[words.bounds] = True
        is_piece_start[
            np.searchsorted(
                words.starts, np.flatnonzero(_IS_PIECE_DELIMITER.take(words.data))
            )
        ] = True
        return cls(
            words,
            words.hashes() ^ seeds.view(np.uint64)[words.owners],
            ~is_piece_start[1:],
        )

    def fingerprints(self) -> np.ndarray:
        """Return one fingerprint per text. Each text must be a single phrase."""
        powers = _HASH_BASE ** (suffix_lengths(self.words.counts) - 1).view(np.uint64)
        prefix_sums = np.cumsum(np.append(np.uint64(0), self.hashes * powers))
        return mix_hash64(np.diff(prefix_sums[self.words.bounds]))

    def sections(self, size: int) -> list[range]:
        """Return consecutive ranges of ``size`` word indices that together cover all words."""
        return [
            range(start, start + size) for start in range(0, len(self.hashes), size)
        ]

    def bordered(
        self,
        is_candidate: Callable[[np.ndarray], np.ndarray | bool],
        max_words: int,
        section: range,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, by increasing length, the starts and fingerprints of phrases whose subphrases are all candidates.

        This covers the candidates and their negative border, so the border never has to be materialized.
        Phrases start within ``section`` but may end beyond it.
        """
        extended_section = slice(section.start, section.stop + max_words - 1)
        hashes = self.hashes[extended_section]
        has_next = self.goes_on[extended_section]
        starts = np.arange(len(hashes))
        rolling_hashes = hashes
        for length in range(1, max_words + 1):
            fingerprints = mix_hash64(rolling_hashes)
            num_in_section = np.searchsorted(starts, len(section))
            yield section.start + starts[:num_in_section], fingerprints[:num_in_section]
            candidate_mask = np.zeros(len(hashes) + 1, bool)
            candidate_mask[starts] = is_candidate(fingerprints)
            can_extend = (candidate_mask[:-1] & candidate_mask[1:] & has_next)[starts]
            starts = starts[can_extend]
            rolling_hashes = (
                rolling_hashes[can_extend] * _HASH_BASE + hashes[starts + length]
            )


@dataclass(frozen=True)
class PhraseFilter:
    """Layered Bloom filter of fingerprints, with no false negatives. A phrase sets four bits of one 64-bit slot."""

    layers: tuple[np.ndarray, ...] = ()

    def adding(self, phrases: Measured, max_bytes: int) -> "PhraseFilter":
        """Return a filter with each row's ``fingerprint`` added in a new layer of at most ``max_bytes``."""
        num_slots = max(1, min(phrases.rows // _PHRASES_PER_SLOT, max_bytes // 8))
        slot = expr(
            f"int(shiftrightunsigned(fingerprint, {_SLOT_SHIFT}) % {num_slots}) AS slot"
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        slot_bitmasks = (
            phrases.frame.groupBy(slot)
            .agg(expr(f"bit_or({bitmask_sql}) AS bits"))
            .toArrow()
        )
        layer = np.zeros(num_slots, np.int64)
        layer[slot_bitmasks["slot"].to_numpy()] = slot_bitmasks["bits"].to_numpy()
        return PhraseFilter((*self.layers, layer.view(np.uint64)))

    @property
    def earlier(self) -> "PhraseFilter":
        """The filter without its most recent layer."""
        return PhraseFilter(self.layers[:-1])

    def holds(self, fingerprints: np.ndarray) -> np.ndarray:
        bitmasks = np.zeros_like(fingerprints)
        found = np.zeros(len(fingerprints), bool)
        for shift in _BIT_SHIFTS:
            bitmasks |= np.uint64(1) << (
                fingerprints >> np.uint64(shift) & np.uint64(63)
            )
        for layer in self.layers:
            found |= (
                layer[
                    (fingerprints >> np.uint64(_SLOT_SHIFT)).view(np.int64) % len(layer)
                ]
                & bitmasks
                == bitmasks
            )
        return found
