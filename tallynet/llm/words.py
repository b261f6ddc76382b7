"""Vectorized word tokenization, word hashing and n-gram hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. Text ``i`` contains the words at ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> "Words":
        """Tokenize texts into maximal runs of UTF-8 bytes matching ``is_word_byte``, which must reject spaces."""
        data, offsets = to_utf8_buffer(pc.binary_join_element_wise(texts, "", " "))
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return get_parent_indices(self.counts)

    def strings(self) -> pa.Array:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        lengths = self.ends - self.starts
        result = mix_hash64(
            pack_byte_prefixes(self.data, self.starts, lengths)
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = 8 * ranges(np.ones_like(long_words), extra_chunks)
        chunks = pack_byte_prefixes(
            self.data, self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(
            result, word_idx, mix_hash64(mix_hash64(chunks) + offsets.view(np.uint64))
        )
        return mix_hash64(result)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 buffer and byte offsets of non-null texts. The last offset is the buffer length."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_byte_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each range into a 64-bit integer."""
    padded = np.append(data, np.zeros(16, np.uint8))
    return (
        np.ndarray(len(data) + 8, "<u8", padded, strides=1)[starts]
        & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def sliding_window_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every window of ``length`` values by combining two shorter, possibly overlapping windows."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
    return mix_hash64(
        sliding_window_reduce(
            word_hashes, length, lambda left, right: mix_hash64(left) + right
        )
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping half-open spans with equal ``keys``. Return the sorted starts, ends and keys."""
    if not len(starts):
        return starts, ends, *keys
    order = np.lexsort((starts, *reversed(keys)))
    starts, ends, keys = starts[order], ends[order], [key[order] for key in keys]
    # Offset each group past the previous one so a single running maximum works across all groups.
    offsets = np.cumsum(
        np.append(False, np.any([key[1:] != key[:-1] for key in keys], axis=0))
    ) * (int(ends.max()) + 1)
    max_ends = np.maximum.accumulate(ends + offsets)
    first = np.flatnonzero(np.append(True, (starts + offsets)[1:] > max_ends[:-1]))
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], (max_ends - offsets)[last], *(key[first] for key in keys)
