"""Encode text as token ids using a ``tokenizers`` JSON file."""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tallynet.llm.words import mix_hash64, pack_byte_prefixes, ranges, to_utf8_buffer

MAX_DEFINITION_BYTES = 64 << 20

# Split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters too new to be classified consistently across Unicode versions, and runs too long to merge by rank in
# linear time. The patterns are matched separately because RE2 is 40x slower when they are combined.
_UNUSUAL_CHARACTER_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"
_LONG_RUN_PATTERN = r"\S{1000}|\s{1000}"
# Safe as a word delimiter: it is an unusual character, so texts containing it use the fallback tokenizer.
_SEPARATOR, _SEPARATOR_ID = "\ue000", 1 << 30
_CACHED_WORDS, _IDS_PER_WORD = 1 << 20, 8


class TokenEncoder:
    """Encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE vocabulary is converted to merge ranks, from which ``tiktoken`` produces identical ids
    four times as fast. Texts with unusual characters, long runs or added tokens fall back to ``tokenizers``, as do all
    other vocabulary types.
    """

    def __init__(self, path: str):
        if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor")
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_rank = _build_tiktoken_encoding(config)
        added_token_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._unusual = "|".join([_UNUSUAL_CHARACTER_PATTERN, *added_token_patterns])

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_word(self) -> "_WordCache":
        return _WordCache(self._by_rank)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids for each text. Texts must be non-null."""
        has_long_run = pc.match_substring_regex(
            texts.cast(pa.binary()), _LONG_RUN_PATTERN
        )
        fallback_mask = np.asarray(
            pc.or_(pc.match_substring_regex(texts, self._unusual), has_long_run)
        ) | (not self._by_rank)
        fast_path_ids = iter(
            ()
            if fallback_mask.all()
            else self._by_word.encode(texts.filter(~fallback_mask))
        )
        for text, use_fallback in zip(texts, fallback_mask):
            if use_fallback:
                yield np.array(
                    self._general.encode(text.as_py(), add_special_tokens=False).ids,
                    np.uint32,
                )
            else:
                yield next(fast_path_ids)


class _WordCache:
    """Fixed-size cache of token ids for recently seen short words, keyed by the word's bytes.

    Byte-level tokens never span a visible character and the space after it, so texts can safely be split there.
    """

    def __init__(self, encoding: tiktoken.Encoding):
        self._encoding = encoding
        self._keys = np.zeros((2, _CACHED_WORDS), np.uint64)
        self._lengths = np.zeros(_CACHED_WORDS, np.uint8)
        self._ids = np.zeros(_CACHED_WORDS * _IDS_PER_WORD, np.uint32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        starts = word_offsets[:-1]
        sizes = np.diff(word_offsets)
        # The cache key is up to 15 bytes of the word followed by its size. Longer words are never cached.
        head = pack_byte_prefixes(data, starts, sizes)
        tail = pack_byte_prefixes(data, starts + 8, np.clip(sizes - 8, 0, 7))
        tail |= np.minimum(sizes, 16).view(np.uint64) << np.uint64(56)
        slots = (mix_hash64(mix_hash64(head) + tail) % _CACHED_WORDS).view(np.int64)
        is_hit = (self._keys[0, slots] == head) & (self._keys[1, slots] == tail)

        lengths = self._lengths[slots].astype(np.int64)
        misses = np.flatnonzero(~is_hit)
        new_ids, lengths[misses] = self._encode_each(
            data, starts[misses], sizes[misses]
        )
        id_offsets = np.append(0, np.cumsum(lengths))
        ids = self._ids.take(ranges(slots * _IDS_PER_WORD, lengths), mode="clip")
        ids[ranges(id_offsets[misses], lengths[misses])] = new_ids

        cacheable = misses[(sizes[misses] < 16) & (lengths[misses] <= _IDS_PER_WORD)]
        write_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_idx]
        self._keys[:, write_slots], self._lengths[write_slots] = (
            head[to_cache],
            tail[to_cache],
        ), lengths[to_cache]
        self._ids[ranges(write_slots * _IDS_PER_WORD, lengths[to_cache])] = ids[
            ranges(id_offsets[to_cache], lengths[to_cache])
        ]
        return np.split(ids, id_offsets[np.searchsorted(word_offsets, offsets[1:-1])])

    def _encode_each(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the given words and the token count per word."""
        offsets = pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(sizes), offsets, pa.py_buffer(data[ranges(starts, sizes)])
        )
        joined = (
            to_utf8_buffer(pc.binary_join_element_wise(words, "", _SEPARATOR))[0]
            .tobytes()
            .decode()
        )
        ids = self._encoding.encode_to_numpy(
            joined, allowed_special="all", disallowed_special=()
        )
        return (
            ids[ids != _SEPARATOR_ID],
            np.diff(np.flatnonzero(ids == _SEPARATOR_ID), prepend=-1) - 1,
        )


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build an equivalent ``tiktoken`` encoding for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    # A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = {byte: byte for byte in printable} | {
        256 + i: byte for i, byte in enumerate(non_printable)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [
        model["vocab"].get(token) for token in [*map(chr, byte_decoder), *merged_tokens]
    ]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    token_bytes = (
        token.translate(byte_decoder).encode("latin-1")
        for token in [*map(chr, byte_decoder), *merged_tokens]
    )
    ranks = dict(zip(token_bytes, ids))
    special_tokens = {_SEPARATOR: _SEPARATOR_ID}
    return tiktoken.Encoding(
        "tallynet",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
