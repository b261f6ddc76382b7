import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallynet.llm.blocks import slice_batches, get_texts
from tallynet.llm.words import Words, merge_spans, hash_ngrams

TEXTS = st.lists(st.text("ab é\n\x00😀", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, length):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in text.split()]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = hash_ngrams(words.hashes(), length)
    pairs = {
        (tuple(expected[i : i + length]), hashes[i])
        for i in words.window_starts(length)
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6), st.integers(-2, 2))))
def test_merged_spans_cover_same_positions_and_are_not_adjacent(spans):
    starts, lengths, keys = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(starts, starts + lengths, keys)))
    positions = [(key, i) for start, end, key in merged for i in range(start, end)]
    assert positions == sorted(
        {(key, i) for start, length, key in spans for i in range(start, start + length)}
    )
    assert not any((key, end) in positions for _, end, key in merged)


def test_slice_batches_limits_block_size_and_preserves_all_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (10, 5000, 10, 10, 900, 900, 0)]}
    )
    blocks = list(slice_batches([batch, batch.slice(0, 0)], 1000))
    assert pa.concat_batches(blocks) == batch
    assert all(sum(map(len, block["text"].to_pylist()[:-1])) < 1000 for block in blocks)


def test_replaces_invalid_utf8_bytes():
    # Synthetic test data that is deliberately invalid UTF-8.
    malformed_texts = pa.array([b"a\xffb", None], pa.binary()).view(pa.string())
    assert get_texts(pa.record_batch({"text": malformed_texts})).to_pylist() == [
        "a�b",
        "",
    ]
