import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallynet.llm.jobs import packing_plan, tokenizer_path
from tallynet.llm.packing import assemble_sequences, best_two_fit, pack_documents
from tallynet.llm.tokens import TokenEncoder
from tests import support
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(tokenizer_path())


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def split_into_token_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*get_token_ids(tokenizer, text), 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            chunk = ids[max(end - capacity, 0) : end]
            yield doc_id, chunk_index, end - len(chunk), len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def assert_contiguous_packing(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def pack_bins_sequentially(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        swap_candidates = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
        ]
        if swap_candidates:
            pair = max(swap_candidates, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted(
                (Counter([*unpacked, current_bin.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin += pair
        yield Counter(current_bin)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8))
def test_histogram_plan_matches_sequential_packing(histogram):
    planned_bins = [
        contents
        for contents, repeats in best_two_fit(histogram, 30)
        for _ in range(repeats)
    ]
    assert planned_bins == list(
        pack_bins_sequentially(Counter(histogram).elements(), 30)
    )


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [
        ({4: 1, 3: 2}, 1),
        ({4: 1, 3: 2}, 1),
    ]


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            list(
                best_two_fit(
                    {length: 10**12 // length for length in range(1, 257)}, 256
                )
            )
        )
        < 4 * 256
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=5)
        | st.sampled_from([" ", "  ", "\n", "'s", "\xa0", "\x85", "<|endoftext|>", "7"])
    )
)
def test_encoder_matches_tokenizer(tokenizer, encoder, parts):
    (ids,) = encoder.encode(pa.array(["".join(parts)]))
    assert ids.tolist() == get_token_ids(tokenizer, "".join(parts))


def test_encoder_matches_tokenizer_on_full_vocabulary_and_edge_cases(
    tokenizer, encoder
):
    texts = [
        *tokenizer.decode_batch(
            [[token_id] for token_id in range(tokenizer.get_vocab_size())]
        ),
        *EDGE_CASE_TEXTS[1:],
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        get_token_ids(tokenizer, text) for text in texts
    ]


def test_encoder_supports_word_bpe_vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (ids,) = TokenEncoder(path).encode(pa.array(["Hello  World"]))
    assert ids.tolist() == get_token_ids(Tokenizer.from_file(path), "Hello  World")


def test_packs_entire_corpus_with_minimal_padding(
    spark, tokenizer, corpus_dir, corpus_texts
):
    packed_rows = packing_plan(spark, corpus_dir).collect()
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        split_into_token_chunks(tokenizer, corpus_texts, 2048),
    )
    sequence_lengths = assert_contiguous_packing(packed_rows, 2048)
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048 + 1


def test_edge_cases_round_trip_through_packed_sequences(spark, tokenizer, any_size):
    rows = with_edge_cases(
        [
            *((i, generate_text(i, i)) for i in range(1, 40)),
            *((i, "a copy") for i in range(40, 200)),
        ]
    )
    packed_df = pack_documents(
        create_documents_df(spark, rows), tokenizer_path(), capacity=64, with_ids=True
    )
    sequences = dict(assemble_sequences(packed_df).collect())
    chunks = packed_df.collect()
    assert_rows_equal(
        [row[:5] for row in chunks], split_into_token_chunks(tokenizer, rows, 64)
    )
    assert_contiguous_packing(chunks, 64)
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in chunks
    )


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rows = [(i, generate_text(i, i % 7)) for i in range(200)]
    expected = pack_documents(
        create_documents_df(spark, rows), tokenizer_path(), 64
    ).collect()
    with support.settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert_rows_equal(
            pack_documents(
                create_documents_df(spark, rows[::-1]), tokenizer_path(), 64
            ),
            expected,
        )


def test_empty_input_returns_no_rows(spark):
    assert not pack_documents(
        create_documents_df(spark, []), tokenizer_path()
    ).collect()
