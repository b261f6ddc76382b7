from collections import Counter
from itertools import groupby, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallynet.llm.arrays import extract_byte_ranges
from tallynet.llm.jobs import repeated_bytes_report
from tallynet.llm.prefix_free import PrefixFreeParser
from tallynet.llm.substrings import remove_repeated_bytes
from tallynet.llm.substrings_sql import REMOVE_REPEATED_BYTES_SQL
from tallynet.llm.suffixes import byte_suffix_ranks
from tallynet.llm.words import to_utf8_buffer
from tests.llm.samples import (
    with_edge_cases,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal

strings = st.lists(
    st.sampled_from(
        [b"a", b"b", b"\0", b"\xff", b"abab" * 5, b"the same long passage " * 3]
    )
).map(b"".join)


def brute_force_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, original), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        )
        remaining_bytes = (
            None
            if original is None
            else np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        )
        yield doc_id, len(text), int(removed_mask.sum()), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_bytes


@given(st.lists(strings, min_size=1, max_size=4))
def test_suffix_ranks_match_sorted_suffixes(texts):
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    ranks = {suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)))}
    data, offsets = to_utf8_buffer(pa.array(texts))
    assert byte_suffix_ranks(data, np.diff(offsets)).tolist() == [
        ranks[suffix] for suffix in suffixes
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(strings, max_size=4), st.sampled_from([1, 2, 3, 7, 30, 200]))
def test_prefix_free_parsing_yields_sorted_suffix_order(texts, depth):
    texts, parser = [*texts, b"x" * depth], PrefixFreeParser(depth)
    data, offsets = to_utf8_buffer(pa.array(texts))
    segments = parser.stretches(data, offsets)
    order = parser.corpus_order(
        extract_byte_ranges(data, segments.starts, segments.ends + depth - 1)
    )
    expected = sorted(
        text[i : i + depth] for text in texts for i in range(len(text) - depth + 1)
    )
    assert [
        data[i : i + depth].tobytes()
        for i in segments.starts[order.stretches] + order.offsets
    ] == expected
    assert order.matches_next.tolist() == [
        suffix == next_suffix for suffix, next_suffix in pairwise([*expected, None])
    ]


def test_report_matches_sql(spark, corpus_dir):
    duckdb_conn = duckdb.connect()
    duckdb_conn.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
    )
    assert_matches_sql(
        repeated_bytes_report(spark, corpus_dir), duckdb_conn, REMOVE_REPEATED_BYTES_SQL
    )


@pytest.mark.parametrize(
    ("length", "bucket_stretches"), [(200, 4096), (200, 3), (24, 1), (1, 4096)]
)
def test_remove_repeated_bytes_matches_brute_force_on_edge_cases(
    spark, length, bucket_stretches
):
    passage = generate_text("passage", 80)[:length]
    base_text = generate_text("base", 150)
    single_doc_passage = generate_text("once", 80)[:length]
    texts = [
        generate_text("first", 80),
        *(
            f"{generate_text(i, i)}{passage}{generate_text(-i - 1, 30)}"
            for i in range(60)
        ),
        *(replace_random_words(base_text, i, 1 + i % 3) for i in range(100)),
        *(generate_text(i, 300, 2) for i in range(10)),
        *[generate_text("long copy", 9000)] * 2,
        *[generate_text("too short", 80)[: length - 1]] * 2,
        f"{single_doc_passage}é{single_doc_passage}è",
        passage[: length // 2],
        passage[length // 2 :],
        "y" * length,
        "z" * (length + 1),
    ]
    rows = with_edge_cases(list(enumerate(texts)))
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), length, bucket_stretches
    )
    assert_rows_equal(result_df.drop("text"), brute_force_substring_dedup(rows, length))


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    rows = [(1, "abcé one"), (2, "abcè two"), (3, None), (4, "")]
    result_df = remove_repeated_bytes(create_documents_df(spark, rows), 4).select(
        "doc_id", "text"
    )
    assert_rows_equal(result_df, [(1, "� one"), (2, "� two"), *rows[2:]])


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_bytes(create_documents_df(spark, [])).collect()
