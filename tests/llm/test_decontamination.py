import hashlib
import re
import string
from collections import defaultdict

import pytest

from tallynet.llm.decontamination import (
    build_index,
    drop_contaminated,
    find_contamination,
    search_index,
)
from tallynet.llm.jobs import contamination_report
from tests.events import EventLogReader
from tests.llm.samples import with_edge_cases, create_documents_df, generate_text
from tests.support import assert_rows_equal, frame

ITEMS_SCHEMA = "item_id LONG, text STRING"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def brute_force_match_positions(text, items, window=10, slop=0):
    """Return (item_id, exact, position) for every matched token by checking each n-gram at each position."""
    words = terms(text)
    ngrams_by_first_word = defaultdict(set)
    positions = set()
    for item_id, item_words in (
        (item_id, terms(item_text)) for item_id, item_text in items
    ):
        for i in range(max(len(item_words) - window + 1, 1) if item_words else 0):
            ngrams_by_first_word[item_words[i]].add(
                (item_id, tuple(item_words[i : i + window]))
            )
    for start, word in enumerate(words):
        for item_id, phrase in ngrams_by_first_word.get(word, ()):
            lookahead = iter(
                enumerate(words[start : start + len(phrase) + slop], start)
            )
            if all(
                (
                    last_pos := next(
                        (i for i, token in lookahead if token == query_token), None
                    )
                )
                is not None
                for query_token in phrase
            ):
                positions |= {
                    (item_id, last_pos + 1 - start == len(phrase), i)
                    for i in range(start, last_pos + 1)
                }
    return positions


def test_contamination_report_matches_brute_force(
    spark, corpus_dir, corpus, corpus_texts
):
    item_ids_by_ngram = defaultdict(set)
    for item in corpus["benchmark"]:
        words = terms(item["text"])
        for i in range(len(words) - 9):
            item_ids_by_ngram[tuple(words[i : i + 10])].add(str(item["item_id"]))
    expected = []
    for doc_id, words in ((doc_id, terms(text)) for doc_id, text in corpus_texts):
        starts = [
            i
            for i in range(len(words))
            if tuple(words[i : i + 10]) in item_ids_by_ngram
        ]
        item_ids = sorted(
            {
                item_id
                for i in starts
                for item_id in item_ids_by_ngram[tuple(words[i : i + 10])]
            }
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        matched_positions = {i + offset for i in starts for offset in range(10)}
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        contamination_report(spark, corpus_dir).drop("n_near_items"), expected
    )


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 1 << 20), (2, 400), (1, 30)])
def test_finds_exact_and_proximity_matches_in_edge_case_rows(spark, slop, block_bytes):
    rows = with_edge_cases(
        [
            *((i, generate_text(i, 40, 5)) for i in range(40)),
            (50, "Alpha,BETA é"),
            (51, "gamma É"),
        ]
    )
    items = [(i, generate_text(-i, i, 5)) for i in range(2, 12)]
    items += [(20, "alpha beta"), (20, "alpha beta"), (21, "é gamma"), (None, "ONE")]
    items += [(22, None), (23, "?"), (24, "ha " * 9)]
    benchmark_df = frame(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        create_documents_df(spark, rows),
        benchmark_df,
        window=5,
        slop=slop,
        block_bytes=block_bytes,
    )
    actual = [
        (
            doc_id,
            n_words,
            sorted(
                repr((m.item_id, m.exact, i))
                for m in matches
                for i in range(m.start, m.end)
            ),
        )
        for doc_id, n_words, matches in result_df.collect()
    ]
    expected = [
        (
            doc_id,
            len(terms(text)),
            sorted(map(repr, brute_force_match_positions(text, items, 5, slop))),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(actual, expected)


def test_saved_index_can_be_searched_with_new_benchmark(spark, out):
    rows = [(i, generate_text(i, 100)) for i in range(50)]
    assert (
        build_index(create_documents_df(spark, rows), out, segment_bytes=2000).count()
        > 10
    )
    item_text = " ".join(rows[7][1].split()[20:35])
    matches = search_index(
        spark.read.parquet(out),
        frame(spark, [("q", item_text)], "item_id STRING, text STRING"),
    ).collect()
    assert [(row[0].doc_id, *row[1:]) for row in matches] == [(7, 20, 35, "q", True)]


def test_index_is_scanned_once_for_multiple_benchmark_blocks(spark):
    rows = [(i, generate_text(i, 100)) for i in range(50)]
    matches_df = search_index(
        build_index(create_documents_df(spark, rows)),
        frame(spark, rows, ITEMS_SCHEMA),
        slop=0,
        block_bytes=3500,
    )
    events = EventLogReader(spark)
    assert_rows_equal(
        [(row[0].doc_id, row.item_id) for row in matches_df.collect()],
        [(i, i) for i in range(50)],
    )
    assert [plan.count("Scan parquet") for plan in events.operators()] == [1]


def test_only_contaminated_rows_are_dropped(spark, any_size):
    rows = with_edge_cases([(1, "a leaked answer here"), (2, "a leaked other answer")])
    docs_df = create_documents_df(spark, rows)
    clean_df = drop_contaminated(
        docs_df, frame(spark, [(1, "leaked answer")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [row for row in rows if row != rows[0]]
    )


def test_empty_inputs(spark):
    assert not find_contamination(
        create_documents_df(spark, []), frame(spark, [(1, "a")], ITEMS_SCHEMA)
    ).collect()
    assert_rows_equal(
        find_contamination(
            create_documents_df(spark, [(1, "a")]), frame(spark, [], ITEMS_SCHEMA)
        ),
        [(1, 1, [])],
    )
    assert_rows_equal(
        find_contamination(
            create_documents_df(spark, [(1, None)]),
            frame(spark, [(1, None)], ITEMS_SCHEMA),
        ),
        [(1, 0, [])],
    )
