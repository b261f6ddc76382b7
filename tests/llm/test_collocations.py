import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tallynet.llm import collocations, frequent_phrases
from tallynet.llm.collocations import mine_collocations
from tallynet.llm.collocations_sql import TOP_COLLOCATIONS_SQL
from tallynet.llm.frequent_phrases import Mining
from tallynet.llm.jobs import collocation_report
from tests.llm.samples import with_edge_cases, create_documents_df, generate_text
from tests.support import assert_matches_sql, assert_rows_equal, frame

SCHEMA = "doc_id LONG, text STRING, lang STRING"


def brute_force_collocations(rows, min_count, absorb_percent=100, top=2000):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(r"[^\x20\x09]+", segment.decode())
            counts = counts_by_lang["und" if lang is None else lang]
            counts[()] += len(words)
            counts.update(
                tuple(words[i : i + size])
                for size in range(1, 6)
                for i in range(len(words) - size + 1)
            )
    for lang, counts in counts_by_lang.items():
        candidates = {
            phrase
            for phrase, count in counts.items()
            if count >= min_count and len(phrase) > 1
        }
        subphrase_pairs = (
            (phrase[start:end], phrase)
            for phrase in candidates
            for end in range(len(phrase) + 1)
            for start in range(end)
        )
        subsumed = {
            subphrase
            for subphrase, phrase in subphrase_pairs
            if subphrase != phrase
            and 100 * counts[phrase] >= absorb_percent * counts[subphrase]
        }
        scored = []
        for phrase in candidates - subsumed:
            splits = (
                (split_idx, counts[phrase[:split_idx]], counts[phrase[split_idx:]])
                for split_idx in range(1, len(phrase))
            )
            score, split_idx, prefix_count, suffix_count = min(
                (1000 * counts[phrase] * counts[()] // (x * y), split_idx, x, y)
                for split_idx, x, y in splits
            )
            scored.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    prefix_count,
                    suffix_count,
                    counts[()],
                    score,
                    split_idx,
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top], 1))


@pytest.fixture(scope="module")
def rows():
    texts = [
        *(generate_text(i, 120, 6) for i in range(40)),
        *(
            f"New\tYork  CITY hall {generate_text(i, 3, 9)}; É é ～ 😀, a😀 b. a～ b!new\x0byork"
            for i in range(90)
        ),
        "only one text says this. " * 20,
        "just too rare. " * 19,
        "ho " * 24,
    ]
    return [
        (*row, ["en", None, "und", ""][i % 4])
        for i, row in enumerate(with_edge_cases(list(enumerate(texts))))
    ]


def test_collocation_report_matches_sql(spark, corpus_dir):
    duck = duckdb.connect()
    duck.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
    )
    assert_matches_sql(
        collocation_report(spark, corpus_dir), duck, TOP_COLLOCATIONS_SQL
    )


def test_edge_cases_and_top_k_ties_match_brute_force(spark, rows, any_size):
    result_df = mine_collocations(
        create_documents_df(spark, rows, SCHEMA),
        Mining(20, sample_rate=0.5),
        absorb_percent=30,
        top=7,
    )
    assert_rows_equal(
        result_df, brute_force_collocations(rows, 20, absorb_percent=30, top=7)
    )


@pytest.mark.parametrize(
    ("mining", "passes"),
    [
        (Mining(20, sample_rate=1), 1),
        (Mining(20, sample_rate=0), 5),
        (Mining(20, sample_rate=0.3, filter_bytes=8), 1),
    ],
    ids=["a perfect sample", "an empty sample", "a saturated filter"],
)
def test_expands_candidates_until_negative_border_is_infrequent(
    spark, rows, monkeypatch, mining, passes
):
    original_count = frequent_phrases._count
    calls = []
    monkeypatch.setattr(
        frequent_phrases,
        "_count",
        lambda *args: calls.append(args) or original_count(*args),
    )
    assert_rows_equal(
        mine_collocations(create_documents_df(spark, rows, SCHEMA), mining),
        brute_force_collocations(rows, 20),
    )
    assert len(calls) == 1 + passes


def test_phrases_spanning_section_boundaries_are_counted_once(spark):
    rows = [(i, generate_text(i, 900, 2), "en" if i % 3 else "fr") for i in range(6)]
    mining = Mining(20, sample_rate=0, section_words=37)
    assert_rows_equal(
        mine_collocations(create_documents_df(spark, rows, SCHEMA), mining),
        brute_force_collocations(rows, 20),
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**13 + 1
    prefix_count = 3 * 10**13 + 3
    suffix_count = 10**14 + 7
    total_words = 3 * (10**14 + 7) * 9 - 1
    counts = [
        ("en", "", 0, total_words),
        ("en", "x", 1, prefix_count),
        ("en", "y", 1, suffix_count),
        ("en", "x y", 2, phrase_count),
    ]
    counts_df = frame(spark, counts, "lang STRING, phrase STRING, words INT, n LONG")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert_rows_equal(
        mine_collocations(create_documents_df(spark, [], SCHEMA)),
        [
            (
                "en",
                1,
                "x y",
                phrase_count,
                prefix_count,
                suffix_count,
                total_words,
                8999,
                1,
            )
        ],
    )


def test_empty_input(spark):
    assert not mine_collocations(create_documents_df(spark, [], SCHEMA)).collect()
