from collections import Counter

import duckdb
import pytest

from tallynet.llm.jobs import repeated_passage_report
from tallynet.llm.repeats import remove_repeats
from tallynet.llm.repeats_sql import REMOVE_REPEATS_SQL
from tests.llm.samples import (
    with_edge_cases,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force_repeats(rows, window):
    tokenized_texts = [(text or "").encode().split() for _, text in rows]
    counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_texts):
        starts = (
            i for i in range(len(words)) if counts[tuple(words[i : i + window])] > 1
        )
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), sorted(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def test_report_matches_sql(spark, corpus_dir):
    duckdb_conn = duckdb.connect()
    duckdb_conn.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
    )
    assert_matches_sql(
        repeated_passage_report(spark, corpus_dir), duckdb_conn, REMOVE_REPEATS_SQL
    )


@pytest.mark.parametrize(
    ("window", "copies_per_cell"), [(35, 64), (35, 2), (8, 1), (1, 64)]
)
def test_remove_repeats_matches_brute_force_on_edge_cases(
    spark, window, copies_per_cell
):
    passage = generate_text("passage", window)
    base_text = generate_text("base", 150)
    single_doc_passage = generate_text("once", window)
    texts = [
        generate_text("first", 80),
        *(
            f"{generate_text(i, i)}\n{passage}\t {generate_text(-i, 9)}"
            for i in range(1, 30)
        ),
        *(replace_random_words(base_text, i, 1 + i % 3) for i in range(150)),
        *(generate_text(i, 300, 2) for i in range(10)),
        *[generate_text("long copy", 9000)] * 2,
        *[generate_text("too short", window - 1)] * 2,
        f"{single_doc_passage} between é {single_doc_passage}",
        f"x{passage}",
        "same " * window,
        "again " * (window + 1),
        "tick tock " * window,
    ]
    rows = with_edge_cases(list(enumerate(texts)))
    actual = [
        (
            *row[:3],
            [i for span in row.spans for i in range(*span)],
            (row.text or "").encode().split(),
        )
        for row in remove_repeats(
            create_documents_df(spark, rows), window, copies_per_cell
        ).collect()
    ]
    assert_rows_equal(actual, brute_force_repeats(rows, window))


def test_preserves_whitespace_in_remaining_text(spark, any_size):
    rows = [
        (1, "Title\n\na b c\nend  line"),
        (2, "a  b\tc"),
        (3, " left\nalone "),
        (4, None),
    ]
    result_df = remove_repeats(create_documents_df(spark, rows), window=3).select(
        "doc_id", "text"
    )
    assert_rows_equal(result_df, [(1, "Title\n\n\nend  line"), (2, ""), *rows[2:]])


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeats(create_documents_df(spark, [])).collect()
