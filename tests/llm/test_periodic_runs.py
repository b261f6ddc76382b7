import hashlib
from fractions import Fraction
from itertools import groupby, permutations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallynet.llm.extensions import DifferenceCover, LceIndex
from tallynet.llm.jobs import summarize_runs
from tallynet.llm.periodic_runs import RunRule, collapse_runs, find_runs
from tallynet.llm.words import Words
from tests.events import EventLogReader
from tests.llm.samples import with_edge_cases, create_documents_df, generate_text
from tests.support import assert_rows_equal

COVERS = [
    DifferenceCover(),
    DifferenceCover(7, (1, 2, 4)),
    DifferenceCover(3, (1, 2)),
    DifferenceCover(1, (0,)),
]


def brute_force_periodic_runs(words, rule=RunRule()):
    word_to_code = {word: code for code, word in enumerate(words)}
    codes = np.array([word_to_code[word] for word in words])
    runs = {}
    for period in range(len(words) // rule.min_repeats, 0, -1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        ).tolist()
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if end + period - start >= max(rule.min_words, rule.min_repeats * period):
                runs[start, end + period - start] = period
    return sorted(
        ((*extent, period) for extent, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def summarise_runs(doc_id, text):
    words = (text or "").encode().split()
    runs = brute_force_periodic_runs(words)
    removed_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in removed_positions
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(
            hashlib.sha256(data).hexdigest()
            for data in (serialized_runs, collapsed_text)
        ),
    )


repetitive_texts = st.recursive(
    st.text("abc", max_size=3),
    lambda children: st.builds(
        lambda parts, repeats: ("".join(parts) * repeats)[:300],
        st.lists(children),
        st.integers(1, 9),
    ),
    max_leaves=8,
)


@settings(deadline=None)
@given(repetitive_texts, st.sampled_from(COVERS))
def test_lce_lengths_match_brute_force(text, cover):
    pairs = [
        pair
        for pair in permutations(range(len(text)), 2)
        if sum(pair) % 5 == 0 or len(text) < 60
    ]
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T
    lengths = LceIndex(np.frombuffer(text.encode(), np.uint8), cover).lengths(
        left, right
    )
    assert lengths.tolist() == [
        len(commonprefix([text[i:], text[j:]])) for i, j in pairs
    ]


@settings(deadline=None)
@given(
    st.lists(repetitive_texts, min_size=1),
    st.sampled_from(COVERS),
    st.integers(1, 9),
    st.integers(2, 5),
)
def test_finds_all_runs_for_any_cover_and_rule(texts, cover, min_words, min_repeats):
    rule = RunRule(min_words, min_repeats)
    detected_runs = find_runs(
        Words.of(pa.array([" ".join(text) for text in texts])), rule, cover
    )
    runs_by_text = {
        text_index: [tuple(run[1:]) for run in runs]
        for text_index, runs in groupby(detected_runs.T.tolist(), lambda run: run[0])
    }
    assert [runs_by_text.get(i, []) for i in range(len(texts))] == [
        brute_force_periodic_runs(text, rule) for text in texts
    ]


def test_summary_matches_brute_force_on_corpus_with_edge_cases(spark, corpus_texts):
    synthetic_texts = [
        f"{generate_text('before', 30)} {' '.join([generate_text('long period', 700)] * 5)} after",
        "a b " * 4 + "x " + "c d e " * 4,
        ("la " * 7 + "di ") * 6,
        "five " * 5,
        "a b a b a b a",
        "b a b a b a b a",
    ]
    rows = with_edge_cases([*corpus_texts[:300], *enumerate(synthetic_texts, 5000)])
    assert_rows_equal(
        summarize_runs(create_documents_df(spark, rows)),
        [summarise_runs(*row) for row in rows],
    )


def test_collapse_runs_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "Title\n\nno  no no\tno no no\nend "),
        (2, " left\nalone "),
        (3, None),
        (4, ""),
    ]
    result_df = collapse_runs(create_documents_df(spark, rows))
    assert result_df.columns.count("n_words") == 1
    expected = [
        (1, "Title\n\nno\nend ", [(1, 6, 1)], "extra"),
        *((*row, [], "extra") for row in rows[1:]),
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "runs", "start"), expected)


def test_summary_handles_empty_input_and_does_not_shuffle(spark):
    assert not summarize_runs(create_documents_df(spark, [])).collect()
    events = EventLogReader(spark)
    summarize_runs(
        spark.range(0, 40, 1, 4).selectExpr("id AS doc_id", "repeat('a ', id) AS text")
    ).collect()
    assert events.total("shuffle.write.recordsWritten") == 0


@pytest.mark.parametrize(
    "cover", [(7, (0, 1, 2)), (7, (4, 2, 1)), (7, (1, 2, 11)), (0, ())]
)
def test_rejects_invalid_difference_cover(cover):
    with pytest.raises(ValueError, match="difference cover"):
        DifferenceCover(*cover)
