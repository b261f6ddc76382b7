import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallynet.llm.jobs import quality_report
from tallynet.llm.quality import evaluate_quality, compute_text_statistics
from tallynet.llm.robust import RobustFit
from tallynet.operators.joins import join_lookup
from tests.llm.samples import with_edge_cases, create_documents_df, generate_text
from tests.support import assert_rows_equal, frame, get_query_plan

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"
BASE_STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_statistics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_report_has_exact_counts_and_agrees_with_labels(
    spark, corpus_dir, corpus, corpus_texts
):
    report = quality_report(spark, corpus_dir).collect()
    assert_rows_equal(
        [row[:7] for row in report],
        [
            (doc_id, *compute_base_statistics(text or ""))
            for doc_id, text in corpus_texts
        ],
    )
    assert not any(row.kept and row.base_failed for row in report)
    kept_by_id = {row.doc_id: row.kept for row in report}
    high_quality_kept, low_quality_kept = (
        [
            kept_by_id[row["doc_id"]]
            for row in corpus["labels"]
            if row["quality"] == label
        ]
        for label in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.1


def test_baseline_is_per_source_and_unaffected_by_duplicates(spark):
    def generate_table_text(seed):
        return generate_text(seed, 60 + seed).replace(" ", " | ")

    rows = [(i, generate_text(i, 60 + i), "en", "books") for i in range(50)]
    rows += [(100 + i, generate_table_text(i), "en", None) for i in range(35)]
    rows += [(200 + i, generate_table_text(99), "en", "books") for i in range(100)]
    rows += [
        (300 + i, generate_text(i, 200 + i), "en", f"small {i}") for i in range(150)
    ]
    rows += [
        (500, generate_table_text(7), "en", "small 0"),
        (501, generate_table_text(7), None, "books"),
    ]
    results_by_id = {
        row.doc_id: row
        for row in evaluate_quality(
            create_documents_df(spark, rows, DOCUMENTS_SCHEMA)
        ).collect()
    }
    assert {doc_id for doc_id, row in results_by_id.items() if not row.kept} == {
        *range(200, 300),
        500,
        501,
    }


def test_rejects_low_quality_text_regardless_of_group_size(spark):
    low_quality_text = generate_text("junk", 80).upper().replace(" ", " # ")
    rows = [(0, generate_text(i, 50 + i), "en", "web") for i in range(99)]
    for size in (1, 2, 29, 30):
        rows += [(size, low_quality_text, f"lang {size}", "web")]
        rows += [
            (0, generate_text(100 * size + i, 60 + i), f"lang {size}", "web")
            for i in range(size - 1)
        ]
    results = evaluate_quality(
        create_documents_df(spark, rows, DOCUMENTS_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == [1, 2, 29, 30]
    assert None not in {row.distance for row in results}


def test_minimum_covariance_determinant_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for group in range(20):
        points = np.vstack(
            [
                rng.normal(0, [1, 2], (9, 2)),
                rng.normal(0, 3, (3, 2)) + [[40, 0], [0, 70], [-30, -50]],
            ]
        )
        subsets = map(np.array, combinations(points, 9))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        rows += [(group, *point) for point in points.tolist()]
        expected.append((group, *best_subset.mean(axis=0).tolist()))
    estimates_df = RobustFit(["g"], [0.01] * 2).least_determinant(
        frame(spark, rows, "g INT, x0 DOUBLE, x1 DOUBLE")
    )
    assert_rows_equal(estimates_df.select("g", "m0", "m1"), expected)


def test_statistics_handle_edge_cases_without_python_udfs(spark, capsys):
    rows = with_edge_cases(
        [
            *((i, generate_text(i, 12 * i, 4)) for i in range(1, 9)),
            (9, "a\n\na\n \n \na\r\nb <é> " * 2),
        ]
    )
    docs_df = create_documents_df(
        spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA
    )
    assert_rows_equal(
        evaluate_quality(docs_df).select("doc_id", *BASE_STATISTIC_COLUMNS),
        [(doc_id, *compute_base_statistics(text or "")) for doc_id, text in rows],
    )
    assert not re.search(
        "Python|Pandas|InArrow",
        get_query_plan(compute_text_statistics(docs_df), capsys),
    )


def test_estimates_are_robust_to_20_percent_outliers(spark, any_size):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, -0.3], [0, -0.3, 2]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 4000),
            rng.normal([7, -5, 3], 0.3, (1000, 3)),
        ]
    )
    points_df = frame(
        spark,
        [("g", *point) for point in points.tolist()],
        "g STRING, x0 DOUBLE, x1 DOUBLE, x2 DOUBLE",
    )
    estimator = RobustFit(["g"], [0.01] * 3)
    estimates = estimator.estimates(points_df)
    row = estimates.frame.first().asDict()
    mean = [row[f"m{i}"] for i in range(3)]
    cholesky_factor = np.array(
        [[row.get(f"l{i}_{j}", 0) for j in range(3)] for i in range(3)]
    )
    assert mean == pytest.approx(
        [1, 2, 3], abs=0.08
    ) and cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, abs=0.2)
    *point, squared_distance = (
        join_lookup(points_df, estimates, ["g"])
        .select("x0", "x1", "x2", estimator.squared_distance())
        .first()
    )
    assert squared_distance == pytest.approx(
        np.sum(np.linalg.solve(cholesky_factor, np.subtract(point, mean)) ** 2)
    )
    assert estimator.radius(0.975) == pytest.approx(9.3484, abs=1e-4)


def test_empty_input_returns_no_rows(spark):
    assert not evaluate_quality(
        create_documents_df(spark, [], DOCUMENTS_SCHEMA)
    ).collect()
