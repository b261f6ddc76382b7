import random
import re
import textwrap
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from tallynet.llm.jobs import license_report
from tallynet.llm.license_templates import DEFAULT_TEMPLATES
from tallynet.llm.licenses import scan_licenses
from tests.llm.samples import (
    with_edge_cases,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, get_query_plan

COMMON_LICENSES = Path("/usr/share/common-licenses")
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def dice_coefficient(left, right):
    left, right = (set(pairwise(text.split())) for text in (left, right))
    return 2 * len(left & right) / (len(left) + len(right))


def best_window_similarity(text, template):
    """Return the highest Dice coefficient between the template and any contiguous window of words in the text."""
    bigrams = list(pairwise(text.split()))
    template_bigrams = set(pairwise(template.split()))
    best_score = 0
    for start in range(len(bigrams)):
        window, overlap = set(), 0
        for bigram in bigrams[start:] if bigrams[start] in template_bigrams else ():
            overlap += bigram in template_bigrams and bigram not in window
            window.add(bigram)
            best_score = max(
                best_score, 2 * overlap / (len(window) + len(template_bigrams))
            )
    return best_score


def test_license_report_matches_known_notices(spark, corpus_dir, corpus_texts, capsys):
    report_df = license_report(spark, corpus_dir)
    expected_licenses = [
        (doc_id, sorted(NOTICES[line] for line in NOTICES if line in (text or "")))
        for doc_id, text in corpus_texts
    ]
    assert_rows_equal(
        report_df,
        [
            (doc_id, min(names, default=None), float(bool(names)), ",".join(names))
            for doc_id, names in expected_licenses
        ],
    )
    assert sum(bool(names) for _, names in expected_licenses) > 10
    assert not re.search("Python|Pandas|Arrow|Join", get_query_plan(report_df, capsys))


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    templates = [(f"t{size}", generate_text(size % 3, size)) for size in range(2, 40)]
    texts = [
        replace_random_words(
            generate_text(rng.randrange(3), rng.randrange(4, 70)), i, rng.randrange(4)
        )
        for i in range(400)
    ]
    best_matches = [
        min(
            (-best_window_similarity(text, template), name)
            for name, template in templates
        )
        for text in texts
    ]
    expected = [
        (i, name, -neg_score) if -neg_score >= 0.75 else (i, None, 0.0)
        for i, (neg_score, name) in enumerate(best_matches)
    ]
    result_df = scan_licenses(
        create_documents_df(spark, list(enumerate(texts))), templates, threshold=0.75
    )
    assert_rows_equal(result_df.select("doc_id", "license", "dice"), expected)


def test_detects_licenses_in_edge_case_rows(spark):
    license_texts = dict(reversed(DEFAULT_TEMPLATES))
    commented_license = "\n".join(
        f"# {line}" for line in license_texts["BSD-3-Clause"].splitlines()
    )
    expected_by_text = {
        f"Copyright (c) 2020 Some Body\n\n{license_texts['MIT'].upper()}": ["MIT"],
        f"{generate_text(1, 20_000)}\n\n{commented_license}\n\n{generate_text(2, 500)}": [
            "BSD-3-Clause"
        ],
        license_texts["BSD-2-Clause"]: ["BSD-2-Clause"],
        f"{generate_text(3, 50)}. Released under the ISC licence! {generate_text(4, 50)}": [
            "ISC"
        ],
        "© 2021 Some Long Company Name, all rights reserved": [
            "LicenseRef-All-Rights-Reserved"
        ],
    }
    rows = with_edge_cases(list(enumerate(expected_by_text)))
    result_df = scan_licenses(create_documents_df(spark, rows)).select(
        "doc_id", "matches.license", "`with.dot`"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, expected_by_text.get(text, []), "extra") for doc_id, text in rows],
    )


def test_detects_multiline_licenses_without_surrounding_blank_lines(spark):
    license_texts = {name: text for name, text in DEFAULT_TEMPLATES if "\n" in text}
    cases = [
        (body, [name])
        for name, text in license_texts.items()
        for body in (text, textwrap.fill(text, 60))
    ]
    cases += [
        ("\n".join(license_texts[name] for name in names), names)
        for names in (["BSD-2-Clause", "BSD-3-Clause"], ["GPL-3.0", "MIT", "MPL-2.0"])
    ]
    cases.append(("again\n" * 5000 + "Released under\nthe ISC\nLicense", ["ISC"]))
    rows = [
        (i, f"{generate_text(1, 300)}\n{body}\n{generate_text(2, 300)}")
        for i, (body, _) in enumerate(cases)
    ]
    result_df = scan_licenses(create_documents_df(spark, rows)).select(
        "doc_id", "matches.license", "dice"
    )
    assert_rows_equal(
        result_df, [(i, names, 1.0) for i, (_, names) in enumerate(cases)]
    )


def test_no_line_span_scores_higher_than_best_match(spark):
    rng = random.Random(0)
    templates = [
        (f"t{size}", generate_text(size, size, 30)) for size in range(4, 40, 5)
    ]
    rows, expected = [], []
    for i in range(100):
        body = replace_random_words(rng.choice(templates)[1], i, rng.randrange(4))
        words = f"{generate_text(i + 100, 15, 30)} {body} {generate_text(i + 200, 15, 30)}".split()
        lines = "".join(word + rng.choice("   \n") for word in words).split("\n")
        lines = [line for line in lines for _ in range(rng.choice([1, 1, 1, 1, 4]))]
        spans = [
            " ".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        ]
        neg_score, name = min(
            (-best_window_similarity(" ".join(lines), template), name)
            for name, template in templates
        )
        assert -neg_score >= max(
            dice_coefficient(span, template)
            for span in spans
            for _, template in templates
        )
        rows.append((i, "\n".join(lines)))
        expected.append((i, name, -neg_score) if -neg_score >= 0.75 else (i, None, 0.0))
    result_df = scan_licenses(
        create_documents_df(spark, rows), templates, threshold=0.75
    )
    assert_rows_equal(result_df.select("doc_id", "license", "dice"), expected)


@pytest.mark.skipif(
    not COMMON_LICENSES.is_dir(), reason="this system keeps no licence texts"
)
def test_identifies_full_license_files_without_matching_similar_licenses(spark):
    expected_by_file = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    expected_by_file |= {
        name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")
    }
    files = [
        *expected_by_file,
        "Artistic",
        "GFDL-1.2",
        "GFDL-1.3",
        "GPL-1",
        "LGPL-2",
        "MPL-1.1",
    ]
    rows = [(name, (COMMON_LICENSES / name).read_text()) for name in files]
    docs_df = create_documents_df(spark, rows, "file STRING, text STRING")
    for file, best_match, names in (
        scan_licenses(docs_df).select("file", "license", "matches.license").collect()
    ):
        assert set(names) - {"LicenseRef-All-Rights-Reserved"} == (
            {expected_by_file[file]} if file in expected_by_file else set()
        )
        assert best_match == expected_by_file.get(file, best_match)


def test_detects_inline_license_and_ignores_lookalike_notices(spark):
    license_texts = dict(reversed(DEFAULT_TEMPLATES))
    expected_by_text = {
        " ".join(
            f"{generate_text(1, 900)} Copyright 2020 Some Body {license_texts['MIT']} {generate_text(2, 900)}".split()
        ): ["MIT"],
        f"{license_texts['BSD-3-Clause']}\n" * 300: ["BSD-3-Clause"],
        license_texts["MPL-2.0"].replace("Mozilla", "Eclipse"): [],
        "This work is licensed under the Eclipse Public License, Version 2.0": [],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 International License": [],
    }
    result_df = scan_licenses(
        create_documents_df(spark, list(enumerate(expected_by_text)))
    )
    assert_rows_equal(
        result_df.select("doc_id", "matches.license"),
        enumerate(expected_by_text.values()),
    )


def test_empty_inputs(spark):
    assert not scan_licenses(create_documents_df(spark, [])).collect()
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, [(1, "a b")]), []).select(
            "license", "dice"
        ),
        [(None, 0.0)],
    )
