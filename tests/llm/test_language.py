import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallynet.llm.ftrl import Ftrl, fit_temperature, softmax
from tallynet.llm.jobs import language_report
from tallynet.llm.language import (
    FEATURE_BITS,
    LanguageModel,
    identify_language,
    ngram_counts,
    tf_idf,
    train_language_model,
)
from tests.llm.samples import with_edge_cases, create_documents_df
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "doc_id LONG, text STRING, lang STRING"
# Syllables for three synthetic test languages.
SYLLABLES = {"aa": "ka ki ta ti na", "bb": "ak ik at on os", "cc": "да ны ло ви же"}


def generate_language_text(lang, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir, corpus):
    report = {row.doc_id: row for row in language_report(spark, corpus_dir).collect()}
    assert len(report) == len(corpus["documents"])
    for doc_id, row in report.items():
        assert (
            row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= row.score <= 1
        )
    held_out = [
        row
        for row in corpus["documents"]
        if row["lang"] and report[row["doc_id"]].held_out
    ]
    assert (
        np.mean([report[row["doc_id"]].lang_pred == row["lang"] for row in held_out])
        > 0.98
    )


def test_handles_edge_cases_and_classifies_on_full_text(spark):
    train_rows = [
        (i, generate_language_text(lang, i), lang)
        for lang in SYLLABLES
        for i in range(60)
    ]
    train_rows += [
        (None, None, "aa"),
        (1, "123", "zz"),
        (2, generate_language_text("bb", 2), None),
        *[train_rows[0]] * 100,
    ]
    model = train_language_model(
        create_documents_df(spark, train_rows, LABELLED_SCHEMA),
        max_examples=120,
        shard_examples=40,
    )
    assert model.languages == tuple(SYLLABLES)
    rows = with_edge_cases(
        [
            (1, generate_language_text("cc", "new")),
            (
                2,
                f"{generate_language_text('aa', 1, 300)} {generate_language_text('bb', 1, 30_000)}",
            ),
        ]
    )
    predictions = (
        identify_language(create_documents_df(spark, rows), model)
        .select("doc_id", "text", "lang_pred", "score")
        .collect()
    )
    assert_rows_equal([row[:2] for row in predictions], rows)
    assert all(
        (row[2:] == ("und", 0)) == (not any(map(str.isalpha, row.text or "")))
        for row in predictions
    )
    lang_by_text = {row.text: row.lang_pred for row in predictions}
    assert (lang_by_text[rows[0][1]], lang_by_text[rows[1][1]]) == ("cc", "bb")


def test_classifies_300_languages(spark):
    def generate_sentence(lang, seed):
        """Generate a sentence from three Chinese characters unique to the language."""
        return "".join(
            random.Random(seed).choices(
                [chr(0x4E00 + 3 * lang + i) for i in range(3)], k=40
            )
        )

    train_rows = [
        (0, generate_sentence(lang, seed), f"l{lang}")
        for lang in range(300)
        for seed in range(5)
    ]
    model = train_language_model(
        create_documents_df(spark, train_rows, LABELLED_SCHEMA), epochs=1
    )
    predictions_df = identify_language(
        create_documents_df(
            spark, [(lang, generate_sentence(lang, 9)) for lang in range(300)]
        ),
        model,
        ["doc_id"],
    )
    assert_rows_equal(
        predictions_df.drop("score"), [(lang, f"l{lang}") for lang in range(300)]
    )


def test_ties_resolve_to_first_language(spark):
    uniform_model = LanguageModel(
        ("aa", "bb"), np.ones(64, np.float32), np.zeros(64, np.int32), np.zeros((1, 2))
    )
    assert_rows_equal(
        identify_language(
            create_documents_df(spark, [(1, "abc")]), uniform_model, ["doc_id"]
        ),
        [(1, "aa", 0.5)],
    )


def test_tf_idf_matches_reference_implementation():
    text = generate_language_text("aa", 1, 12)
    counts = Counter(
        f" {text} "[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(text) + 3 - size)
    )
    space_feature_idx = ngram_counts(pa.array([""]))[1]
    idf = np.full(1 << FEATURE_BITS, 3, np.float32)
    idf[space_feature_idx] = 1
    raw_weights = [
        (1 + math.log(n)) * (1 if ngram == " " else 3) for ngram, n in counts.items()
    ]
    expected = sorted(weight / math.hypot(*raw_weights) for weight in raw_weights)
    assert sorted(tf_idf(pa.array([text]), idf)[2]) == pytest.approx(expected, rel=1e-5)


def test_ftrl_matches_per_coordinate_updates():
    ftrl = Ftrl(0.5, 1.0, 0.1, 0.2)
    rng = np.random.default_rng(1)
    z = Counter()
    n = Counter()
    examples = [
        (rng.choice(6, 3, replace=False), rng.random(3), rng.integers(3))
        for _ in range(60)
    ]

    def compute_weight(coord):
        thresholded_z = (
            z[coord] - math.copysign(ftrl.l1, z[coord])
            if abs(z[coord]) > ftrl.l1
            else 0
        )
        return -thresholded_z / (
            (ftrl.beta + math.sqrt(n[coord])) / ftrl.alpha + ftrl.l2
        )

    for features, values, label in examples:
        exp_logits = [
            math.exp(
                sum(
                    compute_weight((feature, k)) * x
                    for feature, x in zip(features, values)
                )
            )
            for k in range(3)
        ]
        for (feature, x), k in product(zip(features, values), range(3)):
            gradient = (exp_logits[k] / sum(exp_logits) - (k == label)) * x
            sigma = (
                math.sqrt(n[feature, k] + gradient**2) - math.sqrt(n[feature, k])
            ) / ftrl.alpha
            z[feature, k] += gradient - sigma * compute_weight((feature, k))
            n[feature, k] += gradient**2
    state = np.zeros((2, 6, 3))
    ftrl.learn(*state, examples)
    assert ftrl.weights(*state).ravel() == pytest.approx(
        [compute_weight(coord) for coord in product(range(6), range(3))]
    )


def test_ngrams_do_not_cross_document_boundaries():
    offsets, _, counts = ngram_counts(pa.array(["Ab, ab!", "", "é"]))
    counts_per_doc = [
        sorted(doc_counts) for doc_counts in np.split(counts, offsets[1:-1])
    ]
    assert counts_per_doc == [[1, 2, 2, 2, 2, 2, 2, 2, 3], [1], [1, 1, 1, 1, 2]]


def test_l1_penalty_zeroes_uninformative_features():
    ftrl, state = Ftrl(l1=1.0), np.zeros((2, 3, 2))
    ftrl.learn(
        *state, [(np.array([label, 2]), np.ones(2), label) for label in [0, 1] * 50]
    )
    weights = ftrl.weights(*state)
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)


def test_empty_inputs_and_single_training_example(spark):
    untrained_model = train_language_model(
        create_documents_df(spark, [], LABELLED_SCHEMA)
    )
    assert not identify_language(
        create_documents_df(spark, []), untrained_model
    ).collect()
    assert_rows_equal(
        identify_language(
            create_documents_df(spark, [(1, "abc")]), untrained_model, ["doc_id"]
        ),
        [(1, "und", 0.0)],
    )
    single_example_model = train_language_model(
        create_documents_df(spark, [(1, "abc", "aa")], LABELLED_SCHEMA), epochs=1
    )
    assert_rows_equal(
        identify_language(
            create_documents_df(spark, [(1, "xyz")]), single_example_model, ["doc_id"]
        ),
        [(1, "aa", 1.0)],
    )
