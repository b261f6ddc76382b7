import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallynet.llm.boosting import GradientBoosting, Isotonic
from tallynet.llm.jobs import toxicity_report
from tallynet.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tallynet.llm.toxicity_features import FEATURE_NAMES, toxicity_features
from tests.llm.samples import (
    with_edge_cases,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, frame, get_sample_data_dir

# All insults in this file are synthetic test data.
LABELS_SCHEMA = "doc_id LONG, toxic INT"


def test_predicts_held_out_labels(spark, corpus_dir, corpus):
    report = {row.doc_id: row for row in toxicity_report(spark, corpus_dir).collect()}
    assert len(report) == len(corpus["documents"])
    for doc_id, row in report.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [row for row in corpus["labels"] if report[row["doc_id"]].held_out]
    clean_predictions, toxic_predictions = (
        [report[row["doc_id"]].predicted for row in held_out if row["toxic"] == label]
        for label in (0, 1)
    )
    assert np.mean(clean_predictions) < 0.03 and np.mean(toxic_predictions) >= 0.6


def test_learns_unlisted_insults_and_detects_them_at_document_end_with_edge_cases(
    spark,
):
    texts = [
        generate_text(i, 20 + 5 * i) + (f" zorblat{i % 11}" if i % 5 == 0 else "")
        for i in range(300)
    ]
    labels = [
        *((i, int(i % 5 == 0)) for i in range(300)),
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (10**6, 0),
        (-1, 1),
    ]
    model = train_toxicity_model(
        create_documents_df(spark, with_edge_cases(list(enumerate(texts)))),
        frame(spark, labels, LABELS_SCHEMA),
        250,
    )
    rows = with_edge_cases(
        [
            (1, generate_text("new", 5000) + " Zorblatish!"),
            (2, generate_text("new", 5000)),
        ]
    )
    docs_df = create_documents_df(spark, rows)
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert_rows_equal(
        non_toxic_df.select("doc_id", "text"), [row for row in rows if row != rows[0]]
    )
    scores = dict(score_toxicity(docs_df, model).select("text", "score").collect())
    assert scores[None] == scores[""] < 0.5 <= scores[rows[0][1]]


def test_near_duplicates_of_long_toxic_document_do_not_dominate_lexicon(spark):
    long_toxic_text = " ".join(f"r{i:04}ant" for i in range(3000))
    texts = [
        generate_text(i, 40) + (" zorblat" if i % 10 == 0 else "") for i in range(300)
    ]
    texts += [replace_random_words(long_toxic_text, i, 2) for i in range(120)]
    labels_df = frame(
        spark,
        [(i, int(i % 10 == 0 or i >= 300)) for i in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(
        create_documents_df(spark, list(enumerate(texts))), labels_df
    )
    insult_score, duplicate_score, clean_score = model.scores(
        pa.array(
            [
                generate_text("new", 40) + " zorblat",
                long_toxic_text,
                generate_text("new", 40),
            ]
        )
    )
    assert (
        any(term.startswith("zorb") for term in model.lexicon.to_pylist())
        and len(model.lexicon) < 10
    )
    assert clean_score < 0.5 <= min(insult_score, duplicate_score)


def test_extracts_expected_toxicity_features():
    toxic_features, empty_features, insult_only_features = toxicity_features(
        pa.array(["YOU are an 1d10t, f.o.o.l!", "", "idiot"]), pa.array(["are "])
    )
    expected = {
        "seed_count": 2,
        "mined_count": 1,
        "any_variety": 3,
        "any_density": 0.6,
        "second_person_proximity": 1,
    }
    expected |= {
        "capitals": 0.2,
        "exclamations": 0.2,
        "punctuation": 0.4,
        "obfuscation": 0.4,
    }
    assert {
        name: value
        for name, value in zip(FEATURE_NAMES, toxic_features)
        if name in expected
    } == pytest.approx(expected)
    assert (
        not empty_features.any()
        and insult_only_features[FEATURE_NAMES.index("second_person_proximity")] == 0
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(4000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    margins = (
        GradientBoosting().fit(features[:3000], labels[:3000]).margin(features[3000:])
    )
    assert np.mean((margins > 0) == labels[3000:]) > 0.95


def test_calibration_pools_adjacent_violators():
    calibration = Isotonic.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 1, 1, 1])
    )
    assert calibration(np.array([-9, 1, 2.5, 9])).tolist() == [0, 0, 0.5, 1]


def test_training_and_scoring_handle_empty_input(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), frame(spark, [], LABELS_SCHEMA)
    )
    assert not score_toxicity(create_documents_df(spark, []), model).collect()
    assert_rows_equal(
        score_toxicity(create_documents_df(spark, [(1, None)]), model, ["doc_id"]),
        [(1, 0.0)],
    )


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(5)
    boosting = GradientBoosting(trees=4, depth=2)
    features = rng.integers(0, 12, (400, 3)).astype(float)
    labels = (
        rng.random(400) < 0.1 + 0.7 * ((features[:, 0] > 4) & (features[:, 2] < 8))
    ).astype(int)
    margin = np.full(400, np.log((labels.sum() + 1) / (401 - labels.sum())))

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + boosting.l2)

    def build_leaf_masks(mask, depth):
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in features.T
            for threshold in range(11)
        ]
        best_split = max(splits, key=lambda split: sum(map(score_node, split)))
        if (
            not depth
            or sum(map(score_node, best_split)) - score_node(mask) <= boosting.min_gain
        ):
            return [mask]
        return [
            leaf
            for child_mask in best_split
            for leaf in build_leaf_masks(child_mask, depth - 1)
        ]

    for _ in range(boosting.trees):
        probability = 1 / (1 + np.exp(-margin))
        gradient, hessian = probability - labels, probability * (1 - probability)
        for leaf in build_leaf_masks(np.ones(400, bool), boosting.depth):
            margin[leaf] -= (
                boosting.learning_rate
                * gradient[leaf].sum()
                / (hessian[leaf].sum() + boosting.l2)
            )
    assert boosting.fit(features, labels).margin(features) == pytest.approx(margin)


def test_calibration_matches_min_max_formula():
    labels = (np.random.default_rng(2).random(60) < np.linspace(0, 1, 60)).astype(int)
    expected = [
        max(
            min(labels[start:end].mean() for end in range(i + 1, 61))
            for start in range(i + 1)
        )
        for i in range(60)
    ]
    assert Isotonic.fit(np.arange(60.0), labels).chances == pytest.approx(
        sorted(set(expected))
    )


def test_recall_reaches_90_percent_with_enough_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    held_out_df = (
        toxicity_report(spark, str(data_dir))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
