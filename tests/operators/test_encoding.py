import random

import pytest
from pyspark.ml.feature import Bucketizer, StringIndexer

from tallynet.operators import encoding
from tallynet.operators.encoding import FeatureSpec, encode, fit_encoder
from tallynet.sources.encoders import load_encoder, save_encoder
from tests.events import EventLogReader
from tests.support import assert_rows_equal, frame


def test_deciles_and_frequency_ranks(spark, any_size):
    positions = ["PG"] * 3 + ["C"] * 2 + [None, ""] + ["SF"] * 2 + ["SG"]
    raw_df = frame(
        spark, zip(map(str, range(1, 21)), positions * 2), "`a.b%` STRING, `c/d` STRING"
    )
    encoder = fit_encoder(raw_df, FeatureSpec(("a.b%", "c/d"), ("c/d",)))
    assert encoder.splits == {"a.b%": [1, 2, 4, 6, 8, 10, 12, 14, 16, 18, 20]}
    assert_rows_equal(
        encoder.categories.frame.select("code", "category"),
        enumerate(["PG", "C", "NA", "SF", "SG"]),
    )
    assert_rows_equal(
        encode(raw_df.where("`a.b%` IN ('1', '20')"), encoder).select("features"),
        [([0, 0],), ([9, 4],)],
    )


def test_approximate_quantile_splits_for_continuous_column(spark):
    raw_df = spark.range(100_001).selectExpr("id / 1000 AS value")
    encoder = fit_encoder(raw_df, FeatureSpec(("value",), buckets=4, accuracy=1000))
    assert encoder.splits["value"] == pytest.approx([0, 25, 50, 75, 100], abs=0.1)


def test_encoding_matches_mllib_transformers(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaabbcde"), float(rng.randrange(40))) for _ in range(300)]
    raw_df = frame(spark, rows, "letter STRING, number DOUBLE")
    encoder = fit_encoder(raw_df, FeatureSpec(("letter", "number"), ("letter",)))
    mllib_df = Bucketizer(
        splits=encoder.splits["number"], inputCol="number", outputCol="bucket"
    ).transform(raw_df)
    mllib_df = (
        StringIndexer(inputCol="letter", outputCol="index")
        .fit(raw_df)
        .transform(mllib_df)
    )
    assert all(
        row.features == [row["index"], row.bucket]
        for row in encode(mllib_df, encoder).collect()
    )


LOW_CARDINALITY_SCHEMA = "none STRING, one STRING, two STRING, three STRING"
LOW_CARDINALITY_ROWS = [
    ("x", "5", "0", "1"),
    (None, "5", "1", "2"),
    ("", "5", "1", "3"),
]


def test_reloaded_encoder_encodes_unseen_values_with_few_splits(spark, out):
    raw_df = frame(spark, LOW_CARDINALITY_ROWS, LOW_CARDINALITY_SCHEMA)
    save_encoder(fit_encoder(raw_df, FeatureSpec(tuple(raw_df.columns))), out)
    encoder = load_encoder(spark, out)
    new_df = frame(
        spark,
        [(value,) * 4 for value in ("-9", "0.5", "2", "5", "NaN")],
        LOW_CARDINALITY_SCHEMA,
    )
    result = encoding.flag_missing_or_out_of_range(
        encode(new_df, encoder), encoder
    ).select("one", "features", "flags.outside")
    expected = [
        ("-9", [-1, 0, 0, 0], [True, True, True, True]),
        ("0.5", [-1, 0, 1, 0], [True, True, False, True]),
        ("2", [-1, 0, 1, 1], [True, True, True, False]),
        ("5", [-1, 0, 1, 1], [True, False, True, True]),
        ("NaN", [-1, -1, -1, -1], [False] * 4),
    ]
    assert_rows_equal(result, expected)


def test_bucket_bounds_with_few_splits(spark):
    raw_df = frame(spark, LOW_CARDINALITY_ROWS, LOW_CARDINALITY_SCHEMA)
    expected = [
        ("none", -1, None, None, 3),
        ("one", 0, 5.0, 5.0, 3),
        ("two", 0, 0.0, 1.0, 1),
        ("two", 1, 0.0, 1.0, 2),
        ("three", 0, 1.0, 2.0, 1),
        ("three", 1, 2.0, 3.0, 2),
    ]
    assert_rows_equal(encoding.compute_bucket_sizes(raw_df, raw_df.columns), expected)


def test_encodes_table_with_only_categorical_features(spark):
    raw_df = frame(
        spark, [("a", "1.9"), ("b", "x"), ("b", "-3")], "kind STRING, label STRING"
    )
    encoded_df = encoding.encode_table(
        raw_df, FeatureSpec(("kind",), ("kind",)), "label"
    )
    assert_rows_equal(encoded_df.select("features", "target"), [([1], 1), ([0], -3)])


def test_categorical_columns_must_be_features():
    with pytest.raises(ValueError, match="team"):
        FeatureSpec(("age",), ("team",))


def test_quantile_bracketing_preserves_splits_and_reduces_shuffle_tenfold(spark):
    raw_df = spark.range(0, 300_000, 1, 4).selectExpr("exp(10 * randn(1)) AS price")
    splits = []
    shuffle_bytes = []
    for continuous in ([], None):
        events = EventLogReader(spark)
        splits.append(encoding.fit_splits(raw_df, ["price"], continuous=continuous)[0])
        shuffle_bytes.append(events.total("shuffle.write.bytesWritten"))
    assert splits[0] == splits[1] and len(splits[0]["price"]) == 11
    assert shuffle_bytes[1] < shuffle_bytes[0] / 10


@pytest.mark.parametrize("misplaced", [False, True])
def test_bracketed_splits_are_exact_with_ties_nulls_extremes_and_inaccurate_sketch(
    spark, monkeypatch, misplaced
):
    rng = random.Random(2)
    columns = {
        "tied": [rng.choice([0.0, 0.0, rng.random()]) for _ in range(6000)],
        "extreme": [
            -1.7976931348623157e308,
            1.7976931348623157e308,
            5e-324,
            *(rng.gauss() for _ in range(5997)),
        ],
        "few": [1.0, 2.0, *[None] * 5998],
        "none": [None] * 6000,
    }
    if misplaced:
        wrong_brackets = {"tied": {"lowest": [0.0], "beyond": [0.001]}}
        monkeypatch.setattr(
            encoding,
            "_brackets",
            lambda _, names, __: wrong_brackets if "tied" in names else {},
        )
    raw_df = frame(
        spark, zip(*columns.values()), ", ".join(f"{name} DOUBLE" for name in columns)
    )
    splits, _ = encoding.fit_splits(raw_df, list(columns), continuous=list(columns))
    for name, values in columns.items():
        sorted_values = sorted(value for value in values if value is not None)
        ranks = (
            max(1, -(-k * len(sorted_values) // 10)) for k in range(11) if sorted_values
        )
        assert splits.get(name, []) == sorted(
            {sorted_values[rank - 1] for rank in ranks}
        )
