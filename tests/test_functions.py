import math
import random
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, var_pop

from tallynet.functions import dates, draws, gamma, labels, statistics, text
from tests.brute_force import chi_square_upper_tail
from tests.support import frame, settings


def evaluate(spark, column_fn, arg_types, rows):
    """Apply a column function to rows of arguments and collect the results."""
    df = frame(
        spark,
        rows,
        ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(arg_types.split())),
    )
    return [value for (value,) in df.select(column_fn(*map(col, df.columns))).collect()]


def assert_function_results(spark, column_fn, arg_types, expected):
    """Assert that a column function returns the expected results with ANSI mode on and off."""
    rows = [key if isinstance(key, tuple) else (key,) for key in expected]
    for ansi_enabled in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert (
                dict(zip(expected, evaluate(spark, column_fn, arg_types, rows)))
                == expected
            )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        " 7 ": 7.0,
        "+7": 7.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1e1": -10.0,
        "1E+2": 100.0,
    }
    invalid_inputs = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,204",
        "41%",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "-",
        ".",
        "1 2",
    ]
    assert_function_results(
        spark, text.parse_number, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_whole_number_truncates_and_returns_null_on_overflow(spark):
    expected = {
        "12.7": 12,
        "-0.9": 0,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "1e999": None,
        "DNP": None,
    }
    assert_function_results(spark, text.parse_whole_number, "string", expected)


def test_fill_missing_replaces_only_null_and_empty_strings(spark):
    assert_function_results(
        spark, text.fill_missing, "string", {None: "NA", "": "NA", " ": " ", "na": "na"}
    )


def test_day_difference(spark):
    expected = {
        (20240228, "20240301"): 2,
        (20230301, "20230228"): -1,
        (20230229, "20230301"): None,
    }
    assert_function_results(
        spark,
        dates.day_diff,
        "int string",
        expected | {(2023011, "20230301"): None, (20230101, "00000101"): None},
    )


def test_parse_long_date(spark):
    valid_cases = {
        "March 4, 1990": date(1990, 3, 4),
        "dECEMBER 09, 2001": date(2001, 12, 9),
    }
    invalid_inputs = [
        "Mar 4, 1990",
        "February 30, 1990",
        " March 4, 1990",
        "March 4 1990",
        "March 4, 90",
        "",
        None,
    ]
    assert_function_results(
        spark,
        dates.parse_long_date,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_whole_percent_divides_before_multiplying(spark):
    assert_function_results(
        spark,
        statistics.whole_percent,
        "long long",
        {(29, 200): 14, (1, 200): 1, (1, 8): 13, (1, 201): 0},
    )


def test_expected_counts_are_exact_beyond_double_precision(spark):
    large_count = 10**17
    expected = {
        (10, 1, 4): 3,
        (10, 1, 2): 5,
        (large_count + 1, large_count, 2 * large_count): large_count // 2 + 1,
    }
    assert_function_results(
        spark, statistics.expected_count, "long long long", expected
    )


def test_normalized_score_uses_min_of_domain_size_and_total(spark):
    expected = {
        (12.0, 4.0, 200): 2.0,
        (12.0, 1e30, 4): 2.0,
        (4.0, 1.0, 100): 2.0,
        (4.0, 4.0, 1): None,
    }
    assert_function_results(
        spark, statistics.normalized_score, "double double long", expected
    )


def test_odds_with_zero_or_null_denominator(spark):
    *defined_odds, undefined_odds = evaluate(
        spark, statistics.odds, "double double", [(1, 4), (0, None), (1, 0), (0, 0)]
    )
    assert defined_odds == [0.25, math.inf, math.inf]
    assert math.isnan(undefined_odds)


def test_factor_and_set_label_formatting(spark):
    assert evaluate(
        spark, labels.factor_label, "int array<int>", [(3, []), (3, [1, 2])]
    ) == ["P(3)", "P(3|1,2)"]
    assert evaluate(spark, labels.set_label, "array<int>", [([],), ([1, 4],)]) == [
        "E",
        "1-4",
    ]


def test_score_label_rounds_exact_binary_value(spark):
    rng = random.Random(1)
    scores = [
        5.125,
        6.375,
        5.0,
        1234567.5,
        *(rng.randrange(900, 10**6) / 200 for _ in range(2000)),
    ]
    assert evaluate(spark, labels.score_label, "double", zip(scores)) == [
        f"{score:.2f}" for score in scores
    ]


@pytest.mark.parametrize(
    "chi, dof, cdf",
    [(3.841459, 1, 0.95), (2, 2, 0.632121), (4, 4, 0.593994), (0, 3, 0)],
)
def test_known_chi_square_values(chi, dof, cdf):
    assert gamma.tails(chi, dof) == pytest.approx((cdf, 1 - cdf), abs=1e-6)


@given(st.integers(1, 3000), st.floats(0.01, 4))
def test_chi_square_tails_match_finite_sum(dof, ratio):
    lower, upper = gamma.tails(ratio * dof, dof)
    assert upper == pytest.approx(
        chi_square_upper_tail(ratio * dof, dof), rel=1e-9, abs=1e-300
    )
    assert lower + upper == pytest.approx(1)


def test_chi_square_tails_for_large_degrees_of_freedom():
    assert gamma.tails(1e10, 1e10)[0] == pytest.approx(0.5, abs=1e-5)
    assert gamma.tails(1e6, 1e30) == (0, 1)


def assert_distribution(spark, inverse_cdf, probabilities, mean, variance, skewness):
    """Assert that sampling at evenly spaced quantiles reproduces the expected probabilities and moments."""
    num_samples = 200_000
    samples_df = spark.range(num_samples).select(
        inverse_cdf((col("id") + 0.5) / num_samples).alias("value")
    )
    frequencies = dict(samples_df.groupBy("value").count().collect())
    assert all(
        abs(frequencies.get(k, 0) - num_samples * p) <= 1.01
        for k, p in probabilities.items()
    )
    moments = samples_df.agg(
        avg("value"), var_pop("value"), F.skewness("value")
    ).first()
    assert moments == pytest.approx((mean, variance, skewness), rel=0.01)


@pytest.mark.parametrize("mean", [1, 7, 31, 500, 10**6])
def test_poisson_samples_match_exact_distribution(spark, mean):
    counts = range(max(mean - 5000, 0), mean + 5000)
    probabilities = {
        k: math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts
    }
    assert_distribution(
        spark,
        lambda quantile: draws.poisson(lit(mean), quantile),
        probabilities,
        mean,
        mean,
        mean**-0.5,
    )


@pytest.mark.parametrize("trials", [1, 31, 500])
def test_binomial_samples_match_exact_distribution(spark, trials):
    probabilities = {
        k: math.comb(trials, k) * 0.8**k * 0.2 ** (trials - k)
        for k in range(trials + 1)
    }
    moments = 0.8 * trials, 0.16 * trials, -0.6 / math.sqrt(0.16 * trials)
    assert_distribution(
        spark,
        lambda quantile: draws.binomial(lit(trials), 0.8, quantile),
        probabilities,
        *moments,
    )
