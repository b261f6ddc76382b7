import math
from collections import Counter

import pytest

from tallynet.plans import searches, searches_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (searches.flatten_observations, searches_sql.FLAT_OBSERVATIONS),
        (searches.variable_cardinalities, searches_sql.CODE_PROFILES),
        (searches.conditional_percent, searches_sql.TARGET_PERCENTAGES),
        (searches.hotel_expected_bookings, searches_sql.HOTEL_LIFTS),
        (searches.window_conversion_rates, searches_sql.WINDOW_CONVERSIONS),
    ],
)
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_sampling_rate_holds_in_every_stratum(spark, data_dir, duck):
    population = duck.sql(
        "SELECT DISTINCT obs_id, dt, dest, target FROM observations"
    ).fetchall()
    sample = [
        tuple(row) for row in searches.sample_observations(spark, data_dir).collect()
    ]
    assert len(set(sample)) == len(sample)
    assert set(sample) <= set(population)
    for column_idx in (1, 2, 3):
        sample_counts = Counter(row[column_idx] for row in sample)
        for value, stratum_size in Counter(
            row[column_idx] for row in population
        ).items():
            assert (
                abs(sample_counts[value] - 0.8 * stratum_size)
                <= 2.5 * math.sqrt(stratum_size) + 1
            )
