import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallynet.plans import features, features_sql
from tallynet.plans.inputs import PLAYERS
from tallynet.plans.inputs_sql import CURRENT_CLICKS_CTE, player_cells_cte
from tallynet.sources.csv_files import read_csv
from tests.events import EventLogReader
from tests.support import assert_matches_sql, fetch_player_rows, scalar


@pytest.mark.parametrize(
    "job, sql",
    [
        (features.apply_fitted_encoder, features_sql.CODED_NEW_SEASON),
        (features.profile_raw_columns, features_sql.NUMBER_PROFILES),
        (features.bucket_histogram, features_sql.BUCKET_SIZES),
        (features.probability_deciles, features_sql.PROBABILITY_BUCKET_SIZES),
        (features.category_index, features_sql.CATEGORY_CODES),
        (features.parse_birthdates, features_sql.BIRTH_DATES),
    ],
)
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_extraction_encodes_csv_and_quarantines_rows_without_target(
    spark, data_dir, duck, out
):
    events = EventLogReader(spark)
    result = features.extract_features(spark, data_dir, out)
    assert sum(plan.count("Scan csv") for plan in events.operators()) == 1
    assert_matches_sql(result, duck, features_sql.CODED_PLAYERS)
    assert {"FG%", "AST/TOV", "MIN", "Collage"} <= set(
        read_csv(spark, f"{out}/raw").columns
    )
    assert spark.read.parquet(f"{out}/features").dtypes[1:] == [
        ("features", "array<int>"),
        ("target", "int"),
    ]
    quarantined_count = spark.read.parquet(f"{out}/quarantine").count()
    assert result.count() + quarantined_count == scalar(
        duck, "SELECT count(*) FROM player_stats"
    )


def test_click_features_are_encoded_with_unbiased_noise_variable(
    spark, data_dir, duck, out
):
    result = features.extract_click_features(spark, data_dir, out)
    assert_matches_sql(
        result.drop("noise"), duck, features_sql.CODED_CLICKS_WITHOUT_NOISE
    )
    noise_values = [row.noise for row in result.collect()]
    assert set(noise_values) == {0, 1}
    assert abs(sum(noise_values) - len(noise_values) / 2) < 2 * math.sqrt(
        len(noise_values)
    )
    grouped = result.unpivot("noise", result.columns[2:], "variable", "code").groupBy(
        "variable", "code"
    )
    for *_, noise_sum, group_size in grouped.agg(F.sum("noise"), count("*")).collect():
        assert abs(noise_sum - group_size / 2) <= 2 * math.sqrt(group_size)
    unlabelled_count = scalar(
        duck,
        f"WITH {CURRENT_CLICKS_CTE} SELECT count(*) FROM clicks WHERE outcome IS NULL",
    )
    assert spark.read.parquet(f"{out}/quarantine").count() == unlabelled_count


def test_approximate_deciles_are_within_rank_error(spark, data_dir, duck):
    sql = f"""WITH {player_cells_cte(PLAYERS.features.numeric)}
              SELECT column_name, list(value ORDER BY value) FROM cells WHERE value IS NOT NULL GROUP BY ALL"""
    values_by_column = dict(duck.sql(sql).fetchall())
    splits = {
        (row.column_name, row.k): row
        for row in features.approx_quantile_splits(spark, data_dir).collect()
    }
    assert len(splits) == 11 * len(values_by_column)
    for (column, k), row in splits.items():
        values = values_by_column[column]
        n = len(values_by_column[column])
        min_rank = bisect_left(values, row.split_value) + 1
        max_rank = bisect_right(values, row.split_value)
        assert min_rank <= max_rank
        assert min_rank - n / 1000 - 1 <= k * n / 10 <= max_rank + n / 1000 + 1
        assert row.split_value == {0: values[0], 10: values[-1]}.get(k, row.split_value)
        assert row.is_new == (
            k == 0 or row.split_value > splits[column, k - 1].split_value
        )


def test_approximate_context_counts_are_within_five_percent(spark, data_dir, duck):
    rows = fetch_player_rows(duck)
    estimates = sorted(features.approx_context_counts(spark, data_dir).collect())
    assert [(width, n) for width, _, n in estimates] == [
        (width, len(rows)) for width in range(1, 29)
    ]
    for width, context_count, n in estimates:
        assert context_count <= n
        assert context_count == pytest.approx(
            len({row[:width] for row in rows}), rel=0.05
        )
