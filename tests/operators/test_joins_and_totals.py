from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallynet.operators.joins import cross_join_items, join_lookup
from tallynet.operators.totals import (
    with_running_totals,
    weighted_median,
    with_rank,
    with_totals,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    frame,
    get_query_plan,
    settings,
)

# Disable AQE, which would coalesce these small partitions and hide the row distribution.
MULTI_PARTITION_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def largest_partition_fraction(df):
    sizes = Counter(
        partition_id
        for partition_id, *_ in df.select(spark_partition_id(), "*").collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_preserves_duplicates_and_matches_null_keys(spark, any_size, how):
    df = frame(spark, [(1,)] * 50 + [(None,)] * 20 + [(2,), (3,)], "key INT")
    lookup_df = frame(
        spark,
        [(1, "a"), (1, "b"), (None, "c"), (2, "d"), (4, "e")],
        "key INT, value STRING",
    )
    expected = (
        [(1, "a"), (1, "b")] * 50
        + [(None, "c")] * 20
        + [(2, "d")]
        + [(3, None)] * (how == "left")
    )
    assert_rows_equal(join_lookup(df, lookup_df, ["key"], how), expected)


def test_join_lookup_splits_hot_key_above_broadcast_threshold(spark):
    skewed_df = spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    with settings(spark, MULTI_PARTITION_SETTINGS):
        joined_df = join_lookup(
            skewed_df, spark.range(8000).selectExpr("id AS key", "id AS value"), ["key"]
        )
        assert largest_partition_fraction(joined_df) < 0.3


def test_cross_join_items_avoids_nested_loop_join(spark, any_size, capsys):
    result = cross_join_items(
        spark.range(3).selectExpr("map(1, id) AS entries"),
        frame(spark, [("a",), ("b",)], "item STRING"),
    )
    assert_rows_equal(result, [({1: i}, item) for i in range(3) for item in "ab"])
    plan = get_query_plan(result, capsys)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_totals(spark, any_size):
    df = frame(
        spark,
        [(None, 1, 1)] * 10 + [(None, 2, 4), (7, 1, 8), (7, 1, 1)],
        "a INT, b INT, n INT",
    )
    result = with_totals(
        df, "n", {"by_a": ["a"], "by_both": ["a", "b"]}, largest_group=100
    )
    assert_rows_equal(
        result,
        [(None, 1, 1, 14, 10)] * 10
        + [(None, 2, 4, 14, 4), (7, 1, 8, 9, 9), (7, 1, 1, 9, 9)],
    )


def test_running_totals_ranks_and_medians(spark, any_size):
    df = frame(
        spark, [(None, value) for value in range(1, 41)] + [(1, 5)], "g INT, value INT"
    )
    running_totals_df = with_running_totals(df, ["g"], ["value"], {"sum": col("value")})
    assert_rows_equal(
        running_totals_df,
        [(None, v, v * (v + 1) // 2, 820) for v in range(1, 41)] + [(1, 5, 5, 5)],
    )
    ranked_df = with_rank(df, ["g"], [desc("value")])
    assert_rows_equal(
        ranked_df, [(None, v, 41 - v, 40) for v in range(1, 41)] + [(1, 5, 1, 1)]
    )
    assert_rows_equal(
        weighted_median(df, ["g"], "value", "value"), [(None, 29), (1, 5)]
    )


def test_rank_and_totals_distribute_large_group_across_partitions(spark):
    df = spark.range(8000).withColumn("g", lit(1))
    with settings(spark, MULTI_PARTITION_SETTINGS):
        assert largest_partition_fraction(with_rank(df, ["g"], ["id"])) < 0.3
        assert (
            largest_partition_fraction(
                with_totals(df, "id", {"total": ["g"]}, largest_group=8000)
            )
            < 0.3
        )
