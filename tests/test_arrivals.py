"""Tests for deduplicating observations by first arrival with bounded task sizes."""

from pyspark.sql.functions import spark_partition_id

from tallynet.streaming import arrivals
from tallynet.workspace import BROADCAST_THRESHOLD_SETTING
from tests.events import EventLogReader
from tests.support import assert_rows_equal, settings


def observations(spark, start, end):
    return spark.range(start, end, 1, 1).selectExpr(
        "id AS obs_id", "TIMESTAMP_NTZ '2023-01-31 12:00' AS loaded_at"
    )


def test_deduplication_spreads_large_input_split_across_tasks(spark, out, monkeypatch):
    monkeypatch.setattr(arrivals, "TASK_ROWS", 100)
    batch_df = observations(spark, 0, 1500).union(observations(spark, 0, 100))
    deduplicated_df = arrivals.deduplicate_batch(batch_df, 0, out)
    assert (
        max(
            row_count
            for _, row_count in deduplicated_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 150
    )
    assert_rows_equal(deduplicated_df, observations(spark, 0, 1500).collect())


def test_seen_id_join_parallelism_scales_with_id_count(spark, out, monkeypatch):
    monkeypatch.setattr(arrivals, "TASK_IDS", 100)
    arrivals.deduplicate_batch(observations(spark, 0, 1000), 0, out)
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "-1"}):
        events = EventLogReader(spark)
        deduplicated_df = arrivals.deduplicate_batch(
            observations(spark, 900, 1900), 1, out
        )
    assert events.most_tasks() == 20
    assert_rows_equal(deduplicated_df, observations(spark, 1000, 1900).collect())
