import pytest

from tallynet.streaming import backfills, backfills_sql, searches
from tests.events import EventLogReader
from tests.support import assert_matches_sql, scalar


@pytest.mark.parametrize(
    "job, sql",
    [
        (
            backfills.stream_empirical_joint,
            backfills_sql.PERIOD_EMPIRICAL_PROBABILITIES,
        ),
        (backfills.stream_conditional_tables, backfills_sql.REGIONAL_CPT_ENTRIES),
        (backfills.stream_score_observations, backfills_sql.BOOKING_ODDS),
        (backfills.stream_edge_monitor, backfills_sql.WINDOW_EDGE_SCORES),
        (backfills.stream_period_landing, backfills_sql.LANDING_COUNTS),
        (backfills.stream_click_outcomes, backfills_sql.HOTEL_LABEL_COUNTS),
        (backfills.stream_encode_files, backfills_sql.ENCODER_MISMATCHES),
    ],
)
def test_stream_matches_batch_result_and_terminates(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)
    assert not spark.streams.active


@pytest.mark.parametrize(
    "job",
    [
        backfills.stream_score_observations,
        backfills.stream_conditional_tables,
        backfills.stream_empirical_joint,
        backfills.stream_period_landing,
    ],
)
def test_stream_input_files_are_written_without_sort(
    spark, data_dir, duck, out, monkeypatch, job
):
    monkeypatch.setattr(searches.ObservationStream, "consume", lambda *_: None)
    events = EventLogReader(spark)
    job(spark, data_dir, out)
    *_, write_plan = (plan for plan in events.operators() if "WriteFiles" in plan)
    assert "Sort" not in write_plan
    input_df = spark.read.option("recursiveFileLookup", True).parquet(f"{out}/inbox")
    assert input_df.count() == scalar(duck, "SELECT count(*) FROM observations")
