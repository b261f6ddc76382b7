"""Streaming tests for mid-batch failure recovery and for late and duplicate rows."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from tallynet.operators.encoding import FeatureSpec, fit_encoder
from tallynet.operators.network import Network
from tallynet.sources.csv_files import RawLayout
from tallynet.sources.schemas import TABLE_SCHEMAS
from tallynet.streaming.clicks import ClickOutcomeStream
from tallynet.streaming.raw_files import FileEncodingStream
from tallynet.streaming.searches import (
    BookingScoreStream,
    EdgeScoreStream,
    JointCountStream,
    PeriodLandingStream,
    RegionalCptStream,
)
from tallynet.workspace import MAX_PARTITION_BYTES_SETTING
from tests import brute_force
from tests.events import EventLogReader
from tests.support import assert_rows_equal, frame, settings, stop

START_TIME = datetime(2023, 1, 31, 12)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def write_searches(spark, inbox, *searches):
    """Append searches, given as ``(obs_id, day_offset, code, target)`` tuples, to the inbox."""
    rows = [
        (
            obs_id,
            "p",
            "r",
            1,
            START_TIME + timedelta(days=day_offset),
            START_TIME + timedelta(days=day_offset),
            [code],
            target,
        )
        for obs_id, day_offset, code, target in searches
    ]
    frame(spark, rows, TABLE_SCHEMAS["observations"]).write.parquet(inbox, "append")


def write_clicks(spark, inbox, *clicks):
    schema = (
        "click_id BIGINT, revision INT, hotel_id BIGINT, outcome INT, partner STRING"
    )
    frame(spark, [(*click, "p") for click in clicks], schema).write.parquet(
        inbox, "append"
    )


def consume_and_fail_after(stream, inbox, target, method_name, monkeypatch):
    """Consume the inbox, injecting a failure after the given method runs but before Spark commits the batch."""
    original = getattr(target, method_name)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(target, method_name, lambda *args: stop(original(*args)))
        stream.consume(inbox)


def test_replayed_batch_and_late_duplicates_are_counted_once(
    spark, inbox, out, monkeypatch
):
    stream = JointCountStream(spark, out, width=2)
    write_searches(
        spark, inbox, (1, 0, 0, 0), (1, 0, 0, 0), (2, 900, 0, 0), (3, 0, None, 0)
    )
    stream.consume(inbox)
    write_searches(
        spark, inbox, (1, 0, 0, 0), (3, 0, None, 0), (4, -900, 1, 1), (5, 0, 0, 0)
    )
    consume_and_fail_after(stream, inbox, stream, "apply", monkeypatch)

    restarted = JointCountStream(spark, out, width=2)
    restarted.consume(inbox)
    assert_rows_equal(
        restarted.current(), [("p", [0, 0], 3, 0.75), ("p", [1, 1], 1, 0.25)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine").select("obs_id", "status"),
        [(3, "null_code")],
    )


def test_replay_does_not_duplicate_landed_rows(spark, inbox, out, monkeypatch):
    stream = PeriodLandingStream(spark, out, width=2)
    write_searches(spark, inbox, (1, 0, 0, 0), (2, 1, 0, None))
    consume_and_fail_after(stream, inbox, stream, "apply", monkeypatch)
    write_searches(spark, inbox, (1, 0, 0, 0), (3, 0, 0, 0))
    stream.consume(inbox)
    first_period = "20230131-20230131"
    second_period = "20230201-20230201"
    expected = [
        (1, first_period, "landed"),
        (2, second_period, "malformed"),
        (3, first_period, "landed"),
    ]
    assert_rows_equal(stream.current().select("obs_id", "dt", "status"), expected)


def test_landing_writes_rows_without_sorting(spark, inbox, out):
    stream = PeriodLandingStream(spark, out, width=2)
    write_searches(spark, inbox, *((obs_id, obs_id % 5, 0, 0) for obs_id in range(100)))
    events = EventLogReader(spark)
    stream.consume(inbox)
    write_plans = [plan for plan in events.operators() if "WriteFiles" in plan]
    assert write_plans and not any("Sort" in plan for plan in write_plans)
    assert len(list(Path(out, "landed").rglob("*.parquet"))) == 5
    assert_rows_equal(
        stream.current().select("obs_id", "status"),
        [(obs_id, "landed") for obs_id in range(100)],
    )


def test_windows_are_rescored_after_failure_between_count_and_score_writes(
    spark, inbox, out, monkeypatch
):
    nodes_df = frame(spark, [(0, []), (1, [0])], "node_idx INT, parents ARRAY<INT>")
    stream = EdgeScoreStream(spark, out, nodes_df, width=2, days=2)
    write_searches(spark, inbox, (1, 1, 0, 0))
    stream.consume(inbox)
    write_searches(spark, inbox, (2, 0, 1, 1))
    consume_and_fail_after(stream, inbox, stream.daily, "add", monkeypatch)
    stream.consume(inbox)
    windows = {
        date(2023, 1, 30): [(1, 1)],
        date(2023, 1, 31): [(1, 1), (0, 0)],
        date(2023, 2, 1): [(0, 0)],
    }
    assert_rows_equal(
        stream.current(),
        [
            (day, 0, 1, brute_force.score(rows, 1, [], [0]))
            for day, rows in windows.items()
        ],
    )


def test_revisions_update_counts_after_failure_between_table_writes(
    spark, inbox, out, monkeypatch
):
    stream = ClickOutcomeStream(spark, out)
    large_click_id = 1 << 40
    write_clicks(
        spark, inbox, (1, 1, 10, 1), (2, 3, None, None), (large_click_id, 1, 20, 2)
    )
    stream.consume(inbox)
    write_clicks(spark, inbox, (1, 2, 20, 0), (2, 2, 30, 1), (2, 3, None, None))
    consume_and_fail_after(stream, inbox, stream.counts, "add", monkeypatch)
    stream.consume(inbox)
    assert_rows_equal(
        stream.current(), [("p", 20, 2, 1, 0, 1), ("p", None, 1, 0, 1, 1)]
    )
    assert_rows_equal(
        stream.clicks.read().select("click_id", "revision"),
        [(1, 2), (2, 3), (large_click_id, 1)],
    )


def test_revisions_write_only_changed_rows_regardless_of_table_size(spark, inbox, out):
    stream = ClickOutcomeStream(spark, out)
    write_clicks(
        spark,
        inbox,
        *((click_id, 1, click_id % 5000, 0) for click_id in range(100_000)),
    )
    stream.consume(inbox)
    write_clicks(
        spark,
        inbox,
        *((click_id, 2, click_id % 5000, 1) for click_id in range(0, 100_000, 10_001)),
    )
    events = EventLogReader(spark)
    stream.consume(inbox)
    assert events.total("output.recordsWritten") == 10 + 10
    assert_rows_equal(
        stream.current().selectExpr("sum(click_count)", "sum(booked)"), [(100_000, 10)]
    )


def test_ledger_read_prunes_partitions_to_batch_load_days(spark, inbox, out):
    stream = JointCountStream(spark, out, width=2)
    write_searches(spark, inbox, (1, 0, 0, 0), (2, 1, 0, 0))
    stream.consume(inbox)
    # Corrupt the first day's partition so that reading any of its files would fail.
    for path in (
        corrupted_files := list(
            Path(out, "ledger/load_day=2023-01-31").rglob("*.parquet")
        )
    ):
        path.write_bytes(b"not parquet")
    write_searches(spark, inbox, (2, 1, 0, 0), (3, 1, 0, 0))
    stream.consume(inbox)
    assert corrupted_files and stream.current().first().n == 3


def test_regional_cpts_recover_from_mid_batch_failure(spark, inbox, out, monkeypatch):
    stream = RegionalCptStream(spark, out, Network(((), (0,))))
    write_searches(spark, inbox, (1, 0, 5, 0))
    consume_and_fail_after(stream, inbox, stream.tables, "commit", monkeypatch)
    write_searches(spark, inbox, (1, 0, 5, 0), (2, 0, 5, 1))
    stream.consume(inbox)
    assert_rows_equal(
        stream.current(),
        [("r", 0, [], 5, 2, 1.0), ("r", 1, [5], 0, 1, 0.5), ("r", 1, [5], 1, 1, 0.5)],
    )


def test_scores_and_quarantine_recover_from_mid_batch_failure(
    spark, inbox, out, monkeypatch
):
    rates_df = frame(
        spark,
        [([5], 8, 0.2, 0.25)],
        "context ARRAY<INT>, support LONG, probability DOUBLE, odds DOUBLE",
    )
    stream = BookingScoreStream(spark, out, Network(((), (0,))), rates_df)
    write_searches(spark, inbox, (1, 0, 5, None), (2, 0, None, 0))
    consume_and_fail_after(stream, inbox, stream, "apply", monkeypatch)
    write_searches(spark, inbox, (2, 0, None, 0), (3, 0, 6, 0))
    stream.consume(inbox)
    assert_rows_equal(stream.current(), [(1, 8, 0.2, 0.25), (3, 0, None, None)])
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine").select("obs_id", "status"),
        [(2, "null_code")],
    )


def test_file_encoding_recovers_from_mid_batch_failure(spark, inbox, out, monkeypatch):
    layout = RawLayout(FeatureSpec(("team",), ("team",)), "mins")
    encoder = fit_encoder(frame(spark, [("a",)], "team STRING"), layout.features)
    stream = FileEncodingStream(
        spark, out, layout, ["ID", "TEAM", "MINS"], encoder, ["id"]
    )
    Path(inbox).mkdir()
    Path(inbox, "first.csv").write_text("ID,TEAM,MINS\n1,a,10")
    consume_and_fail_after(stream, inbox, stream, "apply", monkeypatch)
    Path(inbox, "second.csv").write_text("ID,TEAM,MINS\n2,b,20")
    stream.consume(inbox)
    assert_rows_equal(stream.current().drop("flags"), [("1", [0], 10), ("2", [-1], 20)])


def test_large_files_are_split_across_tasks_preserving_multiline_fields(
    spark, inbox, out
):
    layout = RawLayout(FeatureSpec(("team",), ("team",)), "mins")
    encoder = fit_encoder(frame(spark, [("a",)], "team STRING"), layout.features)
    stream = FileEncodingStream(
        spark, out, layout, ["NOTE", "TEAM", "MINS"], encoder, ["note"]
    )
    notes_by_file = {
        "day=1/large [1].csv": [f"line {i}\nand the next" for i in range(6000)],
        "plain {a,b} 100%.csv": [f"plain, {i}" for i in range(3000)],
        "*.csv": ["two\nlines"],
        "header only.csv": [],
    }
    Path(inbox, "day=1").mkdir(parents=True)
    Path(inbox, "empty.csv").touch()
    stream.consume(inbox)
    for name, notes in notes_by_file.items():
        Path(inbox, name).write_text(
            "NOTE,TEAM,MINS\n" + "".join(f'"{note}",a,7\n' for note in notes)
        )
    with settings(spark, {MAX_PARTITION_BYTES_SETTING: "40k"}):
        stream.consume(inbox)
    assert_rows_equal(
        stream.current().drop("flags"),
        [(note, [0], 7) for notes in notes_by_file.values() for note in notes],
    )
    assert (
        stream.current()
        .where("note LIKE 'line%'")
        .select(input_file_name())
        .distinct()
        .count()
        > 3
    )
