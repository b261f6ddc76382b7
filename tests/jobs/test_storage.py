import pytest

from tallynet.plans import storage, storage_sql
from tallynet.plans.inputs import HOLDOUT_PERIOD, TRAINING_PERIOD
from tallynet.sources.folders import MAX_FILE_WRITERS_SETTING
from tallynet.sources.tables import read_table
from tests.events import EventLogReader
from tests.support import assert_matches_sql, get_file_mtimes


@pytest.mark.parametrize(
    "job, sql",
    [
        (storage.scan_window_csv, storage_sql.WINDOW_LENGTHS),
        (storage.scan_player_remarks, storage_sql.PLAYER_REMARKS),
        (storage.resolve_named_tables, storage_sql.TABLE_SIZES),
        (storage.scan_period, storage_sql.REQUESTED_PERIODS),
    ],
)
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_shape_check_routes_rows_to_clean_and_quarantine_tables(
    spark, data_dir, duck, out
):
    assert_matches_sql(
        storage.check_observation_shapes(spark, data_dir, out),
        duck,
        storage_sql.SHAPE_COUNTS,
    )
    clean_statuses, quarantine_statuses = (
        {
            row.status
            for row in spark.read.parquet(f"{out}/observations/table={name}")
            .select("status")
            .collect()
        }
        for name in ("clean", "quarantine")
    )
    assert clean_statuses == {"complete"}
    assert quarantine_statuses == {
        "no_features",
        "wrong_width",
        "null_code",
        "no_target",
    }


def test_shape_check_avoids_sort_and_shuffles_before_aggregating(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        storage, "TASK_IDS", read_table(spark, data_dir, "observations").count() // 9
    )
    events = EventLogReader(spark)
    storage.check_observation_shapes(spark, data_dir).collect()
    *_, count_plan = plans = events.operators()
    assert not any("Sort" in plan for plan in plans)
    assert [name for name in count_plan if name in ("Exchange", "HashAggregate")][
        -1
    ] == "Exchange"
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_period_partitions_are_written_without_sort_or_shuffle(spark, data_dir):
    events = EventLogReader(spark)
    storage.scan_period(spark, data_dir)
    (write_plan,) = (plan for plan in events.operators() if "WriteFiles" in plan)
    assert not {"Sort", "Exchange"} & set(write_plan)


def test_reprocessing_period_leaves_other_partitions_unchanged(
    spark, data_dir, duck, out
):
    assert_matches_sql(
        storage.overwrite_period(spark, data_dir, out),
        duck,
        storage_sql.STORE_AFTER_RERUN,
    )
    path = f"{out}/observations"
    holdout_mtimes = get_file_mtimes(f"{path}/dt={HOLDOUT_PERIOD}")
    row_count = spark.read.parquet(path).count()
    storage.reprocess_period(
        read_table(spark, data_dir, "observations"), path, TRAINING_PERIOD
    )
    assert (
        holdout_mtimes
        and get_file_mtimes(f"{path}/dt={HOLDOUT_PERIOD}") == holdout_mtimes
    )
    assert spark.read.parquet(path).count() == row_count


def test_merge_period_is_idempotent(spark, data_dir, duck, out):
    assert_matches_sql(
        storage.merge_count_table(spark, data_dir, out), duck, storage_sql.MERGED_COUNTS
    )
    mtimes_before = get_file_mtimes(out)
    history = storage.open_count_history(spark, f"{out}/counts")
    assert not storage.merge_period(
        history, read_table(spark, data_dir, "observations"), TRAINING_PERIOD
    )
    assert get_file_mtimes(out) == mtimes_before
