from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tallynet.operators.encoding import FeatureSpec
from tallynet.sources import folders, snapshots
from tallynet.sources.csv_files import RawLayout, csv_writer, read_csv
from tallynet.sources.filesystem import Storage
from tallynet.sources.model_files import read_models, save_model
from tallynet.sources.schemas import (
    SchemaError,
    check_observations,
    check_probabilities,
)
from tallynet.sources.snapshots import ChangeLog, SnapshotTable
from tallynet.sources.tables import (
    CatalogTableSource,
    FolderTableSource,
    TableNotFoundError,
)
from tests.events import EventLogReader
from tests.support import assert_rows_equal, get_file_mtimes, frame, settings, stop


def test_missing_table_raises_only_when_required(spark, out):
    for source in (FolderTableSource(spark, out), CatalogTableSource(spark, "default")):
        assert source.optional("rooms") is None
        with pytest.raises(TableNotFoundError, match="rooms"):
            source.required("rooms")
    assert read_csv(spark, out, "a INT") is None


@pytest.mark.parametrize(
    "check, schema",
    [
        (check_observations, "features ARRAY<STRING>, target INT"),
        (check_observations, "features INT, target INT"),
        (check_observations, "features ARRAY<INT>, target DOUBLE"),
        (check_probabilities, "features ARRAY<INT>"),
    ],
)
def test_rejects_invalid_schemas(spark, check, schema):
    with pytest.raises(SchemaError):
        check(frame(spark, [], schema))


def test_raw_csv_headers_are_case_insensitive_and_required(spark, tmp_path):
    (tmp_path / "part.csv").write_bytes(
        b'Age,Notes,FG%,MIN\r\n 31,"a,""b""\r\nc",45.5,12\r\n'
    )
    layout = RawLayout(
        FeatureSpec(("age", "fg_pct")),
        "mins",
        {"FG%": "fg_pct", "MIN": "mins"},
        multiline=True,
    )
    assert_rows_equal(
        layout.read(spark, str(tmp_path)).select(*layout.variables),
        [(" 31", "45.5", "12")],
    )
    with pytest.raises(SchemaError, match="team"):
        RawLayout(FeatureSpec(("age", "team")), "notes").read(spark, str(tmp_path))


def test_reads_large_csv_in_parallel_unless_multiline_is_enabled(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        "\n".join(["AGE,MINS", *(f'{i},"1,5"' for i in range(50_000))])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        for multiline in (False, True):
            raw_df = RawLayout(FeatureSpec(("age",)), "mins", multiline=multiline).read(
                spark, str(tmp_path)
            )
            assert raw_df.where("mins = '1,5'").distinct().count() == 50_000
            assert (
                raw_df.select(spark_partition_id()).distinct().count() > 3
            ) != multiline


def test_csv_round_trip_preserves_special_characters(spark, out):
    values = [
        "".join(chars)
        for length in range(4)
        for chars in product('a ,"\\\n\r\t#\0\ufeff', repeat=length)
    ]
    schema = "first STRING, number INT, last STRING"
    csv_writer(
        frame(
            spark,
            [(value, row_id, value) for row_id, value in enumerate(values)],
            schema,
        )
    ).save(out)
    expected = [
        (value or None, row_id, value or None) for row_id, value in enumerate(values)
    ]
    assert_rows_equal(read_csv(spark, out, schema), expected)


def test_model_save_and_load_round_trip(spark, out):
    rows = [(0, 2, 'FG% "é"', [], []), (1, 3, "AST/TOV", [0], [0.1 + 0.2])]
    schema = "node_idx LONG, cardinality INT, node_name STRING, parents ARRAY<INT>, scores ARRAY<DOUBLE>"
    save_model(frame(spark, rows, schema), out)
    assert read_models(spark, out).collect() == rows


def test_filter_periods_prunes_partitions(spark, out):
    df = frame(
        spark,
        [(1, "a", "x"), (2, "a", "X"), (3, "ab", "x")],
        "value INT, dt STRING, dest STRING",
    )
    reloaded_df = folders.write_and_reload(df, out, ["dt", "dest"])
    # Corrupt the files in all other partitions so that reading any of them would fail.
    for path in set(Path(out).rglob("*.parquet")) - set(
        Path(out, "dt=a/dest=x").iterdir()
    ):
        path.write_bytes(b"not parquet")
    assert_rows_equal(folders.filter_periods(reloaded_df, ["a"], "x"), [(1, "a", "x")])


def test_overwrite_periods_clears_partitions_with_no_input_rows(spark, out):
    df = frame(spark, [(1, "a/b:c"), (2, "kept"), (3, "new")], "value INT, dt STRING")
    folders.write_folder(df, out, ["dt"])
    folders.overwrite_periods(
        df.where("value > 1").withColumn("value", lit(9)), out, ["a/b:c", "new"]
    )
    assert_rows_equal(spark.read.parquet(out), [(2, "kept"), (9, "new")])
    folders.overwrite_periods(df.where("value > 5").distinct(), out, ["new"])
    assert_rows_equal(spark.read.parquet(out), [(2, "kept")])


@pytest.fixture
def table(spark, out):
    return SnapshotTable(spark, out, "part STRING, key INT, n BIGINT", "part")


def changes(table, *rows):
    return frame(table.spark, rows, table.schema)


def test_update_rewrites_only_affected_partitions(table):
    assert table.note is None and table.read().isEmpty()
    table.add(
        changes(table, ("01", None, 1), ("01", 2, 1), ("b*", 1, 5)),
        ["part", "key"],
        "first",
    )
    previous_snapshot_df = table.read()
    table.add(changes(table, ("01", None, 2)), ["part", "key"], "second")
    table.upsert(changes(table, ("01", 2, 7), ("1", 1, 1)), ["part", "key"], "third")
    table.add(changes(table), ["part", "key"], "empty")

    assert table.note == "empty"
    assert_rows_equal(
        table.read(), [("01", None, 3), ("01", 2, 7), ("b*", 1, 5), ("1", 1, 1)]
    )
    assert_rows_equal(
        previous_snapshot_df, [("01", None, 1), ("01", 2, 1), ("b*", 1, 5)]
    )
    assert len(list(Path(table.path).glob("*/part=b*"))) == 1


def test_crash_before_manifest_commit_preserves_previous_version(table, monkeypatch):
    table.commit(changes(table, ("a", 1, 1)), 1)
    original_mtimes = get_file_mtimes(table.path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "move", stop)
        table.commit(changes(table, ("a", 1, 2), ("lost", 1, 1)), 2)
    assert (table.note, table.read().collect()) == (1, [("a", 1, 1)])

    table.commit(changes(table, ("a", 1, 3)), 2)
    assert table.read().collect() == [("a", 1, 3)]
    assert original_mtimes.items() <= get_file_mtimes(table.path).items()


def test_change_log_compacts_small_updates_without_rewriting_large_segment(spark, out):
    log = ChangeLog(
        spark,
        out,
        "key LONG, n LONG",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        3,
    )
    log.add(spark.range(50_000).selectExpr("id AS key", "1L AS n"), 0)
    events = EventLogReader(spark)
    for update_id in range(1, 7):
        log.add(changes(log, (0, 1), (-update_id, 1)), update_id)
    assert events.total("output.recordsWritten") < 50
    assert len({Path(path).parent for path in log.changes().inputFiles()}) <= 3
    assert_rows_equal(
        log.read().where("key <= 1"),
        [(1, 1), (0, 7), *((-update_id, 1) for update_id in range(1, 7))],
    )
    assert log.note == 6


def test_disk_usage_stays_bounded_over_100_updates(spark, out, monkeypatch):
    def fake_write_folder(partition_values, directory, _):
        """Write dummy partition files, since real Spark writes would take about a minute."""
        for partition in partition_values:
            Path(directory, f"part={partition}").mkdir(parents=True)
            Path(directory, f"part={partition}", "data").write_bytes(bytes(1000))

    monkeypatch.setattr(snapshots, "write_folder", fake_write_folder)
    table = SnapshotTable(spark, out, "part STRING", "part", keep=3)
    file_counts = []
    for update_id in range(100):
        partitions = ["cold", 0] if update_id == 0 else [update_id % 2]
        table.commit(SimpleNamespace(select=lambda _: partitions), update_id)
        file_counts.append(len(list(Path(out).rglob("data"))))
    assert max(file_counts) == 5 and len(list(Path(out).iterdir())) == 5
    assert [path.name for path in Path(out, "version=1").glob("part=*")] == [
        "part=cold"
    ]
    assert table.unreachable() == []


def test_snapshot_expiry_retains_recent_versions_and_files_from_previous_runs(
    table, monkeypatch
):
    table.commit(changes(table, ("a", 1, 1), ("cold", 1, 9)), 0)
    reopened_table = SnapshotTable(
        table.spark, table.path, table.schema, "part", keep=2
    )
    for update_id in range(1, 4):
        previous_snapshot_df = reopened_table.read()
        reopened_table.add(changes(table, ("a", 1, 1)), ["part", "key"], update_id)
        assert_rows_equal(previous_snapshot_df, [("a", 1, update_id), ("cold", 1, 9)])
    assert reopened_table.unreachable() == [f"{table.path}/version=1/part=a"]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "delete", stop)
        reopened_table.add(changes(table, ("a", 1, 1)), ["part", "key"], 4)
    assert reopened_table.note == 4 and reopened_table.unreachable()[1:] == [
        f"{table.path}/version=3"
    ]
    assert_rows_equal(reopened_table.read(), [("a", 1, 5), ("cold", 1, 9)])


def test_change_log_deletes_compacted_segments(spark, out):
    log = ChangeLog(
        spark,
        out,
        "key LONG, n LONG",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
        2,
    )
    for update_id in range(6):
        log.add(changes(log, (0, 1)), update_id)
    assert log.read().collect() == [(0, 6)]
    assert len(list(Path(out).iterdir())) == 2
