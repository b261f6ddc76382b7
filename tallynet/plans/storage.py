"""Jobs that validate, partition and maintain stored tables."""

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    regexp_count,
    when,
)

from tallynet.functions.dates import day_diff
from tallynet.functions.labels import join_codes
from tallynet.operators.observations import COMPLETE, is_complete, validation_status
from tallynet.operators.periods import list_periods
from tallynet.plans.inputs import (
    HOLDOUT_PERIOD,
    SEARCH_WIDTH,
    TRAINING_PERIOD,
    read_stored_searches,
)
from tallynet.sources.csv_files import csv_writer, read_csv
from tallynet.sources.folders import (
    filter_periods,
    overwrite_periods,
    write_and_reload,
    write_folder,
)
from tallynet.sources.schemas import TABLE_SCHEMAS
from tallynet.sources.snapshots import SnapshotTable
from tallynet.sources.tables import CatalogTableSource, FolderTableSource, read_table
from tallynet.workspace import deal_out, resolve_output_dir, new_scratch_dir

# Maps each request name to a period label and an optional region filter.
PERIOD_REQUESTS = {
    "topology": ("20230402-20230408", None),
    "holdout": (HOLDOUT_PERIOD, None),
    "training": (TRAINING_PERIOD, "velmarra"),
    "subrange": ("20230402-20230405", None),
}
REQUIRED_TABLES = ("hotels", "partner_clicks")
OPTIONAL_TABLES = ("click_windows", "adjusted_training")

# Approximate number of ids per task in a distinct count.
TASK_IDS = 500_000


def scan_window_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the look-back windows as CSV, read them with their declared schema, and add their length in days."""
    path = f"{resolve_output_dir(spark, out_dir, 'scan_window_csv')}/click_windows"
    csv_writer(read_table(spark, data_dir, "click_windows")).save(path)
    windows = read_csv(spark, path, TABLE_SCHEMAS["click_windows"])
    return windows.withColumn(
        "window_days", day_diff(col("window_begin"), col("clickdate"))
    )


def scan_player_remarks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the players as CSV partitioned by season, and read back their remarks, which may span multiple lines.

    The reader detects multiline files automatically. ``lines`` is the number of lines in each remark.
    """
    path = f"{resolve_output_dir(spark, out_dir, 'scan_player_remarks')}/players"
    players = read_table(spark, data_dir, "player_stats").select(
        "row_id", "player", "remark", "season"
    )
    csv_writer(players).partitionBy("season").save(path)
    remarks = read_csv(
        spark, path, "row_id BIGINT, player STRING, remark STRING, season STRING"
    )
    return remarks.withColumn(
        "lines", coalesce(regexp_count("remark", lit("\n")) + 1, lit(0))
    )


def check_observation_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the observations into a clean table and a quarantine table, and count each status per period.

    A single scan writes both tables, as the partitions ``table=clean`` and ``table=quarantine``.
    """
    path = (
        f"{resolve_output_dir(spark, out_dir, 'check_observation_shapes')}/observations"
    )
    validated_df = read_stored_searches(spark, data_dir).withColumn(
        "status", validation_status(SEARCH_WIDTH)
    )
    routed_df = validated_df.withColumn(
        "table", when(col("status") == COMPLETE, "clean").otherwise("quarantine")
    )
    stored_df = write_and_reload(routed_df, path, ["table"], gather=False)
    # Nearly all ids are distinct, so map-side aggregation would only buffer an entire input split in memory.
    ids = deal_out(
        stored_df.select("dt", "status", "obs_id"),
        "obs_id",
        min_tasks=stored_df.count() // TASK_IDS,
    )
    return ids.groupBy("dt", "status").agg(
        count("*").alias("n"), count_distinct("obs_id").alias("distinct_ids")
    )


def resolve_named_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Publish the click tables as directories and in a new catalog ``database``, and report their sizes per source.

    If ``database`` is omitted, a temporary database is created and dropped at the end of the job.
    """
    root = f"{resolve_output_dir(spark, out_dir, 'resolve_named_tables')}/tables"
    input_source = FolderTableSource(spark, data_dir)
    catalog = CatalogTableSource(spark, database or f"tallynet_{uuid.uuid4().hex}")
    catalog.create_database(root if database else new_scratch_dir(spark))
    for name in (*REQUIRED_TABLES, *OPTIONAL_TABLES):
        if (df := input_source.optional(name)) is not None:
            write_folder(df, f"{root}/{name}")
            catalog.register(name, f"{root}/{name}", df.schema)

    def describe_table(source_name: str, name: str, df: DataFrame | None) -> DataFrame:
        if df is None:
            stats = spark.range(1).selectExpr(
                "false AS found",
                "bigint(NULL) AS row_count",
                "int(NULL) AS column_count",
            )
        else:
            stats = df.selectExpr(
                "true AS found",
                "count(*) AS row_count",
                f"{len(df.columns)} AS column_count",
            )
        return stats.select(
            lit(source_name).alias("source"), lit(name).alias("table_name"), "*"
        )

    reports = [
        describe_table(
            source_name,
            name,
            source.required(name) if name in REQUIRED_TABLES else source.optional(name),
        )
        for source_name, source in {
            "folder": FolderTableSource(spark, root),
            "catalog": catalog,
        }.items()
        for name in (*REQUIRED_TABLES, *OPTIONAL_TABLES)
    ]
    if not database:
        catalog.drop_database()
    return reduce(DataFrame.union, reports)


def scan_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    requests: Mapping[str, tuple[str, str | None]] = PERIOD_REQUESTS,
) -> DataFrame:
    """Partition the observations by period and region, and summarise the partitions that match each request."""
    path = f"{resolve_output_dir(spark, out_dir, 'scan_period')}/observations"
    stored_df = write_and_reload(
        read_table(spark, data_dir, "observations"), path, ["dt", "dest"], gather=False
    )
    request_dfs = (
        filter_periods(stored_df, [period], region).withColumn("request", lit(name))
        for name, (period, region) in requests.items()
    )
    return (
        reduce(DataFrame.union, request_dfs)
        .groupBy("request", "dest")
        .agg(
            count("*").alias("n"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def reprocess_period(observations: DataFrame, folder: str, period: str) -> None:
    """Overwrite one period's partition with its complete, deduplicated observations."""
    complete_df = filter_periods(observations, [period]).where(
        is_complete(SEARCH_WIDTH)
    )
    overwrite_periods(complete_df.distinct(), folder, [period])


def overwrite_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str = TRAINING_PERIOD,
) -> DataFrame:
    """Write the observations that arrived within an hour, then reprocess one period to backfill late-arriving data."""
    path = f"{resolve_output_dir(spark, out_dir, 'overwrite_period')}/observations"
    observations = read_table(spark, data_dir, "observations")
    write_folder(
        observations.where("loaded_at < event_time + INTERVAL 1 HOUR"),
        path,
        ["dt"],
        gather=False,
    )
    reprocess_period(observations, path, period)
    stored_df = spark.read.schema(observations.schema).parquet(path)
    return stored_df.groupBy("dt", "dest").agg(
        count("*").alias("n"),
        count_distinct("obs_id").alias("distinct_ids"),
        count_if(is_complete(SEARCH_WIDTH)).alias("complete_rows"),
    )


def open_count_history(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the snapshot table of assignment counts per region. Its ``note`` lists the periods already merged."""
    return SnapshotTable(
        spark,
        path,
        "dest STRING, codes ARRAY<INT>, n BIGINT, first_dt STRING, last_dt STRING",
    )


def merge_period(history: SnapshotTable, observations: DataFrame, period: str) -> bool:
    """Merge one period's counts into the history; return ``False`` without writing if it was already merged."""
    merged_periods = history.note or []
    if period in merged_periods:
        return False
    complete_df = filter_periods(observations, [period]).where(
        is_complete(SEARCH_WIDTH)
    )
    new_counts = complete_df.groupBy(
        "dt", "dest", expr("array_append(features, target) AS codes")
    ).count()
    merged_counts = new_counts.join(
        history.read(), ["dest", "codes"], "full"
    ).selectExpr(
        "dest",
        "codes",
        "coalesce(n, 0) + coalesce(count, 0) AS n",
        "least(first_dt, dt) AS first_dt",
        "greatest(last_dt, dt) AS last_dt",
    )
    history.commit(merged_counts, [*merged_periods, period])
    return True


def merge_count_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each period into a stored count table, so that retraining need not rescan history.

    The last period is submitted twice to simulate a scheduler retry; the second merge is a no-op.
    """
    history = open_count_history(
        spark, f"{resolve_output_dir(spark, out_dir, 'merge_count_table')}/counts"
    )
    observations = read_table(spark, data_dir, "observations")
    periods = list_periods(observations)
    for period in [*periods, *periods[-1:]]:
        merge_period(history, observations, period)
    return history.read().select(
        "dest", join_codes("codes").alias("assignment"), "n", "first_dt", "last_dt"
    )
