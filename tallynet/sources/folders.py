"""Read and write output folders, including the partition layout ``dt=<first day>-<last day>/dest=<region>``."""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from tallynet.sources.filesystem import Storage

# Characters that Spark percent-encodes in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS = 64


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes avoid buffering and sorting each task's rows.

    A task that exceeds the writer limit falls back to sorting its remaining rows. An existing session limit is kept.
    """
    if spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(MAX_FILE_WRITERS_SETTING, MAX_FILE_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(MAX_FILE_WRITERS_SETTING)


def write_folder(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    gather: bool = True,
    keep_others: bool = False,
) -> None:
    """Overwrite a Parquet folder or, with ``keep_others``, only the partitions present in ``df`` (dynamic overwrite).

    ``gather`` rebalances by the partition columns to avoid small files; Spark splits oversized partitions. Disable
    it for bulk writes to a few partitions, where the shuffle is unnecessary. In both cases, rows are written without
    being sorted first (see :func:`unsorted_writes`).
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by and gather else df
    writer = output_df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    with unsorted_writes(df.sparkSession) if partition_by else nullcontext():
        writer.parquet(path, "overwrite", list(partition_by))


def read_folders(
    spark: SparkSession, schema: str, root: str, folders: Sequence[str]
) -> DataFrame:
    """Read the given Parquet folders at or under ``root`` without listing any others. ``folders`` may be empty."""
    parsed_schema = StructType.fromDDL(schema)
    if not folders:
        return spark.range(0).to(parsed_schema)
    return (
        spark.read.schema(parsed_schema)
        .option("basePath", root)
        .parquet(*folders)
        .select(parsed_schema.names)
    )


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True
) -> DataFrame:
    """Overwrite a Parquet folder and read it back."""
    write_folder(df, path, partition_by, gather)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def format_period_label(first_day: str | int, last_day: str | int) -> str:
    """Build a period's ``dt`` label from two dates in ``yyyyMMdd`` format."""
    label = f"{first_day}-{last_day}"
    if not re.fullmatch(r"[0-9]{8}-[0-9]{8}", label):
        raise ValueError(
            f"a period's first and last day are written as yyyyMMdd, not as {label!r}"
        )
    return label


def parse_period_label(label: str) -> tuple[int, int]:
    """Return the first and last day of a period as ``yyyyMMdd`` integers."""
    first_day, _, last_day = label.partition("-")
    format_period_label(first_day, last_day)
    return int(first_day), int(last_day)


def get_period_path(root: str, label: str, region: str | None = None) -> str:
    """Return the partition path of a period, or of one region within it."""
    partition_spec = (
        [("dt", label)] if region is None else [("dt", label), ("dest", region)]
    )
    path_segments = (
        f"{column}={_PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
        for column, value in partition_spec
    )
    return "/".join([root, *path_segments])


def filter_periods(
    df: DataFrame, labels: Collection[str], region: str | None = None
) -> DataFrame:
    """Filter by period and optional region, with partition pruning. Labels match exactly, not as date ranges."""
    filtered_df = df.where(col("dt").isin(*labels))
    return filtered_df if region is None else filtered_df.where(col("dest") == region)


def overwrite_periods(
    df: DataFrame,
    root: str,
    labels: Collection[str],
    region: str | None = None,
    file_format: str = "parquet",
    create_empty: bool = True,
) -> None:
    """Overwrite the partitions for ``labels``, or one region within them, leaving other partitions unchanged.

    Periods with no rows in ``df`` are truncated, which dynamic partition overwrite alone would not do. If such a
    partition does not exist yet, it is only created when ``create_empty`` is set.
    """
    output_df = filter_periods(df, labels)
    partition_cols = ["dt"]
    if region is not None:
        output_df = output_df.withColumn("dest", lit(region))
        partition_cols = ["dt", "dest"]
    observation = Observation()
    observed_df = output_df.observe(observation, collect_set("dt").alias("labels"))
    observed_df.write.option("partitionOverwriteMode", "dynamic").save(
        root, file_format, "overwrite", partition_cols
    )
    for label in set(labels) - set(observation.get["labels"]):
        partition_path = get_period_path(root, label, region)
        if create_empty or Storage(df.sparkSession).exists(partition_path):
            output_df.drop(*partition_cols).limit(0).write.save(
                partition_path, file_format, "overwrite"
            )
