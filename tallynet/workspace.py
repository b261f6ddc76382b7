"""Shared storage for intermediate results, and size checks for selecting execution strategies.

Intermediate results are reliable checkpoints, so a lost executor never forces a job to restart.
"""

import re
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tallynet.sources.filesystem import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
MAX_GROUP_ROWS_SETTING = "spark.tallynet.maxGroupRows"
OUTPUT_DIR_SETTING = "spark.tallynet.outputDir"
DEFAULT_MAX_GROUP_ROWS = 1_000_000

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tallynet-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path in shared storage for data that need not outlive the application."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if set, else a unique path under ``spark.tallynet.outputDir`` (default: shared storage)."""
    return (
        out_dir
        or f"{spark.conf.get(OUTPUT_DIR_SETTING, None) or get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in shared storage and truncate its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a Parquet table. Use this instead of :func:`checkpoint` for iterative state.

    A checkpoint retains the optimizer's size estimate. Every join multiplies that estimate, so over many
    iterations it grows too large to compute with. Reading a table resets the estimate to its size on disk.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_dir(spark)
    frame.write.parquet(scratch_dir)
    scratch_df = spark.read.schema(frame.schema).parquet(scratch_dir)
    _scratch_folders[scratch_df] = scratch_dir
    return scratch_df


def local_table(frame: DataFrame) -> DataFrame:
    """Collect ``frame`` into a local relation, saving a job in later queries. Use only for small metadata tables."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def delete_scratch_tables(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by :func:`scratch_table`. The tables must not be read afterwards."""
    for table in tables:
        Storage(table.sparkSession).delete(_scratch_folders.pop(table))


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame whose size is measured rather than estimated by the optimizer."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= broadcast_limit(self.frame.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast or sort-merge hint based on its size. Use only for joins without key skew."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")

    def where(self, condition: Column | str) -> "Measured":
        """Filter rows. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: Column | str) -> "Measured":
        """Select a subset of columns, optionally renamed. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def materialize_with_metrics(
    frame: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> Measured:
    """Materialize ``frame`` using ``keep``, collecting its size and any aggregate ``metrics`` in the same pass."""
    observation = Observation()
    row_size_sql = " + ".join(
        _estimate_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    materialized_df = keep(
        frame.observe(
            observation,
            expr("count(*) AS _rows"),
            expr(f"coalesce(sum({row_size_sql}), 0) AS _bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed_metrics = dict(observation.get)
    return Measured(
        materialized_df,
        observed_metrics.pop("_rows"),
        observed_metrics.pop("_bytes"),
        observed_metrics,
    )


def _estimate_size_sql(column_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size_sql = f"octet_length({column_sql})"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_size_sql = f"8 * array_size({column_sql})"
    elif isinstance(data_type, (ArrayType, StructType, MapType)):
        payload_size_sql = f"octet_length(to_json({column_sql}))"
    else:
        return "8L"
    return f"16L + coalesce({payload_size_sql}, 0)"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    return _get_bytes_setting(spark, BROADCAST_THRESHOLD_SETTING)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task should read from a file."""
    return _get_bytes_setting(spark, MAX_PARTITION_BYTES_SETTING)


def _get_bytes_setting(spark: SparkSession, config_key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", spark.conf.get(config_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for a large stage. Spark's default of 200 is ignored in local mode."""
    partitions = (
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING, "1")
        if is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    )
    return max(int(partitions), spark.sparkContext.defaultParallelism)


def deal_out(frame: DataFrame, *keys: str, min_tasks: int = 0) -> DataFrame:
    """Repartition by ``keys`` to parallelize expensive downstream work.

    Adaptive query execution sizes partitions by input, and would coalesce a few expensive rows into one task. Spark
    skips this repartition right after an aggregation on the same keys; checkpoint such a result first. Callers that
    know the size of the workload can set ``min_tasks`` to limit the work per task.
    """
    return frame.repartition(
        max(get_num_partitions(frame.sparkSession), min_tasks), *keys
    )


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition a small scan or checkpoint across all cores before expensive per-row work.

    Input that already has enough partitions is returned unchanged, so large tables are never shuffled.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if 2 * frame.rdd.getNumPartitions() <= parallelism
        else frame
    )
