"""Stream files from an inbox folder with exactly-once processing across restarts.

Spark replays an unfinished batch with the same batch ID and rows. Sinks must therefore be idempotent: they
either overwrite a folder named after the batch, or commit the batch ID together with the update.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, to_date
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallynet.operators.joins import join_lookup
from tallynet.operators.sampling import batch_number
from tallynet.sources.filesystem import Storage
from tallynet.sources.folders import read_folders, unsorted_writes, write_folder
from tallynet.sources.snapshots import VersionedTable
from tallynet.workspace import (
    checkpoint,
    deal_out,
    materialize_with_metrics,
    ensure_min_partitions,
)

DEFAULT_REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 1 << 40

# Target number of rows per deduplication task, regardless of batch and file sizes.
TASK_ROWS = 200_000

# Target number of IDs sorted per task when joining a batch against the ledger.
TASK_IDS = 1_000_000

BatchHandler = Callable[[DataFrame, int], None]


def build_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Build a recursive file stream reader that processes any backlog in size-limited batches."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )


def stream_file_metadata(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the ``path`` and ``length`` of all files under a folder without reading their contents."""
    reader = build_stream_reader(
        spark, "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
    )
    return reader.format("binaryFile").load(inbox).select("path", "length")


def process_available_batches(
    stream_df: DataFrame, batch_handler: BatchHandler, out: str
) -> None:
    """Resume from the checkpoint under ``out``, process all available batches with ``batch_handler``, then stop."""
    writer = stream_df.writeStream.foreachBatch(batch_handler).trigger(
        availableNow=True
    )
    query = writer.start(checkpointLocation=f"{out}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Append a batch to a Parquet table idempotently: a replayed batch overwrites its own partition."""
    write_folder(rows, f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all batches appended to a table, returning an empty DataFrame if there are none."""
    rows = read_folders(
        spark,
        f"{schema}, batch BIGINT",
        folder,
        [folder] if Storage(spark).exists(folder) else [],
    )
    return rows.drop("batch")


def deduplicate_batch(
    batch_df: DataFrame, batch_id: int, ledger_path: str
) -> DataFrame:
    """Return distinct observations not seen in earlier batches, and record their IDs in the ledger at ``ledger_path``.

    Data can arrive arbitrarily late, so IDs never expire and ``dropDuplicates`` would keep them all in the state
    store. The ledger is a plain Parquet table instead. Duplicates share the same ``loaded_at``, so only the ledger
    partitions for this batch's load days are read.
    """
    load_day = coalesce(to_date("loaded_at").cast("string"), lit("unknown"))
    # Nearly all rows are distinct, so map-side aggregation would hold a whole split in memory for no benefit.
    repartitioned_df = deal_out(
        batch_df, *batch_df.columns, min_tasks=batch_df.count() // TASK_ROWS
    )
    distinct_batch = materialize_with_metrics(
        repartitioned_df.distinct(), days=collect_set(load_day)
    )
    new_df = distinct_batch.frame
    partition_paths = (
        f"{ledger_path}/load_day={day}" for day in distinct_batch.metrics["days"]
    )
    if existing_paths := list(
        filter(Storage(batch_df.sparkSession).exists, partition_paths)
    ):
        ledger_df = read_folders(
            batch_df.sparkSession,
            "obs_id BIGINT, load_day STRING, batch BIGINT",
            ledger_path,
            existing_paths,
        )
        seen_ids_df = ledger_df.where(col("batch") < batch_id).select("obs_id")
        incoming_ids_df = distinct_batch.select("obs_id").hinted
        if not distinct_batch.fits_broadcast:
            repartition = partial(
                deal_out,
                min_tasks=(distinct_batch.rows + seen_ids_df.count()) // TASK_IDS,
            )
            seen_ids_df = repartition(seen_ids_df, "obs_id")
            incoming_ids_df = repartition(incoming_ids_df, "obs_id")
        duplicate_ids = materialize_with_metrics(
            seen_ids_df.join(incoming_ids_df, "obs_id", "left_semi").withColumn(
                "seen", lit(True)
            )
        )
        if duplicate_ids.rows:
            new_df = checkpoint(
                join_lookup(new_df, duplicate_ids, ["obs_id"], "left")
                .where("seen IS NULL")
                .drop("seen")
            )
    new_ids_df = new_df.select(
        "obs_id", load_day.alias("load_day"), lit(batch_id).alias("batch")
    )
    write_folder(new_ids_df, ledger_path, ["load_day", "batch"], keep_others=True)
    return new_df


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch has yet to be applied to ``table``, whose ``note`` holds the last applied batch ID."""
    last_batch_id = table.note
    return last_batch_id is None or last_batch_id < batch_id


def _parquet_writer(frame: DataFrame) -> DataFrameWriter:
    return frame.write.format("parquet").mode("overwrite")


def replay(
    source_df: DataFrame,
    order: str,
    out: str,
    process_inbox: Callable[[str], None],
    num_batches: int = DEFAULT_REPLAY_BATCHES,
    writer: Callable[[DataFrame], DataFrameWriter] = _parquet_writer,
) -> None:
    """Backfill a stream by delivering a stored table to ``<out>/inbox`` in batches, by ascending ``order``.

    ``process_inbox`` is called with the inbox path after each batch, so the stream stops and resumes between
    batches. The table is staged once, and each batch is then moved into the inbox atomically.
    """
    storage = Storage(source_df.sparkSession)
    staging_path = f"{out}/outbox"
    inbox = f"{out}/inbox"
    if storage.exists(inbox):
        process_inbox(inbox)
    else:
        batched_df = ensure_min_partitions(source_df).withColumn(
            "batch", batch_number(source_df, order, num_batches)
        )
        with unsorted_writes(source_df.sparkSession):
            writer(batched_df).partitionBy("batch").save(staging_path)
    for batch_idx in range(num_batches):
        if storage.exists(batch_path := f"{staging_path}/batch={batch_idx}"):
            storage.move(batch_path, f"{inbox}/delivery-{batch_idx}")
            process_inbox(inbox)
