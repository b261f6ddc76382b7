"""A stream of click revisions, upserted into a table of current clicks with label counts per hotel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallynet.operators.clicks import current_clicks
from tallynet.sources.schemas import TABLE_SCHEMAS
from tallynet.sources.snapshots import ChangeLog
from tallynet.streaming.arrivals import (
    is_batch_pending,
    process_available_batches,
    build_stream_reader,
)
from tallynet.workspace import checkpoint, materialize_with_metrics

_CLICK_FIELDS = ["revision", "partner", "hotel_id", "outcome"]
_CLICKS_SCHEMA = (
    "click_id BIGINT, revision INT, partner STRING, hotel_id BIGINT, outcome INT"
)
_COUNT_COLUMNS = ["click_count", "booked", "unlabelled", "revised"]
_COUNTS_SCHEMA = ", ".join(
    [
        "partner STRING",
        "hotel_id BIGINT",
        *(f"{name} BIGINT" for name in _COUNT_COLUMNS),
    ]
)


class ClickOutcomeStream:
    """Upsert clicks that are new or have a higher revision. The stored clicks are the stream's only state.

    Both tables are change logs, so a batch writes only the clicks and the counts that it changes.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out
        self.clicks = ChangeLog(spark, f"{out}/clicks", _CLICKS_SCHEMA, current_clicks)
        self.counts = ChangeLog(spark, f"{out}/counts", _COUNTS_SCHEMA, _sum_counts)

    def consume(self, input_dir: str) -> None:
        """Process the files that have arrived since the last call."""
        stream_df = build_stream_reader(
            self.spark, TABLE_SCHEMAS["partner_clicks"]
        ).parquet(input_dir)
        process_available_batches(
            stream_df.select("click_id", *_CLICK_FIELDS), self.apply, self.out
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Counts commit first, so a retry after a failure between commits finds the same changes."""
        if not is_batch_pending(self.clicks, batch_id):
            return
        incoming = materialize_with_metrics(
            current_clicks(batch_df),
            lowest=F.min("click_id"),
            highest=F.max("click_id"),
        )
        in_range = col("click_id").between(
            incoming.metrics["lowest"], incoming.metrics["highest"]
        )
        history_df = (
            self.clicks.changes()
            .where(in_range)
            .join(incoming.hinted, "click_id", "left_semi")
        )
        stored_df = current_clicks(history_df).select(
            "click_id", struct(*_CLICK_FIELDS).alias("old")
        )
        joined_df = incoming.frame.select(
            "click_id", struct(*_CLICK_FIELDS).alias("new")
        ).join(stored_df, "click_id", "left")
        changes_df = checkpoint(
            joined_df.where("old IS NULL OR new.revision > old.revision")
        )
        if is_batch_pending(self.counts, batch_id):
            self.counts.add(_sum_counts(_compute_count_deltas(changes_df)), batch_id)
        self.clicks.add(changes_df.select("click_id", "new.*"), batch_id)

    def current(self) -> DataFrame:
        """Return the counts for each partner and hotel with at least one current click."""
        return self.counts.read().where("click_count > 0")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("partner", "hotel_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _compute_count_deltas(changes_df: DataFrame) -> DataFrame:
    """Return count deltas: +1 for each new revision and -1 for the revision it replaces."""
    signed_df = changes_df.selectExpr(
        "stack(2, new, 1L, old, -1L) AS (click, sign)"
    ).where("click IS NOT NULL")
    return signed_df.selectExpr(
        "click.partner",
        "click.hotel_id",
        "sign AS click_count",
        "if(click.outcome > 0, sign, 0) AS booked",
        "if(click.outcome IS NULL, sign, 0) AS unlabelled",
        "if(click.revision > 1, sign, 0) AS revised",
    )
