"""Streams over incoming observations. Each deduplicates by ``obs_id``, no matter how late a duplicate arrives.

A stream stores its tables and checkpoint under one directory. ``consume(input_dir)`` processes the files that
have arrived since the last call and then stops, so it can be scheduled at any interval.
"""

from abc import ABC, abstractmethod
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from tallynet.functions.labels import day_label
from tallynet.operators.dependence import compute_edge_scores
from tallynet.operators.forecasts import with_context
from tallynet.operators.joins import join_lookup
from tallynet.operators.network import Network, normalize
from tallynet.operators.observations import (
    get_complete_rows,
    flatten,
    has_codes,
    get_incomplete_rows,
    is_complete,
    validation_status,
)
from tallynet.sources.folders import write_folder
from tallynet.sources.schemas import TABLE_SCHEMAS
from tallynet.sources.snapshots import SnapshotTable
from tallynet.streaming.arrivals import (
    append_batch,
    is_batch_pending,
    process_available_batches,
    deduplicate_batch,
    build_stream_reader,
    read_batches,
)
from tallynet.workspace import checkpoint, materialize_with_metrics

WINDOW_DAYS = 7
ALLOWED_LATENESS_HOURS = 24

_FAMILY_KEYS = ["node_idx", "parent_values", "code"]
_FAMILY_COUNTS_SCHEMA = "node_idx INT, parent_values ARRAY<INT>, code INT, n BIGINT"


class ObservationStream(ABC):
    """Base class for observation streams. ``columns`` lists the fields needed besides the ID, load time and codes."""

    columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, out: str, width: int):
        self.spark = spark
        self.out = out
        self.width = width

    def consume(self, input_dir: str) -> None:
        stream_df = build_stream_reader(
            self.spark, TABLE_SCHEMAS["observations"]
        ).parquet(input_dir)
        process_available_batches(
            stream_df.select(
                "obs_id", *self.columns, "loaded_at", "features", "target"
            ),
            self._receive,
            self.out,
        )

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(
            deduplicate_batch(batch_df, batch_id, f"{self.out}/ledger"), batch_id
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored state with a batch of new observations. Implementations must be idempotent."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Read the current result from storage."""


class JointCountStream(ObservationStream):
    """Maintain the empirical joint distribution per period. A batch rewrites only the affected period partitions."""

    columns = ("dt",)

    def __init__(self, spark: SparkSession, out: str, width: int):
        super().__init__(spark, out, width)
        self.counts = SnapshotTable(
            spark, f"{out}/counts", "dt STRING, codes ARRAY<INT>, n BIGINT", "dt"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.counts, batch_id):
            append_batch(
                get_incomplete_rows(batch_df, self.width),
                f"{self.out}/quarantine",
                batch_id,
            )
            complete_df = batch_df.where(is_complete(self.width))
            increments_df = complete_df.selectExpr(
                "dt", "array_append(features, target) AS codes", "1L AS n"
            )
            self.counts.add(increments_df, ["dt", "codes"], batch_id)

    def current(self) -> DataFrame:
        counts_df = self.counts.read()
        totals_df = counts_df.groupBy("dt").agg(F.sum("n").alias("total"))
        return join_lookup(counts_df, totals_df, ["dt"]).selectExpr(
            "dt", "codes", "n", "n / total AS probability"
        )


class RegionalCptStream(ObservationStream):
    """Maintain conditional probability tables per region. All nodes commit atomically, so reads are consistent."""

    columns = ("dest",)

    def __init__(self, spark: SparkSession, out: str, network: Network):
        super().__init__(spark, out, network.width)
        self.network = network
        self.tables = SnapshotTable(
            spark,
            f"{out}/tables",
            f"dest STRING, {_FAMILY_COUNTS_SCHEMA}, probability DOUBLE",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.tables, batch_id):
            increments_df = get_complete_rows(batch_df, self.width).select(
                "dest", self.network.families(), lit(1).alias("n")
            )
            combined_df = (
                self.tables.read().drop("probability").unionByName(increments_df)
            )
            merged_df = combined_df.groupBy("dest", *_FAMILY_KEYS).agg(
                F.sum("n").alias("n")
            )
            self.tables.commit(normalize(merged_df, ["dest"]), batch_id)

    def current(self) -> DataFrame:
        return self.tables.read()


class BookingScoreStream(ObservationStream):
    """Look up each search's booking odds in ``rates_df``, a table of ``(context, support, probability, odds)``."""

    def __init__(
        self, spark: SparkSession, out: str, network: Network, rates_df: DataFrame
    ):
        super().__init__(spark, out, network.width)
        self.network = network
        self.rates = materialize_with_metrics(rates_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_scorable = has_codes(self.width - 1)
        rejected_df = batch_df.where(~is_scorable).withColumn(
            "status", validation_status(self.width)
        )
        append_batch(rejected_df, f"{self.out}/quarantine", batch_id)
        searches_df = with_context(
            flatten(batch_df.where(is_scorable), self.width), self.network
        ).select("obs_id", "context")
        scored_df = join_lookup(searches_df, self.rates, ["context"], "left").fillna(
            0, ["support"]
        )
        append_batch(scored_df.drop("context"), f"{self.out}/scores", batch_id)

    def current(self) -> DataFrame:
        schema = "obs_id BIGINT, support BIGINT, probability DOUBLE, odds DOUBLE"
        return read_batches(self.spark, f"{self.out}/scores", schema)


class EdgeScoreStream(ObservationStream):
    """Score a graph's edges over sliding windows of whole days, with a slide interval of one day.

    Family counts are stored per day. A batch rescores only the windows that contain one of its event dates.
    """

    columns = ("event_time",)

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        nodes: DataFrame,
        width: int,
        days: int = WINDOW_DAYS,
    ):
        super().__init__(spark, out, width)
        self.nodes = nodes
        self.network = Network.from_nodes(nodes, width)
        self.days = days
        self.daily = SnapshotTable(
            spark,
            f"{out}/daily_counts",
            f"month DATE, day DATE, {_FAMILY_COUNTS_SCHEMA}",
            "month",
        )
        self.scores = SnapshotTable(
            spark, f"{out}/scores", "window_start DATE, src INT, dst INT, score DOUBLE"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = (
            get_complete_rows(batch_df, self.width)
            .withColumn("day", to_date("event_time"))
            .where("day IS NOT NULL")
        )
        if is_batch_pending(self.daily, batch_id):
            month = trunc("day", "month").alias("month")
            increments_df = dated_df.select(
                month, "day", self.network.families(), lit(1).alias("n")
            )
            self.daily.add(increments_df, ["month", "day", *_FAMILY_KEYS], batch_id)
        if is_batch_pending(self.scores, batch_id):
            event_dates = [
                day for (day,) in dated_df.select("day").distinct().collect()
            ]
            window_starts = {
                day - timedelta(days=offset)
                for day in event_dates
                for offset in range(self.days)
            }
            self.scores.upsert(
                checkpoint(self._score(window_starts)),
                ["window_start", "src", "dst"],
                batch_id,
            )

    def _score(self, window_starts: set[date]) -> DataFrame:
        months = {
            (start + timedelta(days=offset)).replace(day=1)
            for start in window_starts
            for offset in range(self.days)
        }
        family_counts_df = (
            self.daily.read()
            .where(col("month").isin(months))
            .withColumn(
                "window_start", explode(sequence(date_sub("day", self.days - 1), "day"))
            )
            .where(col("window_start").isin(window_starts))
            .groupBy("window_start", *_FAMILY_KEYS)
            .agg(F.sum("n").alias("n"))
        )
        return compute_edge_scores(family_counts_df, self.nodes, ["window_start"])

    def current(self) -> DataFrame:
        return self.scores.read()


class PeriodLandingStream(ObservationStream):
    """Route observations to daily partitions under ``landed``, or to the ``late`` and ``malformed`` side tables.

    Each row's ``dt`` is derived from its event date. The original value is preserved as ``sent_dt``.
    """

    columns = ("dt", "dest", "hotel_id", "event_time")
    SIDE_TABLES = ("late", "malformed")

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        width: int,
        allowed_lateness_hours: int = ALLOWED_LATENESS_HOURS,
    ):
        super().__init__(spark, out, width)
        self.late_hours = allowed_lateness_hours

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        status = (
            when(col("event_time").isNull() | ~is_complete(self.width), "malformed")
            .when(
                expr(f"loaded_at > event_time + INTERVAL {self.late_hours} HOURS"),
                "late",
            )
            .otherwise("landed")
        )
        dated_df = batch_df.withColumnRenamed("dt", "sent_dt").withColumn(
            "dt", day_label(col("event_time"))
        )
        landed_df = dated_df.where(status == "landed").withColumn(
            "batch", lit(batch_id)
        )
        write_folder(landed_df, f"{self.out}/landed", ["dt", "batch"], keep_others=True)
        for name in self.SIDE_TABLES:
            append_batch(dated_df.where(status == name), f"{self.out}/{name}", batch_id)

    def current(self) -> DataFrame:
        schema = f"{TABLE_SCHEMAS['observations']}, sent_dt STRING"
        status_dfs = (
            read_batches(self.spark, f"{self.out}/{name}", schema).withColumn(
                "status", lit(name)
            )
            for name in ("landed", *self.SIDE_TABLES)
        )
        return reduce(DataFrame.unionByName, status_dfs)
