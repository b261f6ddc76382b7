"""Operators for click logs that record a new revision of a click whenever its outcome changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct, try_divide

from tallynet.functions.dates import parse_compact_date
from tallynet.operators.totals import with_running_totals

MARKET_KEY = ["hotel_id", "origin_code"]


def current_clicks(clicks: DataFrame) -> DataFrame:
    """Return the latest revision of each click. Map-side aggregation drops older revisions before the shuffle."""
    fields = [column for column in clicks.columns if column != "click_id"]
    latest = clicks.groupBy("click_id").agg(
        max_by(struct(*fields), "revision").alias("latest")
    )
    return latest.select("click_id", "latest.*")


def compute_window_conversions(windows: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute ``click_count``, ``booked`` and ``rate`` over the labelled clicks in each distinct lookback window.

    To avoid a range join between windows and clicks, each count is the running total of the market's daily
    clicks on the window's last day, minus the running total on the day before it starts.
    """
    daily_counts = (
        clicks.where("outcome IS NOT NULL")
        .groupBy(*MARKET_KEY, "clickdate")
        .agg(count("*").alias("clicks"), count_if(col("outcome") > 0).alias("bookings"))
        .select(
            *MARKET_KEY,
            parse_compact_date(col("clickdate")).alias("day"),
            "clicks",
            "bookings"
        )
        .dropna()
    )
    window_keys = [*MARKET_KEY, "clickdate", "window_begin"]
    # If a window starts after it ends, both boundaries fall on the last day and cancel out.
    boundaries = (
        windows.select(window_keys)
        .distinct()
        .withColumn("first", parse_compact_date(col("window_begin")))
        .withColumn("last", parse_compact_date(col("clickdate")))
        .dropna()
        .selectExpr(
            *window_keys,
            "stack(2, last, 1, least(last, date_sub(first, 1)), -1) AS (day, sign)"
        )
    )
    # Nulls sort first, so each day's clicks precede the window boundaries on that day.
    timeline = with_running_totals(
        daily_counts.unionByName(boundaries, allowMissingColumns=True).fillna(
            0, ["clicks", "bookings"]
        ),
        MARKET_KEY,
        ["day", "sign"],
        {"clicks": col("clicks"), "bookings": col("bookings")},
    )
    return (
        timeline.where("sign IS NOT NULL")
        .groupBy(*window_keys)
        .agg(
            expr("sum(sign * clicks_running) AS click_count"),
            expr("sum(sign * bookings_running) AS booked"),
        )
        .withColumn("rate", try_divide("booked", "click_count"))
    )
