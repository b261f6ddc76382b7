"""Skew-safe group totals, running totals and ranks that never process a large group in a single task.

Groups within the row limit use a regular window. The few that exceed it are detected by row count and split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    when,
)

from tallynet.operators.joins import join_lookup, row_salt
from tallynet.workspace import (
    Measured,
    checkpoint,
    get_max_group_rows,
    materialize_with_metrics,
    get_num_partitions,
)

SortOrder = Sequence[Column | str]


def _find_large_groups(
    df: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> Measured:
    group_sizes_df = df.groupBy(*group_keys).agg(count("*").alias("_size"), *aggregates)
    return materialize_with_metrics(
        group_sizes_df.where(col("_size") > get_max_group_rows(df.sparkSession))
    )


def with_totals(
    df: DataFrame,
    value_column: str,
    keys_by_total: Mapping[str, Sequence[str]],
    largest_group: float,
) -> DataFrame:
    """Add one column per entry in ``keys_by_total``, holding the sum of ``value_column`` grouped by its keys.

    ``largest_group`` is an upper bound on the rows per group; if it is within the limit, skew detection is
    skipped. List the coarsest keys first so that finer totals reuse their partitioning.
    """
    if largest_group <= get_max_group_rows(df.sparkSession):
        return df.withColumns(
            {
                name: F.sum(value_column).over(Window.partitionBy(*keys))
                for name, keys in keys_by_total.items()
            }
        )

    result_df = checkpointed_df = checkpoint(df)
    for name, keys in keys_by_total.items():
        large_groups = _find_large_groups(
            checkpointed_df, keys, F.sum(value_column).alias("_total")
        )
        total = F.sum(value_column).over(Window.partitionBy(*keys))
        if large_groups.rows:
            # Large groups get their total from the aggregate, so their window partitions can safely be salted.
            result_df = join_lookup(result_df, large_groups, keys, "left")
            result_df = result_df.withColumn(
                "_scatter", when(col("_size").isNotNull(), row_salt(checkpointed_df))
            )
            total = coalesce(
                "_total",
                F.sum(value_column).over(Window.partitionBy(*keys, "_scatter")),
            )
        result_df = result_df.withColumn(name, total).drop(
            "_size", "_total", "_scatter"
        )
    return result_df


def with_running_totals(
    df: DataFrame | Measured,
    by: Sequence[str],
    order_by: SortOrder,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_running`` (up to and including the current row) and ``<name>_total`` for each of ``values``."""
    table = df if isinstance(df, Measured) else materialize_with_metrics(df)
    if (
        table.rows > get_max_group_rows(table.frame.sparkSession)
        and (large_groups := _find_large_groups(table.frame, by)).rows
    ):
        with_size_df = join_lookup(table.frame, large_groups, by, "left")
        small_groups_df = _running_totals_single_window(
            with_size_df.where("_size IS NULL"), by, order_by, values
        )
        return small_groups_df.unionByName(
            _running_totals_by_slice(
                with_size_df.where("_size IS NOT NULL"), by, order_by, values
            )
        ).drop("_size")
    return _running_totals_single_window(table.frame, by, order_by, values)


def _sums(
    suffix: str, values: Mapping[str, Column], window: WindowSpec, frame_end: int
) -> dict[str, Column]:
    window_frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return {
        f"{name}_{suffix}": F.sum(value).over(window_frame)
        for name, value in values.items()
    }


def _running_totals_single_window(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    running_totals = _sums("running", values, window, Window.currentRow)
    return df.withColumns(
        running_totals | _sums("total", values, window, Window.unboundedFollowing)
    )


def _running_totals_by_slice(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Range-partition the rows into slices, then offset each slice's running totals by the preceding slices' sums."""
    # Range boundaries are sampled, so checkpoint to ensure both consumers see the same slices.
    partitioned_df = df.repartitionByRange(
        get_num_partitions(df.sparkSession), *by, *order_by
    )
    sliced_df = checkpoint(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_keys = [*by, "_slice"]

    slice_window = Window.partitionBy(*by).orderBy("_slice")
    slice_sums = {name: F.sum(value) for name, value in values.items()}
    cross_slice_sums = _sums("offset", slice_sums, slice_window, -1) | _sums(
        "total", slice_sums, slice_window, Window.unboundedFollowing
    )
    offsets_df = sliced_df.groupBy(*slice_keys).agg(
        *(column.alias(name) for name, column in cross_slice_sums.items())
    )

    local_running_totals = _sums(
        "running",
        values,
        Window.partitionBy(*slice_keys).orderBy(*order_by),
        Window.currentRow,
    )
    group_running_totals = {
        f"{name}_running": expr(f"{name}_running + coalesce({name}_offset, 0)")
        for name in values
    }
    return (
        join_lookup(sliced_df, offsets_df, slice_keys)
        .withColumns(local_running_totals)
        .withColumns(group_running_totals)
        .drop("_slice", *(f"{name}_offset" for name in values))
    )


def weighted_median(
    df: DataFrame, by: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Return ``(*by, median)``: the smallest value whose cumulative weight is at least half the group's total."""
    cumulative_df = with_running_totals(
        df, by, [value_column], {"weight": col(weight_column)}
    )
    return (
        cumulative_df.where("2 * weight_running >= weight_total")
        .groupBy(*by)
        .agg(F.min(value_column).alias("median"))
    )


def with_rank(
    df: DataFrame | Measured, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``rank`` (the 1-based row number within the group) and ``group_size``."""
    ranked_df = with_running_totals(df, by, order_by, {"rows": lit(1)})
    return ranked_df.withColumnsRenamed(
        {"rows_running": "rank", "rows_total": "group_size"}
    )
