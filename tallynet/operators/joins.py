"""Skew-resistant joins."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallynet.workspace import (
    Measured,
    deal_out,
    materialize_with_metrics,
    get_num_partitions,
)

# Target number of rows from each side in one tile of a tiled join.
TILE_SIDE = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame | Measured, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``df`` with a null-safe inner or left join.

    The lookup table is measured first and broadcast only if it fits the session's broadcast threshold. Otherwise
    both sides are shuffled and the hot keys of ``df`` are salted across several tasks.
    With no join keys, this is a cross join (see :func:`cross_join_items`).
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    lookup = (
        lookup if isinstance(lookup, Measured) else materialize_with_metrics(lookup)
    )
    if not keys:
        return cross_join_items(df, lookup)
    if lookup.fits_broadcast:
        return null_safe_join(df, broadcast(lookup.frame), keys, how)
    return _salted_join(df, lookup.frame, keys, how)


def cross_join_items(df: DataFrame, items: DataFrame | Measured) -> DataFrame:
    """Cross join ``df`` with ``items``, such as a model's nodes or a batch of tests."""
    items = items if isinstance(items, Measured) else materialize_with_metrics(items)
    if items.fits_broadcast:
        items_array = items.frame.coalesce(1).agg(collect_list(struct("*"))).scalar()
        return df.select("*", inline(items_array))
    num_salts = get_num_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(row_salt(df), lit(num_salts)))
    replicated_df = items.frame.withColumn(
        "_salt", expr(f"explode(sequence(0L, {num_salts - 1}L))")
    )
    return salted_df.join(replicated_df, "_salt").drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on many-to-many keys, where a small input can produce a large output.

    Adaptive skew handling only considers input size, so this splits each hot key's output into a grid of tiles. Each
    row is salted into one bucket on its own side and replicated across the other side's buckets. Both inputs are
    read twice.
    """
    num_partitions = get_num_partitions(left.sparkSession)
    tagged_keys_df = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    grid_sizes_df = tagged_keys_df.groupBy(*keys).agg(
        expr(
            f"least(ceil(count_if(_is_left) / {TILE_SIDE}), {4 * num_partitions}) AS _rows"
        ),
        expr(
            f"least(ceil(count_if(NOT _is_left) / {TILE_SIDE}), {4 * num_partitions}) AS _columns"
        ),
    )
    hot_keys = materialize_with_metrics(grid_sizes_df.where("_rows * _columns > 1"))

    def assign_tiles(df: DataFrame, own_axis: str, other_axis: str) -> DataFrame:
        salted_df = df.withColumn("_salt", row_salt(df)).join(
            hot_keys.hinted, list(keys), "left"
        )
        bucket = f"pmod(_salt, coalesce({own_axis}s, 1))"
        replicas = f"explode(sequence(0L, coalesce({other_axis}s, 1) - 1))"
        tiled_df = salted_df.selectExpr(
            *df.columns, f"{bucket} AS {own_axis}", f"{replicas} AS {other_axis}"
        )
        return deal_out(tiled_df, *keys, "_row", "_column")

    axes = ["_row", "_column"]
    return (
        assign_tiles(left, *axes)
        .join(assign_tiles(right, *reversed(axes)).hint("merge"), [*keys, *axes])
        .drop(*axes)
    )


def row_salt(df: DataFrame) -> Column:
    """Return a per-row hash for salting that is stable across task retries.

    The partition ID distinguishes duplicate rows in different partitions. Floating-point columns are excluded because
    a recomputed sum may differ in its last digit; maps and variants cannot be hashed.
    """
    hash_columns = (
        f"`{name}`"
        for name, dtype in df.dtypes
        if not re.search("double|float|map<|variant", dtype)
    )
    return xxhash64(spark_partition_id(), *hash_columns)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_partitions = get_num_partitions(df.sparkSession)
    # Any key outside the top `num_partitions` has fewer rows than an average partition, so it needs no salting.
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("_frequency"))
    hot_keys = materialize_with_metrics(
        key_counts_df.orderBy(desc("_frequency")).limit(num_partitions),
        total=F.sum("_frequency"),
    )
    row_fraction = col("_frequency") / (hot_keys.metrics["total"] or 1)
    salt_counts_df = broadcast(
        hot_keys.frame.select(*keys, ceil(row_fraction * num_partitions).alias("_ways"))
    )

    salted_df = null_safe_join(df, salt_counts_df, keys, "left").withColumn(
        "_salt", when(col("_ways") > 1, pmod(row_salt(df), "_ways")).otherwise(0)
    )
    replicated_df = null_safe_join(lookup_df, salt_counts_df, keys, "left").withColumn(
        "_salt", expr("explode(sequence(0L, coalesce(_ways, 1) - 1))")
    )
    return null_safe_join(
        salted_df.drop("_ways"), replicated_df.drop("_ways"), [*keys, "_salt"], how
    ).drop("_salt")
