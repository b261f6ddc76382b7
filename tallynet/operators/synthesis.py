"""Generate synthetic observations from a fitted network by ancestral sampling (parents before children)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit

from tallynet.functions.draws import uniform
from tallynet.operators.aliases import (
    build_alias_tables,
    sample_alias_code,
    sample_alias_slot,
)
from tallynet.operators.counts import CountTable
from tallynet.operators.joins import join_lookup
from tallynet.operators.network import Network, compute_family_counts
from tallynet.operators.observations import variable_columns
from tallynet.workspace import (
    Measured,
    materialize_with_metrics,
    delete_scratch_tables,
    scratch_table,
    get_num_partitions,
)


def build_sampling_tables(counts: CountTable, nodes_df: DataFrame) -> DataFrame:
    """Run :func:`build_alias_tables` per ``(node_idx, parent_values)``; null ``parent_values`` marks the marginal."""
    if counts.by:
        raise ValueError("drawing needs an ungrouped count table")
    contexts = explode(array("parent_values", lit(None))).alias("parent_values")
    exploded_df = compute_family_counts(counts, nodes_df).select(
        "node_idx", contexts, "code", "n"
    )
    cells_df = exploded_df.groupBy("node_idx", "parent_values", "code").agg(
        F.sum("n").alias("n")
    )
    return build_alias_tables(cells_df, ["node_idx", "parent_values"])


def sample_assignments(
    counts: CountTable, nodes_df: DataFrame, num_samples: int, seed: int = 0
) -> DataFrame:
    """Build sampling tables for the graph ``nodes_df`` from ``counts`` and run :func:`sample_from_tables`."""
    network = Network.from_nodes(nodes_df, counts.width)
    return sample_from_tables(
        build_sampling_tables(counts, nodes_df), network, num_samples, seed
    )


def sample_from_tables(
    tables_df: DataFrame, network: Network, num_samples: int, seed: int = 0
) -> DataFrame:
    """Return independent ``(draw_id, f0, f1, ...)`` samples from the output of :func:`build_sampling_tables`.

    A node falls back to its marginal distribution if its sampled parent values were never observed. Each sample
    depends only on the seed, its ``draw_id`` and the tables. Empty tables produce no samples.
    """
    if num_samples < 0:
        raise ValueError(f"the number of draws cannot be {num_samples}")
    marginal_sizes = (
        expr(f"count_if(node_idx = {node} AND parent_values IS NULL)")
        for node in range(network.width)
    )
    spark = tables_df.sparkSession
    materialized_tables = materialize_with_metrics(
        tables_df, sizes=array(*marginal_sizes)
    )
    scratch_dfs = []

    def join_entries(
        df: DataFrame, entries: Measured, join_keys: list[str]
    ) -> DataFrame:
        entries = (
            entries
            if entries.fits_broadcast
            else materialize_with_metrics(entries.frame)
        )
        df = join_lookup(df, entries, join_keys, "left")
        if not entries.fits_broadcast:
            # A shuffled lookup reads its input twice, so materialize to avoid recomputing all earlier joins.
            df = scratch_table(df)
            delete_scratch_tables(*scratch_dfs)
            scratch_dfs[:] = [df]
        return df

    samples_df = spark.range(
        0, num_samples if materialized_tables.rows else 0, 1, get_num_partitions(spark)
    ).toDF("draw_id")
    for node in network.order():
        node_table = materialized_tables.where(col("node_idx") == node)
        existing_columns = samples_df.columns
        slot_uniform, code_uniform = (
            uniform(seed, "draw_id", lit(2 * node + offset)) for offset in range(2)
        )
        samples_df = samples_df.withColumn("parent_values", network.parent_values(node))
        num_slots = lit(materialized_tables.metrics["sizes"][node])
        if network.parents[node]:
            samples_df = join_entries(
                samples_df,
                node_table.where("slot = 0").select("parent_values", "slots"),
                ["parent_values"],
            )
            samples_df = samples_df.withColumn(
                "parent_values", expr("if(slots IS NULL, NULL, parent_values)")
            )
            num_slots = coalesce("slots", num_slots)
        entries = node_table.select("parent_values", "slot", "code", "share", "alias")
        samples_df = join_entries(
            samples_df.withColumn("slot", sample_alias_slot(num_slots, slot_uniform)),
            entries,
            ["parent_values", "slot"],
        )
        samples_df = samples_df.select(
            *existing_columns, sample_alias_code(code_uniform).alias(f"f{node}")
        )
    return samples_df.select("draw_id", *variable_columns(network.width))
