"""Alias tables (Walker, 1977) as DataFrames, so sampling takes one lookup regardless of a variable's cardinality.

A distribution over ``k`` codes has ``k`` equally likely slots. Each slot returns its own code with probability
``share``, and its ``alias`` otherwise. Rare codes underfill their slots, while frequent codes have surplus weight.
Deficits are matched to surpluses by aligning their prefix sums (Hübschle-Schneider and Sanders, 2019). This needs
only exact integer running totals, so no task has to hold a large distribution in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, floor, greatest, least, lit, when

from tallynet.operators.joins import join_lookup
from tallynet.operators.totals import with_running_totals
from tallynet.workspace import materialize_with_metrics


def build_alias_tables(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build ``(*keys, slots, slot, code, share, alias)`` from a positive count ``n`` per key and distinct ``code``."""

    def product_sql(left: str, right: str) -> str:
        return f"CAST({left} AS DECIMAL(19, 0)) * CAST({right} AS DECIMAL(10, 0))"

    # Scale slot capacity to n_total. Rare codes are matched in ascending order, frequent codes in descending order.
    running_totals = with_running_totals(
        cells, keys, ["n", "code"], {"n": col("n"), "codes": lit(1)}
    )
    slots = running_totals.selectExpr(
        *keys,
        "code",
        "n_total AS capacity",
        "codes_total AS slots",
        "codes_running - 1 AS slot",
        f"n_total - {product_sql('n', 'codes_total')} AS room",
        f"{product_sql('n_total', 'codes_running - 1')} - {product_sql('n_running - n', 'codes_total')} AS turn",
    )
    sum_exprs = {
        "room": greatest("room", lit(0)),
        "donors": (col("room") < 0).cast("int"),
    }
    # A donor may contribute more than its surplus, in which case the next donor covers its deficit.
    matched_slots = with_running_totals(
        slots, keys, ["turn", desc("slot")], sum_exprs
    ).selectExpr(
        *keys,
        "slots",
        "slot",
        "code",
        "double(capacity - if(room < 0, room_running - turn, room)) / capacity AS share",
        "if(share < 1, slots - 1 - donors_running, slot) AS donor",
    )
    table = materialize_with_metrics(matched_slots)
    donors = table.select(*keys, col("slot").alias("donor"), col("code").alias("alias"))
    return join_lookup(table.frame, donors, [*keys, "donor"]).drop("donor")


def sample_alias_slot(num_slots: Column, uniform_draw: Column) -> Column:
    """Map a uniform random draw to a slot index."""
    return least(floor(uniform_draw * num_slots), num_slots - 1)


def sample_alias_code(uniform_draw: Column) -> Column:
    """Choose between the joined slot's code and its alias using a second uniform random draw."""
    return when(uniform_draw < col("share"), col("code")).otherwise(col("alias"))
