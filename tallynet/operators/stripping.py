"""Stripped partitions (Huhtala et al., 1999) for a sequence of nested conditioning sets.

An assignment that is unique on a set of variables is also unique on every superset. Sorting by a list of variables
places each assignment next to the one with which it shares the longest prefix. Comparing it with the previous and
next rows therefore determines, for all prefixes of the list at once, whether its context is a singleton.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallynet.operators.packing import WORD_BITS, Packing


def with_shared_prefix_length(
    packed: DataFrame, packing: Packing, variables: Sequence[int], partition_key: str
) -> DataFrame:
    """Add ``shared``: the length of the longest prefix of ``variables`` matching another row with the same ``partition_key``.

    The sort key packs as many variables as fit in one long. Rows that match on those are assumed to match on all.
    """
    terms, cases, free_bits = [], [], WORD_BITS
    for idx, field in enumerate(packing.fields[variable] for variable in variables):
        if (free_bits := free_bits - field.mask.bit_count()) < 0:
            break
        terms.append(
            f"shiftleft(shiftright(w{field.word} & {field.mask}L, {field.shift}), {free_bits})"
        )
        cases.append(f"WHEN gap > {(1 << free_bits) - 1}L THEN {idx}")
    window_clause = f"OVER (PARTITION BY {partition_key} ORDER BY key)"
    return (
        packed.selectExpr("*", f"{' | '.join(terms)} AS key")
        .selectExpr(
            "*",
            f"least(key ^ lag(key) {window_clause}, key ^ lead(key) {window_clause}) AS gap",
        )
        .selectExpr(
            *packed.columns,
            f"CASE WHEN gap IS NULL THEN 0 {' '.join(cases)} ELSE {len(variables)} END shared",
        )
    )
