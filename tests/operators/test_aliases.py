import random
from collections import Counter

import pytest

from tallynet.operators.aliases import build_alias_tables
from tallynet.operators.counts import count_assignments
from tallynet.operators.synthesis import sample_assignments
from tallynet.workspace import MAX_GROUP_ROWS_SETTING
from tests.support import frame, settings


def test_alias_tables_reproduce_each_distribution(spark, any_size):
    rng = random.Random(0)
    groups = [
        [5],
        [3, 3, 3],
        [1, 2, 3],
        [1] * 30 + [10**6],
        [1] + [50] * 30,
        [2**60, 2**60, 2**59, 1, *[2**58] * 12],
    ]
    groups += [
        [rng.randint(1, rng.choice([3, 100])) for _ in range(rng.randint(1, 25))]
        for _ in range(200)
    ]
    cells = [
        (group or None, 7 - code, n)
        for group, counts in enumerate(groups)
        for code, n in enumerate(counts)
    ]
    rows = build_alias_tables(
        frame(spark, cells, "g INT, code INT, n LONG"), ["g"]
    ).collect()
    probabilities = Counter()
    for row in rows:
        assert 0 <= row.share <= 1 and 0 <= row.slot < row.slots == len(
            groups[row.g or 0]
        )
        probabilities[row.g, row.code] += row.share / row.slots
        probabilities[row.g, row.alias] += (1 - row.share) / row.slots
    assert len({(row.g, row.slot) for row in rows}) == len(rows) == len(cells)
    assert probabilities == pytest.approx(
        {(g, code): n / sum(groups[g or 0]) for g, code, n in cells}, rel=1e-9, abs=0
    )


def test_samples_high_cardinality_variable(spark):
    """Every tenth code has 11 times the weight of the others. The cardinality exceeds the per-task row limit."""
    weighted_df = spark.range(10**6).selectExpr(
        "id AS code", "if(id % 10 = 0, 11, 1) AS weight"
    )
    nodes = frame(spark, [(0, [])], "node_idx INT, parents ARRAY<INT>")
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "200000"}):
        samples = sample_assignments(
            count_assignments(weighted_df, ["code"], weight="weight"), nodes, 20_000
        ).collect()
    assert sum(code % 10 == 0 for _, code in samples) / len(samples) == pytest.approx(
        0.55, abs=0.015
    )
    assert sum(code for _, code in samples) / len(samples) == pytest.approx(
        500_000, abs=8000
    )
