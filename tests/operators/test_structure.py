import math
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallynet.operators import likelihood, structure
from tallynet.operators.counts import count_assignments
from tallynet.operators.graph import edges
from tallynet.operators.likelihood import find_best_parent_sets, score_models
from tallynet.operators.lookahead import branch_sums
from tallynet.operators.structure import (
    BackwardElimination,
    SearchConfig,
    learn_structure,
    extract_search_log,
)
from tallynet.operators.trees import find_maximum_spanning_tree
from tallynet.workspace import BROADCAST_THRESHOLD_SETTING, MAX_GROUP_ROWS_SETTING
from tests import brute_force, support
from tests.events import EventLogReader
from tests.examples import CHAIN_ROWS, IDENTICAL_VARIABLE_ROWS, generate_correlated_rows
from tests.support import LARGE_DATA_SETTINGS, assert_rows_equal, create_counts_df


def test_learns_chain_structure(spark):
    nodes = sorted(
        learn_structure(create_counts_df(spark, CHAIN_ROWS), "zabt").collect()
    )
    assert [tuple(node[:4]) for node in nodes] == [
        (0, 2, "z", []),
        (1, 2, "a", []),
        (2, 2, "b", [1]),
        (3, 2, "t", [2]),
    ]
    assert nodes[2].scores + nodes[3].scores == pytest.approx([6.531966, 4.898975])


def test_detects_synthetic_dependencies_among_independent_columns(spark):
    synthetic_df = spark.read.parquet(
        str(support.get_sample_data_dir("sf0.001") / "lineitem.parquet")
    ).selectExpr(
        "l_orderkey % 2 AS noise",
        "int(l_quantity > 25) AS bulk",
        "int(l_extendedprice >= 52500) AS pricey",
        "CASE l_returnflag WHEN 'A' THEN 0 WHEN 'N' THEN 1 ELSE 2 END AS flag",
        "if(l_partkey % 10 = 0, l_suppkey % 3, bulk + pricey) AS tier",
        "if(l_linenumber = 7, l_suppkey % 2, bulk) AS target",
    )
    learned_edges = sorted(
        edges(
            learn_structure(
                count_assignments(synthetic_df, synthetic_df.columns),
                synthetic_df.columns,
            ),
            (),
        ).collect()
    )
    assert [edge[:2] for edge in learned_edges] == [(1, 4), (1, 5), (2, 4)]
    assert [edge.score for edge in learned_edges] == pytest.approx(
        [5.3639, 11.3039, 5.3763], abs=1e-4
    )


def test_zero_cells_can_raise_edge_score_above_threshold(spark):
    counts = create_counts_df(spark, IDENTICAL_VARIABLE_ROWS)
    scores_without_zeros, scores_with_zeros = (
        max(learn_structure(counts, "yx", 8, zero_cells).collect()).scores
        for zero_cells in (False, True)
    )
    assert scores_without_zeros == []
    assert scores_with_zeros == pytest.approx([8.164958])


def test_searches_multiple_groups_thresholds_and_orders_in_one_run(spark):
    groups = {
        None: generate_correlated_rows(1, 400, 7),
        1: generate_correlated_rows(2, 40, 7),
        2: [(0,) * 7],
    }
    counts = create_counts_df(
        spark, [(g, *row) for g, rows in groups.items() for row in rows], grouped=True
    )
    configs = [SearchConfig(1.5), SearchConfig(3, (4, 0, 6, 2, 1, 5, 3))]
    expected = [
        (g, search_id, *entry)
        for g, rows in groups.items()
        for search_id, config in enumerate(configs)
        for entry in brute_force.search_log(rows, config.threshold, config.order)
    ]
    assert {entry[-1] for entry in expected} == {True, False}
    assert_rows_equal(
        extract_search_log(BackwardElimination(counts, configs).run(), ["g"]).drop(
            "threshold"
        ),
        expected,
    )


def test_blocks_shrink_and_fall_back_to_joins_for_oversized_groups(spark):
    rows = [
        (row[0], i % 11, *row[1:])
        for i, row in enumerate(generate_correlated_rows(3, 300, 4))
    ]
    with support.settings(spark, LARGE_DATA_SETTINGS | {MAX_GROUP_ROWS_SETTING: "30"}):
        search = BackwardElimination(create_counts_df(spark, rows), [SearchConfig(3)])
        states = [search.start()]
        while not search.finished(states[-1]):
            states.append(search.advance(states[-1]))
    assert any(state.metrics["singles"] for state in states)
    assert max(state.metrics["depth"] for state in states) == 2
    assert_rows_equal(
        extract_search_log(states[-1].frame).drop("search", "threshold"),
        brute_force.search_log(rows, 3),
    )


@pytest.mark.parametrize("group_rows", ["1000000", "750"])
def test_independence_tests_on_wide_table_share_one_shuffle(spark, group_rows):
    rows = [
        (*row[:5], i % 1100, *row[5:])
        for i, row in enumerate(generate_correlated_rows(6, 1500, 11))
    ]
    with support.settings(
        spark, {MAX_GROUP_ROWS_SETTING: group_rows, BROADCAST_THRESHOLD_SETTING: "10m"}
    ):
        search = BackwardElimination(create_counts_df(spark, rows), [SearchConfig(1)])
        state, events = search.start(), EventLogReader(spark)
        state = search.advance(state)
    expected = [
        entry for entry in brute_force.search_log(rows, 1) if entry[0] > 5 > entry[1]
    ]
    assert_rows_equal(
        extract_search_log(state.frame).where("child > 5").drop("search", "threshold"),
        expected,
    )
    assert events.total("shuffle.write.recordsWritten") < 12 * len(rows)


def test_child_nodes_advance_together_when_table_exceeds_group_limit(spark):
    """Estimated from cardinalities alone, five candidates and a child would exceed the group row limit."""
    rows = [
        (*row[:5], i % 1100, *row[5:])
        for i, row in enumerate(generate_correlated_rows(6, 1500, 11))
    ]
    with support.settings(
        spark, {MAX_GROUP_ROWS_SETTING: "300", BROADCAST_THRESHOLD_SETTING: "10m"}
    ):
        search = BackwardElimination(create_counts_df(spark, rows), [SearchConfig(1)])
        state, events = search.prepare(
            search.start().frame.where("child > 5")
        ), EventLogReader(spark)
        state = search.advance(state)
    expected = [
        entry for entry in brute_force.search_log(rows, 1) if entry[0] > 5 > entry[1]
    ]
    assert_rows_equal(
        extract_search_log(state.frame).drop("search", "threshold"), expected
    )
    assert events.total("shuffle.write.recordsWritten") < 3 * len(rows)


def test_counts_zero_cells_in_full_blocks_when_table_exceeds_group_limit(spark):
    rows = [
        (*row[:5], i % 1100, *row[5:])
        for i, row in enumerate(generate_correlated_rows(6, 1200, 11))
    ]
    with support.settings(
        spark, {MAX_GROUP_ROWS_SETTING: "300", BROADCAST_THRESHOLD_SETTING: "10m"}
    ):
        search = BackwardElimination(
            create_counts_df(spark, rows), [SearchConfig(1.5)], zero_cells=True
        )
        log_df = extract_search_log(
            search.advance(search.start()).frame, cell_counts=True
        ).where("child = 6")
    expected = [
        entry
        for entry in islice(brute_force.zero_cell_log(rows, 1.5), 20)
        if entry[0] == 6
    ]
    assert_rows_equal(
        log_df.select(
            "child",
            "candidate",
            "given",
            "observed_cells",
            "zero_cells",
            "score",
            "kept",
        ),
        expected,
    )


def test_multi_word_assignments_are_shuffled_once_per_pass(spark):
    """The first five variables are packed into separate words that are not needed to count singleton assignments."""
    rows = [
        (*row[:5], i % 1100, *row[5:])
        for i, row in enumerate(generate_correlated_rows(6, 1500, 8))
    ]
    with support.settings(
        spark, {MAX_GROUP_ROWS_SETTING: "1000000", BROADCAST_THRESHOLD_SETTING: "10m"}
    ):
        search = BackwardElimination(create_counts_df(spark, rows), [SearchConfig(1)])
        state, events = search.prepare(
            search.start().frame.where("child > 5")
        ), EventLogReader(spark)
        state = search.advance(state)
    assert events.total("shuffle.write.recordsWritten") < 1.2 * len(rows)
    expected = [
        entry for entry in brute_force.search_log(rows, 1) if entry[0] > 5 > entry[1]
    ]
    assert_rows_equal(
        extract_search_log(state.frame).drop("search", "threshold"), expected
    )


def test_uses_full_blocks_when_sample_slightly_underestimates_group_size(
    spark, monkeypatch
):
    """Grouping by variable 5 yields a group of 321 assignments, which the sample estimates at 289."""
    rows = [
        (*row[:5], max(i, 320), i, row[5])
        for i, row in enumerate(generate_correlated_rows(6, 2000, 6))
    ]
    with support.settings(
        spark, {MAX_GROUP_ROWS_SETTING: "300", BROADCAST_THRESHOLD_SETTING: "10m"}
    ):
        search = BackwardElimination(create_counts_df(spark, rows))
        monkeypatch.setattr(search, "_probe", rows[36:])
        assert search.start().frame.where("child = 7").first().block == [0, 1, 2, 3, 4]


def test_partition_count_scales_with_assignment_count(spark, monkeypatch):
    monkeypatch.setattr(structure, "TASK_ROWS", 20)
    counts = create_counts_df(spark, generate_correlated_rows(1, 2000, 6))
    search = BackwardElimination(counts)
    state = search.start()
    cells_df, _ = search._block_cells(state.where("child > 0"), state.metrics["depth"])
    assert (
        cells_df.rdd.getNumPartitions()
        == counts.rows // 20
        > spark.sparkContext.defaultParallelism
    )


def test_limits_block_depth_when_sample_misses_large_group(spark, monkeypatch):
    rows = [
        (*row[:5], max(i, 900), *row[5:])
        for i, row in enumerate(generate_correlated_rows(6, 2000, 11))
    ]
    with support.settings(
        spark, {MAX_GROUP_ROWS_SETTING: "300", BROADCAST_THRESHOLD_SETTING: "10m"}
    ):
        search = BackwardElimination(create_counts_df(spark, rows))
        monkeypatch.setattr(search, "_probe", rows[900:])
        assert search.start().metrics["depth"] == 4


@pytest.mark.parametrize("zero_cells", [False, True])
def test_assignments_with_unique_context_bypass_python_workers(spark, zero_cells):
    rows = [
        (*row[:5], i % 1100, *row[5:])
        for i, row in enumerate(generate_correlated_rows(6, 1200, 11))
    ]
    with support.settings(
        spark, {MAX_GROUP_ROWS_SETTING: "1000000", BROADCAST_THRESHOLD_SETTING: "10m"}
    ):
        search = BackwardElimination(
            create_counts_df(spark, rows), [SearchConfig(1.5)], zero_cells
        )
        state = search.start()
        cells_df, _ = search._block_cells(state.where("child > 5"), 5)
        assert cells_df.count() < 6 * len(rows) / 10
        log_df = (
            extract_search_log(search.advance(state).frame)
            .where("child > 5")
            .drop("search", "threshold")
        )
    reference_log = (
        brute_force.zero_cell_log if zero_cells else brute_force.search_log
    )(rows, 1.5)
    expected = [
        (*entry[:3], *entry[-2:])
        for entry in islice(reference_log, 26)
        if entry[0] > 5 > entry[1]
    ]
    assert_rows_equal(log_df.where("child < 8"), expected)


def test_zero_cell_log_is_same_for_block_and_single_candidate_scoring(spark, any_size):
    rows = generate_correlated_rows(8, 40, 3)
    log_df = extract_search_log(
        BackwardElimination(
            create_counts_df(spark, rows), [SearchConfig(5)], zero_cells=True
        ).run(),
        cell_counts=True,
    )
    columns = (
        "child",
        "candidate",
        "given",
        "observed_cells",
        "zero_cells",
        "score",
        "kept",
    )
    assert_rows_equal(log_df.select(*columns), brute_force.zero_cell_log(rows, 5))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(*[st.integers(0, 2)] * 5), min_size=1, max_size=80),
    st.integers(1, 20),
)
def test_branch_scores_match_brute_force_for_any_batch_size(rows, batch_size):
    """Each row holds one fixed conditioning variable, three candidate parents and the child."""
    cells = [(9, *row, n) for row, n in sorted(Counter(rows).items())]
    table = pa.table(
        list(map(list, zip(*cells))),
        names=["test_id", "w0", "c0", "c1", "c2", "x", "n"],
    )
    partial_sums = pa.Table.from_batches(
        branch_sums(table.to_batches(batch_size), depth=3)
    )
    chi, total = (
        np.sum(partial_sums[name].to_pylist(), axis=0) for name in ("chi", "actual_sum")
    )

    branch_tests = [
        (1, [1, 2, 3]),
        (2, [2, 3]),
        (2, [1, 2, 3]),
        (3, [3]),
        (3, [2, 3]),
        (3, [1, 3]),
        (3, [1, 2, 3]),
    ]
    for branch, (candidate, block) in enumerate(branch_tests):
        other_parents = [variable for variable in block if variable != candidate]
        expected = brute_force.score(
            rows, 4, [0, *other_parents], [0, *block], sizes=[1000] * 5
        )
        assert math.sqrt(chi[branch] / (total[branch] - 1)) == pytest.approx(
            expected, rel=1e-9
        )


def test_empty_counts_yield_null_score_and_no_edge(spark):
    log_df = extract_search_log(
        BackwardElimination(create_counts_df(spark, [(None, None)])).run()
    )
    assert_rows_equal(
        log_df.select("child", "candidate", "score", "kept"), [(1, 0, None, False)]
    )


def test_rejects_invalid_search_arguments(spark):
    counts = create_counts_df(spark, IDENTICAL_VARIABLE_ROWS)
    with pytest.raises(ValueError, match="3 names"):
        learn_structure(counts, "abc")
    with pytest.raises(ValueError, match="once"):
        BackwardElimination(counts, [SearchConfig(order=(0, 0))])
    with pytest.raises(ValueError, match="two variables"):
        learn_structure(create_counts_df(spark, [(1,)]), "a")


def test_bic_tie_break_prefers_fewer_parents_and_lower_indices(spark):
    """A constant parent adds no BIC penalty, and a duplicate column scores the same as its original."""
    rows = [(7, a, a, b, 7, t) for _, a, b, t in CHAIN_ROWS]
    expected = [(node, *brute_force.find_best_parents(rows, node)) for node in range(6)]
    assert [parents for _, parents, _ in expected] == [(), (), (1,), (1,), (), (3,)]
    assert_rows_equal(find_best_parent_sets(create_counts_df(spark, rows)), expected)


def test_levelwise_search_finds_best_parent_sets(spark, monkeypatch, any_size):
    """The last variable is the XOR of three others, so no two of them determine it."""
    rows = [
        (*row, (row[0] > 0) ^ (row[2] > 0) ^ (row[4] > 0))
        for row in generate_correlated_rows(4, 3000, 6)
    ]
    monkeypatch.setattr(likelihood, "FAMILIES_IN_FIRST_PASS", 0)
    expected = [(node, *brute_force.find_best_parents(rows, node)) for node in range(7)]
    assert expected[-1][1] == (0, 2, 4)
    assert_rows_equal(
        find_best_parent_sets(
            create_counts_df(spark, [tuple(map(int, row)) for row in rows])
        ),
        expected,
    )


def test_bic_on_29_variables(spark):
    rows = generate_correlated_rows(5, 120, 29)
    counts = create_counts_df(spark, rows)
    best_parent_sets = sorted(find_best_parent_sets(counts).collect())
    assert_rows_equal(
        best_parent_sets[:11],
        [(node, *brute_force.find_best_parents(rows, node)) for node in range(11)],
    )
    node_rows = [
        (model_id, row.node_idx, row.parents if model_id else [])
        for model_id in (0, 1)
        for row in best_parent_sets
    ]
    nodes_df = support.frame(
        spark, node_rows, "model_id INT, node_idx INT, parents ARRAY<INT>"
    )
    edgeless, learned = sorted(score_models(counts, nodes_df).collect())
    assert edgeless.parameters == 58 and edgeless.bic < learned.bic == pytest.approx(
        sum(row.bic for row in best_parent_sets)
    )


def test_spanning_tree_tie_break_prefers_lower_index_pairs():
    weights = {
        (0, 1): 1.0,
        (0, 2): 1.0,
        (1, 2): 1.0 + 1e-14,
        (0, 3): 0.1,
        (1, 3): 0.1,
        (2, 3): 0.5,
    }
    assert find_maximum_spanning_tree(weights, root=3) == {2: 3, 0: 2, 1: 0}
