import math
import random
from collections import Counter

import pytest

from tallynet.operators import gaps, network, odds
from tallynet.operators.counts import compute_empirical_joint
from tallynet.operators.inference import FittedNetwork
from tallynet.operators.network import Network
from tallynet.workspace import BROADCAST_THRESHOLD_SETTING
from tests import brute_force
from tests.examples import (
    CHAIN_ROWS,
    CHAIN_GRAPH,
    IDENTICAL_VARIABLE_ROWS,
    generate_correlated_rows,
)
from tests.support import assert_rows_equal, create_counts_df, frame, settings


def create_nodes_df(spark, graph):
    return frame(spark, enumerate(graph), "node_idx INT, parents ARRAY<INT>")


def build_fitted_network(spark, rows, graph):
    nodes = create_nodes_df(spark, graph)
    tables = network.fit_conditional_tables(create_counts_df(spark, rows), nodes)
    return FittedNetwork(Network.from_nodes(nodes, len(graph)), tables)


def test_chain_probabilities_and_odds(spark):
    counts = create_counts_df(spark, CHAIN_ROWS)
    scored_df = odds.predict_odds(
        network.compute_joint_probability(counts, create_nodes_df(spark, CHAIN_GRAPH)),
        counts.variables,
    )
    frequencies = Counter(row[1:] for row in CHAIN_ROWS)
    assert_rows_equal(
        scored_df,
        [
            (codes, n / 400, 4.0 if codes[1] == codes[2] else 0.25)
            for codes, n in frequencies.items()
        ],
    )


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "1k", "-1"], ids=["all nodes", "small nodes", "no node"]
)
def test_complete_graph_matches_empirical_joint_at_any_broadcast_threshold(
    spark, broadcast_limit
):
    counts = create_counts_df(spark, generate_correlated_rows(5, 300, 4))
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: broadcast_limit}):
        joint = network.compute_joint_probability(
            counts, create_nodes_df(spark, [list(range(node)) for node in range(4)])
        )
        assert_rows_equal(
            joint.drop("log_probability"), compute_empirical_joint(counts).collect()
        )


def test_small_pool_size_inflates_capped_odds(spark):
    counts = create_counts_df(
        spark, [(0, 0)] * 4 + [(0, 1)] * 2 + [(0, 2)] * 2 + [(1, 0), (1, 1)]
    )
    scored_df = odds.capped_odds(counts, pool_size=2).select(
        "f0", "f1", "capped_odds", "exact_odds"
    )
    expected_pooled = [(0, 0, 2.0, 1.0), (0, 1, 0.5, 1 / 3), (0, 2, 1 / 3, 1 / 3)]
    assert_rows_equal(
        scored_df, [*expected_pooled, (1, 0, math.inf, 1.0), (1, 1, math.inf, 1.0)]
    )


def test_uniform_distribution_yields_no_surprise_scores(spark):
    counts = create_counts_df(
        spark, [(1, a, b) for a in range(7) for b in range(3)], grouped=True
    )
    assert network.compute_surprise_scores(
        counts, create_nodes_df(spark, [[], [0]])
    ).isEmpty()


@pytest.mark.parametrize(
    "graph, message",
    [([[1], [0]], "cycle"), ([[], [5]], "not among"), ([[], [], []], "exactly")],
)
def test_rejects_invalid_graphs(spark, graph, message):
    with pytest.raises(ValueError, match=message):
        Network.from_nodes(create_nodes_df(spark, graph), 2)


def test_inference_with_nodes_not_in_topological_order(spark, any_size):
    model = build_fitted_network(
        spark, [(0, 0)] * 6 + [(1, 0)] * 2 + [(1, 1)] * 2, [[1], []]
    )
    evidence = frame(
        spark, [([None, None],), ([0, None],), ([9, None],)], "evidence ARRAY<INT>"
    )
    posteriors = {
        (None, None): [0.8, 0.2],
        (0, None): [1.0, 0.0],
        (9, None): [None, None],
    }
    expected = [
        (observed, target, value)
        for observed, values in posteriors.items()
        for target, value in enumerate(values)
    ]
    assert_rows_equal(model.target_posterior(evidence).drop("weight"), expected)
    assert_rows_equal(
        model.most_probable(evidence),
        [([None, None], [0, 0], 0.6), ([0, None], [0, 0], 0.6)],
    )


def test_marginalizes_unobserved_variables_without_enumeration(spark):
    num_variables, codes = 7, range(50)
    rows = [((a, b) * num_variables)[:num_variables] for a in codes for b in codes]
    model = build_fitted_network(
        spark, rows, [[]] + [[node] for node in range(num_variables - 1)]
    )
    result = model.marginal(
        frame(spark, [([None] * num_variables,)], "evidence ARRAY<INT>"),
        [num_variables - 1],
    )
    assert_rows_equal(result.select("f6", "weight"), [(code, 1 / 50) for code in codes])


def test_unseen_factors_give_zero_probability(spark):
    scored_df = build_fitted_network(
        spark, IDENTICAL_VARIABLE_ROWS, [[], [0]]
    ).probability(frame(spark, [(0, 0), (0, 0), (0, 1)], "f0 INT, f1 INT"))
    assert_rows_equal(scored_df, [(0, 0, 0.5), (0, 0, 0.5), (0, 1, 0.0)])


def test_early_aggregation_does_not_change_fitted_tables(spark, monkeypatch):
    rng = random.Random(2)
    graph = [[], [0], [0], [1, 2]]
    rows = [
        tuple(None if rng.random() < 0.4 else code for code in row)
        for row in generate_correlated_rows(4, 120, 4)
    ]
    monkeypatch.setattr(gaps, "FEW_COMPLETIONS", 0)
    tables = gaps.fit_with_missing(
        frame(spark, rows, "f0 INT, f1 INT, f2 INT, f3 INT"),
        Network(graph),
        iterations=2,
    )
    assert_rows_equal(
        tables, brute_force.expectation_maximisation(rows, graph, iterations=2)
    )


def test_log_sum_exp_is_numerically_stable(spark):
    log_probs = {
        0: [-2000.0, -2000.0, -9000.0, None],
        1: [-2101.0, -2099.0],
        2: [None],
        3: [-299.5, -300.5],
    }
    rows = [
        (t // 3, t, 0.0 if log_prob is None else math.exp(log_prob), log_prob)
        for t in log_probs
        for log_prob in log_probs[t]
    ]
    df = frame(spark, rows, "g INT, t INT, probability DOUBLE, log_probability DOUBLE")
    scored_df = odds.with_target_odds(
        odds.marginalize(df, ["g", "t"]), ["g"], "t"
    ).select("t", "log_probability", "odds")
    log_p0 = -2000 + math.log(2)
    log_p1 = -2100 + math.log(2 * math.cosh(1))
    single_target_row = (3, -300 + math.log(2 * math.cosh(0.5)), math.inf)
    expected = [
        (0, log_p0, math.exp(log_p0 - log_p1)),
        (1, log_p1, math.exp(log_p1 - log_p0)),
        (2, None, 0.0),
        single_target_row,
    ]
    assert_rows_equal(scored_df, expected)
