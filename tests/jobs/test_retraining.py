import math
from itertools import pairwise

import pytest

from tallynet.operators.network import Network
from tallynet.plans import retraining
from tallynet.plans.retraining import RetrainingPipeline, retrain_and_promote
from tallynet.sources.model_files import read_models
from tests import brute_force
from tests.examples import CHAIN_ROWS
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    frame,
    fetch_search_rows,
    stop,
)


def fit(graph, train_rows, holdout_rows):
    log_likelihood = 0
    cardinalities = brute_force.cardinalities(train_rows + holdout_rows)
    for node, parents in enumerate(graph):
        n_family = brute_force.count_assignments(train_rows, [*parents, node])
        n_parents = brute_force.count_assignments(train_rows, parents)
        for cell, n in brute_force.count_assignments(
            holdout_rows, [*parents, node]
        ).items():
            log_likelihood += n * math.log(
                (n_family[cell] + 1) / (n_parents[cell[:-1]] + cardinalities[node])
            )
    return log_likelihood / len(holdout_rows)


def decisions(periods):
    """Return the expected promotion decision rows and the final champion network."""
    rows, champion_period, champion = (
        [],
        None,
        [[] for _ in next(iter(periods.values()))[0]],
    )
    for prev_period, period in pairwise(sorted(periods)):
        challenger = [
            [parent for parent in scores if scores[parent] >= 5]
            for scores in brute_force.learn(periods[prev_period])
        ]
        champion_score, challenger_score = (
            fit(graph, periods[prev_period], periods[period])
            for graph in (champion, challenger)
        )
        rows.append(
            (
                period,
                prev_period,
                champion_period,
                sum(map(len, challenger)),
                champion_score,
                challenger_score,
                challenger_score - champion_score > 1e-9,
            )
        )
        if rows[-1][-1]:
            champion_period, champion = prev_period, challenger
    return rows, Network(tuple(map(tuple, champion)))


def test_decisions_and_champion_match_brute_force(spark, data_dir, duck, out):
    expected, champion = decisions(fetch_search_rows(duck, "dt"))
    assert_rows_equal(retrain_and_promote(spark, data_dir, out), expected)
    assert Network.from_nodes(read_models(spark, f"{out}/champion"), 9) == champion


def test_rerun_after_interruption_processes_only_new_periods(spark, out, monkeypatch):
    def run_pipeline(periods):
        rows = [
            (dt, row[:-1], row[-1])
            for dt, period_rows in periods.items()
            for row in period_rows
        ]
        return RetrainingPipeline(spark, out, "zabt").run(
            frame(spark, rows, "dt STRING, features ARRAY<INT>, target INT")
        )

    periods = {"1": CHAIN_ROWS, "2": CHAIN_ROWS, "3": CHAIN_ROWS}
    assert run_pipeline({"1": CHAIN_ROWS}).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retraining, "save_model", stop)
        run_pipeline({"1": CHAIN_ROWS, "2": CHAIN_ROWS})
    mtimes_before = get_file_mtimes(f"{out}/challengers/dt=1")
    expected, champion = decisions(periods)
    assert [(row[2], row[-1]) for row in expected] == [(None, True), ("1", False)]
    assert_rows_equal(run_pipeline(periods | {"1": CHAIN_ROWS[:5]}), expected)
    assert get_file_mtimes(f"{out}/challengers/dt=1") == mtimes_before
    assert Network.from_nodes(read_models(spark, f"{out}/champion"), 4) == champion
