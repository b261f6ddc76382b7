import json
import math
from collections import defaultdict
from pathlib import Path

import pytest

from tallynet.operators.sampling import bootstrap_counts
from tallynet.plans import probabilities, topology
from tallynet.plans.inputs import PLAYERS, SEARCH_VARIABLES, count_searches
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_counts_df,
    get_file_mtimes,
    frame,
    fetch_player_rows,
    scalar,
    fetch_search_rows,
    text,
    write_model,
)


def model_lines(model_dir):
    (path,) = Path(model_dir).glob("*.json")
    return [json.loads(line) for line in path.read_text().splitlines()]


def test_build_topology_writes_single_model_file(spark, data_dir, duck, out):
    rows = fetch_search_rows(duck)
    cardinalities = brute_force.cardinalities(rows)
    expected = [
        (node, cardinalities[node], *edge)
        for node, *edge in brute_force.to_parent_rows(brute_force.learn(rows))
    ]
    assert_rows_equal(topology.build_topology(spark, data_dir, out), expected)
    lines = model_lines(f"{out}/model")
    assert [list(line) for line in lines] == [["_1", "_2", "_3", "_4", "_5"]] * 9
    assert tuple(line["_3"] for line in lines) == SEARCH_VARIABLES
    quarantined_count = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined_count + len(rows) == scalar(
        duck, "SELECT count(*) FROM observations"
    )


@pytest.mark.parametrize("job", [topology.build_topology, probabilities.query_network])
def test_row_width_mismatch_raises_and_preserves_existing_output(
    spark, tmp_path, out, job
):
    def write_observations(width):
        rows = [([code] * (width - 1), code) for code in (0, 1, 1)] + [([0], 0)] * 5
        frame(spark, rows, "features ARRAY<INT>, target INT").write.parquet(
            f"{tmp_path}/observations", "overwrite"
        )

    options = (
        {"model": write_model(tmp_path / "model.json", [[]] * 9)}
        if job is probabilities.query_network
        else {}
    )
    write_observations(9)
    job(spark, str(tmp_path), out, **options)
    mtimes_before = get_file_mtimes(out)
    write_observations(4)
    with pytest.raises(ValueError, match="4 variables, but the model has 9"):
        job(spark, str(tmp_path), out, **options)
    assert get_file_mtimes(out) == mtimes_before


def test_empirical_joint_quarantines_any_number_of_malformed_rows(spark, tmp_path, out):
    for num_valid in (2, 0):
        rows = [([0] * 8, target) for target in range(num_valid)] + [([0] * 3, 0)] * 7
        frame(spark, rows, "features ARRAY<INT>, target INT").write.parquet(
            f"{tmp_path}/observations", "overwrite"
        )
        joint_df = probabilities.empirical_joint(spark, str(tmp_path), out)
        assert_rows_equal(
            joint_df,
            [(text([0] * 8 + [target]), 1, 0.5) for target in range(num_valid)],
        )
        assert spark.read.parquet(f"{out}/quarantine").count() == 7


def test_learn_with_zero_cells_matches_brute_force_for_both_inputs(
    spark, data_dir, duck, out
):
    inputs = {"searches": fetch_search_rows(duck), "players": fetch_player_rows(duck)}
    expected = [
        (name, child, candidate, text(given, "-"), *outcome)
        for name, rows in inputs.items()
        for child, candidate, given, *outcome in brute_force.zero_cell_log(rows)
    ]
    assert_rows_equal(topology.learn_with_zero_cells(spark, data_dir, out), expected)
    for name in inputs:
        saved_edges = [
            (line["_1"], parent)
            for line in model_lines(f"{out}/{name}/model")
            for parent in line["_4"]
        ]
        assert saved_edges == [
            row[1:3] for row in expected if row[0] == name and row[-1]
        ]
        assert spark.read.parquet(f"{out}/{name}/quarantine").count() > 0


def test_logged_scores_can_be_recomputed_from_dumped_cells(spark, data_dir, duck, out):
    rows = fetch_search_rows(duck)
    cells_by_edge = defaultdict(list)
    for row in topology.dump_learner_cells(spark, data_dir, out).collect():
        cells_by_edge[row.child, row.candidate].append(row)
    cardinalities = brute_force.cardinalities(rows)
    for child, candidate, given, score, accepted in brute_force.search_log(rows):
        cells = cells_by_edge[child, candidate]
        labels = [
            text(sorted({*given} - {excluded}), "-") or "E"
            for excluded in (candidate, None)
        ]
        assert sorted(cell.cell for cell in cells) == sorted(
            map(text, brute_force.count_assignments(rows, [*given, child]))
        )
        assert_rows_equal(
            {(*cell[2:4], cell.score, cell.kept) for cell in cells},
            [(*labels, score, accepted)],
        )
        chi_squared = sum(
            (cell.actual - cell.expected + 0.0001) ** 2 / (cell.expected + 0.0001)
            for cell in cells
        )
        divisor = (
            min(
                math.prod(cardinalities[variable] for variable in [*given, child]),
                sum(cell.actual for cell in cells),
            )
            - 1
        )
        assert math.sqrt(chi_squared / divisor) == pytest.approx(score)
    assert (
        len(cells_by_edge)
        == len(list(Path(out, "cells").glob("x=*/set1=*/set2=*")))
        == 36
    )
    assert [line["_4"] for line in model_lines(f"{out}/model")] == [
        list(parents) for parents in brute_force.learn(rows)
    ]


def test_wide_topology_matches_brute_force(spark, data_dir, duck):
    rows = fetch_player_rows(duck)
    cardinalities = brute_force.cardinalities(rows)
    edges = brute_force.to_parent_rows(brute_force.learn(rows))
    expected = [
        (node, PLAYERS.variables[node], cardinalities[node], *edge)
        for node, *edge in edges
    ]
    assert_rows_equal(topology.build_wide_topology(spark, data_dir), expected)


def test_click_topology_matches_brute_force_on_saved_features(spark, data_dir, out):
    result_df = topology.build_click_topology(spark, data_dir, out).select(
        "node_idx", "parent_idx", "score"
    )
    rows = [
        (*row.features, row.target)
        for row in spark.read.parquet(f"{out}/features").collect()
    ]
    assert_rows_equal(result_df, brute_force.to_parent_rows(brute_force.learn(rows)))


def test_resumed_search_logs_each_candidate_edge_once(spark, data_dir, duck):
    log = brute_force.search_log(fetch_search_rows(duck))
    expected = [
        (child, candidate, text(given, "-"), *outcome)
        for child, candidate, given, *outcome in log
    ]
    assert_rows_equal(topology.resume_topology_build(spark, data_dir), expected)


def test_checkpoints_are_reused_only_for_same_input_and_threshold(spark, out):
    rows = [
        tuple(i * prime % 7 % 3 for prime in (1, 2, 3, 5, 11, 13, 17))
        for i in range(40)
    ]
    counts = create_counts_df(spark, rows)
    names = list("abcdefg")
    assert (
        0
        < topology.learn_with_checkpoints(counts, names, out, max_passes=1).count()
        < 21
    )
    assert not Path(out, "model").exists()
    with pytest.raises(ValueError, match="belongs to"):
        topology.learn_with_checkpoints(counts, names, out, threshold=3)
    with pytest.raises(ValueError, match="belongs to"):
        topology.learn_with_checkpoints(
            create_counts_df(spark, [row[::-1] for row in rows]), names, out
        )

    mtimes_before = get_file_mtimes(out)
    assert (
        topology.learn_with_checkpoints(counts, names, out, max_passes=1).count() == 21
    )
    assert mtimes_before.items() <= get_file_mtimes(out).items()
    assert len(model_lines(f"{out}/model")) == 7


def test_topology_by_region_writes_one_model_per_region(spark, data_dir, duck, out):
    rows_by_region = fetch_search_rows(duck, "dest")
    expected = [
        (dest, *row)
        for dest, rows in rows_by_region.items()
        for row in brute_force.to_parent_rows(brute_force.learn(rows))
    ]
    assert_rows_equal(topology.topology_by_region(spark, data_dir, out), expected)
    assert [
        len(model_lines(model_dir)) for model_dir in Path(out, "models").glob("dest=*")
    ] == [9] * len(rows_by_region)


def test_threshold_sweep_runs_separate_search_per_threshold(spark, data_dir, duck):
    rows = fetch_search_rows(duck)
    expected = [
        (threshold, child, candidate, *outcome)
        for threshold in (2.0, 3.0, 4.5, 6.0)
        for child, candidate, _, *outcome in brute_force.search_log(rows, threshold)
    ]
    assert_rows_equal(topology.topology_threshold_sweep(spark, data_dir), expected)


def test_order_sensitivity_reports_both_orders_with_original_indices(
    spark, data_dir, duck
):
    rows = fetch_search_rows(duck)
    order = [7, 6, 5, 4, 3, 2, 1, 0, 8]
    forward = {
        (src, dst): score
        for dst, parents in enumerate(brute_force.learn(rows))
        for src, score in parents.items()
    }
    reordered_graph = brute_force.learn(
        [tuple(row[variable] for variable in order) for row in rows]
    )
    backward = {
        tuple(sorted((order[src], order[dst]))): score
        for dst, parents in enumerate(reordered_graph)
        for src, score in parents.items()
    }
    expected = [
        (*pair, forward.get(pair), backward.get(pair)) for pair in forward | backward
    ]
    assert_rows_equal(topology.topology_order_sensitivity(spark, data_dir), expected)


def test_bootstrap_confidence_is_fraction_of_resamples_with_edge(spark, data_dir):
    resamples = {}
    for resample, *codes, n in bootstrap_counts(
        count_searches(spark, data_dir), 3, seed=5
    ).frame.collect():
        resamples.setdefault(resample, []).extend([tuple(codes)] * n)
    expected = []
    for log_entries in zip(*map(brute_force.search_log, resamples.values())):
        (child, *_), (candidate, *_), _, scores, accepted = zip(*log_entries)
        expected.append(
            (
                candidate,
                child,
                3,
                sum(accepted),
                sum(accepted) / 3,
                min(scores),
                sum(scores) / 3,
                max(scores),
            )
        )
    assert_rows_equal(
        topology.bootstrap_edge_confidence(spark, data_dir, resamples=3, seed=5),
        expected,
    )


def test_best_bic_parents_match_brute_force(spark, data_dir, duck):
    rows = fetch_search_rows(duck)
    best_parent_sets = (brute_force.find_best_parents(rows, node) for node in range(9))
    expected = [
        (node, text(parents), bic)
        for node, (parents, bic) in enumerate(best_parent_sets)
    ]
    assert_rows_equal(topology.best_bic_topology(spark, data_dir), expected)


def test_information_tree_matches_maximum_spanning_tree(spark, data_dir, duck, out):
    assert_rows_equal(
        topology.information_tree(spark, data_dir, out),
        brute_force.maximum_spanning_tree(fetch_player_rows(duck)),
    )
    assert len(model_lines(f"{out}/model")) == 29
