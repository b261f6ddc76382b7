import math
import random
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest

from tallynet.cli import main
from tallynet.operators.synthesis import sample_assignments
from tallynet.plans import chosen_models
from tallynet.plans.chosen_models_sql import ABSENT_EDGE_SCORES
from tallynet.plans.features_sql import CLICKS_CODED_BY_TRAINING_DAYS
from tallynet.plans.inputs import HOLDOUT_PERIOD, TRAINING_PERIOD
from tallynet.plans.probabilities import (
    score_holdout_observations,
    compute_odds_entries,
)
from tallynet.plans.probabilities_sql import CPT_ENTRIES
from tallynet.sources.model_files import read_models
from tests import brute_force
from tests.examples import CHAIN_ROWS, CHAIN_GRAPH, generate_correlated_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_counts_df,
    get_file_mtimes,
    frame,
    fetch_player_rows,
    fetch_search_rows,
    text,
    write_model,
)

ENCODED_SCHEMA = "features ARRAY<INT>, target INT"


def test_each_input_is_queried_with_latest_model_of_matching_width(
    spark, data_dir, duck, out
):
    expected = []
    for name, rows in (
        ("searches", fetch_search_rows(duck)),
        ("players", fetch_player_rows(duck)),
    ):
        sql = f"""SELECT model_id, list(parents ORDER BY node_idx)
                  FROM (SELECT DISTINCT * FROM model_nodes) JOIN model_runs USING (model_id)
                  GROUP BY model_id, dt, saved_at HAVING list(node_idx ORDER BY node_idx) = range({len(rows[0])})
                  ORDER BY dt DESC, saved_at DESC, model_id DESC LIMIT 1"""
        for model_id, graph in duck.sql(sql).fetchall():
            joint, counts = brute_force.compute_joint_probabilities(
                rows, graph
            ), Counter(rows)
            expected += [
                (name, model_id, text(row), joint[row], n / len(rows))
                for row, n in counts.items()
            ]
    assert_rows_equal(chosen_models.query_chosen_model(spark, data_dir, out), expected)
    assert spark.read.parquet(f"{out}/searches/quarantine").count() > 0


def test_invalid_model_leaves_existing_output_unchanged(spark, tmp_path, out):
    rows = [*((row[:-1], row[-1]) for row in CHAIN_ROWS), ([0, 0], 1)]
    frame(spark, rows, ENCODED_SCHEMA).write.parquet(
        data_path := str(tmp_path / "data")
    )
    main(
        [
            "query",
            "--model",
            write_model(tmp_path / "good.json", CHAIN_GRAPH),
            "--data",
            data_path,
            "--out",
            out,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/network"),
        brute_force.compute_joint_probabilities(CHAIN_ROWS, CHAIN_GRAPH).items(),
    )
    mtimes_before = get_file_mtimes(out)
    invalid_graphs = {
        "4 variables, but the model has 3": [[]] * 3,
        "cycle": [[3], [], [], [0]],
        "parents": [[], [], [], [7]],
    }
    for message, graph in invalid_graphs.items():
        with pytest.raises(ValueError, match=message):
            chosen_models.query_model(
                spark, write_model(tmp_path / "bad.json", graph), data_path, out
            )
    assert get_file_mtimes(out) == mtimes_before


@pytest.mark.parametrize("threshold", [5, 40])
def test_holdout_clicks_are_scored_with_training_encoder_and_pruned_graph(
    spark, data_dir, duck, out, threshold
):
    clicks = duck.sql(CLICKS_CODED_BY_TRAINING_DAYS).fetchall()
    train_rows = [tuple(codes) for _, is_train, *codes in clicks if is_train]
    pruned = [
        [parent for parent in scores if scores[parent] >= threshold]
        for scores in brute_force.learn(train_rows)
    ]
    joint = brute_force.compute_joint_probabilities(train_rows, pruned)
    expected = []
    for click_id, codes in (
        (click_id, tuple(codes))
        for click_id, is_train, *codes in clicks
        if not is_train
    ):
        p_target = joint.get(codes, 0.0)
        p_other_targets = sum(
            p
            for other, p in joint.items()
            if other[:-1] == codes[:-1] and other != codes
        )
        odds = (
            p_target / p_other_targets
            if p_other_targets
            else math.inf if p_target else None
        )
        expected.append((click_id, text(codes[:-1]), codes[-1], p_target, odds))
    assert_rows_equal(
        chosen_models.train_prune_validate(spark, data_dir, out, threshold=threshold),
        expected,
    )
    assert [
        row.parents
        for row in read_models(spark, f"{out}/pruned/dt={TRAINING_PERIOD}").collect()
    ] == pruned
    assert Path(out, f"scores/dt={HOLDOUT_PERIOD}").is_dir()


@pytest.mark.parametrize("period", ["training", "holdout"])
def test_rejects_period_without_clicks(spark, data_dir, out, period):
    with pytest.raises(ValueError, match="19990101-19990102"):
        chosen_models.train_prune_validate(
            spark, data_dir, out, **{period: "19990101-19990102"}
        )
    assert not Path(out).exists()


def test_samples_follow_conditional_tables_and_markov_property(
    spark, data_dir, duck, out
):
    rows = fetch_search_rows(duck)
    result = sorted(
        chosen_models.draw_from_network(spark, data_dir, out, draws=30_000).collect()
    )
    assert [row.draw_id for row in result] == list(range(30_000))
    samples = [tuple(map(int, row.assignment.split(","))) for row in result]
    for node, parents in duck.sql(
        "SELECT node_idx, parents FROM live_model"
    ).fetchall():
        n_parents, n_family, n_code = (
            brute_force.count_assignments(rows, variables)
            for variables in (parents, [*parents, node], [node])
        )
        for conditioning_set in (
            parents,
            *([*parents, extra_node] for extra_node in range(node)),
        ):
            sample_counts = brute_force.count_assignments(
                samples, [*conditioning_set, node]
            )
            for values, n_group in brute_force.count_assignments(
                samples, conditioning_set
            ).items():
                parent_values = values[: len(parents)]
                for (code,), n in n_code.items():
                    p = (
                        n_family[*parent_values, code] / n_parents[parent_values]
                        if parent_values in n_parents
                        else n / len(rows)
                    )
                    assert abs(sample_counts[*values, code] - n_group * p) <= (
                        3 * math.sqrt(n_group) + 2 if p else 0
                    )
    assert spark.read.parquet(f"{out}/observations").dtypes[1:] == [
        ("features", "array<int>"),
        ("target", "int"),
    ]
    assert chosen_models.draw_from_network(spark, data_dir).count() == len(rows)


def test_sampling_is_deterministic_and_uses_marginals_for_unseen_parent_values(
    spark, any_size
):
    rows = [(0, 0, 5), (1, 1, 6)]
    nodes = frame(
        spark, list(enumerate([[], [], [0, 1]])), "node_idx INT, parents ARRAY<INT>"
    )
    samples = sample_assignments(create_counts_df(spark, rows), nodes, 200).collect()
    assert {row[1:] for row in samples} == {
        *rows,
        (0, 1, 5),
        (0, 1, 6),
        (1, 0, 5),
        (1, 0, 6),
    }
    assert_rows_equal(
        sample_assignments(create_counts_df(spark, rows[::-1]), nodes, 150),
        [row for row in samples if row[0] < 150],
    )


def test_exported_alias_tables_reproduce_conditional_tables(spark, data_dir, duck):
    probabilities = Counter()
    for row in (
        chosen_models.export_sampling_tables(spark, data_dir)
        .where("parent_values IS NOT NULL")
        .collect()
    ):
        probabilities[row.node_idx, row.parent_values, row.code] += (
            row.share / row.slots
        )
        probabilities[row.node_idx, row.parent_values, row.alias] += (
            1 - row.share
        ) / row.slots
    expected = [(*entry[:3], entry[4]) for entry in duck.sql(CPT_ENTRIES).fetchall()]
    assert_rows_equal(
        [(*entry, probability) for entry, probability in probabilities.items()],
        expected,
    )


def test_scores_edges_missing_from_latest_models(spark, data_dir, duck):
    assert_matches_sql(
        chosen_models.find_missing_edges(spark, data_dir), duck, ABSENT_EDGE_SCORES
    )


def test_dependence_requests_are_validated_against_input_width(spark, tmp_path, out):
    rows = generate_correlated_rows(7, 200, 45)
    feature_indices = list(range(44))
    frame(
        spark, [*((row[:-1], row[-1]) for row in rows), ([0], 0)], ENCODED_SCHEMA
    ).write.parquet(f"{tmp_path}/data")
    requests = [
        (44, [], [30]),
        (44, [], [30, 30]),
        (44, feature_indices[1:], feature_indices),
        (45, [], [0]),
        (3, [1], [2]),
    ]
    frame(spark, requests, "x LONG, set1 ARRAY<LONG>, set2 ARRAY<LONG>").write.parquet(
        f"{tmp_path}/tests"
    )
    main(
        [
            "test",
            "--data",
            f"{tmp_path}/data",
            "--tests",
            f"{tmp_path}/tests",
            "--out",
            out,
        ]
    )
    narrow = (9.0, brute_force.score(rows, 44, [], [30]))
    wide = (3.0**45, brute_force.score(rows, 44, feature_indices[1:], feature_indices))
    assert_rows_equal(
        spark.read.parquet(f"{out}/scores").select("domain_size", "score"),
        [narrow, narrow, wide],
    )
    errors_df = spark.read.parquet(f"{out}/invalid_tests").select("problem")
    assert_rows_equal(errors_df, [("unknown_variable",), ("set1_outside_set2",)])
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_odds_are_correct_when_probabilities_underflow_with_400_variables(
    spark, tmp_path, out
):
    rng = random.Random(4)
    contexts = [tuple(rng.randrange(15) for _ in range(398)) for _ in range(30)]
    rows = [
        (rng.randrange(2), *context, rng.randrange(3))
        for context in contexts
        for _ in range(5)
    ]
    graph = [[]] * 399 + [[0, 1]]
    exact_joint = dict.fromkeys(rows, Fraction(1))
    for node, parents in enumerate(graph):
        n_family = brute_force.count_assignments(rows, [*parents, node])
        n_parents = brute_force.count_assignments(rows, parents)
        for row in exact_joint:
            exact_joint[row] *= Fraction(
                n_family[*row[: len(parents)], row[node]],
                n_parents[row[: len(parents)]],
            )
    marginals, odds = Counter(), {}
    for row, probability in exact_joint.items():
        marginals[row[1:]] += probability
    for row, probability in marginals.items():
        p_other_targets = (
            sum(marginals[*row[:-1], target] for target in range(3)) - probability
        )
        odds[row] = (
            float(probability / p_other_targets) if p_other_targets else math.inf
        )

    observations = frame(spark, [(row[:-1], row[-1]) for row in rows], ENCODED_SCHEMA)
    observations.write.parquet(f"{tmp_path}/data")
    chosen_models.query_model(
        spark, write_model(tmp_path / "model.json", graph), f"{tmp_path}/data", out
    )
    joint_df = spark.read.parquet(f"{out}/network")
    assert_rows_equal(
        compute_odds_entries(joint_df, 400),
        [((row, 0.0), value) for row, value in odds.items()],
    )
    assert_rows_equal(
        score_holdout_observations(observations, joint_df, 400),
        [((row[1:], 0.0), odds[row[1:]]) for row in rows],
    )
