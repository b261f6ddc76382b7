from pathlib import Path

import pytest

from tallynet.plans.inputs import HOLDOUT_PERIOD, TRAINING_PERIOD
from tallynet.plans.local_stages import LocalStages, run_local_stages
from tallynet.plans.period_stages import run_from_config, run_period_stages
from tallynet.sources.model_files import read_models
from tests import brute_force
from tests.examples import CHAIN_ROWS, CHAIN_GRAPH
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    frame,
    fetch_player_rows,
    fetch_search_rows,
    write_model,
)

OBSERVATIONS_SCHEMA = "dt STRING, dest STRING, features ARRAY<INT>, target INT"


def test_local_stages_compute_odds_from_csv_and_can_be_rerun_individually(
    spark, data_dir, duck, out
):
    assert_rows_equal(
        run_local_stages(spark, data_dir, out),
        brute_force.compute_pipeline_odds(fetch_player_rows(duck)),
    )
    scores = spark.read.parquet(f"{out}/scores").collect()
    model_mtimes = get_file_mtimes(f"{out}/model")
    LocalStages(spark, out, out).run("validation")
    assert_rows_equal(spark.read.parquet(f"{out}/scores"), scores)
    assert get_file_mtimes(f"{out}/model") == model_mtimes


@pytest.mark.parametrize(
    "mode, message", [(None, "no run mode"), ("train", "unknown run mode 'train'")]
)
def test_rejects_invalid_run_mode(spark, out, mode, message):
    with pytest.raises(ValueError, match=message):
        LocalStages(spark, out, out).run(mode)
    with pytest.raises(ValueError, match=message):
        run_from_config(
            spark,
            {
                "run_mode": mode,
                "root": out,
                "first_day": 20230126,
                "last_day": 20230126,
            },
        )


@pytest.mark.parametrize(
    "mode", ["topology-builder", "network-query", "oracle", "validation"]
)
def test_raises_on_missing_input_directory(spark, out, mode):
    with pytest.raises(FileNotFoundError):
        LocalStages(spark, out, out).run(mode)
    with pytest.raises(FileNotFoundError, match=HOLDOUT_PERIOD):
        run_from_config(
            spark,
            {
                "run_mode": mode,
                "root": out,
                "first_day": 20230126,
                "last_day": 20230126,
            },
        )


def test_period_stages_write_only_their_partitions_and_resume(
    spark, data_dir, duck, out
):
    expected = [
        (dt, *row)
        for dt, rows in fetch_search_rows(duck, "dt").items()
        for row in brute_force.compute_pipeline_odds(rows)
    ]
    assert_rows_equal(run_period_stages(spark, data_dir, out), expected)
    assert Path(out, f"probabilities/dt={TRAINING_PERIOD}/dest=all").is_dir()

    def run_and_get_changed_partitions(mode):
        mtimes_before = get_file_mtimes(out)
        run_from_config(
            spark,
            {
                "run_mode": mode,
                "root": out,
                "first_day": "20230126",
                "last_day": "20230126",
            },
        )
        changed = (
            path.relative_to(out).parts
            for path, _ in get_file_mtimes(out).items() ^ mtimes_before.items()
        )
        return {parts[:2] for parts in changed if len(parts) > 2}

    partition = f"dt={HOLDOUT_PERIOD}"
    assert run_and_get_changed_partitions("all") == set()
    assert run_and_get_changed_partitions("network-query") == {
        ("probabilities", partition)
    }
    assert run_and_get_changed_partitions("all") == {("scores", partition)}


@pytest.fixture
def deliver(spark, tmp_path):
    def write_observations(rows, period="p", mode="append"):
        records = [(period, "north", row[:-1], row[-1]) for row in rows]
        frame(spark, records, OBSERVATIONS_SCHEMA).write.parquet(
            f"{tmp_path}/observations", mode
        )

    write_observations(CHAIN_ROWS)
    return write_observations


@pytest.fixture
def run(spark, tmp_path, out, deliver):
    """Provide a function that runs the stages on the rows from `deliver` and returns the names of outputs written."""

    def run_stages(mode="all", **overrides):
        mtimes_before = get_file_mtimes(out)
        base_config = {
            "run_mode": mode,
            "root": out,
            "source": str(tmp_path),
            "periods": ["p"],
            "names": list("zabt"),
        }
        run_from_config(spark, base_config | overrides)
        written = (
            path.relative_to(out).parts
            for path, _ in get_file_mtimes(out).items() - mtimes_before.items()
        )
        return {parts[0] for parts in written if len(parts) > 2}

    return run_stages


def test_config_changes_and_late_data_rerun_only_affected_stages(
    spark, out, deliver, run
):
    run()
    assert run(threshold=100) == {"model", "probabilities", "scores"}
    assert not any(
        row.parents for row in read_models(spark, f"{out}/model/dt=p").collect()
    )
    assert run(threshold=100, sample_rate=0.5, seed=1) == {"probabilities", "scores"}
    assert run(threshold=100, sample_rate=0.5, seed=1, noise=[]) == {"scores"}
    deliver(CHAIN_ROWS[:1], "another period")
    assert run(threshold=100, sample_rate=0.5, seed=1, noise=[]) == set()
    deliver(CHAIN_ROWS[:1])
    assert run(threshold=100) == {
        "features",
        "quarantine",
        "model",
        "probabilities",
        "empirical",
        "scores",
    }


def test_rejects_missing_and_invalid_inputs_before_writing(spark, out, deliver, run):
    run()
    (model_path,) = Path(out, "model/dt=p").glob("*.json")
    model_path.with_name(f".{model_path.name}.crc").unlink()
    write_model(model_path, [[], [3], [1], [2]])
    mtimes_before = get_file_mtimes(out)
    with pytest.raises(FileNotFoundError, match="absent"):
        run(periods=["p", "absent"])
    with pytest.raises(ValueError, match="south"):
        run(region="south")
    with pytest.raises(ValueError, match="cycle"):
        run("network-query")
    with pytest.raises(ValueError, match="4 variables, but the model has 3"):
        run("topology-builder", names=list("abt"))
    deliver([row[1:] for row in CHAIN_ROWS], mode="overwrite")
    with pytest.raises(ValueError, match="3 variables, but the model has 4"):
        run()
    assert get_file_mtimes(out) == mtimes_before


def test_large_malformed_period_does_not_affect_other_periods(spark, out, deliver, run):
    narrow_rows = [row[1:] for row in CHAIN_ROWS] * 3
    deliver(narrow_rows)
    deliver(narrow_rows, "narrow")
    with pytest.raises(
        ValueError, match="the rows of narrow have 3 variables, but the model has 4"
    ):
        run(periods=["narrow", "p"], zero_cells=True)
    assert spark.read.parquet(f"{out}/scores/dt=p").count() == 8
    assert spark.read.parquet(f"{out}/quarantine/dt=p").count() == len(narrow_rows)
    assert not list(Path(out).glob("*/dt=narrow"))


def test_period_with_only_incomplete_rows_succeeds(spark, out, deliver, run):
    deliver([(0, 0, 0, None)], "gaps")
    run(periods=["gaps"], region="north")
    assert spark.read.parquet(f"{out}/quarantine/dt=gaps").count() == 1
    assert spark.read.parquet(f"{out}/scores/dt=gaps/dest=north").isEmpty()


def test_supplied_model_scores_holdout_and_invalid_probabilities_are_quarantined(
    spark, tmp_path, out, deliver, run
):
    deliver([(0, 1, 1, 1), (1, 1, 1, 1), (0, 1, 1, 7), (0, 5, 5, 0)], "later")
    run("features-extraction", periods=["p", "later"])
    run("network-query", model=write_model(tmp_path / "chosen.json", CHAIN_GRAPH))
    invalid_df = frame(
        spark, [([0, 1, 1, 1], 2.0)], "features ARRAY<INT>, probability DOUBLE"
    )
    invalid_df.write.parquet(f"{out}/probabilities/dt=p/dest=all", "append")
    run("validation", periods=["later"], training="p")
    expected = [(([1, 1, 1], 0.36), 4.0)] * 2 + [
        (([1, 1, 7], 0.0), 0.0),
        (([5, 5, 0], 0.0), None),
    ]
    assert_rows_equal(spark.read.parquet(f"{out}/scores/dt=later/dest=all"), expected)
    assert_rows_equal(
        spark.read.parquet(f"{out}/unusable_probabilities/dt=p").select("problem"),
        [("bad_probability",)],
    )


def test_local_stages_reject_rows_with_mismatched_width(spark, out):
    frame(spark, [([0, 1, 0], 1)], "features ARRAY<INT>, target INT").write.parquet(
        f"{out}/features"
    )
    Path(out, "model").mkdir()
    write_model(f"{out}/model/earlier.json", [[]] * 29)
    mtimes_before = get_file_mtimes(out)
    for mode in ("topology-builder", "network-query", "empirical-joint"):
        with pytest.raises(ValueError, match="4 variables, but the model has 29"):
            LocalStages(spark, out, out).run(mode)
    assert get_file_mtimes(out) == mtimes_before
