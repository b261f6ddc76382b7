import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallynet.cli import discover_jobs, main
from tests.examples import CHAIN_ROWS
from tests.support import assert_rows_equal

CHAIN_LAYOUT = 'features = ["z", "a", "b.1 %"]\ncategories = ["a"]\ntarget = "t"'
# An encoder fitted only on these rows would assign different codes than the training encoder.
LATER_ROWS = [(1, 1, 1, 1), (1, 1, 1, 0)]


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_job_validates_options_and_writes_result(spark, data_dir, out):
    command = ["job", "marginalize_probabilities", "--data", data_dir, "--result", out]
    main([*command, "--set", 'keep=["stay"]'])
    assert spark.read.parquet(out).columns == [
        "run_id",
        "stay",
        "probability",
        "source_rows",
    ]
    with pytest.raises(ValueError, match="its options are"):
        main([*command, "--set", "threshold=3"])


def write_chain_csv(directory, rows=CHAIN_ROWS):
    directory.mkdir(parents=True)
    lines = [f"{z},{'low' if a else 'high'},{b},{t},north" for z, a, b, t in rows]
    (directory / "part.csv").write_text("\n".join(["Z,A,b.1 %,T,DEST", *lines]))


def test_period_validation_uses_odds_from_training_period(spark, tmp_path):
    write_chain_csv(tmp_path / "raw/dt=20230101-20230114")
    config_path = tmp_path / "period.toml"
    config_path.write_text(
        f'root = "{tmp_path}"\nregion = "north"\n[layout]\n{CHAIN_LAYOUT}'
    )

    def run_period(**overrides):
        main(
            [
                "period",
                "--config",
                str(config_path),
                *(f"--set={name}={value}" for name, value in overrides.items()),
            ]
        )

    run_period(run_mode="all", first_day=20230101, last_day=20230114)
    holdout_options = {
        "first_day": 20230115,
        "last_day": 20230115,
        "training": "20230101-20230114",
    }
    with pytest.raises(FileNotFoundError, match="20230115"):
        run_period(run_mode="validation", **holdout_options)
    write_chain_csv(tmp_path / "raw/dt=20230115-20230115", LATER_ROWS)
    for mode in ("features-extraction", "validation"):
        run_period(run_mode=mode, **holdout_options)
    scores = spark.read.parquet(
        f"{tmp_path}/scores/dt=20230115-20230115/dest=north"
    ).collect()
    assert_rows_equal(scores, [(([1, 1, 1], 0.36), 4.0), (([1, 1, 0], 0.09), 0.25)])


def test_runs_stages_on_custom_csv_then_prunes_and_exports_model(spark, tmp_path, out):
    write_chain_csv(tmp_path / "raw")
    (tmp_path / "layout.toml").write_text(CHAIN_LAYOUT)
    main(
        [
            "stage",
            "all",
            "--data",
            str(tmp_path),
            "--out",
            out,
            "--layout",
            str(tmp_path / "layout.toml"),
        ]
    )
    scores = sorted(row.score for row in spark.read.parquet(f"{out}/scores").collect())
    assert scores == pytest.approx([0.25] * 4 + [4] * 4)

    main(["prune", "-i", f"{out}/model", "-t", "5", "-o", f"{out}/pruned"])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["prune", "-i", f"{out}/model", "-t", "5", "-o", out])
    (model_path,) = Path(out, "pruned").glob("*.json")
    assert [json.loads(line)["_4"] for line in model_path.read_text().splitlines()] == [
        [],
        [],
        [1],
        [],
    ]

    main(["export", "-i", str(model_path), "-t", "0", "-o", f"{out}/dot"])
    (dot_path,) = Path(out, "dot").glob("*.txt")
    assert '1 -> 2 [label="6.53"];' in dot_path.read_text()

    write_chain_csv(tmp_path / "later/raw", LATER_ROWS)
    holdout_args = [
        "--data",
        f"{tmp_path}/later",
        "--out",
        f"{tmp_path}/later",
        "--layout",
        str(tmp_path / "layout.toml"),
    ]
    main(
        ["stage", "features-extraction", *holdout_args, f"--set=encoder={out}/encoder"]
    )
    main(
        [
            "stage",
            "network-query",
            *holdout_args,
            f"--set=model={out}/pruned",
            f"--set=prediction_input={out}/features",
        ]
    )
    main(
        [
            "stage",
            "validation",
            *holdout_args,
            f"--set=holdout={tmp_path}/later/features",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/later/scores"),
        [(([1, 1, t], 0.225), 1.0) for t in (0, 1)],
    )
