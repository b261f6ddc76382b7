"""Command-line interface: ``python -m tallynet <command> ...``."""

import argparse
import inspect
import json
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallynet.operators.encoding import FeatureSpec
from tallynet.operators.graph import render_dot_graphs, prune_edges
from tallynet.plans import (
    archive,
    catalog_stages,
    chosen_models,
    dependence,
    evaluation,
    features,
    local_stages,
    period_stages,
    predictions,
    probabilities,
    retraining,
    searches,
    storage,
    topology,
)
from tallynet.plans.modes import RunMode
from tallynet.session import build_session
from tallynet.sources.csv_files import RawLayout
from tallynet.sources.model_files import read_models, save_model
from tallynet.sources.tables import open_table
from tallynet.streaming import backfills

_JOB_MODULES = (
    features,
    storage,
    searches,
    dependence,
    topology,
    probabilities,
    chosen_models,
    predictions,
    evaluation,
    archive,
    local_stages,
    period_stages,
    catalog_stages,
    retraining,
    backfills,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions in the job modules that require only ``(spark, data_dir)``."""

    def is_job(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters.values()
        return [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(function)
    }


def _option(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _read_toml(path: str) -> dict[str, Any]:
    return tomllib.loads(Path(path).read_text())


def _build_raw_layout(
    features: list[str],
    target: str,
    categories: Sequence[str] = (),
    headers: dict | None = None,
    multiline: bool | None = None,
    **encoding_options: int,
) -> RawLayout:
    return RawLayout(
        FeatureSpec(tuple(features), tuple(categories), **encoding_options),
        target,
        headers or {},
        multiline,
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.name]
    options = dict(arguments.set) | (
        {"out_dir": arguments.out} if arguments.out else {}
    )
    _, _, *valid_options = inspect.signature(job).parameters
    if unknown_options := sorted(set(options) - set(valid_options)):
        raise ValueError(
            f"{arguments.name} does not take {unknown_options}; its options are {valid_options}"
        )
    result_df = job(spark, arguments.data, **options)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=False)


def _run_stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = dict(arguments.set)
    if arguments.layout:
        options["layout"] = _build_raw_layout(**_read_toml(arguments.layout))
    stages = local_stages.LocalStages(spark, arguments.data, arguments.out, **options)
    for mode in RunMode.select(arguments.mode):
        stages.run(mode)


def _run_period(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = _read_toml(arguments.config) if arguments.config else {}
    settings |= arguments.set
    if "layout" in settings:
        settings["layout"] = _build_raw_layout(**settings["layout"])
    period_stages.run_from_config(spark, settings)


def _run_catalog(spark: SparkSession, arguments: argparse.Namespace) -> None:
    catalog_stages.CatalogStages(spark, arguments.out, **dict(arguments.set)).run(
        arguments.mode
    )


def _test(spark: SparkSession, arguments: argparse.Namespace) -> None:
    dependence.run_tests(
        spark,
        arguments.data,
        open_table(spark, arguments.tests),
        arguments.out,
        arguments.width,
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    chosen_models.query_model(spark, arguments.model, arguments.data, arguments.out)


def _prune(spark: SparkSession, arguments: argparse.Namespace) -> None:
    pruned_df = prune_edges(read_models(spark, arguments.input), arguments.threshold)
    save_model(pruned_df, arguments.output, mode="errorifexists")


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    nodes_df = prune_edges(
        read_models(spark, arguments.input), arguments.threshold
    ).withColumn("model_id", lit(0))
    render_dot_graphs(nodes_df).select("dot").write.text(arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallynet", description="Learn and query discrete Bayesian networks on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    job_parser = subparsers.add_parser("job", help="run one job on a folder of tables")
    job_parser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--data", required=True, help="the folder of the source tables"
    )
    job_parser.add_argument("--out", help="the folder for what the job stores")
    job_parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing it",
    )
    job_parser.set_defaults(run=_run_job)

    stage_parser = subparsers.add_parser(
        "stage", help="run stages from a raw CSV to stored odds"
    )
    stage_parser.add_argument("mode", help=f"{', '.join(RunMode)} or all")
    stage_parser.add_argument(
        "--data",
        required=True,
        help="the folder whose subfolder raw holds the CSV files",
    )
    stage_parser.add_argument(
        "--out", required=True, help="the folder of the stages' outputs"
    )
    stage_parser.add_argument(
        "--layout",
        help="a TOML file that names the CSV's features, categories and target",
    )
    stage_parser.set_defaults(run=_run_stage)

    period_parser = subparsers.add_parser(
        "period", help="run stages for one period in dated folders"
    )
    period_parser.add_argument(
        "--config", help="a TOML file with run_mode, root, first_day and last_day"
    )
    period_parser.set_defaults(run=_run_period)

    catalog_parser = subparsers.add_parser(
        "catalog", help="run stages on catalog tables, with one network per partner"
    )
    catalog_parser.add_argument("mode", help=f"{', '.join(RunMode)} or all")
    catalog_parser.add_argument(
        "--out", required=True, help="the folder of the stages' outputs"
    )
    catalog_parser.set_defaults(run=_run_catalog)

    test_parser = subparsers.add_parser(
        "test", help="run dependence tests on coded rows of any width"
    )
    test_parser.add_argument(
        "--tests",
        required=True,
        help="a catalog table or Parquet folder of x, set1 and set2",
    )
    test_parser.add_argument(
        "--data", required=True, help="Parquet rows of features and target"
    )
    test_parser.add_argument(
        "--out", required=True, help="the folder for scores and invalid tests"
    )
    test_parser.add_argument(
        "--width",
        type=int,
        help="the number of variables; by default that of most rows",
    )
    test_parser.set_defaults(run=_test)

    query_parser = subparsers.add_parser(
        "query", help="apply a model file to coded rows of any width"
    )
    query_parser.add_argument(
        "--model", required=True, help="the model file or its folder"
    )
    query_parser.add_argument(
        "--data", required=True, help="Parquet rows of features and target"
    )
    query_parser.add_argument(
        "--out",
        required=True,
        help="the folder for network and empirical probabilities",
    )
    query_parser.set_defaults(run=_query)

    for subparser in (job_parser, stage_parser, period_parser, catalog_parser):
        subparser.add_argument(
            "--set", action="append", default=[], type=_option, metavar="NAME=VALUE"
        )

    for name, handler, help_text in [
        ("prune", _prune, "drop the weak edges of a model file"),
        ("export", _export, "write a model file's strong edges as Graphviz text"),
    ]:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "-i", "--input", required=True, help="the model file or its folder"
        )
        subparser.add_argument(
            "-t",
            "--threshold",
            required=True,
            type=float,
            help="the lowest score to keep",
        )
        subparser.add_argument(
            "-o", "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
    else:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
