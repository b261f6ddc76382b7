"""Five-stage pipeline for cluster runs, with outputs partitioned by period.

Under the root folder, ``features`` and ``model`` are partitioned as ``dt=<first day>-<last day>``, and
``probabilities``, ``empirical`` and ``scores`` as ``dt=<first day>-<last day>/dest=<region>``. A stage overwrites
only the requested periods. Multiple periods are processed independently but share the same Spark jobs. Incomplete
observations are written to ``quarantine``, and malformed probabilities to ``unusable_probabilities``.

Each completed partition has a marker file recording its version and the settings and input versions that produced it.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallynet.operators.counts import (
    CountTable,
    count_observations,
    compute_empirical_joint,
)
from tallynet.operators.network import (
    Network,
    validate_graphs,
    compute_joint_probability,
)
from tallynet.operators.observations import (
    WidthMismatchError,
    validate_width,
    get_incomplete_rows,
    is_complete,
)
from tallynet.operators.periods import list_periods
from tallynet.operators.sampling import sample_counts
from tallynet.operators.structure import EDGE_THRESHOLD, learn_structure
from tallynet.plans import probabilities
from tallynet.plans.inputs import SEARCH_VARIABLES, SEARCH_WIDTH
from tallynet.plans.modes import ALL_STAGES, RunMode
from tallynet.plans.period_sources import ALL_REGIONS, EncodedSource, CsvSource
from tallynet.sources.csv_files import RawLayout
from tallynet.sources.filesystem import Storage
from tallynet.sources.folders import (
    filter_periods,
    get_period_path,
    format_period_label,
    read_folders,
    overwrite_periods,
)
from tallynet.sources.model_files import to_model_file_rows, read_models
from tallynet.sources.tables import read_table
from tallynet.workspace import resolve_output_dir

_FINISHED = "_FINISHED"
_REGIONAL_OUTPUTS = {"probabilities", "empirical", "scores"}
_OBSERVATIONS_SCHEMA = "features ARRAY<INT>, target INT"
_PROBABILITIES = "features ARRAY<INT>, probability DOUBLE"
_SCHEMAS = {
    "features": _OBSERVATIONS_SCHEMA,
    "quarantine": _OBSERVATIONS_SCHEMA,
    "probabilities": _PROBABILITIES,
    "empirical": _PROBABILITIES,
    "scores": f"entry STRUCT<{_PROBABILITIES}>, score DOUBLE",
}


@dataclass(frozen=True)
class _StageSpec:
    """Definition of a pipeline stage.

    ``versions`` returns the input version of each period that has inputs. ``settings`` lists the pipeline fields
    that affect the output. ``compute`` receives the periods to process, mapped to their input versions.
    """

    output: str
    versions: Callable[[Sequence[str]], Mapping[str, Any]]
    settings: tuple[str, ...]
    compute: Callable[[Mapping[str, Any]], DataFrame]
    file_format: str = "parquet"


@dataclass(frozen=True)
class PeriodPipeline:
    """Runs the pipeline stages and stores their outputs under ``root``.

    ``source`` defaults to ``root`` and contains the encoded ``observations`` table with the variables in ``names``.
    If ``layout`` is set, it contains raw CSV files under ``raw/dt=<period>`` instead. Each period's graph is learned
    from all regions; downstream stages filter to ``region``. ``model`` is the path of a model file that overrides
    the per-period models. If a ``training`` period is set, CSV files are encoded with its encoder, and validation
    scores each period's rows against its probabilities.
    """

    spark: SparkSession
    root: str
    source: str | None = None
    names: Sequence[str] = SEARCH_VARIABLES
    layout: RawLayout | None = None
    region: str = ALL_REGIONS
    training: str | None = None
    model: str | None = None
    threshold: float = EDGE_THRESHOLD
    zero_cells: bool = False
    sample_rate: float = 1.0
    seed: int = 0
    noise: Sequence[int] = (0,)

    def run(
        self, mode: str | None, periods: Sequence[str], resume: bool = False
    ) -> None:
        """Run one stage. With ``resume``, skip periods already completed with the same settings and inputs.

        A period or region with no source rows raises an error. A completed period stays completed even if its source
        is later removed. If all rows of a period have the wrong width, its existing output is kept and the other
        periods still run. A :class:`WidthMismatchError` naming that period is raised once they finish.
        """
        mode = RunMode.parse(mode)
        if (
            mode == RunMode.FEATURES
            and self.layout
            and self.training in periods
            and len(periods) > 1
        ):
            # Run the training period first, because the other periods reuse its encoder.
            self.run(mode, [self.training], resume)
            periods = [period for period in periods if period != self.training]
        stage = self._stages()[mode]
        versions = stage.versions(periods)
        settings = json.loads(
            json.dumps(
                {name: getattr(self, name) for name in stage.settings}, default=asdict
            )
        )

        def is_up_to_date(period: str) -> bool:
            marker = self._marker(stage.output, period)
            return marker.get("settings") == settings and marker[
                "inputs"
            ] == versions.get(period, marker["inputs"])

        pending_periods = [
            period for period in periods if not (resume and is_up_to_date(period))
        ]
        if missing_periods := [
            period for period in pending_periods if period not in versions
        ]:
            raise FileNotFoundError(
                f"the source {self.source or self.root} has no rows for the periods {missing_periods}"
            )
        if not pending_periods:
            return
        try:
            output_df = stage.compute(
                {period: versions[period] for period in pending_periods}
            )
        except WidthMismatchError as mismatch:
            if remaining_periods := [
                period for period in pending_periods if period not in mismatch.found
            ]:
                self.run(mode, remaining_periods, resume)
            raise
        overwrite_periods(
            output_df,
            f"{self.root}/{stage.output}",
            pending_periods,
            self._region_of(stage.output),
            stage.file_format,
        )
        for period in pending_periods:
            marker = {
                "version": uuid.uuid4().hex,
                "settings": settings,
                "inputs": versions[period],
            }
            Storage(self.spark).publish_text(
                f"{self._folder(stage.output, period)}/{_FINISHED}", json.dumps(marker)
            )

    def read(self, name: str, periods: Collection[str]) -> DataFrame:
        """Read a stage's Parquet output for the given periods."""
        folders = [
            folder
            for period in periods
            if Storage(self.spark).exists(folder := self._folder(name, period))
        ]
        has_log_probability = (
            name == "probabilities"
            and len(self.variables) > probabilities.MAX_WIDTH_WITHOUT_UNDERFLOW
        )
        schema = f"{_SCHEMAS[name]}, {'log_probability DOUBLE, ' * has_log_probability}dt STRING, dest STRING"
        return read_folders(self.spark, schema, f"{self.root}/{name}", folders)

    def _stages(self) -> dict[RunMode, _StageSpec]:
        feature_versions = self._reading("features")
        query_versions = (
            self._reading("features", path=self.model)
            if self.model
            else self._reading("features", "model")
        )
        validation_versions = self._reading("probabilities")
        if self.training:
            validation_versions = self._reading(
                "features", path=self._folder("probabilities", self.training)
            )
        return {
            RunMode.FEATURES: _StageSpec(
                "features",
                self._source.versions,
                ("names", "layout"),
                self._extract_features,
            ),
            RunMode.TOPOLOGY: _StageSpec(
                "model",
                feature_versions,
                ("threshold", "zero_cells"),
                self._build_topology,
                "json",
            ),
            RunMode.NETWORK: _StageSpec(
                "probabilities",
                query_versions,
                ("model", "sample_rate", "seed"),
                self._query_network,
            ),
            RunMode.EMPIRICAL: _StageSpec(
                "empirical", feature_versions, (), self._empirical_joint
            ),
            RunMode.VALIDATION: _StageSpec(
                "scores", validation_versions, ("training", "noise"), self._validate
            ),
        }

    def _reading(
        self, *names: str, path: str | None = None
    ) -> Callable[[Sequence[str]], dict[str, list]]:
        """Build the input version function for a stage that reads the outputs ``names`` and an optional shared ``path``."""
        storage = Storage(self.spark)

        def get_partition_version(name: str, period: str) -> str:
            folder = storage.require(self._folder(name, period))
            return self._marker(name, period).get("version") or storage.stamp(folder)

        def get_input_versions(periods: Sequence[str]) -> dict[str, list]:
            versions_by_period = {
                period: [get_partition_version(name, period) for name in names]
                for period in periods
            }
            shared_versions = [storage.stamp(storage.require(path))] if path else []
            return {
                period: versions + shared_versions
                for period, versions in versions_by_period.items()
            }

        return get_input_versions

    def _marker(self, name: str, period: str) -> dict[str, Any]:
        storage = Storage(self.spark)
        path = f"{self._folder(name, period)}/{_FINISHED}"
        return (
            json.loads(storage.read_text(path) or "{}") if storage.exists(path) else {}
        )

    @property
    def _source(self) -> EncodedSource | CsvSource:
        folder = self.source or self.root
        if self.layout:
            return CsvSource(
                self.spark, folder, self.layout, f"{self.root}/encoder", self.training
            )
        return EncodedSource(self.spark, folder, len(self.variables))

    @property
    def variables(self) -> Sequence[str]:
        return self.layout.variables if self.layout else self.names

    def _region_of(self, name: str) -> str | None:
        return self.region if name in _REGIONAL_OUTPUTS else None

    def _folder(self, name: str, period: str) -> str:
        return get_period_path(f"{self.root}/{name}", period, self._region_of(name))

    def _features(self, periods: Collection[str], region: str) -> DataFrame:
        """Read a region's stored observations. A specific region must have rows in every period; quarantined rows count."""
        features_df = self.read("features", periods)
        if region == ALL_REGIONS:
            return features_df
        ingested_df = filter_periods(
            features_df.union(self.read("quarantine", periods)), periods, region
        )
        if missing_periods := sorted(set(periods) - set(list_periods(ingested_df))):
            raise ValueError(
                f"the region {region!r} has no rows in the periods {missing_periods}"
            )
        return filter_periods(features_df, periods, region)

    def _counts(self, periods: Collection[str], region: str) -> CountTable:
        features_df = self._features(periods, region)
        counts = count_observations(features_df, len(self.variables), ["dt"])
        if missing_periods := sorted(set(periods) - set(list_periods(counts.frame))):
            validate_width(
                filter_periods(features_df, missing_periods), counts.width, "dt"
            )
        return counts

    def _extract_features(self, periods: Mapping[str, Any]) -> DataFrame:
        observations_df = self._source.observations(periods)
        width = len(self.variables)
        overwrite_periods(
            get_incomplete_rows(observations_df, width),
            f"{self.root}/quarantine",
            periods,
        )
        complete_df = observations_df.where(is_complete(width))
        return complete_df.selectExpr(
            "dt",
            "dest",
            "CAST(features AS ARRAY<INT>) AS features",
            "int(target) AS target",
        )

    def _build_topology(self, periods: Collection[str]) -> DataFrame:
        nodes_df = learn_structure(
            self._counts(periods, ALL_REGIONS),
            self.variables,
            self.threshold,
            self.zero_cells,
        )
        return (
            to_model_file_rows(nodes_df, ["dt"])
            .repartition("dt")
            .sortWithinPartitions("dt", "_1")
        )

    def _query_network(self, periods: Collection[str]) -> DataFrame:
        sampled_counts = sample_counts(
            self._counts(periods, self.region), self.sample_rate, self.seed
        )
        if self.model:
            nodes_df = read_models(self.spark, self.model)
            Network.from_nodes(nodes_df, sampled_counts.width)
        else:
            nodes_df = filter_periods(
                read_models(self.spark, f"{self.root}/model", ["dt STRING"]), periods
            )
            validate_graphs(nodes_df, sampled_counts)
        return probabilities.to_storage_format(
            compute_joint_probability(sampled_counts, nodes_df), sampled_counts
        )

    def _empirical_joint(self, periods: Collection[str]) -> DataFrame:
        counts = self._counts(periods, self.region)
        return probabilities.to_storage_format(compute_empirical_joint(counts), counts)

    def _validate(self, periods: Collection[str]) -> DataFrame:
        width = len(self.variables)
        fitted_periods = [self.training] if self.training else periods
        probabilities_df = self.read("probabilities", fitted_periods)
        if self.training:
            holdout_df = self._features(periods, self.region)
            validate_width(holdout_df, width, "dt")
            scores_df = probabilities.score_holdout_observations(
                holdout_df, probabilities_df, width, ["dt"], self.noise
            )
        else:
            scores_df = probabilities.compute_odds_entries(
                probabilities_df, width, ["dt"], self.noise
            )
        invalid_df = probabilities.unusable_probabilities(probabilities_df, width)
        overwrite_periods(
            invalid_df,
            f"{self.root}/unusable_probabilities",
            fitted_periods,
            self.region,
            create_empty=False,
        )
        return scores_df


def run_from_config(spark: SparkSession, settings: Mapping[str, Any]) -> PeriodPipeline:
    """Run the pipeline from a config mapping. This is the entry point for schedulers.

    ``settings`` must contain ``run_mode``, ``root``, and either ``first_day`` and ``last_day`` or, for a backfill, a
    list of ``periods``. Other keys set the fields of :class:`PeriodPipeline`. A single mode always runs. The
    mode ``all`` runs every stage, reusing completed outputs that are still up to date.
    """
    options = dict(settings)
    mode = options.pop("run_mode", None)
    modes = RunMode.select(mode)
    if "periods" in options:
        periods = options.pop("periods")
    else:
        periods = [
            format_period_label(
                options.pop("first_day", None), options.pop("last_day", None)
            )
        ]
    pipeline = PeriodPipeline(spark, **options)
    width_mismatches = {}
    for stage in modes:
        try:
            pipeline.run(
                stage,
                [period for period in periods if period not in width_mismatches],
                resume=mode == ALL_STAGES,
            )
        except WidthMismatchError as mismatch:
            width_mismatches |= mismatch.found
    if width_mismatches:
        raise WidthMismatchError(width_mismatches, len(pipeline.variables))
    return pipeline


def run_period_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages for every search period, and report the odds with the network and empirical probabilities."""
    periods = list_periods(
        read_table(spark, data_dir, "observations").where(is_complete(SEARCH_WIDTH))
    )
    root = resolve_output_dir(spark, out_dir, "run_period_stages")
    pipeline = run_from_config(
        spark,
        {"run_mode": ALL_STAGES, "root": root, "source": data_dir, "periods": periods},
    )
    report_df = probabilities.build_odds_report(
        pipeline.read("scores", periods), ["dt"]
    )
    return probabilities.with_empirical_probabilities(
        report_df, pipeline.read("empirical", periods), SEARCH_WIDTH, ["dt"]
    )
