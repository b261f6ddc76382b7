"""Five-stage pipeline from a raw CSV to stored odds, for a single dataset without date partitions.

==================== ============================ ====================
run mode             reads                        overwrites
==================== ============================ ====================
features-extraction  ``<data>/raw``               ``<out>/features``
topology-builder     ``<out>/features``           ``<out>/model``
network-query        the features and the model   ``<out>/probabilities``
empirical-joint      ``<out>/features``           ``<out>/empirical``
validation           ``<out>/probabilities``      ``<out>/scores``
==================== ============================ ====================

Stages share state only through these directories, so each can be rerun independently. Invalid rows are
written to ``<out>/quarantine``, and a newly fitted encoder is saved to ``<out>/encoder``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallynet.operators.counts import CountTable, compute_empirical_joint
from tallynet.operators.observations import validate_width, get_incomplete_rows
from tallynet.operators.sampling import sample_counts
from tallynet.operators.structure import EDGE_THRESHOLD
from tallynet.plans import probabilities
from tallynet.plans.features import encode_csv, export_players
from tallynet.plans.inputs import PLAYERS, count_and_quarantine
from tallynet.plans.modes import RunMode
from tallynet.plans.topology import learn_model
from tallynet.sources.csv_files import RawLayout
from tallynet.sources.encoders import load_encoder, save_encoder
from tallynet.sources.filesystem import Storage
from tallynet.sources.folders import write_folder
from tallynet.sources.schemas import check_observations, check_probabilities
from tallynet.workspace import resolve_output_dir


@dataclass(frozen=True)
class LocalStages:
    """Configuration and runner for the local pipeline stages.

    ``noise`` lists the variables that validation marginalizes out; ``sample_rate`` applies to the network query.

    Optional paths override the default stage inputs. ``encoder`` is a saved encoder to apply to the CSV.
    ``model`` is the model file to query, such as a pruned model. ``prediction_input`` holds the encoded rows used
    for both network and empirical probabilities. ``holdout`` holds encoded rows that validation scores individually.

    During structure learning, ``with_cells`` writes the tests' contingency cells to ``<out>/cells``, and
    ``zero_cells`` counts plausible but unobserved combinations as evidence.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str
    layout: RawLayout = PLAYERS
    threshold: float = EDGE_THRESHOLD
    sample_rate: float = 1.0
    seed: int = 0
    noise: tuple[int, ...] = (0,)
    encoder: str | None = None
    model: str | None = None
    prediction_input: str | None = None
    holdout: str | None = None
    with_cells: bool = False
    zero_cells: bool = False

    def run(self, mode: str | None) -> None:
        """Run the stage specified by ``mode``."""
        stages = {
            RunMode.FEATURES: self._extract_features,
            RunMode.TOPOLOGY: self._build_topology,
            RunMode.NETWORK: self._query_network,
            RunMode.EMPIRICAL: self._empirical_joint,
            RunMode.VALIDATION: self._validate,
        }
        stages[RunMode.parse(mode)]()

    @property
    def _width(self) -> int:
        return len(self.layout.variables)

    def _input(self, name: str, override_path: str | None = None) -> str:
        return Storage(self.spark).require(override_path or f"{self.out_dir}/{name}")

    def _observations(self, override_path: str | None) -> DataFrame:
        return check_observations(
            self.spark.read.parquet(self._input("features", override_path))
        )

    def _counts(self, override_path: str | None = None) -> CountTable:
        return count_and_quarantine(
            self._observations(override_path),
            self._width,
            f"{self.out_dir}/quarantine/features",
        )

    def _extract_features(self) -> None:
        output_dir = self.out_dir
        raw_dir = f"{self.data_dir}/raw"
        saved_encoder = (
            load_encoder(self.spark, self._input("encoder", self.encoder))
            if self.encoder
            else None
        )
        encoder = encode_csv(
            self.spark,
            self.layout,
            raw_dir,
            f"{output_dir}/features",
            f"{output_dir}/quarantine/raw",
            saved_encoder,
        )
        if not saved_encoder:
            save_encoder(encoder, f"{output_dir}/encoder")

    def _build_topology(self) -> None:
        variable_names = self.layout.variables
        learn_model(
            self._counts(),
            variable_names,
            self.out_dir,
            self.threshold,
            self.with_cells,
            self.zero_cells,
        )

    def _query_network(self) -> None:
        model_path = self._input("model", self.model)
        sampled_counts = sample_counts(
            self._counts(self.prediction_input), self.sample_rate, self.seed
        )
        probabilities_df = probabilities.compute_network_probabilities(
            sampled_counts, self.layout.variables, model_path
        )
        write_folder(probabilities_df, f"{self.out_dir}/probabilities")

    def _empirical_joint(self) -> None:
        counts = self._counts(self.prediction_input)
        write_folder(
            probabilities.to_storage_format(compute_empirical_joint(counts), counts),
            f"{self.out_dir}/empirical",
        )

    def _validate(self) -> None:
        width = self._width
        quarantine_dir = f"{self.out_dir}/quarantine"
        probabilities_df = check_probabilities(
            self.spark.read.parquet(self._input("probabilities"))
        )
        if self.holdout:
            holdout_df = self._observations(self.holdout)
            validate_width(holdout_df, width)
            write_folder(
                get_incomplete_rows(holdout_df, width), f"{quarantine_dir}/holdout"
            )
            passthrough_columns = holdout_df.drop("features", "target").columns
            scores = probabilities.score_holdout_observations(
                holdout_df, probabilities_df, width, passthrough_columns, self.noise
            )
        else:
            scores = probabilities.compute_odds_entries(
                probabilities_df, width, noise=self.noise
            )
        write_folder(
            probabilities.unusable_probabilities(probabilities_df, width),
            f"{quarantine_dir}/probabilities",
        )
        write_folder(scores, f"{self.out_dir}/scores")


def run_local_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all five stages on the player CSV and return the odds with the network and empirical probabilities."""
    output_dir = resolve_output_dir(spark, out_dir, "run_local_stages")
    export_players(spark, data_dir, f"{output_dir}/raw")
    stages = LocalStages(spark, output_dir, output_dir)
    for mode in RunMode:
        stages.run(mode)
    report = probabilities.build_odds_report(spark.read.parquet(f"{output_dir}/scores"))
    return probabilities.with_empirical_probabilities(
        report, spark.read.parquet(f"{output_dir}/empirical"), len(PLAYERS.variables)
    )
