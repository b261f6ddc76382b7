"""Five-stage pipeline over session catalog tables, with one network per search partner.

==================== ============================ ==================================================
run mode             reads                        overwrites
==================== ============================ ==================================================
features-extraction  ``clicks`` and ``hotels``    ``features``, and ``<out>/quarantine/unlabelled``
topology-builder     ``features``                 ``<out>/models``, with one directory per partner
network-query        the features and the models  ``<out>/probabilities``
empirical-joint      ``features``                 ``<out>/empirical``
validation           ``<out>/probabilities``      ``<out>/scores``
==================== ============================ ==================================================

Stages share state only through these tables and directories, so each can be rerun independently.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallynet.functions.labels import join_codes
from tallynet.operators.counts import CountTable, compute_empirical_joint
from tallynet.operators.encoding import fit_encoder
from tallynet.operators.joins import null_safe_join
from tallynet.operators.network import validate_graphs, compute_joint_probability
from tallynet.operators.observations import pack
from tallynet.operators.structure import EDGE_THRESHOLD, learn_structure
from tallynet.plans import probabilities
from tallynet.plans.features import CLICK_FEATURES, enrich_clicks, encode_click_features
from tallynet.plans.inputs import SEARCH_VARIABLES, count_and_quarantine
from tallynet.plans.modes import ALL_STAGES, RunMode
from tallynet.sources.filesystem import Storage
from tallynet.sources.folders import write_folder
from tallynet.sources.model_files import read_models, save_named_models
from tallynet.sources.schemas import check_observations, check_probabilities
from tallynet.sources.tables import (
    CatalogTableSource,
    FolderTableSource,
    open_table,
    save_table,
)
from tallynet.workspace import checkpoint, resolve_output_dir, new_scratch_dir

CLICK_VARIABLES = SEARCH_VARIABLES[1:]
_GROUP = "partner"


@dataclass(frozen=True)
class CatalogStages:
    """Stage runner. ``clicks``, ``hotels`` and ``features`` are catalog table names, or paths if they contain a slash.

    The data files of a ``features`` table are stored in ``<out>/features``. One encoder is fitted across all partners.
    """

    spark: SparkSession
    out_dir: str
    clicks: str = "partner_clicks"
    hotels: str = "hotels"
    features: str = "click_features"
    threshold: float = EDGE_THRESHOLD
    zero_cells: bool = False

    def run(self, mode: str | None) -> None:
        """Run the stage given by ``mode``, or every stage for ``all``. Each opens all its inputs before writing."""
        stages = {
            RunMode.FEATURES: self._extract_features,
            RunMode.TOPOLOGY: self._build_topology,
            RunMode.NETWORK: self._query_network,
            RunMode.EMPIRICAL: self._empirical_joint,
            RunMode.VALIDATION: self._validate,
        }
        for stage in RunMode.select(mode):
            stages[stage]()

    def report(self) -> DataFrame:
        """Build a ``(partner, assignment, probability, empirical, odds)`` report from the saved outputs."""
        odds = probabilities.build_odds_report(self._stored("scores"), [_GROUP])
        empirical_df = self._stored("empirical").select(
            _GROUP,
            join_codes("features").alias("assignment"),
            col("probability").alias("empirical"),
        )
        join_keys = [_GROUP, "assignment"]
        return null_safe_join(odds, empirical_df, join_keys).select(
            *join_keys, "probability", "empirical", "odds"
        )

    def _folder(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(Storage(self.spark).require(self._folder(name)))

    def _counts(self) -> CountTable:
        observations = check_observations(open_table(self.spark, self.features))
        return count_and_quarantine(
            observations,
            len(CLICK_VARIABLES),
            self._folder("quarantine/features"),
            [_GROUP],
        )

    def _extract_features(self) -> None:
        enriched_df = checkpoint(
            enrich_clicks(
                open_table(self.spark, self.clicks), open_table(self.spark, self.hotels)
            )
        )
        write_folder(
            enriched_df.where("outcome IS NULL"), self._folder("quarantine/unlabelled")
        )
        labelled_df = enriched_df.where("outcome IS NOT NULL")
        encoded_df = pack(
            encode_click_features(
                labelled_df, fit_encoder(labelled_df, CLICK_FEATURES)
            ),
            CLICK_VARIABLES,
        )
        save_table(
            encoded_df.select("click_id", _GROUP, "features", "target"),
            self.features,
            self._folder("features"),
        )

    def _build_topology(self) -> None:
        nodes = learn_structure(
            self._counts(), CLICK_VARIABLES, self.threshold, self.zero_cells
        )
        save_named_models(nodes, self._folder("models"), _GROUP)

    def _query_network(self) -> None:
        nodes = read_models(
            self.spark,
            Storage(self.spark).require(self._folder("models")),
            [f"{_GROUP} STRING"],
        )
        counts = self._counts()
        validate_graphs(nodes, counts)
        write_folder(
            probabilities.to_storage_format(
                compute_joint_probability(counts, nodes), counts
            ),
            self._folder("probabilities"),
        )

    def _empirical_joint(self) -> None:
        counts = self._counts()
        write_folder(
            probabilities.to_storage_format(compute_empirical_joint(counts), counts),
            self._folder("empirical"),
        )

    def _validate(self) -> None:
        probabilities_df = check_probabilities(self._stored("probabilities"))
        width = len(CLICK_VARIABLES)
        write_folder(
            probabilities.unusable_probabilities(probabilities_df, width),
            self._folder("quarantine/probabilities"),
        )
        write_folder(
            probabilities.compute_odds_entries(
                probabilities_df, width, [_GROUP], noise=()
            ),
            self._folder("scores"),
        )


def run_catalog_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Register the clicks and hotels in a new catalog database, and learn, query and validate a network per partner.

    If ``database`` is not given, a temporary database is created and then dropped when the job ends.
    """
    source = FolderTableSource(spark, data_dir)
    catalog = CatalogTableSource(spark, database or f"tallynet_{uuid.uuid4().hex}")
    schemas = {
        name: source.required(name).schema for name in ("partner_clicks", "hotels")
    }
    catalog.create_database(new_scratch_dir(spark))
    try:
        for name, schema in schemas.items():
            catalog.register(name, source.path(name), schema)
        table_names = (catalog.qualified(name) for name in (*schemas, "click_features"))
        stages = CatalogStages(
            spark,
            resolve_output_dir(spark, out_dir, "run_catalog_stages"),
            *table_names,
        )
        stages.run(ALL_STAGES)
    finally:
        if not database:
            catalog.drop_database()
    return stages.report()
