"""Retrain the graph for each period, and promote a challenger only if it outperforms the champion on later data.

Under the root directory, ``challengers/dt=<period>`` stores the pruned graph learned from each period, ``decisions``
stores every comparison, and ``champion`` stores the active model file. A decision is committed only after its
challenger is written, and the champion is derived from the decisions, so an interrupted run can safely be retried.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, posexplode

from tallynet.functions.constants import typed_literal
from tallynet.operators.counts import CountTable, count_observations
from tallynet.operators.graph import PRUNE_THRESHOLD, prune_edges
from tallynet.operators.periods import score_on_later_period, list_periods
from tallynet.operators.structure import EDGE_THRESHOLD, learn_structure
from tallynet.plans.inputs import SEARCH_VARIABLES, read_stored_searches
from tallynet.sources.folders import get_period_path, overwrite_periods
from tallynet.sources.model_files import to_model_file_rows, read_models, save_model
from tallynet.sources.snapshots import SnapshotTable
from tallynet.workspace import resolve_output_dir

PROMOTION_MARGIN = 1e-9

_DECISION_SCHEMA = (
    "dt STRING, train_dt STRING, champion_dt STRING, challenger_edges INT, "
    "champion_fit DOUBLE, challenger_fit DOUBLE, promoted BOOLEAN"
)


@dataclass(frozen=True)
class RetrainingPipeline:
    """A challenger replaces the champion if its mean log likelihood is higher by more than ``margin``."""

    spark: SparkSession
    root: str
    names: Sequence[str] = SEARCH_VARIABLES
    threshold: float = EDGE_THRESHOLD
    prune_threshold: float = PRUNE_THRESHOLD
    margin: float = PROMOTION_MARGIN
    zero_cells: bool = False

    @cached_property
    def decisions(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/decisions", _DECISION_SCHEMA)

    def run(self, observations: DataFrame) -> DataFrame:
        """Evaluate the periods after the last evaluated one, without reading earlier ones; return all decisions.

        Each period is the holdout set for the champion and for the challenger learned from the previous period. Both
        have their probability tables fitted on that previous period. The initial champion has no edges.
        """
        state = self.decisions.note or {"decided": None, "champion": None}
        df = (
            observations
            if state["decided"] is None
            else observations.where(col("dt") >= state["decided"])
        )
        counts = count_observations(df, len(self.names), ["dt"])
        periods = list_periods(counts.frame)
        champion = state["champion"]
        new_decisions = []
        if len(periods) > 1:
            self._learn_challengers(counts, periods[:-1])
        for training, period in pairwise(periods):
            new_decisions.append(self._decide(counts, champion, training, period))
            champion = training if new_decisions[-1]["promoted"] else champion
        if new_decisions:
            decision_cols = inline(
                typed_literal(new_decisions, f"array<struct<{_DECISION_SCHEMA}>>")
            )
            new_df = self.spark.range(1, numPartitions=1).select(decision_cols)
            self.decisions.commit(
                self.decisions.read().union(new_df),
                {"decided": periods[-1], "champion": champion},
            )
        save_model(self._graph(champion), f"{self.root}/champion")
        return self.decisions.read()

    def _learn_challengers(self, counts: CountTable, periods: Sequence[str]) -> None:
        nodes = learn_structure(
            counts.where(col("dt").isin(periods)),
            self.names,
            self.threshold,
            self.zero_cells,
        )
        rows = to_model_file_rows(
            prune_edges(nodes, self.prune_threshold), ["dt"]
        ).repartition("dt")
        overwrite_periods(
            rows.sortWithinPartitions("dt", "_1"),
            f"{self.root}/challengers",
            periods,
            file_format="json",
        )

    def _graph(self, period: str | None) -> DataFrame:
        """Return the challenger learned from ``period``, or a graph with no edges if ``period`` is ``None``."""
        if period is not None:
            return read_models(
                self.spark, get_period_path(f"{self.root}/challengers", period)
            )
        node_cols = posexplode(typed_literal(list(self.names), "array<string>")).alias(
            "node_idx", "node_name"
        )
        nodes = self.spark.range(1, numPartitions=1).select(node_cols)
        empty_edge_exprs = (
            "CAST(array() AS ARRAY<INT>) AS parents",
            "CAST(array() AS ARRAY<DOUBLE>) AS scores",
        )
        return nodes.selectExpr(
            "node_idx", "1 AS cardinality", "node_name", *empty_edge_exprs
        )

    def _decide(
        self, counts: CountTable, champion: str | None, training: str, period: str
    ) -> dict:
        old, new = (
            self._graph(dt).withColumn("model_id", lit(i))
            for i, dt in enumerate((champion, training))
        )
        baseline, challenger = sorted(
            score_on_later_period(counts, old.union(new), training, period).collect()
        )
        return {
            "dt": period,
            "train_dt": training,
            "champion_dt": champion,
            "challenger_edges": challenger.edges,
            "champion_fit": baseline.fit,
            "challenger_fit": challenger.fit,
            "promoted": challenger.fit - baseline.fit > self.margin,
        }


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    zero_cells: bool = False,
) -> DataFrame:
    """Learn a challenger from each period, and promote it if it fits the next period better than the champion.

    A rerun with the same ``out_dir`` resumes from the stored champion and evaluates only the new periods.
    """
    root = resolve_output_dir(spark, out_dir, "retrain_and_promote")
    return RetrainingPipeline(spark, root, zero_cells=zero_cells).run(
        read_stored_searches(spark, data_dir)
    )
