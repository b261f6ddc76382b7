"""Jobs that run dependence tests, both for analyst requests and as routine checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tallynet.functions.labels import join_codes
from tallynet.functions.statistics import chi_term, meets_threshold
from tallynet.operators import dependence, unseen
from tallynet.operators.dependence import (
    DependenceTestBatch,
    cell_codes,
    validate_requests,
    filter_valid_requests,
)
from tallynet.operators.joins import join_lookup
from tallynet.operators.network import compute_family_counts
from tallynet.operators.observations import infer_width
from tallynet.operators.permutations import PERMUTATIONS, run_permutation_tests
from tallynet.operators.structure import EDGE_THRESHOLD
from tallynet.plans.inputs import (
    SEARCH_WIDTH,
    live_model,
    count_and_quarantine,
    count_searches,
    load_unaggregated_player_counts,
)
from tallynet.sources.cell_dumps import dump_cells
from tallynet.sources.filesystem import Storage
from tallynet.sources.folders import write_and_reload, write_folder
from tallynet.sources.schemas import check_observations
from tallynet.sources.tables import read_table
from tallynet.workspace import checkpoint, resolve_output_dir


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(read_table(spark, data_dir, "test_requests"), SEARCH_WIDTH)


def _build_request_batch(spark: SparkSession, data_dir: str) -> DependenceTestBatch:
    requests = filter_valid_requests(
        read_table(spark, data_dir, "test_requests"), SEARCH_WIDTH
    )
    return DependenceTestBatch(count_searches(spark, data_dir), requests)


def run_tests(
    spark: SparkSession,
    observations: str,
    tests: DataFrame,
    out: str,
    width: int | None = None,
) -> DataFrame:
    """Score the ``tests`` ``(x, set1, set2)`` on the encoded Parquet data at ``observations``, of any width.

    Variables are identified by position. ``width`` is their count and defaults to the most common row width. Duplicate
    tests run once. Overwrites ``scores``, ``invalid_tests`` and ``quarantine`` under ``out``. Returns the saved scores:
    each valid test with all its columns, plus ``cells``, ``actual_sum``, ``chi``, ``domain_size`` and ``score``.
    """
    observations_df = check_observations(
        spark.read.parquet(Storage(spark).require(observations))
    )
    if not (width := width or infer_width(observations_df)):
        raise ValueError(
            f"no row of {observations} has features, so the width must be given"
        )
    validation_results = checkpoint(validate_requests(tests, width))
    counts = count_and_quarantine(
        observations_df, width, f"{out}/quarantine", refuse=False
    )
    write_folder(
        validation_results.where("problem IS NOT NULL"), f"{out}/invalid_tests"
    )

    key_cols = ["x", "set1", "set2"]
    result_cols = ["cells", "actual_sum", "chi", "domain_size", "score"]
    key_casts = {
        name: col(name).cast("int" if name == "x" else "array<int>")
        for name in key_cols
    }
    valid_tests = (
        validation_results.where("problem IS NULL")
        .drop("problem", *result_cols)
        .withColumns(key_casts)
    )
    batch = DependenceTestBatch(
        counts,
        valid_tests.select(key_cols)
        .distinct()
        .withColumn("test_id", monotonically_increasing_id()),
    )
    return write_and_reload(
        join_lookup(
            valid_tests,
            dependence.compute_dependence_scores(batch).select(*key_cols, *result_cols),
            key_cols,
        ),
        f"{out}/scores",
    )


def dependence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested test's smoothed chi-square statistic and normalised score; invalid requests get nulls."""
    requests = _read_validated_requests(spark, data_dir).select(
        "test_id", col("problem").isNull().alias("valid")
    )
    scores = dependence.compute_dependence_scores(_build_request_batch(spark, data_dir))
    results = scores.select(
        "test_id", "cells", "actual_sum", "chi", "domain_size", "score"
    )
    return requests.join(results, "test_id", "left")


def dump_test_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each requested test's cell percentages to ``x=/set1=/set2=`` partitions for inspection.

    Invalid requests are skipped and written to ``invalid_requests`` with their validation error.
    """
    out = resolve_output_dir(spark, out_dir, "dump_test_cells")
    write_folder(
        _read_validated_requests(spark, data_dir).where("problem IS NOT NULL"),
        f"{out}/invalid_requests",
    )
    return dump_cells(_build_request_batch(spark, data_dir), f"{out}/cells")


def assignment_space(
    spark: SparkSession, data_dir: str, *, limit: float = unseen.MAX_SPACE_SIZE
) -> DataFrame:
    """List the Cartesian product of each requested test's variable values, including unobserved combinations."""
    assignments = unseen.enumerate_assignment_space(
        _build_request_batch(spark, data_dir), limit
    )
    return assignments.select("test_id", join_codes(cell_codes()).alias("cell"))


def unseen_assignments(
    spark: SparkSession, data_dir: str, *, limit: float = unseen.MAX_SPACE_SIZE
) -> DataFrame:
    """List each requested test's unobserved value combinations, and flag the viable ones.

    A request with more than ``limit`` possible combinations is rejected before enumeration starts.
    """
    unseen_df = unseen.find_unseen_assignments(
        _build_request_batch(spark, data_dir), limit
    )
    return unseen_df.select("test_id", join_codes(cell_codes()).alias("cell"), "viable")


def complete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each requested test's observed cells, plus zero-count cells for viable but unobserved combinations."""
    cells = unseen.densify_cells(_build_request_batch(spark, data_dir))
    return cells.select(
        "test_id",
        join_codes(cell_codes()).alias("cell"),
        "expected",
        "actual",
        "observed",
    )


def zero_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested test, including zero-count cells for viable but unobserved combinations."""
    scores = unseen.compute_zero_cell_scores(_build_request_batch(spark, data_dir))
    return scores.select(
        "test_id", "observed_cells", col("zero_cells").cast("long"), "chi", "score"
    )


def trimmed_scores(
    spark: SparkSession, data_dir: str, *, percent: int = dependence.TRIM_PERCENT
) -> DataFrame:
    """Score each requested test with outlier cells trimmed, to check whether a few rare cells dominate the score."""
    scores = dependence.compute_trimmed_scores(
        _build_request_batch(spark, data_dir), percent
    )
    return scores.selectExpr("test_id", "dropped", "cells AS remaining", "chi", "score")


def expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected count, actual count and chi-square contribution of each requested test's cells."""
    cells = dependence.compute_cell_frequencies(_build_request_batch(spark, data_dir))
    contribution = chi_term(col("expected"), col("actual"))
    return cells.select(
        "test_id",
        join_codes(cell_codes()).alias("cell"),
        "expected",
        "actual",
        contribution.alias("chi"),
    )


def chi_square_significance(
    spark: SparkSession, data_dir: str, *, level: float = dependence.SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run a chi-square test on each request's expected and actual counts, and return both tail probabilities."""
    return dependence.compute_significance(_build_request_batch(spark, data_dir), level)


def permutation_significance(
    spark: SparkSession,
    data_dir: str,
    *,
    permutations: int = PERMUTATIONS,
    seed: int = 0,
    level: float = dependence.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run a fixed-margin permutation test for each request, giving p-values that are valid even for sparse cells."""
    return run_permutation_tests(
        _build_request_batch(spark, data_dir), permutations, seed, level
    )


def pairwise_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all variable pairs in the player table for dependence before the expensive structure search."""
    return dependence.compute_pairwise_dependence(
        load_unaggregated_player_counts(spark, data_dir)
    )


def noise_control(
    spark: SparkSession, data_dir: str, *, threshold: float = EDGE_THRESHOLD
) -> DataFrame:
    """Check per period and region whether structure learning would keep the random control variable as a parent.

    If so, the group has too few rows for the threshold to be reliable.
    """
    control_tests = spark.range(1, SEARCH_WIDTH, numPartitions=1).selectExpr(
        "id AS test_id",
        "int(id) AS x",
        "sequence(0, x - 1) AS set2",
        "array_remove(set2, 0) AS set1",
    )
    scores = dependence.compute_dependence_scores(
        DependenceTestBatch(
            count_searches(spark, data_dir, ["dt", "dest"]), control_tests
        )
    )
    return scores.select(
        "dt",
        "dest",
        "x",
        "row_count",
        "score",
        meets_threshold(col("score"), threshold).alias("spurious"),
    )


def rescore_live_edges(
    spark: SparkSession, data_dir: str, *, threshold: float = EDGE_THRESHOLD
) -> DataFrame:
    """Rescore every edge of the production graph in each period, conditioned on the child's other parents.

    Stored scores were computed on older data, at a step of the structure search when the child still had more
    candidate parents. ``weak`` flags the edges that would no longer be kept.
    """
    nodes = live_model(spark, data_dir)
    scores = dependence.compute_edge_scores(
        compute_family_counts(count_searches(spark, data_dir, ["dt"]), nodes),
        nodes,
        ["dt"],
    )
    return scores.withColumn("weak", ~meets_threshold(col("score"), threshold))
