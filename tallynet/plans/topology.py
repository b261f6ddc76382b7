"""Jobs that learn dependency graphs and assess their robustness."""

from collections.abc import Sequence
from functools import reduce
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, greatest, least, lit

from tallynet.functions.labels import join_codes
from tallynet.operators import trees
from tallynet.operators.counts import CountTable, count_assignments, compute_checksum
from tallynet.operators.dependence import DependenceTestBatch
from tallynet.operators.graph import edges, explode_parents
from tallynet.operators.joins import join_lookup
from tallynet.operators.likelihood import find_best_parent_sets
from tallynet.operators.sampling import bootstrap_counts
from tallynet.operators.structure import (
    EDGE_THRESHOLD,
    STATE_SCHEMA,
    BackwardElimination,
    SearchConfig,
    validate_names,
    learn_structure,
    extract_learned_nodes,
    extract_search_log,
)
from tallynet.plans.features import extract_click_features
from tallynet.plans.inputs import (
    PLAYERS,
    SEARCH_VARIABLES,
    SEARCH_WIDTH,
    load_encoded_inputs,
    count_players,
    count_and_quarantine,
    count_searches,
    read_stored_searches,
    load_unaggregated_player_counts,
)
from tallynet.sources.cell_dumps import dump_cells
from tallynet.sources.model_files import save_model, save_partitioned_models
from tallynet.sources.snapshots import SnapshotTable
from tallynet.workspace import resolve_output_dir


def learn_model(
    counts: CountTable,
    names: Sequence[str],
    out: str,
    threshold: float = EDGE_THRESHOLD,
    with_cells: bool = False,
    zero_cells: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Learn a graph and save it to ``<out>/model``; return the reloaded nodes and, optionally, the contingency cells.

    ``with_cells`` also writes the cells of every dependence test in the search to ``<out>/cells``. They are reloaded
    and returned with their test's ``candidate``, ``score`` and ``kept`` columns. With ``zero_cells``, plausible but
    unobserved combinations count as evidence, though they are not written.
    """
    validate_names(names, counts)
    state = BackwardElimination(counts, [SearchConfig(threshold)], zero_cells).run()
    model = save_model(extract_learned_nodes(state, names), f"{out}/model")
    if not with_cells:
        return model, None
    log = extract_search_log(state).withColumn(
        "test_id", col("child").cast("long") * counts.width + col("candidate")
    )
    tests = log.selectExpr(
        "test_id",
        "child AS x",
        "array_remove(given, candidate) AS set1",
        "given AS set2",
    )
    cells = dump_cells(DependenceTestBatch(counts, tests), f"{out}/cells")
    return model, join_lookup(
        cells, log.select("test_id", "candidate", "score", "kept"), ["test_id"]
    )


def build_topology(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = EDGE_THRESHOLD,
    names: Sequence[str] = SEARCH_VARIABLES,
    with_cells: bool = False,
    zero_cells: bool = False,
) -> DataFrame:
    """Learn a graph from the observations by backward elimination, save it as a model file and return its edges.

    ``names`` has one entry per variable. If every row has a different width, the input is rejected and the existing
    model is left unchanged.
    """
    out = resolve_output_dir(spark, out_dir, "build_topology")
    counts = count_and_quarantine(
        read_stored_searches(spark, data_dir), len(names), f"{out}/quarantine"
    )
    model, _ = learn_model(counts, names, out, threshold, with_cells, zero_cells)
    return explode_parents(model, "node_idx", "cardinality")


def learn_with_zero_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = EDGE_THRESHOLD,
) -> DataFrame:
    """Learn and save graphs for the search and player data, treating unobserved combinations as evidence.

    Returns the log of all tests. Zero cells are counted rather than materialised, so they do not limit test size.
    """
    out = resolve_output_dir(spark, out_dir, "learn_with_zero_cells")
    logs = []
    for name, df, variables in load_encoded_inputs(spark, data_dir):
        counts = count_and_quarantine(
            df, len(variables), f"{out}/{name}/quarantine", refuse=False
        )
        state = BackwardElimination(
            counts, [SearchConfig(threshold)], zero_cells=True
        ).run()
        save_model(extract_learned_nodes(state, variables), f"{out}/{name}/model")
        logs.append(
            extract_search_log(state, cell_counts=True).withColumn(
                "input_name", lit(name)
            )
        )
    log = reduce(DataFrame.union, logs).withColumn("given", join_codes("given", "-"))
    return log.select(
        "input_name",
        "child",
        "candidate",
        "given",
        "observed_cells",
        "zero_cells",
        "score",
        "kept",
    )


def dump_learner_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = EDGE_THRESHOLD,
) -> DataFrame:
    """Learn the graph and return the contingency cells of every test, to show why each edge was kept or dropped."""
    out = resolve_output_dir(spark, out_dir, "dump_learner_cells")
    _, cells = learn_model(
        count_searches(spark, data_dir),
        SEARCH_VARIABLES,
        out,
        threshold,
        with_cells=True,
    )
    return cells.selectExpr(
        "x AS child",
        "candidate",
        "set1_label",
        "set2_label",
        "cell",
        "expected",
        "actual",
        "score",
        "kept",
    )


def build_wide_topology(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = EDGE_THRESHOLD,
    zero_cells: bool = False,
) -> DataFrame:
    """Learn and save the graph of all 29 variables of the player table."""
    out = resolve_output_dir(spark, out_dir, "build_wide_topology")
    model, _ = learn_model(
        count_players(spark, data_dir),
        PLAYERS.variables,
        out,
        threshold,
        zero_cells=zero_cells,
    )
    return explode_parents(model, "node_idx", "node_name", "cardinality")


def build_click_topology(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = EDGE_THRESHOLD,
    zero_cells: bool = False,
) -> DataFrame:
    """Encode features from the raw partner clicks and hotels, then learn and save a graph from the stored features."""
    out = resolve_output_dir(spark, out_dir, "build_click_topology")
    encoded_df = extract_click_features(spark, data_dir, out)
    counts = count_assignments(encoded_df, [*SEARCH_VARIABLES[:-1], "target"])
    model, _ = learn_model(
        counts, SEARCH_VARIABLES, out, threshold, zero_cells=zero_cells
    )
    return explode_parents(model, "node_idx", "node_name", "cardinality")


def learn_with_checkpoints(
    counts: CountTable,
    names: Sequence[str],
    folder: str,
    threshold: float = EDGE_THRESHOLD,
    max_passes: int | None = None,
) -> DataFrame:
    """Learn a graph, resuming from any checkpoint in ``<folder>/progress``; return the log of completed tests.

    State is checkpointed after every pass, and ``<folder>/model`` is written only once all tests have completed.
    """
    validate_names(names, counts)
    checkpoint_table = SnapshotTable(
        counts.frame.sparkSession, f"{folder}/progress", STATE_SCHEMA
    )
    run_config = {"input": compute_checksum(counts), "threshold": threshold}
    saved_config = checkpoint_table.note
    if saved_config not in (None, run_config):
        raise ValueError(
            f"the progress in {folder} belongs to {saved_config}, not to {run_config}"
        )

    search = BackwardElimination(counts, [SearchConfig(threshold)])
    state = search.prepare(checkpoint_table.read()) if saved_config else search.start()
    for _ in islice(count(), max_passes):
        if search.finished(state):
            break
        state = search.advance(state)
        checkpoint_table.commit(state.frame, run_config)
    if search.finished(state):
        save_model(extract_learned_nodes(state.frame, names), f"{folder}/model")
    return extract_search_log(checkpoint_table.read())


def resume_topology_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = EDGE_THRESHOLD,
    first_passes: int = 1,
) -> DataFrame:
    """Learn the searches' graph, stopping after ``first_passes`` and then resuming; return the log of all tests."""
    out = resolve_output_dir(spark, out_dir, "resume_topology_build")
    counts = count_searches(spark, data_dir)
    learn_with_checkpoints(counts, SEARCH_VARIABLES, out, threshold, first_passes)
    log = learn_with_checkpoints(counts, SEARCH_VARIABLES, out, threshold)
    return log.select(
        "child", "candidate", join_codes("given", "-").alias("given"), "score", "kept"
    )


def topology_by_region(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = EDGE_THRESHOLD,
    zero_cells: bool = False,
) -> DataFrame:
    """Learn one graph per region in a single search, and save each under ``dest=<region>``."""
    out = resolve_output_dir(spark, out_dir, "topology_by_region")
    nodes = learn_structure(
        count_searches(spark, data_dir, ["dest"]),
        SEARCH_VARIABLES,
        threshold,
        zero_cells,
    )
    return explode_parents(
        save_partitioned_models(nodes, f"{out}/models", "dest"), "dest", "node_idx"
    )


def topology_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = (2, 3, EDGE_THRESHOLD, 6),
) -> DataFrame:
    """Return the search log for each threshold. Unlike pruning, changing the threshold also affects later tests."""
    state = BackwardElimination(
        count_searches(spark, data_dir),
        [SearchConfig(threshold) for threshold in thresholds],
    ).run()
    return extract_search_log(state).select(
        "threshold", "child", "candidate", "score", "kept"
    )


def topology_order_sensitivity(
    spark: SparkSession, data_dir: str, *, threshold: float = EDGE_THRESHOLD
) -> DataFrame:
    """Show which edges are sensitive to column order by relearning with the features reversed."""
    target_idx = SEARCH_WIDTH - 1
    configs = [
        SearchConfig(threshold),
        SearchConfig(threshold, (*reversed(range(target_idx)), target_idx)),
    ]
    return (
        extract_search_log(
            BackwardElimination(count_searches(spark, data_dir), configs).run()
        )
        .where("kept")
        .groupBy(
            least("child", "candidate").alias("low_idx"),
            greatest("child", "candidate").alias("high_idx"),
        )
        .agg(
            expr("max(if(search = 0, score, NULL)) AS forward_score"),
            expr("max(if(search = 1, score, NULL)) AS reversed_score"),
        )
    )


def bootstrap_edge_confidence(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 25,
    threshold: float = EDGE_THRESHOLD,
    seed: int = 0,
) -> DataFrame:
    """Relearn the graph on bootstrap resamples in a single search, and report how often each edge appears.

    Returns one row per possible edge. ``confidence`` is the fraction of resamples that keep the edge, and the score
    columns aggregate its test scores over all resamples, whether or not it was kept.
    """
    counts = bootstrap_counts(count_searches(spark, data_dir), resamples, seed)
    return (
        extract_search_log(BackwardElimination(counts, [SearchConfig(threshold)]).run())
        .groupBy(col("candidate").alias("src"), col("child").alias("dst"))
        .agg(
            lit(resamples).alias("resamples"),
            count_if("kept").cast("int").alias("with_edge"),
            (count_if("kept") / resamples).alias("confidence"),
            F.min("score").alias("lowest_score"),
            avg("score").alias("mean_score"),
            F.max("score").alias("highest_score"),
        )
    )


def best_bic_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph with the best BIC score given the column order; no threshold is required."""
    return find_best_parent_sets(count_searches(spark, data_dir)).withColumn(
        "parents", join_codes("parents")
    )


def information_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn and save the Chow-Liu tree of the player table, rooted at the target variable."""
    out = resolve_output_dir(spark, out_dir, "information_tree")
    tree = trees.learn_chow_liu_tree(
        load_unaggregated_player_counts(spark, data_dir), PLAYERS.variables
    )
    model = save_model(tree, f"{out}/model")
    return edges(model, by=()).selectExpr(
        "dst AS node_idx", "src AS parent_idx", "score AS mutual_information"
    )
