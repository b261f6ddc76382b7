"""Write the contingency cells of dependence tests for inspection, with one partition per test."""

from pyspark.sql import DataFrame

from tallynet.functions.labels import join_codes, set_label
from tallynet.operators.dependence import (
    DependenceTestBatch,
    cell_codes,
    observed_cells,
)
from tallynet.sources.folders import write_and_reload


def dump_cells(batch: DependenceTestBatch, path: str) -> DataFrame:
    """Overwrite ``path``, partitioned as ``x=/set1=/set2=``, and return the reloaded cells with codes as strings."""
    labels = (set_label(name).alias(name) for name in ("set1", "set2"))
    cells = observed_cells(batch).select(
        "test_id", "x", *labels, cell_codes().alias("cell"), "expected", "actual"
    )
    stored_df = write_and_reload(cells, path, ["x", "set1", "set2"])
    return stored_df.withColumnsRenamed(
        {"set1": "set1_label", "set2": "set2_label"}
    ).withColumn("cell", join_codes("cell"))
