from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallynet import workspace
from tallynet.sources.filesystem import Storage
from tests.support import frame, settings


def session_without_checkpoints(master, configured_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_SETTING: configured_dir}
    )


def test_cluster_requires_configured_shared_dir():
    assert (
        workspace.get_shared_dir(session_without_checkpoints("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
            workspace.get_shared_dir(session_without_checkpoints(master))


def test_default_output_dirs_are_unique_and_in_shared_storage(spark):
    first_dir, second_dir = (
        workspace.resolve_output_dir(spark, None, "job") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("keep", [workspace.checkpoint, workspace.scratch_table])
def test_size_estimate_accounts_for_long_strings(spark, keep):
    df = frame(spark, [(1, "x" * 5000), (2, None)], "id INT, text STRING")
    materialized = workspace.materialize_with_metrics(df, keep, top=F.max("id"))
    assert (materialized.rows, materialized.metrics) == (2, {"top": 2})
    for threshold, should_fit in {"4k": False, "6KB": True, "-1": False}.items():
        with settings(spark, {workspace.BROADCAST_THRESHOLD_SETTING: threshold}):
            assert materialized.fits_broadcast == should_fit
    assert workspace.materialize_with_metrics(df.where("id > 5"), keep).rows == 0


def test_default_output_dir_is_configurable_separately_from_checkpoints(spark, out):
    with settings(spark, {workspace.OUTPUT_DIR_SETTING: out}):
        assert workspace.resolve_output_dir(spark, None, "job").startswith(
            f"{out}/job-"
        )
        assert not workspace.new_scratch_dir(spark).startswith(out)


def test_only_scratch_tables_can_be_deleted(spark, out):
    scratch_df = workspace.scratch_table(spark.range(3))
    scratch_df.write.parquet(out)
    files = scratch_df.inputFiles()
    workspace.delete_scratch_tables(scratch_df)
    assert files and not any(map(Storage(spark).exists, files))
    with pytest.raises(KeyError):
        workspace.delete_scratch_tables(spark.read.parquet(out))
