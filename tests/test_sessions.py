"""Tests for session configuration and the shared workspace directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymill.session import iter_batches, override_conf
from tallymill.sources.folders import Location
from tallymill.workspace import (
    ScratchFolder,
    materialize_and_aggregate,
    get_workspace_root,
    new_work_path,
)
from tests.support import SimulatedCrash, read_tree, stop, write_tree

SETTING = "spark.sql.files.maxRecordsPerFile"


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    assert checkpoint_dir.holds(Location(spark, new_work_path(spark, "test")))

    df, count, max_id = materialize_and_aggregate(
        spark.range(100), F.count("*"), F.max("id")
    )
    assert (count, max_id, df.count()) == (100, 99, 100)
    checkpoint_path = (
        df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert checkpoint_dir.holds(Location(spark, checkpoint_path))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    parent = Location(spark, write_tree(tmp_path, {"kept": b"1"}))
    with pytest.raises(SimulatedCrash), ScratchFolder(parent, "scratch") as scratch_dir:
        (scratch_dir / "file").write_text("temporary")
        stop()
    assert read_tree(tmp_path) == {"kept": b"1"}


def test_override_conf_restores_previous_settings(spark):
    with override_conf(spark, {SETTING: "7"}):
        assert spark.conf.get(SETTING) == "7"
        with override_conf(spark, {"spark.sql.ansi.enabled": "false"}):
            assert spark.conf.get("spark.sql.ansi.enabled") == "false"
    assert (
        spark.conf.get(SETTING, None),
        spark.conf.get("spark.sql.ansi.enabled"),
    ) == (None, "true")


def test_iter_batches_respects_batch_size(spark):
    assert [
        len(batch) for batch in iter_batches(spark.range(7, numPartitions=2), 3)
    ] == [3, 3, 1]
