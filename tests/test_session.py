"""Tests for checkpoint storage and concurrent job execution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fundloom.session import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    make_rolling_materializer,
    run_concurrently,
    get_checkpoint_dir,
)
from fundloom.sources import folders
from tests.support import settings


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            materialized_df = materialize(spark.range(3), "test")
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_rolling_materializer_keeps_only_latest_checkpoint(spark):
    checkpoint = make_rolling_materializer("test")
    first_df = checkpoint(spark.range(3, numPartitions=1))
    (file,) = first_df.inputFiles()
    assert checkpoint(first_df.union(first_df)).count() == 6 and not folders.exists(
        spark, file
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_make_temp_dir_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        folders.make_temp_dir(spark, str(tmp_path))


def test_text_file_round_trips_after_overwrite(spark, tmp_path):
    path = folders.join(tmp_path, "new", "note")
    folders.write_text(spark, path, "a much longer first version")
    folders.write_text(spark, path, "₹ 5")
    assert (
        folders.read_text(spark, path)
        == Path(path).read_text(encoding="utf-8")
        == "₹ 5"
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
