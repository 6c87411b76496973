"""Tests for session defaults and the shared scratch folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tierhouse.files import FileSystem
from tierhouse.session import (
    apply_defaults,
    materialize,
    overriding,
    release_materialized,
    create_scratch_folder,
    transient_steps,
)

SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"


def test_defaults_preserve_user_settings(spark, settings):
    settings({SKEW_FACTOR: 7})
    assert apply_defaults(spark).conf.get(SKEW_FACTOR) == "7"


def test_config_override_is_reverted_on_exception(spark):
    original_value = spark.conf.get(SKEW_FACTOR)
    with pytest.raises(ZeroDivisionError), overriding(spark, SKEW_FACTOR, 9):
        raise ZeroDivisionError
    assert spark.conf.get(SKEW_FACTOR) == original_value


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_cleanup_deletes_only_released_intermediate_results(spark, tmp_path):
    def exists(df):
        return FileSystem(spark, "/").exists(df.inputFiles()[0])

    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    with transient_steps() as retain:
        intermediate_df = materialize(source_df)
        result_df = retain(intermediate_df)
    assert (exists(intermediate_df), result_df.count()) == (False, 3)
    release_materialized(source_df, result_df)
    assert (exists(source_df), exists(result_df)) == (True, False)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark, "step")
