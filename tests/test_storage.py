"""Tests that intermediate data is written to storage that survives executor loss."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from cinelake import storage
from cinelake.sources.jdbc import database_url


def session_without_settings(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path
        for path in storage.materialize(spark.range(3), "test").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_and_jdbc_url(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(session_without_settings(master))
    with pytest.raises(RuntimeError, match="spark.cinelake.jdbc.url"):
        database_url(session_without_settings(master))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        storage.run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_cleanup_deletes_only_working_tables_in_scope(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    outer_df = storage.materialize(spark.range(1), "lasting")
    with storage.working_tables():
        (scoped_df,) = storage.run_concurrently(
            spark, lambda: storage.materialize(external_df, "passing")
        )
        storage.release(external_df)
    assert not storage.exists(spark, scoped_df.inputFiles()[0])
    assert external_df.count() == outer_df.count() == 1
