"""Test that intermediate results use shared storage, never a cluster node's local disk."""

from types import SimpleNamespace

import pytest

from stockflow.files import SharedPath
from stockflow.scratch import (
    _get_checkpoint_dir,
    cached,
    get_cached_row_count,
    materialize,
    run_and_materialize,
    run_steps,
    create_scratch_folder,
    scratch_scope,
)
from stockflow.session import run_concurrently
from tests.compare import assert_same_rows


def session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert_same_rows(materialized_df, spark.range(5))
    assert all(
        _get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_step_folders_are_deleted_after_next_result_is_written(spark):
    folders, folder_counts = [], []

    def double_ids(df):
        folders.append(SharedPath(spark, create_scratch_folder(spark, "step")))
        folder_counts.append(sum(folder.exists() for folder in folders))
        return df.selectExpr("2 * id AS id")

    input_df = materialize(spark.range(3))
    assert_same_rows(run_steps(input_df, [double_ids] * 4), [(0,), (16,), (32,)])
    assert folder_counts == [1, 2, 2, 2]
    assert [folder.exists() for folder in folders] == [False, False, False, True]
    assert_same_rows(input_df, spark.range(3))


def test_scratch_scope_deletes_only_its_own_folders_on_exit_or_error(spark):
    def create_folder():
        return SharedPath(spark, create_scratch_folder(spark, "scoped"))

    preexisting = create_folder()
    with pytest.raises(InterruptedError), scratch_scope():
        outer = create_folder()
        with scratch_scope():
            inner = create_folder()
        assert (outer.exists(), inner.exists()) == (True, False)
        raise InterruptedError
    assert (preexisting.exists(), outer.exists()) == (True, False)


def test_concurrent_actions_share_scope_and_finish_before_error_propagates(spark):
    created_folders = []

    def run_slow_action():
        spark.range(10).count()
        created_folders.append(
            SharedPath(spark, create_scratch_folder(spark, "beside"))
        )

    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError), scratch_scope():
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert [folder.exists() for folder in created_folders] == [False]


def test_job_result_is_readable_after_intermediate_files_are_deleted(spark):
    intermediate_dfs = []

    def run_job():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0]

    assert_same_rows(run_and_materialize(spark, run_job), spark.range(3))
    assert not any(
        SharedPath(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )


@pytest.mark.parametrize(("kept", "count"), [("true", 5), ("k < 0", 0), ("false", 0)])
def test_materialize_caches_row_count_even_for_empty_plan(spark, kept, count):
    keys_df = spark.range(50).selectExpr("id % 5 AS k").filter(kept).distinct()
    materialized_df = materialize(keys_df.join(keys_df, "k").orderBy("k"))
    assert get_cached_row_count(materialized_df) == count
    assert get_cached_row_count(materialized_df.union(materialized_df)) is None


def test_release_does_not_delete_permanent_folders(spark, tmp_path):
    permanent_folder = SharedPath(spark, str(tmp_path)) / "report"
    permanent_folder.make_folder()
    permanent_folder.release()
    assert permanent_folder.exists()


def test_configured_checkpoint_dir_is_used_for_any_master():
    for master in ("yarn", "local[2]"):
        assert (
            _get_checkpoint_dir(session(master, "hdfs:///shared")) == "hdfs:///shared"
        )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert _get_checkpoint_dir(session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        _get_checkpoint_dir(session("yarn"))


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(7)
    with cached(df):
        with cached(df):
            assert df.is_cached
        assert df.is_cached
    assert not df.is_cached
