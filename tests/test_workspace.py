"""Tests for materializing results in the shared directory and propagating concurrent errors."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from parcelscope import workspace


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_results_are_stored_in_shared_dir_and_only_scratch_files_are_deleted(spark):
    with workspace.scratch(spark) as materialize_temp:
        scratch_df = materialize_temp(spark.range(3))
        scratch_files = get_input_files(scratch_df)
        result_df = workspace.materialize(scratch_df)
    shared_dir = Path(urlparse(workspace.get_shared_dir(spark)).path)
    assert scratch_files and not any(path.exists() for path in scratch_files)
    assert all(
        path.is_relative_to(shared_dir)
        for path in (*scratch_files, *get_input_files(result_df))
    )
    assert result_df.count() == 3


def test_local_session_creates_shared_dir_once_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert workspace.get_shared_dir(session) == workspace.get_shared_dir(session)
    assert len(checkpoint_dirs) == 2 and Path(checkpoint_dirs[-1]).is_dir()


def test_cluster_session_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_map_concurrently_raises_after_remaining_tasks_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.map_concurrently(
            spark, lambda divisor: results.append(1 / divisor), range(20)
        )
    assert len(results) == 19
