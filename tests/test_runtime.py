"""Tests for resolving the shared scratch directory."""

from types import SimpleNamespace

import pytest

from taplake.runtime import CHECKPOINT_SETTING, get_shared_dir


def session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert (
        get_shared_dir(cluster_session),
        cluster_session.sparkContext.getCheckpointDir(),
    ) == ("hdfs:///shared", "hdfs:///shared/")


def test_only_local_session_falls_back_to_temp_dir():
    assert get_shared_dir(session("local[2]", {}))
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(session("yarn", {}))
