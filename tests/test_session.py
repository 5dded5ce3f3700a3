"""Tests for shared folder resolution and concurrent job execution."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from hirehouse.errors import WarehouseError
from hirehouse.session import run_concurrently, get_shared_folder
from tests.support import SimulatedCrash


def create_session(master, checkpoint_dir):
    session = MagicMock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    session = create_session("yarn", "hdfs:///work/")
    assert get_shared_folder(session) == "hdfs:///work"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///work/")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_shared_folder(create_session("local[4]", None))).parent == tmp_path
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        get_shared_folder(create_session("yarn", None))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    counts = run_concurrently(spark, lambda size: spark.range(size).count(), [3, 1, 2])
    assert list(counts.items()) == [(3, 3), (1, 1), (2, 2)]

    def count_or_fail(size):
        if size == 2:
            raise SimulatedCrash
        return spark.range(size).count()

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, count_or_fail, range(100))
