"""Tests for checkpoint directory resolution and scratch table cleanup."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from sigmatide.runtime import ScratchSpace, shared_folder


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf = {"spark.checkpoint.dir": checkpoint_dir}
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_uses_configured_checkpoint_dir(master):
    spark = session(master, "hdfs:///work")
    assert shared_folder(spark) == "hdfs:///work"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///work")


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(shared_folder(session("local[2]", None))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session("yarn", None))


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        tables = [scratch.spill(spark.range(3)) for _ in range(2)]
        first_file, second_file = (
            Path(urlparse(table.inputFiles()[0]).path) for table in tables
        )
        scratch.release(tables[0])
        assert (first_file.exists(), second_file.exists()) == (False, True)
    assert not second_file.exists()
