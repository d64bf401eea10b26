"""Where intermediate tables go, with and without a configured checkpoint folder."""

from __future__ import annotations

import pytest

from stockledger.session import work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/made-up-id"


class _Session:
    """A stand-in session with only what work_dir reads."""

    def __init__(self, configured, master, folder=None):
        self.conf, self.sparkContext = _Conf(configured), _Context(master, folder)


def test_configured_folder_wins():
    assert work_dir(_Session("hdfs:///shared/checkpoints/", "yarn")) == "hdfs:///shared/checkpoints"


def test_context_folder_is_used():
    assert work_dir(_Session(None, "yarn", "hdfs:///cp/uuid")) == "hdfs:///cp/uuid"


def test_local_master_gets_a_temporary_folder():
    session = _Session(None, "local[2]")
    first = work_dir(session)
    assert first.startswith("file:/") and work_dir(session) == first


def test_cluster_without_folder_is_an_error():
    with pytest.raises(RuntimeError):
        work_dir(_Session(None, "spark://host:7077"))


def test_real_session(spark):
    assert work_dir(spark)
