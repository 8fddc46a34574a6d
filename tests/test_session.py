"""The work folder falls back to a registered local checkpoint folder only
when the session names none."""

import pytest

from dimforge.session import checkpoint_root, work_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.dir, self.master = None, master

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, value, master="local[2]"):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_named_folder_is_used_and_registered():
    s = _Session("hdfs://shared/checkpoints/")
    assert checkpoint_root(s) == "hdfs://shared/checkpoints"
    assert s.sparkContext.dir == "hdfs://shared/checkpoints/"
    assert work_root(s, "job").startswith("hdfs://shared/checkpoints/dimforge/job/")


def test_unnamed_folder_falls_back_without_changing_the_setting():
    s = _Session(None)
    root = checkpoint_root(s)
    assert root and s.sparkContext.dir == root
    assert s.conf.value is None


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session(None, "spark://cluster:7077"))
