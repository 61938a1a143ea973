"""Resolution of the shared checkpoint folder."""

import pytest

from tidewater.session import checkpoint_root, new_run_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """Stands in for a SparkContext: a master, a conf and a checkpoint folder."""

    def __init__(self, master, conf=None, current=None):
        self.master = master
        self._conf = _Conf(conf or {})
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path.rstrip("/") + "/set"

    def getConf(self):
        return self._conf


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_existing_folder_is_used():
    assert checkpoint_root(_Session(_Context("yarn", current="hdfs://nn/ckpt/a"))) == "hdfs://nn/ckpt/a"


def test_configured_folder_is_registered():
    ctx = _Context("yarn", conf={"spark.checkpoint.dir": "s3a://bucket/ckpt"})
    assert checkpoint_root(_Session(ctx)) == "s3a://bucket/ckpt/set"


def test_local_session_without_setting_gets_a_temporary_folder():
    ctx = _Context("local[2]")
    root = checkpoint_root(_Session(ctx))
    assert root.endswith("/set") and "tidewater-ckpt-" in root


def test_cluster_session_without_setting_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(_Context("yarn")))


def test_run_folders_are_fresh():
    s = _Session(_Context("yarn", current="hdfs://nn/ckpt/a"))
    a, b = new_run_dir(s, "job"), new_run_dir(s, "job")
    assert a != b and a.startswith("hdfs://nn/ckpt/a/runs/job-")
