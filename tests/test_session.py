"""Where jobs put their outputs."""

from __future__ import annotations

import os

import pytest

from telemetra.plans import jobs
from telemetra.schema import topic_dump_schema
from telemetra.session import job_dir, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    applicationId = "app-1"

    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = f"file:{path}/uuid"


class _Session:
    """A stand-in session, made up for the test, exposing only what the helpers read."""

    def __init__(self, values, master="local[2]"):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_shared_folder_comes_from_the_session():
    assert work_root(_Session({"spark.checkpoint.dir": "hdfs://cluster/shared/"})) == "hdfs://cluster/shared"


def test_local_folder_only_when_the_session_names_none():
    session = _Session({})
    root = work_root(session)
    assert root.startswith("file:/") and session.sparkContext.dir is not None
    assert work_root(session) == root


def test_a_cluster_must_name_its_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(_Session({}, master="yarn"))
    assert work_root(_Session({"spark.checkpoint.dir": "/shared"}, master="yarn")) == "/shared"


def test_job_folders_differ_by_input_and_run():
    a = _Session({"spark.checkpoint.dir": "/shared"})
    assert job_dir(a, "job", "/data/x") == job_dir(a, "job", "/data/x")
    assert job_dir(a, "job", "/data/x") != job_dir(a, "job", "/data/y")
    b = _Session({"spark.checkpoint.dir": "/shared", "telemetra.run": "nightly"})
    assert job_dir(b, "job", "/data/x") != job_dir(a, "job", "/data/x")
    assert job_dir(b, "job", "/data/x").startswith("/shared/telemetra/job-")


def test_tasks_read_small_parts_of_a_topic(spark, scratch):
    # Random bytes made up for the test, as they stay as large in the file.
    rows = [(0, offset, None, os.urandom(1 << 20)) for offset in range(20)]
    spark.createDataFrame(rows, topic_dump_schema()).coalesce(1).write.parquet(f"{scratch}/gps_messages.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert jobs.raw_messages(spark, scratch).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
