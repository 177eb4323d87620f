"""Session settings and the shared work folder of jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar parts, adaptive execution with
# skew-join splitting, and small splits, since topic dumps are stored in a
# fraction of the memory that their parsed events take.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming checkpoints.

    This is the cluster's ``spark.checkpoint.dir``.  A local run that names none
    gets a fresh local folder; on a cluster, whose machines could not all see
    such a folder, the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="telemetra-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


# Session setting naming the current run; jobs of different runs never share
# a folder or a checkpoint.
RUN_SETTING = "telemetra.run"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs within one run.

    The same job over the same inputs in the same run always gets the same
    folder, so a rerun resumes from its checkpoint; other inputs or another run
    get another folder.  The run is the Spark application unless
    ``telemetra.run`` names one, which lets a new application resume it.
    """
    run = spark.conf.get(RUN_SETTING, None) or spark.sparkContext.applicationId
    digest = hashlib.sha1("\x00".join((run, *inputs)).encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/telemetra/{job}-{digest}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")
