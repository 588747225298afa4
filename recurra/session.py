"""Session helpers: the settings every job expects, and the shared folder for job state."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall-clock semantics, adaptive execution for skewed joins
# and shuffle sizing at run time.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; jobs keep models, stream
    progress and intermediate tables under it. Raises if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def state_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared state folder; fresh=True adds a unique leaf for one run."""
    path = "/".join([state_root(spark), "recurra", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def source_state(spark: SparkSession, source_dir: str, job: str) -> str:
    """Where a job keeps its progress over one source folder, so that the next call goes on from there."""
    return state_path(spark, job, hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16])


def default_warehouse(spark: SparkSession) -> str:
    """The warehouse folder of jobs that are called without one."""
    return state_path(spark, "warehouse")


def local_session(app: str = "recurra", cores: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests. On a cluster use the session the
    platform provides and call configure() on it."""
    cores = cores or int(os.environ.get("RECURRA_CORES", "8"))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
