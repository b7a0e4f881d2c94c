"""Spark session settings and the shared work folder of a job."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

#: Spark jobs that a pipeline step submits at the same time.
JOBS_AT_ONCE = 8

#: Session settings every job relies on.  Instants are compared in UTC, adaptive
#: execution re-plans joins from runtime sizes (broadcasting only sides measured
#: under the threshold, splitting skewed partitions), and ANSI mode stays on so
#: bad casts surface unless a ``try_`` form is used on purpose.
JOB_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "pitwall",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(JOB_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in settings.items():
        if not key.startswith("spark.sql.execution.arrow") and key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Without it, a session on a single machine gets
    a temporary folder; on a cluster that is an error, because executors on other
    hosts could not see one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="pitwall-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/pitwall/{job}/{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, steps: dict[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run independent steps at the same time; their Spark jobs share the cluster.

    Returns the results by name, in the given order; the first failure is raised.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(step)) for name, step in steps.items()}
        return {name: future.result() for name, future in running.items()}
