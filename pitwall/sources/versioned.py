"""Versioned tables on plain files: atomic replacement without deleting anything.

A table lives in a folder.  Every write goes to a new version sub-folder, and
only after Spark has committed it is one line appended to the folder's
``_manifest`` (a JSON table, appended with a new part file per commit).  Readers
resolve the latest version listed in the manifest, by its commit number and not by
any machine's clock, so they see the old table or
the new one, never a mix, and a write that fails part-way leaves an unlisted
folder that nobody reads.  Earlier versions stay where they are; a job never
removes files it did not make in the same run.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "version string, committed_at timestamp, format string, folder string, number bigint"


def new_version_name() -> str:
    """A version name that sorts after every earlier one written by this clock."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The committed versions of the table at ``path``, or None if it has none."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/{MANIFEST}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def latest_version(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """``(folder, format)`` of the latest committed version, or None."""
    listed = versions(spark, path)
    if listed is None:
        return None
    row = listed.orderBy(F.desc_nulls_last("number"), F.desc("committed_at"), F.desc("version")).select(
        F.coalesce("folder", "version").alias("folder"), "format").first()
    return (row["folder"], row["format"]) if row else None


def has_version(spark: SparkSession, path: str, version: str) -> bool:
    listed = versions(spark, path)
    return listed is not None and not listed.filter(F.col("version") == version).isEmpty()


def write_fresh(writer, path: str, name: str) -> str:
    """Save through ``writer`` into a new folder named ``name`` under ``path``.

    A folder of that name can be left by an attempt that died before its
    commit; the retry then writes to a fresh folder beside it instead of
    failing, and only the committed folder is ever read.
    """
    try:
        writer.save(f"{path}/{name}")
        return name
    except AnalysisException as err:
        if "PATH_ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
            raise
    retry = f"{name}.{uuid.uuid4().hex[:8]}"
    writer.save(f"{path}/{retry}")
    return retry


def write_version(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    version: str | None = None,
    partition_by: list[str] | None = None,
    skip_empty: bool = False,
) -> str | None:
    """Write ``df`` as a new version of the table at ``path`` and commit it.

    Returns the folder holding the version.  With ``skip_empty``, a write that
    produced no rows is left uncommitted (None is returned), so the current
    version stays; the emptiness test reads the written files, so ``df`` is
    computed once.
    """
    spark = df.sparkSession
    version = version or new_version_name()
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    folder = write_fresh(writer, path, version)
    if skip_empty:
        written = spark.read.schema(df.schema).format(fmt).options(**(options or {})).load(
            version_path(path, folder))
        if written.isEmpty():
            return None
    stamp = dt.datetime.now(dt.timezone.utc)
    listed = versions(spark, path)
    number = (listed.agg(F.max("number")).first()[0] or 0) + 1 if listed is not None else 1
    spark.createDataFrame([(version, stamp, fmt, folder, number)], MANIFEST_SCHEMA).coalesce(1).write.mode(
        "append"
    ).json(f"{path}/{MANIFEST}")
    return folder


def version_path(path: str, folder: str) -> str:
    return f"{path}/{folder}"


def read_latest(
    spark: SparkSession,
    path: str,
    schema=None,
    options: dict[str, str] | None = None,
) -> DataFrame | None:
    """The latest committed version of the table at ``path``, or None."""
    latest = latest_version(spark, path)
    if latest is None:
        return None
    folder, fmt = latest
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(path, folder))


def replace_table(df: DataFrame, path: str) -> str:
    """Full refresh of a table: the new load replaces every earlier row for readers."""
    return write_version(df, path)
