"""Where jobs keep their tables: the shared folder the cluster names as checkpoint dir.

Jobs that write tables, stage micro-batches or cut lineage put them under the
session's ``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of any executor (the SQL warehouse folder when no checkpoint
folder is set).  The library never invents a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for job tables.

    The checkpoint folder (from the SparkContext or the ``spark.checkpoint.dir``
    setting) comes first; without one, the SQL warehouse folder, which a cluster
    also places on shared storage.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        # SparkContext appends a per-application subfolder; keep tables beside it.
        return os.path.dirname(folder.rstrip("/"))
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an output folder explicitly")
    return folder


def _hadoop(spark: SparkSession, path: str):
    """File system and path object for ``path``, wherever the cluster keeps it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, at = _hadoop(spark, path)
    return fs.exists(at)


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Where ``job`` keeps its tables for one landing folder: other folders never share it."""
    digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "beamtable", job, digest)


def new_version(spark: SparkSession, job: str, folder: str) -> str:
    """A folder of its own for one run of a job.

    A run never writes over what an earlier run left, which later steps may still read.  Call
    ``publish`` when all tables are written; versions that are no longer needed can be deleted.
    """
    version = os.path.join(job_dir(spark, job, folder), f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    _MADE.add(version)
    return version


def publish(spark: SparkSession, version: str) -> None:
    """Mark a version as complete; until then readers use the one before it."""
    fs, at = _hadoop(spark, os.path.join(version, "_PUBLISHED"))
    fs.create(at).close()


def published(spark: SparkSession, job: str, folder: str) -> str | None:
    """The latest complete version of a job's tables, or None."""
    root = job_dir(spark, job, folder)
    fs, at = _hadoop(spark, root)
    if not fs.exists(at):
        return None
    names = sorted((status.getPath().getName() for status in fs.listStatus(at)), reverse=True)
    return next((v for n in names if path_exists(spark, os.path.join(v := os.path.join(root, n), "_PUBLISHED"))), None)


#: Folders that runs in this process made for their tables.
_MADE: set[str] = set()


def delete_own(spark: SparkSession, version: str, path: str) -> None:
    """Delete ``path``, which must lie in a ``version`` folder that this process made by ``new_version``."""
    if version not in _MADE or not path.startswith(version.rstrip("/") + "/"):
        raise ValueError(f"{path} was not made by this run")
    fs, at = _hadoop(spark, path)
    fs.delete(at, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for the consumers that follow.

    With a checkpoint folder on the session the rows are written there, so they
    survive the loss of executors, and later plans start from them instead of
    carrying every step before.  Without one they are persisted in executor
    memory and disk, and lost partitions are recomputed from lineage.
    """
    folder = df.sparkSession.sparkContext.getCheckpointDir()
    if folder:
        # One job writes the rows as Parquet beside Spark's own checkpoints; reading them back
        # gives adaptive execution exact sizes for what follows.
        path = os.path.join(folder, "tables", uuid.uuid4().hex)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stage(df: DataFrame) -> DataFrame:
    """The rows of ``df`` in a table of their own in the shared folder.

    Use it before overwriting a table that ``df`` was read from: nothing depends on the old files
    from then on, even if an executor is lost meanwhile.
    """
    path = os.path.join(shared_dir(df.sparkSession), "beamtable", "staging", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """Size, number of files and modification time of each of ``paths``.

    Two equal fingerprints mean the landed input did not change, so tables derived from it in this
    session can be reused.  The file system sums up each folder; files aren't visited one by one.
    """
    entries = []
    for p in paths:
        fs, at = _hadoop(spark, p)
        if fs.exists(at):
            summary = fs.getContentSummary(at)
            modified = fs.getFileStatus(at).getModificationTime()
            entries.append((p, summary.getLength(), summary.getFileCount(), modified))
    return tuple(entries)
