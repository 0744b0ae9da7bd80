"""Where jobs keep what they write: a folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class NoSharedFolderError(RuntimeError):
    """Raised when a job must write but the session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    Set by the cluster as ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    A local session that names none gets a new temporary folder; a cluster session must
    name one, because a machine-local folder is not shared between executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise NoSharedFolderError(
                "set spark.checkpoint.dir to a shared folder; jobs keep their tables there"
            )
        root = tempfile.mkdtemp(prefix="orderlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a folder (see ``shared_root``)."""
    shared_root(spark)


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables under the shared root; stable across runs of the job."""
    return os.path.join(shared_root(spark), "orderlens", *parts)


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder for one run under the shared root."""
    return job_folder(spark, *parts, uuid.uuid4().hex)


@contextmanager
def passing_folder(spark: SparkSession, *parts: str) -> Iterator[str]:
    """A new folder that is removed once the block has ended well; after a fault it stays for recovery."""
    path = fresh_folder(spark, *parts)
    yield path
    made_here = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    made_here.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made_here, True)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet table, or an empty one when nothing has been written yet.

    Any other fault in reading is raised, so a broken table is never taken for a new one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def write_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    """Store a small JSON manifest next to a table, through Spark so any file system works."""
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string").coalesce(
        1
    ).write.mode("overwrite").text(path)


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """Read a manifest written by ``write_manifest``; None when there is none."""
    try:
        rows = spark.read.text(path).take(1)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return json.loads(rows[0][0]) if rows else None
