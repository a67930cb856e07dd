"""Session settings the jobs rely on: the shared checkpoint folder and UTC."""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs cut lineage and keep streaming state below this folder, so on a
    cluster it must be shared storage that every executor can reach.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder on shared storage"
        )
    return root.rstrip("/")


# Whether a query's shuffle files go as soon as it ends, rather than when the session notices that nothing uses them.
FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCOPES = threading.local()


@contextmanager
def free_shuffles(spark: SparkSession):
    """Remove the shuffle files of each query in the block when it ends: for queries that write their result."""
    before = spark.conf.get(FREE_SHUFFLES_KEY)
    spark.conf.set(FREE_SHUFFLES_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES_KEY, before)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root for one run's output."""
    path = f"{checkpoint_root(spark)}/tickfold/{name}-{uuid.uuid4().hex[:12]}"
    for made in getattr(_SCOPES, "open", []):
        made.append(path)
    return path


def _delete(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder of any file system that Spark reads; none if there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_older(spark: SparkSession, made: dict[int, str], before: int) -> None:
    """Remove the folders in ``made``, which this run has written, of batches earlier than ``before``."""
    for batch in [b for b in made if b < before]:
        _delete(spark, made.pop(batch))


@contextmanager
def temporary_tables(spark: SparkSession):
    """Remove, when the block ends, the folders this thread named inside it.

    For jobs that write their result: the derived tables made on the way
    (per-window rows, block totals, ordered records) are not needed once the
    result is written. Only folders handed out by :func:`scratch_path` inside
    the block are removed; name the output folder before entering it.
    """
    made: list[str] = []
    scopes = _SCOPES.__dict__.setdefault("open", [])
    scopes.append(made)
    try:
        yield
    finally:
        scopes.pop()
        for path in made:
            _delete(spark, path)
