"""Shared work folders for jobs that write tables, checkpoints or exports.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``: it
is shared by all executors and survives the loss of any of them.  Only when a
session has no such folder (a local run, a test) is one created here.

A job that runs for months must not fill that folder.  Intermediates go when
the micro-batch that wrote them ends (``passing_intermediates``).  Versions of
tables that a later batch replaced are kept for readers that have begun, and go
after a day (``delete_replaced``).  Only folders that this process wrote are
ever removed.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: How long a replaced version stays for readers that have begun: a day.
REPLACED_KEPT_SECONDS = 86_400.0

_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)
_versions: set[str] = set()
_replaced: dict[str, float] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a local one only if none is named."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="spendkit-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    For an intermediate result that a plan needs several times (Spark would
    otherwise recompute it, scan included, for every use).  The written table
    also cuts lineage, so a lost executor does not replay the whole plan; it
    is computed in one pass, unlike an unpersisted ``checkpoint()``, which
    evaluates its plan twice.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "intermediate")
    path = f"{folder}/data"
    if (passing := _intermediates.get()) is not None:
        passing.append(folder)
    df.write.mode("error").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Remove what ``materialize`` writes inside the block when the block ends.

    For a micro-batch, whose results are all in tables by then.  Jobs in other
    threads keep theirs.
    """
    written: list[str] = []
    outer = _intermediates.set(written)
    try:
        yield
    finally:
        _intermediates.reset(outer)
        for folder in written:
            delete_own_path(spark, folder)


def note_version(path: str) -> None:
    """Remember a version folder that this process has just written."""
    _versions.add(path)


def note_replaced(path: str) -> None:
    """Start the period after which a version goes; does nothing for one that another process wrote."""
    if path in _versions:
        _versions.remove(path)
        _replaced[path] = time.monotonic()


def delete_replaced(spark: SparkSession, kept_seconds: float = REPLACED_KEPT_SECONDS) -> None:
    """Remove versions that this process wrote and replaced more than ``kept_seconds`` ago."""
    limit = time.monotonic() - kept_seconds
    for path in [path for path, since in list(_replaced.items()) if since <= limit]:
        if _replaced.pop(path, None) is not None:
            delete_own_path(spark, path)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/spendkit/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move a folder the job wrote (a single rename on the file system)."""
    fs, jsrc = _fs(spark, src)
    jdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging output)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
