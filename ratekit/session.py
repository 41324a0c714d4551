"""Where jobs keep the tables they write and the checkpoints they cut lineage with.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
jobs read it from the session and never pick a machine-local folder there.
Only a local-mode session with no such setting gets a fresh folder of its
own, so single-machine runs and tests work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its outputs"
        )
    local = tempfile.mkdtemp(prefix="ratekit-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    fs_mkdirs(spark, path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the written table.

    Cuts lineage with one pass over the data: later steps read the files, so
    a lost executor never sends a job back to before this point.
    """
    path = f"{new_output_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Give one of the session's settings another value for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")


OUTPUT_MARKER = "_ratekit_output"


class ForeignOutputError(RuntimeError):
    """An output location holds data that this library did not write; it is never replaced."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Allow replacing ``path`` only when it is absent, empty, or an earlier output of this library.

    Writes that replace earlier output go through this check, so data the
    library did not write itself is never deleted by an overwrite.  Hidden
    entries (``_temporary`` of an interrupted write, ``_SUCCESS``) are not
    data, so an interrupted output can be written again.
    """
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return
    if not fs.getFileStatus(hpath).isDirectory():
        raise ForeignOutputError(f"{path} is a file, not an output folder of this library")
    if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, OUTPUT_MARKER)):
        return
    visible = [st for st in fs.listStatus(hpath) if not st.getPath().getName().startswith(("_", "."))]
    if visible:
        raise ForeignOutputError(f"{path} holds data this library did not write; choose another location")


def mark_output(spark: SparkSession, path: str) -> None:
    """Leave the marker that makes ``path`` replaceable by later runs (hidden from table readers)."""
    fs, hpath = _fs_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, OUTPUT_MARKER)
    if not fs.exists(marker):
        fs.create(marker, True).close()


# Small control files (pointers, watermarks, step markers) on the shared storage.  They go through
# the Hadoop FileSystem of the path, so the same code works on local disks, HDFS or object stores.


def fs_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def fs_is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def fs_mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def fs_create(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or rewrite) a small file with ``text``."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def fs_read(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs_path(spark, path)
    source = fs.open(hpath)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def fs_remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling run has made itself."""
    fs, hpath = _fs_path(spark, folder)
    fs.delete(hpath, True)


def fs_list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist), hidden ones excluded."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith("."))
