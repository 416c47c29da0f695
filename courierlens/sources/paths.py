"""Paths on the cluster's shared file system.

Jobs that write take their output location as an argument.  When a job is
run by name without one, it writes under the folder the cluster names in
``spark.checkpoint.dir``, in a new sub-folder per run, so runs never share
or remove each other's files.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/courierlens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def new_version_name() -> str:
    """A version folder name that sorts after every earlier one."""
    return "version=" + datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")


def new_version(path: str) -> str:
    """A fresh folder for a new version of the output at ``path``.

    Replacing an output means writing a newer version: no file of another run is removed.
    """
    return f"{path.rstrip('/')}/{new_version_name()}"


def newest_version(spark: SparkSession, path: str) -> str:
    """The newest complete version folder under ``path``."""
    for version in reversed(list_children(spark, path)):
        if version.startswith("version=") and exists(spark, f"{path}/{version}/_SUCCESS"):
            return f"{path.rstrip('/')}/{version}"
    raise FileNotFoundError(f"no complete version under {path}")


def newest_batches(spark: SparkSession, path: str) -> list[str]:
    """The newest complete version folder of each ``batch=`` folder under ``path``."""
    fs, pattern = _fs(spark, f"{path}/batch=*/version=*/_SUCCESS")
    complete = sorted(str(status.getPath().getParent()) for status in fs.globStatus(pattern) or [])
    return list({folder.rsplit("/", 1)[0]: folder for folder in complete}.values())


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a folder of several tables as complete, as Spark does for a single one."""
    fs, marker = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(marker).close()


def keep_newest(spark: SparkSession, written: list[str], count: int = 2) -> None:
    """Remove all but the last folders of ``written``, a list of folders that this run wrote."""
    while len(written) > count:
        remove_own_folder(spark, written.pop(0))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively.

    Callers pass only folders they wrote themselves earlier in the same run
    (superseded state), never a path that came from an argument or the data.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
