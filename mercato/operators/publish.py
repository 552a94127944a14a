"""Atomic replacement of warehouse tables on plain file storage.

A table ``{root}/{layer}/{name}`` is a folder of versions ``v={version}``.
A build writes a new version beside the old ones; Spark's job commit writes
the ``_SUCCESS`` marker only after every task's files are in place, so a
version is either complete or ignored.  Readers take the newest complete
version.  A build stopped part-way therefore leaves each table at its old or
its new contents, and rerunning the build simply writes another version.
Old versions are left for a retention job; nothing here deletes data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercato.session import checkpoint_root

COMPRESSION = "zstd"  # ids are most of a table, and Parquet's default leaves them at full length

_MARKER = "_SUCCESS"
_PREFIX = "v="
_STAGING = "_staging-"


def warehouse_root(spark: SparkSession) -> str:
    """Where the warehouse tables live: ``mercato.warehouse.dir`` if set, else
    a ``warehouse`` folder below the session's checkpoint root."""
    root = spark.conf.get("mercato.warehouse.dir", None)
    return (root or f"{checkpoint_root(spark)}/warehouse").rstrip("/")


def new_version() -> str:
    """A version name that sorts by creation time and never repeats."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none for a file or where nothing is."""
    p, fs = _fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the table's complete versions, oldest first."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)
            if fs.exists(marker):
                out.append(name)
    return sorted(out)


def stage(df: DataFrame, root: str, layer: str, name: str, version: str) -> str:
    """Write ``df`` to a staging folder of ``{layer}/{name}`` that readers ignore."""
    spark = df.sparkSession
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    staging = f"{table_path(root, layer, name)}/{_STAGING}{version}"
    df.write.mode("errorifexists").parquet(staging, compression=COMPRESSION)
    return staging


def commit(spark: SparkSession, staging: str) -> str:
    """Turn a staged folder into a version readers see (one rename); return its path."""
    base, leaf = staging.rsplit("/", 1)
    target = f"{base}/{_PREFIX}{leaf[len(_STAGING):]}"
    src, fs = _fs(spark, staging)
    if not fs.rename(src, _fs(spark, target)[0]):
        raise OSError(f"could not move {staging} to {target}")
    return target


def publish(df: DataFrame, root: str, layer: str, name: str,
            version: str | None = None,
            check: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as a new complete version of ``{layer}/{name}``; return its path.

    With ``check``, the rows are first staged; ``check`` runs on the staged
    table (read back from storage, so the rows are computed once) and may
    raise to stop the build; only then is the staged folder committed.
    """
    spark = df.sparkSession
    version = version or new_version()
    if check is None:
        spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        target = f"{table_path(root, layer, name)}/{_PREFIX}{version}"
        df.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
        return target
    staging = stage(df, root, layer, name, version)
    check(spark.read.parquet(staging))
    return commit(spark, staging)


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """The newest complete version of ``{layer}/{name}``."""
    path = table_path(root, layer, name)
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of {layer}.{name} under {root}")
    return spark.read.parquet(f"{path}/{versions[-1]}")
