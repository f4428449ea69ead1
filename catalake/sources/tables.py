"""Parquet datasets addressed as ``<root>/<name>.parquet``, plus a Hadoop-filesystem inventory.

A dataset may be a single Parquet file or a folder of part files; Spark reads both. Paths go
through Hadoop's FileSystem API, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Spark takes these in a path for a pattern unless they are escaped.
_PATTERN_SIGNS = re.compile(r"[\[\]{}*?\\]")


class MissingDatasets(FileNotFoundError):
    """Raised when required datasets are absent; names every one of them."""


def dataset_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet``; a name holding a path separator is rejected."""
    if "/" in name or "\\" in name or name in ("", ".", ".."):
        raise ValueError(f"unsafe dataset name {name!r}: it must not contain a path separator")
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; a missing dataset fails naming it."""
    path = dataset_path(root, name)
    if not path_exists(spark, path):
        raise MissingDatasets(f"dataset {name!r} not found at {path}")
    folder, _, file = path.rpartition("/")
    return spark.read.parquet(f"{folder}/{escaped(file)}")


def escaped(path: str) -> str:
    """The path with signs escaped that Spark's readers would take for a pattern."""
    return _PATTERN_SIGNS.sub(r"\\\g<0>", path)


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as ``<root>/<name>.parquet``, replacing any older dataset of that name.

    The write overwrites rather than appends, so a rerun never doubles rows, and a table with no
    rows still gets a footer-only part file that keeps its schema. Returns the path written.
    """
    path = dataset_path(root, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name, replacing an older one."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` (a missing parent is simply absent)."""
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def data_bytes(spark: SparkSession, path: str) -> int | None:
    """Sum of the byte sizes of the data files at ``path``; ``None`` when nothing exists there.

    A single file counts itself, even at zero bytes. In a folder, files whose name starts with
    ``_`` or ``.`` (commit markers and checksums) are not data and are skipped; sub-folders are
    walked, whatever their names.
    """
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    if not status.isDirectory():
        return int(status.getLen())
    total = 0
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        f = it.next()
        name = f.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        total += int(f.getLen())
    return total


def holds_data(spark: SparkSession, path: str) -> bool | None:
    """Whether any data file at ``path`` has bytes; ``None`` when nothing exists there.

    The same files count as in :func:`data_bytes`, but the search ends at the first one with bytes, so
    a dataset of many thousand files takes no longer than a small one.
    """
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return None
    if not fs.getFileStatus(hpath).isDirectory():
        return fs.getFileStatus(hpath).getLen() > 0
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        f = files.next()
        if f.getLen() > 0 and not f.getPath().getName().startswith(("_", ".")):
            return True
    return False


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what lies directly in ``folder``; none if it doesn't exist."""
    fs, hpath = _jvm_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small text file."""
    fs, hpath = _jvm_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file that readers find complete or not at all."""
    fs, hpath = _jvm_path(spark, path)
    _, draft = _jvm_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        fs.delete(draft, False)
        raise FileExistsError(f"{path} was written by someone else")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in this run; one that was never written is fine."""
    fs, hpath = _jvm_path(spark, folder)
    fs.delete(hpath, True)


INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("root", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exists", T.BooleanType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def dataset_inventory(spark: SparkSession, manifest: Iterable[tuple[str, str]]) -> DataFrame:
    """For each ``(root, name)``: whether ``<root>/<name>.parquet`` exists and its data bytes.

    Only file-system metadata is read, never file contents; a missing root makes all its names
    absent instead of raising. The manifest lists datasets, so it is small by construction.
    """
    rows = []
    for root, name in manifest:
        size = data_bytes(spark, dataset_path(root, name))
        rows.append((root, name, size is not None, size))
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def require_datasets(spark: SparkSession, root: str, names: Sequence[str]) -> None:
    """Raise :class:`MissingDatasets` naming every dataset of ``names`` absent under ``root``."""
    absent = [n for n in names if not path_exists(spark, dataset_path(root, n))]
    if absent:
        raise MissingDatasets(f"missing required datasets under {root}: {', '.join(absent)}")


def shared_scratch_root(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the cluster's shared ``spark.checkpoint.dir``.

    The setting is read from the session. When it is unset and Spark runs in local mode, a fresh
    local folder is made and set as the checkpoint folder; on a cluster an unset setting is an
    error, because executors could not see a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = base.get() if base.isDefined() else None
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for scratch output")
        base = tempfile.mkdtemp(prefix="catalake-")
        spark.sparkContext.setCheckpointDir(base)
    folder = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    fs, hpath = _jvm_path(spark, folder)
    fs.mkdirs(hpath)
    return folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as written to and read from a new folder under ``spark.checkpoint.dir``.

    That computes it once, keeps results like partition numbers as they are, and cuts its lineage: a
    lost executor costs only work done since.
    """
    path = f"{shared_scratch_root(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes what a query shuffled from disk as soon as the query has ended.

    Otherwise that stays until the driver collects its garbage, so jobs of many large steps pile it up.
    Each DataFrame should be run once inside: a second run would have to shuffle again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def local_path(path: str) -> str:
    """Local file-system form of a ``file:`` URI or plain path (for libraries that need one)."""
    if path.startswith("file://"):
        path = path[len("file://"):]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return os.path.normpath(path)
