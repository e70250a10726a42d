"""File-system helpers through Hadoop's FileSystem API.

They work for every scheme the cluster can read (local, HDFS, object
stores), unlike Python's ``os`` module, which only sees the driver's disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``, or leave the one that is there."""
    fs, hpath = _fs_and_path(spark, path)
    fs.createNewFile(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as UTF-8 into the file ``path``; an existing one is refused."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode()))
    out.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move ``source`` to ``target`` in one step (atomic on HDFS and local disks)."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    return bool(fs.rename(src, dst))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself in the same run (staging)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def signature(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """(modification time, total bytes, file count) of ``path``; None if absent.

    Changes when files are added, removed or rewritten, so it can tell whether
    a table checked before is still the same data.
    """
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    summary = fs.getContentSummary(hpath)
    return (int(status.getModificationTime()), int(summary.getLength()), int(summary.getFileCount()))
