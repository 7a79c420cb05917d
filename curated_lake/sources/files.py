"""File-system checks through the session's Hadoop file system.

`os.path` sees only the machine running the Spark driver; these calls ask the same file
system that executors read from, so they work for HDFS, object stores and local paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists; glob patterns match if any file matches."""
    fs, hpath = _fs_and_path(spark, path)
    if any(ch in path for ch in "*?[{"):
        matches = fs.globStatus(hpath)
        return matches is not None and len(matches) > 0
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside a path; empty when the path is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Sizes of all files inside a path by their place below it; empty when the path is absent."""
    fs, hpath = _fs_and_path(spark, path)
    found = {}
    if fs.exists(hpath):
        root, files = fs.makeQualified(hpath).toString().rstrip("/") + "/", fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            found[status.getPath().toString().removeprefix(root)] = status.getLen()
    return found


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a place that does not exist yet, making its parent."""
    fs, new = _fs_and_path(spark, target)
    old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise FileExistsError(f"{source} cannot be moved to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is either whole or not there; an existing one is an error."""
    temporary = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    fs, hpath = _fs_and_path(spark, temporary)
    stream = fs.create(hpath, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    move(spark, temporary, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
