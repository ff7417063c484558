"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work for every scheme the cluster supports (local, HDFS, object stores),
so jobs never touch a machine-local path directly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return sorted(str(status.getPath().toString()) for status in found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it exists)."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
