"""Small file-system checks through the session's Hadoop configuration.

Used by jobs that must know whether a committed output already exists
(``_SUCCESS`` marker) and to remove staging folders they created themselves.
Works for any filesystem Spark can write to (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
