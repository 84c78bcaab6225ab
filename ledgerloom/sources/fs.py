"""Folder checks through the cluster's Hadoop file system (local, HDFS or object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def absolute(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and every folder above it."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder; one that exists stays."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)
