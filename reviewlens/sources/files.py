"""What lies in storage, by any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _at(spark, path)
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _at(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a glob pattern, in order."""
    fs, hadoop_path = _at(spark, pattern)
    return sorted(found.getPath().toString() for found in fs.globStatus(hadoop_path) or ())
