"""Paths of tables in any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a path, or None if nothing is there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place) if files.exists(place) else None


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``, or the folder ``<name>`` where that is missing."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return path if file_status(spark, path) else path.removesuffix(".parquet")
