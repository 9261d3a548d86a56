"""Shared inputs of the jobs: the log, its readings, the point set and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.operators import points as P
from vatio.operators.telemetry import enriched_readings, readings_with_log
from vatio.schemas import POINT_COLUMNS
from vatio.sources import StoreTables, read_message_log


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_log(spark, data_dir)


def store(spark: SparkSession, data_dir: str) -> StoreTables:
    return StoreTables(spark, data_dir)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched readings with the published reading columns only."""
    return enriched_readings(log(spark, data_dir))


def log_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched readings that keep the log timestamp, topic and raw value."""
    return readings_with_log(log(spark, data_dir))


def points_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point set (one latest point per key) with its ``log_*`` order columns."""
    return P.point_rows(log_readings(spark, data_dir))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point set as the point store holds it."""
    return points_with_order(spark, data_dir).select(*POINT_COLUMNS)
