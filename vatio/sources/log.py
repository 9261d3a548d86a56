"""The message log: Kafka in production, a Parquet copy of it offline.

Both readers keep ``partition``, ``offset`` and ``timestamp`` next to the raw
``value``: ordering rules (first configuration, latest reading) and
de-duplication of re-landed rows depend on them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vatio.schemas import LOG_SCHEMA
from vatio.sources.paths import file_status, table_path

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def spread_if_undersplit(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster runs tasks at once.

    JSON parsing is the costliest step of every telemetry job.  A log held in
    a few large row groups would be parsed by a few tasks; a large log
    (thousands of files) already has many splits and is left as it is, so
    this adds a shuffle only where the input is small.
    """
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_message_log(spark: SparkSession, data_dir: str, name: str = "energy_log") -> DataFrame:
    """Bounded scan of a log stored as Parquet with the Kafka source's columns."""
    return spread_if_undersplit(spark.read.schema(LOG_SCHEMA).parquet(table_path(spark, data_dir, name)))


def read_log_stream(spark: SparkSession, data_dir: str, name: str = "energy_log",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The same log as a file stream, read from the earliest file onwards."""
    path = table_path(spark, data_dir, name)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_status(spark, path).isFile():
        # A single file: watch its folder, limited to that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _kafka_options(servers: str, topic: str, prefix: str, group_id: str) -> dict:
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": f"{prefix}{topic}",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "kafka.group.id": group_id,
    }


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, prefix: str = "",
                      group_id: str = "spark-energy-consumer",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``prefix + topic`` from the earliest offset, tolerating lost offsets."""
    reader = spark.readStream.format("kafka").options(**_kafka_options(servers, topic, prefix, group_id))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*LOG_COLUMNS)


def read_kafka_log(spark: SparkSession, servers: str, topic: str, prefix: str = "",
                   group_id: str = "spark-energy-context",
                   ending_offsets: str = "latest") -> DataFrame:
    """Bounded read of the topic from the start, e.g. to look for configuration documents."""
    opts = _kafka_options(servers, topic, prefix, group_id)
    opts["endingOffsets"] = ending_offsets
    return spark.read.format("kafka").options(**opts).load().select(*LOG_COLUMNS)
