"""Readers for the message log and the context store."""

from vatio.sources.log import (read_message_log, read_log_stream, read_kafka_log,
                               read_kafka_stream)
from vatio.sources.store import read_table, StoreTables

__all__ = ["read_message_log", "read_log_stream", "read_kafka_log", "read_kafka_stream",
           "read_table", "StoreTables"]
