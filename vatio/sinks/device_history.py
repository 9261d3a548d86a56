"""The stored history of device configurations, extended by the messages of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.operators import config as C
from vatio.operators.merge import device_declarations, device_versions
from vatio.session import staged
from vatio.sinks.runs import RunFolders

MESSAGES = "topic string, partition int, offset bigint"
DECLARATIONS = ("device_id string, timestamp timestamp, partition int, offset bigint, home_id string, device_type string, max_power double")
VERSIONS = ("device_id string, version int, home_id string, device_type string, max_power double, valid_from timestamp, "
            "valid_to timestamp, is_current boolean")


class DeviceHistory:
    """Each run stores the messages it read, what they declare, and all versions known by then."""

    def __init__(self, spark: SparkSession, root: str):
        self.runs = RunFolders(spark, root)
        self.spark = spark

    def _all_runs(self, table: str, schema: str) -> DataFrame:
        paths = [self.runs.table_path(run, table) for run in self.runs.complete()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def versions(self) -> DataFrame:
        """Validity intervals of every device's configuration, as of the last run."""
        run = self.runs.newest()
        return self.runs.read(run, "versions", VERSIONS) if run else self.spark.createDataFrame([], VERSIONS)

    def extend(self, log: DataFrame) -> None:
        """Add the configuration messages of ``log`` that no earlier run has read.

        Only devices that these messages name get new intervals.  A message
        that arrives late takes its place in the order of the log.
        """
        candidates = log.where(F.coalesce(C.config_candidate(F.col("value").cast("string")), F.lit(False)))
        messages = C.ConfigMessages(candidates.join(self._all_runs("messages", MESSAGES), C.MSG_KEY, "left_anti"))
        if messages.per_msg.isEmpty():
            return
        new = staged(device_declarations(messages), "declarations")
        touched = new.select("device_id").distinct()
        declared = self._all_runs("declarations", DECLARATIONS).join(touched, "device_id", "left_semi").unionByName(new)
        versions = self.versions().join(touched, "device_id", "left_anti").unionByName(device_versions(declared))
        self.runs.write({"messages": messages.per_msg.select(*C.MSG_KEY), "declarations": new, "versions": versions})
