"""Context tables that grow by configuration messages, one commit per message.

A load writes the rows of many messages at once, each with the key of its
message, and then the log.  A row belongs to the tables only if the log of the
same run names its message, so a log row commits its message in all tables at
the same moment.  The log is written in slices of whole messages, in order; a
stopped load resumes after the last one logged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.operators import config as C
from vatio.operators.ids import assign_ids
from vatio.operators.merge import LOADED_TABLES, incremental_load
from vatio.schemas import STORE_SCHEMAS
from vatio.session import staged
from vatio.sinks.runs import RunFolders
from vatio.sources import StoreTables

KEY_SCHEMA = "topic string, partition int, offset bigint"
LOG_SCHEMA = (f"{KEY_SCHEMA}, timestamp timestamp, outcome string, commit_no bigint, "
              + ", ".join(f"n_{name} bigint" for name in LOADED_TABLES) + ", run string")


class ConfigLedger(StoreTables):
    """The tables of ``data_dir``, which never change, with the rows that committed messages add to them."""

    def __init__(self, spark: SparkSession, root: str, data_dir: str):
        super().__init__(spark, data_dir)
        self.rows = RunFolders(spark, f"{root}/rows")
        self.logs = RunFolders(spark, f"{root}/log")

    def log(self) -> DataFrame:
        """One row for each message loaded so far."""
        slices = [self.logs.table_path(run, "messages") for run in self.logs.complete()]
        return self.spark.read.schema(LOG_SCHEMA).parquet(*slices) if slices else self.spark.createDataFrame([], LOG_SCHEMA)

    def added(self, name: str) -> DataFrame:
        """The rows that committed messages added to a table."""
        schema = f"{STORE_SCHEMAS[name]}, {KEY_SCHEMA}, run string"
        runs = [self.rows.table_path(run, name) for run in self.rows.complete()]
        if not runs:
            return self.spark.createDataFrame([], schema)
        committed = self.log().where("outcome = 'committed'").select(*C.MSG_KEY, "run")
        return self.spark.read.schema(schema).parquet(*runs).join(committed, [*C.MSG_KEY, "run"], "left_semi")

    def table(self, name: str) -> DataFrame:
        stored = super().table(name)
        return stored.unionByName(self.added(name).select(*stored.columns)) if name in LOADED_TABLES else stored

    def load(self, log: DataFrame, messages_per_slice: int = 10_000) -> None:
        """Apply the valid messages of ``log`` that aren't logged yet, in log order."""
        known = self.log().select(*C.MSG_KEY)
        candidates = log.where(F.coalesce(C.config_candidate(F.col("value").cast("string")), F.lit(False)))
        messages = C.ConfigMessages(candidates.join(known, C.MSG_KEY, "left_anti"))
        valid = messages.per_msg.where("valid")
        if valid.isEmpty():
            return
        tables = incremental_load(self.spark, None, self, messages)
        run = self.rows.new_name()
        written = {}
        for name in LOADED_TABLES:
            columns = [c.split()[0] for c in STORE_SCHEMAS[name].split(", ")]
            self.rows.write_table(run, name, tables[f"{name}_rows"].select(*columns, *C.MSG_KEY, F.lit(run).alias("run")))
            written[name] = self.rows.read(run, name, f"{STORE_SCHEMAS[name]}, {KEY_SCHEMA}, run string")
        self.rows.finish(run)

        counted = [rows.groupBy(*C.MSG_KEY).agg(F.count("*").alias("n")).withColumn("name", F.lit(name)) for name, rows in written.items()]
        counts = reduce(DataFrame.unionByName, counted).groupBy(*C.MSG_KEY).agg(
            *[F.sum(F.when(F.col("name") == name, F.col("n"))).alias(f"n_{name}") for name in LOADED_TABLES])
        skipped = tables["skipped"].select(*C.MSG_KEY, F.lit(True).alias("skipped"))
        outcome = (F.when(~F.col("loadable"), "not_loadable").when(F.col("skipped"), "second_owner").otherwise("committed"))
        done = (valid.join(skipped, C.MSG_KEY, "left").join(counts, C.MSG_KEY, "left")
                .select(*C.MSG_KEY, "timestamp", outcome.alias("outcome"),
                        *[F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias(f"n_{name}") for name in LOADED_TABLES], F.lit(run).alias("run")))
        done = assign_ids(done, "place", C.MSG_ORDER)
        last = self.log().agg(F.max("commit_no").alias("start"))
        numbers = assign_ids(done.where("outcome = 'committed'").select(*C.MSG_KEY, "place"), "commit_no", ["place"], last)
        done = staged(done.join(numbers.drop("place"), C.MSG_KEY, "left"), "message-log")
        columns = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
        for first in range(0, done.count(), messages_per_slice):
            part = done.where((F.col("place") > first) & (F.col("place") <= first + messages_per_slice))
            self.logs.write({"messages": part.select(*columns)})
