"""The incremental context load on the log read as a stream.

Each micro-batch's configuration candidates are classified and its loadable
messages applied, in log order, to the versioned context store with
insert-if-absent; the batch's inserts are one commit that records the batch
id.  A batch replayed after a failure finds its id already committed and is
skipped, so a restart from the checkpoint neither loses nor repeats inserts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.operators import config as C
from vatio.operators.merge import incremental_load
from vatio.sinks import files
from vatio.sinks.context_store import ContextStore
from vatio.sources import StoreTables


class _StoreView(StoreTables):
    def __init__(self, store: ContextStore):
        super().__init__(store.spark, "")
        self._store = store

    def table(self, name: str) -> DataFrame:
        return self._store.table(name)


class ContextJob:
    def __init__(self, spark: SparkSession, store: ContextStore, root: str):
        self.spark = spark
        self.store = store
        self.skipped = os.path.join(root, "skipped_messages")
        self.checkpoint = os.path.join(root, "_checkpoint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last = self.store.last_source()
        if last is not None and int(last) >= batch_id:
            return
        candidates = batch.where(F.coalesce(C.config_candidate(F.col("value").cast("string")), F.lit(False)))
        if candidates.isEmpty():
            return
        self.store.provision()
        if self.store.table("tariffs").limit(1).count() == 0:
            # A fresh store gets the seed tariffs before any home is loaded.
            self.store.commit({"tariffs": C.seed_tariffs(self.spark)}, source=str(batch_id - 1))
        out = incremental_load(self.spark, candidates, _StoreView(self.store))
        files.write_quarantine(out["skipped"], self.skipped, f"batch-{batch_id}")
        changes = {name: out[name] for name in ("device", "generator", "battery", "generator_shade")}
        changes["home"] = out["home"].drop("source_partition", "source_offset")
        self.store.commit(changes, source=str(batch_id))

    def start(self, stream: DataFrame, available_now: bool = True):
        writer = (stream.writeStream.foreachBatch(self.process).outputMode("append")
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
