"""Delivery of points to an external time-series store, from many tasks at once.

Each task sends its points in batches through a receiver.  A receiver has one
method, ``send(key, points)``: it takes a ``pyarrow.RecordBatch``, returns the
points it refuses for good as ``{row: error}``, and raises ``PassingFault`` if
the whole batch may be sent again.  Sending a point twice must be harmless,
since Spark repeats the batches of a lost task.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatio.operators.points import POINT_KEY
from vatio.schemas import POINT_COLUMNS


class PassingFault(Exception):
    """The receiver can't take the batch now; it may later."""


class Receiver(Protocol):
    def send(self, key: str, points: pa.RecordBatch) -> dict[int, str]: ...


class FileReceiver:
    """Stands in for a time-series store and keeps accepted points in Parquet files.

    It turns away the first attempt at every batch, and refuses points whose
    time in nanoseconds since 1970 doesn't fit 64 bits.  ``root`` must be a
    folder that all executors share.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.run = time.time_ns()
        self.tried: set[str] = set()
        files, folder = self._place()
        files.create_dir(folder, recursive=True)

    def _place(self) -> tuple[fs.FileSystem, str]:
        """The file system and path of ``root``, which may be a URI."""
        return (fs.LocalFileSystem(), self.root) if self.root.startswith("/") else fs.FileSystem.from_uri(self.root)

    def send(self, key: str, points: pa.RecordBatch) -> dict[int, str]:
        if key not in self.tried:
            self.tried.add(key)
            raise PassingFault("busy")
        micros = points.column("time").cast(pa.int64())
        limit = (2**63 - 1) // 1000
        fits = pc.and_(pc.greater_equal(micros, -limit), pc.less_equal(micros, limit))
        kept = pa.Table.from_batches([points]).filter(fits)
        if kept.num_rows:
            files, folder = self._place()
            files.create_dir(f"{folder}/run={self.run}", recursive=True)
            # The name follows from the content: a batch sent again replaces its own file.
            pq.write_table(kept, f"{folder}/run={self.run}/{key}.parquet", filesystem=files)
        return {row: "time out of range" for row, ok in enumerate(fits.to_pylist()) if not ok}

    def points(self, spark: SparkSession) -> DataFrame:
        """What the store holds: of points sent in several runs, the latest version."""
        kinds = {"time": "timestamp", "has_measurements": "int", "low_voltage_flag": "int", "high_power_flag": "int"}
        text = {"measurement", "hogar", "tipo_disp", "id_disp"}
        schema = ", ".join(f"{c} {kinds.get(c, 'string' if c in text else 'double')}" for c in POINT_COLUMNS)
        held = spark.read.schema(f"{schema}, run bigint").parquet(self.root)
        rest = [c for c in POINT_COLUMNS if c not in POINT_KEY]
        return held.groupBy(*POINT_KEY).agg(F.max_by(F.struct(*rest), "run").alias("p")).select(*POINT_KEY, "p.*").select(*POINT_COLUMNS)


def _batch_key(points: pa.RecordBatch) -> str:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, points.schema) as stream:
        stream.write_batch(points)
    return hashlib.sha256(sink.getvalue()).hexdigest()


def deliver(points: DataFrame, receiver: Receiver, failures: str, batch_size: int = 5000, attempts: int = 5,
            wait_seconds: float = 0.1) -> DataFrame:
    """Send all points and return those that didn't arrive, each with its ``outcome`` and ``error``.

    'refused' points were turned away for good; the rest of their batch
    arrives.  'undelivered' ones belong to a batch that still failed after
    ``attempts`` tries, with doubling waits between them; they can be passed
    to ``deliver`` again.  Both are also added to the table at ``failures``.
    """
    def attempt(batch: pa.RecordBatch) -> tuple[str, dict[int, str]]:
        key = _batch_key(batch)
        for n in range(attempts):
            try:
                return "refused", receiver.send(key, batch)
            except PassingFault as fault:
                error = str(fault)
                if n + 1 < attempts:
                    time.sleep(wait_seconds * 2**n)
        return "undelivered", dict.fromkeys(range(batch.num_rows), error)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, batch_size):
                batch = whole.slice(first, batch_size)
                outcome, errors = attempt(batch)
                if errors:
                    lost = batch.take(pa.array(list(errors), pa.int64()))
                    yield pa.RecordBatch.from_arrays([*lost.columns, pa.array([outcome] * len(errors)), pa.array(list(errors.values()))],
                                                     [*lost.schema.names, "outcome", "error"])

    rows = points.select(*POINT_COLUMNS)
    schema = T.StructType([*rows.schema.fields, T.StructField("outcome", T.StringType()), T.StructField("error", T.StringType())])
    run = uuid.uuid4().hex
    rows.mapInArrow(send, schema).write.parquet(f"{failures.rstrip('/')}/run={run}")
    return points.sparkSession.read.schema(schema).parquet(f"{failures.rstrip('/')}/run={run}")
