"""Partitioned Parquet tables updated by micro-batches, idempotently.

A micro-batch rewrites only the partitions it touches: the new content of
those partitions is first staged under ``<stage>/batch=<id>`` (with a
completion marker), then swapped in with dynamic partition overwrite.  A
batch replayed after a failure finds its completed stage and only repeats the
swap, so the table never mixes a half-merged state into the next merge.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows that one task sorts and writes.
LOT_ROWS = 1_000_000
LOT = "lot"


class Lots:
    """Deals a batch's points out once, by month and home, for all steps that group by home, device, day or hour.

    A lot holds whole months of its homes: each day goes to few files, and a
    device's rows of a month are summed before they move.  A month has the more
    lots the more rows arrived for it, so a batch of a single day is spread too.
    """

    def __init__(self, spark: SparkSession, rows: int, days: int):
        months = days // 30 + 2
        tasks = max(rows / LOT_ROWS, 2 * spark.sparkContext.defaultParallelism)
        self.homes = math.ceil(tasks / months)
        self.tasks = months * self.homes

    def deal(self, rows: DataFrame, time: Column) -> DataFrame:
        month = F.coalesce(F.year(time) * 12 + F.month(time), F.lit(0))
        lot = month * self.homes + F.pmod(F.xxhash64("hogar"), F.lit(self.homes)).cast("int")
        return rows.withColumn(LOT, lot).repartitionById(self.tasks, F.col(LOT))


def lot_columns(points: DataFrame) -> list[str]:
    """The columns by which ``points`` are already dealt out, if they are."""
    return [c for c in points.columns if c == LOT]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system, so shared stores (HDFS, object stores) work."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def exists(path: str, spark: SparkSession | None = None) -> bool:
    """Whether a table folder holds data (any non-hidden entry)."""
    spark = spark or SparkSession.getActiveSession()
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith((".", "_")) for s in fs.listStatus(p))


def with_markers(rows: DataFrame, part_col: str, touched: list) -> DataFrame:
    """``rows`` and, for each touched partition, a row that is null but for the partition.

    Dynamic overwrite leaves a partition without new rows as it was; the
    marker makes it replace one whose rows are all gone.  ``live`` drops them.
    """
    kind = dict(rows.dtypes)[part_col]
    marks = rows.sparkSession.createDataFrame([(v,) for v in touched], f"{part_col} {kind}")
    return rows.unionByName(marks.select(*[F.col(c) if c == part_col else F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                           for c in rows.columns]))


def live(table: DataFrame, part_col: str) -> DataFrame:
    """The table's rows without the markers of emptied partitions."""
    return table.dropna("all", subset=[c for c in table.columns if c != part_col])


def read_partitions(spark: SparkSession, path: str, part_col: str, values: list, schema) -> DataFrame:
    """Rows of the given partitions (partition pruning on ``part_col``), or an empty frame."""
    if not values or not exists(path):
        return spark.createDataFrame([], schema)
    return live(spark.read.schema(schema).parquet(path).where(F.col(part_col).isin(values)), part_col)


def stage_and_swap(spark: SparkSession, rows: DataFrame, table: str, part_col: str, stage_root: str,
                   batch_id: int) -> None:
    """Replace the partitions present in ``rows`` with ``rows``, via a staged copy."""
    stage = os.path.join(stage_root, f"batch={batch_id}")
    if not path_exists(spark, os.path.join(stage, "_SUCCESS")):
        # Only a static overwrite leaves the completion marker in the folder.
        (rows.hint("rebalance", part_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(part_col).parquet(stage))
    staged = spark.read.schema(rows.schema).parquet(stage)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(table))


def overwrite_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write a batch's rows under ``batch_id=<id>``; a replay overwrites the same folder."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table))


def overwrite_partitions(rows: DataFrame, table: str, part_col: str, dealt: bool = False) -> None:
    """Replace the partitions present in ``rows``, for content computed from other tables only.

    Rewriting the same content again is harmless, so no staging is needed.
    Rows that are ``dealt`` out by lots are written where they are.
    """
    rows = rows if dealt else rows.hint("rebalance", part_col)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(table))
