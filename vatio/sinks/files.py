"""File sinks of the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_point_table(points: DataFrame, path: str) -> None:
    """Write points partitioned by UTC date, replacing only the dates present in ``points``.

    Dynamic partition overwrite leaves every other date of the table as it
    is, so a repair backfill of a few days rewrites only those days.  Spark
    sizes the writing tasks by their data: a large day is split among many.
    """
    (points.withColumn("date", F.to_date("time")).hint("rebalance", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def write_rejects(rejects: DataFrame, path: str) -> None:
    """The reject table written alongside a backfill (one folder per log partition)."""
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("partition").parquet(path))


def write_line_protocol(lines: DataFrame, path: str) -> None:
    """Line-protocol text files for bulk loading, one line per point."""
    lines.select("line").write.mode("overwrite").text(path)


def write_quarantine(rows: DataFrame, path: str, run_id: str) -> None:
    """Append quarantined rows under ``run=<run_id>``; a rerun of the same run replaces its folder."""
    (rows.withColumn("run", F.lit(run_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(path))
