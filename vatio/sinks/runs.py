"""Runs: tables written together under one folder, which readers see whole or not at all.

A run's marker is written after all its tables.  A folder without one, left by
a job that stopped, counts as absent; nothing is ever deleted or changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"


class RunFolders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, path: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def complete(self) -> list[str]:
        """Names of the complete runs, oldest first."""
        files, pattern = self._path(f"{self.root}/*/{MARKER}")
        return sorted(found.getPath().getParent().getName() for found in files.globStatus(pattern) or [])

    def newest(self) -> str | None:
        return max(self.complete(), default=None)

    def new_name(self) -> str:
        """A name that sorts after those of all complete runs."""
        last = self.newest()
        return f"{int(last.split('-')[0]) + 1 if last else 1:012d}-{uuid.uuid4().hex[:12]}"

    def table_path(self, run: str, table: str) -> str:
        return f"{self.root}/{run}/{table}"

    def write_table(self, run: str, table: str, rows: DataFrame) -> None:
        rows.write.mode("errorifexists").parquet(self.table_path(run, table))

    def finish(self, run: str) -> None:
        """Make a run visible; all of its tables must be written."""
        files, place = self._path(f"{self.root}/{run}/{MARKER}")
        files.create(place, False).close()

    def write(self, tables: dict[str, DataFrame]) -> str:
        """Write all tables as one new run."""
        run = self.new_name()
        for name, rows in tables.items():
            self.write_table(run, name, rows)
        self.finish(run)
        return run

    def read(self, run: str, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.table_path(run, table))
