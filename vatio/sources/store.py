"""The context store: eight tables, here as Parquet files named ``<prefix><table>``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vatio.schemas import STORE_SCHEMAS
from vatio.sources.paths import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet`` (or a folder of that name)."""
    return spark.read.parquet(table_path(spark, data_dir, name))


@dataclass
class StoreTables:
    """Lazy handles to the stored context tables (``ctx_`` prefixed by default)."""

    spark: SparkSession
    data_dir: str
    prefix: str = "ctx_"

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, f"{self.prefix}{name}")
        cols = [c.split()[0] for c in STORE_SCHEMAS[name].split(", ")]
        return df.select(*cols)

    @property
    def tariffs(self) -> DataFrame:
        return self.table("tariffs")

    @property
    def home(self) -> DataFrame:
        return self.table("home")

    @property
    def device(self) -> DataFrame:
        return self.table("device")

    @property
    def generator(self) -> DataFrame:
        return self.table("generator")

    @property
    def battery(self) -> DataFrame:
        return self.table("battery")

    @property
    def generator_shade(self) -> DataFrame:
        return self.table("generator_shade")

    @property
    def anomalies(self) -> DataFrame:
        return self.table("anomalies")

    @property
    def energy_bills(self) -> DataFrame:
        return self.table("energy_bills")
