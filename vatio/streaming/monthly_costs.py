"""Each priced home's energy cost per month, kept up to date by signed changes.

A micro-batch adds the energy of its new points and, for a corrected reading,
the difference to the value it replaces.  So a batch reads the running sums of
the months it touches, but none of their earlier points.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.operators.billing import classify_points
from vatio.operators.points import LOG_ORDER, POINT_KEY
from vatio.streaming.tables import read_partitions, stage_and_swap

SUMS_SCHEMA = "home_id string, consumption_kwh double, generation_kwh double, last_point_time timestamp, month date"


def energy_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(home_id, id_disp, month, change, last_point_time): what ``new`` point versions change in each device's energy.

    ``old`` holds earlier versions, perhaps several of one point; the one latest in the log counts.
    """
    rank = F.struct(*[f"log_{c}" for c in LOG_ORDER])
    stored = old.groupBy(*POINT_KEY).agg(F.max_by("energy_abs_kwh", rank).alias("before"), F.max(rank).alias("before_rank"))
    change = F.when(F.col("before_rank").isNull(), F.col("energy_abs_kwh")).when(
        F.col("rank") > F.col("before_rank"), F.col("energy_abs_kwh") - F.col("before")).otherwise(F.lit(0.0))
    points = (new.select(*POINT_KEY, "energy_abs_kwh", rank.alias("rank")).join(stored, POINT_KEY, "left")
              .withColumn("change", change))
    return (points.groupBy(F.col("hogar").alias("home_id"), "id_disp", F.trunc("time", "month").alias("month"))
            .agg(F.sum("change").alias("change"), F.max("time").alias("last_point_time")))


def monthly_costs(sums: DataFrame, prices: DataFrame, generator_flags: DataFrame) -> DataFrame:
    """Import and cost to date of each priced home and month.  Generation counts only for homes that own a generator."""
    priced = prices.where("status = 'ok'").select("home_id", "price_per_kwh")
    owners = generator_flags.where("has_generator").select("home_id", F.lit(True).alias("owner"))
    generation = F.when(F.col("owner"), F.col("generation_kwh")).otherwise(F.lit(0.0))
    return (sums.join(priced, "home_id").join(owners, "home_id", "left").withColumn("generation_kwh", generation)
            .withColumn("import_kwh", F.greatest(F.col("consumption_kwh") - F.col("generation_kwh"), F.lit(0.0)))
            .select("home_id", "month", "consumption_kwh", "generation_kwh", "import_kwh",
                    (F.col("import_kwh") * F.col("price_per_kwh")).alias("cost_to_date"), "last_point_time"))


class MonthlySums:
    """The table of metered sums by home and month, which the telemetry job updates with each micro-batch."""

    def __init__(self, spark: SparkSession, root: str, device: DataFrame, generator: DataFrame):
        self.spark = spark
        self.path = os.path.join(root, "monthly_energy")
        self.stage = os.path.join(root, "_stage", "monthly_energy")
        self.device = device
        self.generator = generator

    def update(self, old: DataFrame, new: DataFrame, merged: DataFrame, dates: list, batch_id: int) -> None:
        months = sorted({day.replace(day=1) for day in dates})
        classed = classify_points(energy_changes(old, new), self.device, self.generator)
        share = lambda cls: F.when(F.col("cls") == cls, F.col("change")).otherwise(F.lit(0.0))
        changes = classed.select("home_id", share("consumption").alias("consumption_kwh"), share("generation").alias("generation_kwh"),
                                 "last_point_time", "month")
        sums = (read_partitions(self.spark, self.path, "month", months, SUMS_SCHEMA).unionByName(changes).groupBy("home_id", "month")
                .agg(F.sum("consumption_kwh").alias("consumption_kwh"), F.sum("generation_kwh").alias("generation_kwh"),
                     F.max("last_point_time").alias("last_point_time")))
        # A replayed batch finds its staged sums and doesn't add its changes again.
        stage_and_swap(self.spark, sums, self.path, "month", self.stage, batch_id)

    def read(self) -> DataFrame:
        return self.spark.read.schema(SUMS_SCHEMA).parquet(self.path)
