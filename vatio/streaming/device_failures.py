"""Devices that fall silent while their home still reports.

The telemetry job keeps one row for each device and day, with its first and
last point.  Silences are judged on that small table whenever it is read: a
device needs no new reading to be found silent, and a late one that fills the
gap takes the failure back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.operators.anomalies import describe
from vatio.operators.ids import assign_ids
from vatio.streaming.tables import lot_columns, overwrite_partitions

DEFAULT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_SILENCE = dt.timedelta(days=30)
SERIES = ["hogar", "id_disp"]
DAYS_SCHEMA = "hogar string, id_disp string, first timestamp, last timestamp, date date"


def device_days(points: DataFrame) -> DataFrame:
    """First and last point time of each device and UTC day."""
    return (points.groupBy(*SERIES, F.to_date("time").alias("date"), *lot_columns(points))
            .agg(F.min("time").alias("first"), F.max("time").alias("last")).select("hogar", "id_disp", "first", "last", "date"))


def device_failures(days: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, silence: dt.timedelta = DEFAULT_SILENCE) -> DataFrame:
    """(hogar, id_disp, last_point_time, timestamp): silences of at least ``silence`` that began with ``last_point_time``.

    The home must have a point in the second half of the silence.  Times after
    ``as_of`` are ignored, so ``as_of`` must lie at the end of a day; the
    silence must be two days or longer.
    """
    if silence < dt.timedelta(days=2) or as_of.astimezone(dt.timezone.utc).time() != dt.time(0):
        raise ValueError("the silence must last two days or longer, and as_of must be midnight UTC")
    # A day that begins at as_of has at most one point time that counts: midnight itself.
    end = F.lit(as_of)
    known = days.where(F.col("first") <= end).withColumn("last", F.when(F.col("last") <= end, F.col("last")).otherwise(F.col("first")))
    length = F.make_dt_interval(secs=F.lit(silence.total_seconds()))
    half = F.make_dt_interval(secs=F.lit(silence.total_seconds() / 2))
    following = F.lead("first").over(Window.partitionBy(*SERIES).orderBy("first"))
    half_over, over = F.col("last_point_time") + half, F.col("last_point_time") + length
    silent = (known.select(*SERIES, F.col("last").alias("last_point_time"), following.alias("following"))
              .where((over <= end) & (F.col("following").isNull() | (F.col("following") > over))))
    # The device itself has no point in its silence, so any point of the home is another device's.
    homes = known.groupBy("hogar", "date").agg(F.min("first").alias("home_first"), F.max("last").alias("home_last"))
    # A silence is looked up once for each day of its second half.  Its other times follow from its start, so only that is copied.
    looked = silent.select(*SERIES, "last_point_time", F.explode(F.sequence(F.to_date(half_over), F.to_date(over))).alias("date"))
    heard = looked.join(homes, ["hogar", "date"]).where((F.col("home_last") > half_over) & (F.col("home_first") <= over))
    return heard.select(*SERIES, "last_point_time").distinct().withColumn("timestamp", over)


def failure_anomalies(failures: DataFrame, device: DataFrame, stored_anomalies: DataFrame, severity: int = 3) -> DataFrame:
    """Failures as open anomaly records, numbered after the stored ones; ``device_id`` is kept if the home owns the device."""
    owned = device.select(F.col("device_id").alias("id_disp"), F.col("home_id").alias("hogar")).distinct().withColumn("owned", F.lit(True))
    kind, level = F.lit("device_failure"), F.lit(severity)
    rows = failures.join(owned, SERIES, "left").select(
        F.col("hogar").alias("home_id"), F.col("id_disp").alias("reading_device"), F.when(F.col("owned"), F.col("id_disp")).alias("device_id"),
        "last_point_time", "timestamp", kind.alias("anomaly_type"), describe(kind, level).alias("description"), level.alias("severity"),
        F.lit(False).alias("resolved"))
    start = stored_anomalies.agg(F.max("anomaly_id").alias("start"))
    return assign_ids(rows, "anomaly_id", ["timestamp", "home_id", "reading_device"], start).select("anomaly_id", *rows.columns)


def renewed_anomalies(stored: DataFrame, earlier: DataFrame, current: DataFrame) -> DataFrame:
    """The stored anomaly table after a new judgement: failures that no longer hold go, new ones come, all other rows stay.

    ``earlier`` are the failures that the last judgement appended, ``current`` those of the new one.
    """
    key = ["home_id", "reading_device", "timestamp"]
    withdrawn = earlier.join(current, key, "left_anti").select("anomaly_id")
    added = current.join(earlier, key, "left_anti").select(*stored.columns)
    return stored.join(withdrawn, "anomaly_id", "left_anti").unionByName(added)


class DeviceDays:
    """The table of device days, which the telemetry job updates with each micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "device_days")

    def update(self, old: DataFrame, new: DataFrame, merged: DataFrame, dates: list, batch_id: int) -> None:
        # Points are replaced but never vanish, so a day's content follows from its points alone.
        overwrite_partitions(device_days(merged), self.path, "date", dealt=bool(lot_columns(merged)))

    def read(self) -> DataFrame:
        return self.spark.read.schema(DAYS_SCHEMA).parquet(self.path)
