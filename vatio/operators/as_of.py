"""Points joined to the device configuration in force at their time.

Versions are laid out over weeks, so the join has equal keys (device, week) and
meets only the versions of that week.  A busy device spreads over its weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 7


def _period(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / (PERIOD_DAYS * 86400))


def with_config_in_force(points: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``config_version``, ``config_home_id``, ``config_device_type`` and ``config_max_power`` to the points.

    A version holds from ``valid_from`` up to, but not including, ``valid_to``;
    null has no end.  The four columns are null where no version of the
    device holds.
    """
    # After the last change nothing differs any more, so all later weeks count as that one.
    last = versions.agg(F.max(_period(F.col("valid_from")))).first()[0] or 0
    version = F.struct("valid_from", "valid_to", "version", "home_id", "device_type", "max_power")
    until = F.least(F.coalesce(_period(F.col("valid_to")), F.lit(last)), F.lit(last))
    weekly = (versions.where("valid_to is null or valid_to > valid_from")
              .select(F.col("device_id").alias("_device"), version.alias("v"), F.explode(F.sequence(_period(F.col("valid_from")), until)).alias("_period"))
              .groupBy("_device", "_period").agg(F.collect_list("v").alias("_versions")))
    time = F.col("time")
    holds = lambda v: (v["valid_from"] <= time) & (v["valid_to"].isNull() | (time < v["valid_to"]))
    # Spark judges the weeks by the size of the versions they come from, a small part of theirs, and would broadcast them.
    return (points.withColumn("_period", F.least(_period(time), F.lit(last)))
            .join(weekly.withColumnRenamed("_device", "id_disp").hint("merge"), ["id_disp", "_period"], "left")
            .withColumn("_v", F.get(F.filter("_versions", holds), F.lit(0)))
            .select(*points.columns, F.col("_v.version").alias("config_version"), F.col("_v.home_id").alias("config_home_id"),
                    F.col("_v.device_type").alias("config_device_type"), F.col("_v.max_power").alias("config_max_power")))
