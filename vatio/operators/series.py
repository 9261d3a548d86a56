"""Per-series time operators that stay parallel when one device is very hot.

A series (one home's device) can hold a large share of all points, so no
window here is partitioned by the series alone.  Windows run per (series,
UTC day); the few facts needed across a day boundary (the previous point
time, the latest episode start, the last minutes of the previous day) come
from a per-(series, day) summary, which has one row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ms(col: str = "time"):
    return F.unix_millis(F.col(col))


def with_previous_time(df: DataFrame, keys: list[str], time_col: str = "time") -> DataFrame:
    """Add ``prev_time``: the greatest earlier ``time_col`` of the same series (null for the first).

    ``df`` must hold distinct (keys, time) rows.
    """
    d = df.withColumn("_day", F.to_date(F.col(time_col)))
    within = Window.partitionBy(*keys, "_day").orderBy(time_col)
    d = d.withColumn("_lag", F.lag(time_col).over(within))
    days = (d.groupBy(*keys, "_day").agg(F.max(time_col).alias("_day_max"))
            .withColumn("_prev_day_max", F.lag("_day_max").over(Window.partitionBy(*keys).orderBy("_day")))
            .drop("_day_max"))
    return (d.join(days, [*keys, "_day"])
            .withColumn("prev_time", F.coalesce(F.col("_lag"), F.col("_prev_day_max")))
            .drop("_lag", "_prev_day_max", "_day"))


def gaps(points: DataFrame, min_gap_hours: float = 24.0) -> DataFrame:
    """Silences longer than ``min_gap_hours`` between consecutive distinct point times per series."""
    keys = ["hogar", "id_disp"]
    times = points.select(*keys, "time").distinct()
    prev = with_previous_time(times, keys)
    hours = (_ms("time") - _ms("prev_time")) / F.lit(3_600_000.0)
    return (prev.where(F.col("prev_time").isNotNull())
            .select(*keys, F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"),
                    hours.alias("gap_hours"))
            .where(F.col("gap_hours") > F.lit(min_gap_hours)))


def sessionize(df: DataFrame, keys: list[str], gap_ms: int, time_col: str = "time") -> DataFrame:
    """Add ``episode_start``: a new episode begins at a point more than ``gap_ms`` after the previous one.

    ``df`` must hold distinct (keys, time) rows.  Episode starts are found per
    (series, day); points of a day before its first start belong to the
    latest start of an earlier day, carried over the per-day summary.
    """
    prev = with_previous_time(df, keys, time_col)
    is_start = F.col("prev_time").isNull() | ((_ms(time_col) - _ms("prev_time")) > F.lit(gap_ms))
    d = prev.withColumn("_start", F.when(is_start, F.col(time_col))).withColumn("_day", F.to_date(time_col))
    within = (Window.partitionBy(*keys, "_day").orderBy(time_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_start_in_day", F.max("_start").over(within))
    carry = (d.groupBy(*keys, "_day").agg(F.max("_start").alias("_last_start"))
             .withColumn("_carry", F.max("_last_start").over(
                 Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)))
             .drop("_last_start"))
    return (d.join(carry, [*keys, "_day"])
            .withColumn("episode_start", F.coalesce(F.col("_start_in_day"), F.col("_carry")))
            .drop("_start", "_start_in_day", "_carry", "_day", "prev_time"))


def rolling_mean(points: DataFrame, window_ms: int = 15 * 60 * 1000) -> DataFrame:
    """Per point, mean ``abs_power`` and count over its series' points in (t - window, t].

    Windows run per (series, day).  Points in the last ``window_ms`` of a day
    are copied into the next day's partition as context rows, so a point
    right after midnight still sees the end of the previous day.
    """
    keys = ["hogar", "id_disp"]
    base = points.select(*keys, "tipo_disp", "time", "abs_power").withColumn("_ms", _ms("time"))
    base = base.withColumn("_day", F.to_date("time"))
    next_day_start = F.unix_millis(F.to_timestamp(F.date_add(F.col("_day"), 1)))
    ctx = (base.where(F.col("_ms") > next_day_start - F.lit(window_ms))
           .withColumn("_day", F.date_add(F.col("_day"), 1)).withColumn("_ctx", F.lit(True)))
    rows = base.withColumn("_ctx", F.lit(False)).unionByName(ctx)
    w = (Window.partitionBy(*keys, "_day").orderBy("_ms").rangeBetween(-(window_ms - 1), 0))
    return (rows.withColumn("avg_abs_power_15m", F.avg("abs_power").over(w))
            .withColumn("n_15m", F.count("*").over(w))
            .where(~F.col("_ctx"))
            .select("hogar", "tipo_disp", "id_disp", "time", "abs_power", "avg_abs_power_15m", "n_15m"))
