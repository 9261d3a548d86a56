"""Anomaly records: derived from point flags, loaded from raw reports, and summarised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.operators.ids import assign_ids, group_medians

DEFAULT_SEVERITY = {"power_spike": 3, "voltage_drop": 3}


def describe(anomaly_type: Column, severity: Column) -> Column:
    """'Detected <type> with severity <n>', a null severity printing as 'None'."""
    return F.format_string("Detected %s with severity %s", anomaly_type,
                           F.coalesce(severity.cast("string"), F.lit("None")))


def anomalies_from_points(points: DataFrame, device: DataFrame,
                          severity: dict[str, int] | None = None) -> DataFrame:
    """High-power points give 'power_spike' rows, low-voltage points 'voltage_drop' rows.

    The device is kept only when a stored device has that id in that home.
    Row-wise apart from one join to the stored (device, home) pairs, so it
    also runs on each micro-batch of a stream.
    """
    sev = {**DEFAULT_SEVERITY, **(severity or {})}
    kinds = F.array_compact(F.array(
        F.when(F.col("high_power_flag") == 1, F.lit("power_spike")),
        F.when(F.col("low_voltage_flag") == 1, F.lit("voltage_drop"))))
    events = points.select("hogar", "tipo_disp", "id_disp", "time", F.explode(kinds).alias("anomaly_type"))
    owned = (device.select(F.col("device_id").alias("id_disp"), F.col("home_id").alias("hogar")).distinct()
             .withColumn("_owned", F.lit(True)))
    s = F.when(F.col("anomaly_type") == "power_spike", F.lit(sev["power_spike"])).otherwise(
        F.lit(sev["voltage_drop"])).cast("int")
    return (events.join(owned, ["hogar", "id_disp"], "left")
            .select(F.col("hogar").alias("home_id"), "tipo_disp", F.col("id_disp").alias("reading_device"),
                    F.when(F.col("_owned"), F.col("id_disp")).alias("device_id"),
                    F.col("time").alias("timestamp"), "anomaly_type", s.alias("severity"),
                    describe(F.col("anomaly_type"), s).alias("description"),
                    F.lit(False).alias("resolved")))


def low_generation_anomalies(capacity_factors: DataFrame, stored_anomalies: DataFrame, fraction: float = 0.5, severity: int = 3) -> DataFrame:
    """Generators that yield less than ``fraction`` of the median capacity factor of all generators that day.

    Generators aren't devices, so ``device_id`` is null.
    """
    medians = group_medians(capacity_factors, "day", "capacity_factor").withColumnRenamed("median", "fleet_median")
    low = capacity_factors.join(medians, "day").where(F.col("capacity_factor") < F.lit(fraction) * F.col("fleet_median"))
    kind, level = F.lit("low_generation"), F.lit(severity)
    rows = low.select("home_id", "generator_id", F.lit(None).cast("string").alias("device_id"), F.col("day").cast("timestamp").alias("timestamp"),
                      kind.alias("anomaly_type"), describe(kind, level).alias("description"), level.alias("severity"),
                      F.lit(False).alias("resolved"), "capacity_factor", "fleet_median")
    start = stored_anomalies.agg(F.max("anomaly_id").alias("start"))
    return assign_ids(rows, "anomaly_id", ["timestamp", "generator_id", "home_id"], start).select("anomaly_id", *rows.columns)


def load_reports(reports: DataFrame, home: DataFrame, device: DataFrame,
                 stored_anomalies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted anomaly rows with new ids, rejected reports with their reason).

    Reports without a ``resolved`` column are open; a null in it stays null.
    """
    if "resolved" not in reports.columns:
        reports = reports.withColumn("resolved", F.lit(False))
    homes = home.select("home_id").distinct().withColumn("_home", F.lit(True))
    owned = device.select("device_id", "home_id").distinct().withColumn("_owned", F.lit(True))
    r = reports.join(homes, "home_id", "left").join(owned, ["home_id", "device_id"], "left")
    reason = (F.when(F.col("home_id").isNull(), F.lit("missing_home"))
              .when(F.col("_home").isNull(), F.lit("unknown_home"))
              .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
              .when(F.col("anomaly_type").isNull(), F.lit("missing_type"))
              .when(F.col("severity").isNotNull() & ((F.col("severity") < 1) | (F.col("severity") > 5)),
                    F.lit("severity_out_of_range")))
    tagged = r.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).select(*reports.columns, "reason")
    ok = tagged.where(F.col("reason").isNull()).select(
        "home_id", F.when(F.col("_owned"), F.col("device_id")).alias("device_id"), "timestamp", "anomaly_type",
        describe(F.col("anomaly_type"), F.col("severity")).alias("description"), "severity", "resolved")
    start = stored_anomalies.agg(F.max("anomaly_id").alias("start"))
    accepted = assign_ids(ok, "anomaly_id", ["home_id", "timestamp", "anomaly_type"], start)
    return (accepted.select("anomaly_id", "home_id", "device_id", "timestamp", "anomaly_type", "description",
                            "severity", "resolved"), rejected)


def open_anomalies_by_home(anomalies: DataFrame) -> DataFrame:
    open_ = F.col("resolved") == F.lit(False)
    return (anomalies.groupBy("home_id", "severity")
            .agg(F.count_if(open_).alias("n_open"), F.count_if(F.col("resolved").isNull()).alias("n_unknown"),
                 F.min(F.when(open_, F.col("timestamp"))).alias("oldest_open"))
            .where((F.col("n_open") + F.col("n_unknown")) > 0))


def anomaly_counts_rollup(anomalies: DataFrame) -> DataFrame:
    """Counts by (type, month), per type and overall, in one ROLLUP aggregation."""
    agg = (anomalies.withColumn("month", F.trunc(F.col("timestamp"), "month"))
           .rollup("anomaly_type", "month")
           .agg(F.grouping_id().alias("_g"), F.count("*").alias("n"),
                F.count_if(F.col("resolved") == F.lit(True)).alias("n_resolved"),
                F.avg("severity").alias("avg_severity")))
    level = F.when(F.col("_g") == 0, "type_month").when(F.col("_g") == 1, "type").otherwise("all")
    return agg.select(level.alias("level"), "anomaly_type", "month", "n", "n_resolved", "avg_severity")


def hourly_alerts(anomalies: DataFrame) -> DataFrame:
    """At most one alert per home, type and UTC hour."""
    return (anomalies.groupBy("home_id", "anomaly_type", F.date_trunc("hour", F.col("timestamp")).alias("hour"))
            .agg(F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"),
                 F.count("*").alias("n_events"), F.max("severity").alias("max_severity"),
                 F.array_sort(F.collect_set("device_id")).alias("devices")))
