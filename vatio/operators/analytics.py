"""Telemetry analytics over the point set: daily and hourly rollups, profiles, alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatio.operators.billing import daily_classed_totals
from vatio.operators.series import sessionize

SERIES = ["hogar", "id_disp"]


def device_type(col="tipo_disp"):
    """Device type with surrounding blanks removed and lower-cased ('unknown' stays)."""
    return F.lower(F.trim(F.col(col)))


def daily_device_energy(points: DataFrame) -> DataFrame:
    measured_v = F.when(F.col("has_measurements") == 1, F.col("voltage"))
    return (points.groupBy("hogar", "id_disp", F.to_date("time").alias("day"))
            .agg(F.count("*").alias("n_points"), F.sum("energy_abs_kwh").alias("energy_abs_kwh"),
                 F.sum("energy_kwh").alias("energy_kwh"), F.avg("abs_power").alias("mean_abs_power"),
                 F.max("abs_power").alias("max_abs_power"), F.min(measured_v).alias("min_voltage")))


def home_energy_balance_daily(points: DataFrame, device: DataFrame, generator: DataFrame) -> DataFrame:
    per = daily_classed_totals(points, device, generator)
    return per.select(F.col("home_id").alias("hogar"), "day", F.col("c").alias("consumption_kwh"),
                      F.col("g").alias("generation_kwh"),
                      F.greatest(F.col("c") - F.col("g"), F.lit(0.0)).alias("import_kwh"),
                      F.greatest(F.col("g") - F.col("c"), F.lit(0.0)).alias("export_kwh"))


def hourly_home_energy(points: DataFrame, within: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Energy in and out, peak power and flag counts per home and UTC hour.

    ``within`` names columns that follow from home and hour and by which the points are already dealt out.
    """
    e = F.col("energy_kwh")
    return (points.groupBy("hogar", F.date_trunc("hour", F.col("time")).alias("hour"), *within)
            .agg(F.count("*").alias("n_points"),
                 F.coalesce(F.sum(F.when(e > 0, e)), F.lit(0.0)).alias("energy_in_kwh"),
                 F.coalesce(F.sum(F.when(e < 0, -e)), F.lit(0.0)).alias("energy_out_kwh"),
                 F.max("abs_power").alias("max_abs_power"),
                 F.count_if(F.col("high_power_flag") == 1).alias("n_high_power"),
                 F.count_if(F.col("low_voltage_flag") == 1).alias("n_low_voltage"))
            .drop(*within))


def voltage_quality_by_home(points: DataFrame) -> DataFrame:
    measured = F.col("has_measurements") == 1
    agg = (points.groupBy("hogar", F.to_date("time").alias("day"))
           .agg(F.count("*").alias("n_points"), F.count_if(measured).alias("n_measured"),
                F.count_if(F.col("low_voltage_flag") == 1).alias("n_low"),
                F.min(F.when(measured, F.col("voltage"))).alias("min_voltage")))
    return agg.select("hogar", "day", "n_points", "n_measured", "n_low",
                      F.try_divide(F.col("n_low"), F.col("n_measured")).alias("low_share"),
                      "min_voltage")


def device_type_profile(points: DataFrame) -> DataFrame:
    return (points.withColumn("device_type", device_type())
            .groupBy("device_type")
            .agg(F.count("*").alias("n_points"), F.count_distinct("hogar", "id_disp").alias("n_devices"),
                 F.avg("abs_power").alias("mean_abs_power"), F.max("abs_power").alias("max_abs_power"),
                 F.avg(F.col("high_power_flag").cast("double")).alias("high_power_share")))


def home_monthly_peak_power(points: DataFrame) -> DataFrame:
    """Each home's peak point per UTC month (ties: earliest time, least id, least type)."""
    key = F.struct((-F.col("abs_power")).alias("k"), F.col("time").alias("t"), F.col("id_disp").alias("i"),
                   F.col("tipo_disp").alias("d"), F.col("abs_power").alias("p"))
    agg = points.groupBy("hogar", F.trunc(F.col("time"), "month").alias("month")).agg(F.min(key).alias("m"))
    return agg.select("hogar", "month", F.col("m.p").alias("peak_abs_power"), F.col("m.t").alias("peak_time"),
                      F.col("m.i").alias("peak_id_disp"), F.col("m.d").alias("peak_tipo_disp"))


def approx_power_quantiles_by_type(points: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of abs_power per device type (relative rank error 1/accuracy)."""
    agg = (points.withColumn("device_type", device_type()).groupBy("device_type")
           .agg(F.count("*").alias("n"),
                F.percentile_approx("abs_power", list(qs), accuracy).alias("vals")))
    qarr = F.array(*[F.lit(q) for q in qs])
    return (agg.select("device_type", "n", F.arrays_zip(qarr.alias("q"), F.col("vals").alias("value")).alias("z"))
            .select("device_type", F.explode("z").alias("z"), "n")
            .select("device_type", F.col("z.q").alias("q"), "n", F.col("z.value").alias("value")))


def approx_distinct_devices_per_day(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct devices and homes per UTC day."""
    agg = (points.groupBy(F.to_date("time").alias("day"))
           .agg(F.count("*").alias("n_points"),
                F.approx_count_distinct(F.concat_ws("\u0000", "hogar", "id_disp"), rsd).alias("d"),
                F.approx_count_distinct("hogar", rsd).alias("h")))
    return agg.select("day", "n_points", F.least("d", "n_points").alias("est_devices"),
                      F.least("h", "n_points").alias("est_homes"))


def approx_frequent_devices(points: DataFrame, share: float = 0.001) -> DataFrame:
    """Series holding at least ``share`` of all points, with their point counts.

    Counting per series combines map-side, so the counts are exact at the cost
    of one fine-grained aggregation; the total is a one-row aggregate joined
    back by a constant key.
    """
    counts = points.groupBy(*SERIES).agg(F.count("*").alias("est_points")).withColumn("_k", F.lit(1))
    total = counts.groupBy("_k").agg(F.sum("est_points").alias("_n"))
    return (counts.join(F.broadcast(total), "_k")
            .where(F.col("est_points") >= F.col("_n") * F.lit(share))
            .select(*SERIES, "est_points"))


def quality_flag_episodes(points: DataFrame, gap_minutes: float = 5.0) -> DataFrame:
    """Episodes of low-voltage or high-power points per series, split by quiet gaps."""
    low = points.where(F.col("low_voltage_flag") == 1).withColumn("flag", F.lit("low_voltage"))
    high = points.where(F.col("high_power_flag") == 1).withColumn("flag", F.lit("high_power"))
    flagged = (low.unionByName(high)
               .groupBy("flag", *SERIES, "time")
               .agg(F.min("voltage").alias("voltage"), F.max("abs_power").alias("abs_power"),
                    F.count("*").alias("n")))
    eps = sessionize(flagged, ["flag", *SERIES], int(gap_minutes * 60_000))
    return (eps.groupBy("flag", *SERIES, "episode_start")
            .agg(F.max("time").alias("episode_end"), F.sum("n").alias("n_points"),
                 F.min("voltage").alias("min_voltage"), F.max("abs_power").alias("max_abs_power")))


def device_power_over_rating(points: DataFrame, device: DataFrame) -> DataFrame:
    rating = (device.where(F.col("max_power").isNotNull())
              .groupBy(F.col("device_id").alias("id_disp"), F.col("home_id").alias("hogar"))
              .agg(F.max("max_power").alias("max_power")))
    return (points.join(rating, ["hogar", "id_disp"])
            .where(F.col("abs_power") > F.col("max_power"))
            .select("hogar", "tipo_disp", "id_disp", "time", "abs_power", "max_power",
                    F.try_divide(F.col("abs_power"), F.col("max_power")).alias("ratio")))


def consumption_zscore_alerts(points: DataFrame, lookback_hours: int = 168, min_hours: int = 24,
                              z_min: float = 3.0) -> DataFrame:
    """Device-hours far above the device's own hourly baseline over the previous week.

    The window runs over hourly totals (at most 24 rows per device and day),
    not over raw points.
    """
    hourly = (points.groupBy(*SERIES, F.date_trunc("hour", F.col("time")).alias("hour"))
              .agg(F.sum("energy_abs_kwh").alias("energy_kwh"))
              .withColumn("_s", F.unix_seconds(F.col("hour"))))
    w = Window.partitionBy(*SERIES).orderBy("_s").rangeBetween(-lookback_hours * 3600, -1)
    b = (hourly.withColumn("baseline_hours", F.count("*").over(w).cast("int"))
         .withColumn("baseline_mean", F.avg("energy_kwh").over(w))
         .withColumn("baseline_std", F.stddev_pop("energy_kwh").over(w)))
    z = F.try_divide(F.col("energy_kwh") - F.col("baseline_mean"), F.col("baseline_std"))
    return (b.where((F.col("baseline_hours") >= min_hours) & (F.col("baseline_std") > 0))
            .withColumn("z", z).where(F.col("z") > z_min)
            .select(*SERIES, "hour", "energy_kwh", "baseline_hours", "baseline_mean", "baseline_std", "z"))


def stale_devices(points: DataFrame, device: DataFrame,
                  as_of: dt.datetime = dt.datetime(2024, 4, 1), silence_hours: float = 24.0) -> DataFrame:
    pairs = device.select("home_id", "device_id").distinct()
    last = (points.where(F.col("time") <= F.lit(as_of))
            .groupBy(F.col("hogar").alias("home_id"), F.col("id_disp").alias("device_id"))
            .agg(F.max("time").alias("last_point_time")))
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {int(silence_hours * 3600)} SECONDS")
    hours = (F.unix_millis(F.lit(as_of).cast("timestamp")) - F.unix_millis("last_point_time")) / F.lit(3_600_000.0)
    return (pairs.join(last, ["home_id", "device_id"], "left")
            .where(F.col("last_point_time").isNull() | (F.col("last_point_time") < cutoff))
            .select("home_id", "device_id", "last_point_time", hours.alias("hours_silent")))


def unknown_device_readings(points: DataFrame, device: DataFrame, generator: DataFrame) -> DataFrame:
    """Series whose device id is neither a stored device nor a stored generator.

    Points are summarised per series first, so the anti join sees one row per series.
    """
    known = (device.select(F.col("device_id").alias("id_disp"))
             .union(generator.select(F.col("generator_id").alias("id_disp"))).distinct())
    per = (points.groupBy(*SERIES)
           .agg(F.count("*").alias("n_points"), F.min("time").alias("first_time"),
                F.max("time").alias("last_time"), F.array_sort(F.collect_set("tipo_disp")).alias("tipo_values")))
    return per.join(known, "id_disp", "left_anti").select(*SERIES, "n_points", "first_time", "last_time",
                                                          "tipo_values")


def unconfigured_home_readings(points: DataFrame, home: DataFrame, configured: DataFrame) -> DataFrame:
    known = home.select(F.col("home_id").alias("hogar")).union(configured.select("hogar")).distinct()
    per = (points.groupBy("hogar")
           .agg(F.count("*").alias("n_points"), F.count_distinct("id_disp").alias("n_devices"),
                F.min("time").alias("first_time"), F.max("time").alias("last_time")))
    return per.join(known, "hogar", "left_anti")


def generator_capacity_factor(points: DataFrame, generator: DataFrame) -> DataFrame:
    gens = (generator.groupBy("generator_id", "home_id")
            .agg((F.max("max_power") / F.lit(1000.0)).alias("rated_kw")))
    joined = points.join(gens, (F.col("id_disp") == F.col("generator_id")) & (F.col("hogar") == F.col("home_id")))
    agg = (joined.groupBy("generator_id", "home_id", F.to_date("time").alias("day"))
           .agg(F.first("rated_kw").alias("rated_kw"), F.sum("energy_abs_kwh").alias("generated_kwh"),
                F.count("*").alias("n_points")))
    return agg.select("generator_id", "home_id", "day", "rated_kw", "generated_kwh",
                      F.when(F.col("rated_kw") != 0, F.try_divide(F.col("generated_kwh"), F.col("rated_kw") * 24))
                      .alias("capacity_factor"), "n_points")


def home_overview(points: DataFrame, home: DataFrame, tariffs: DataFrame, device: DataFrame,
                  generator: DataFrame, battery: DataFrame, shades: DataFrame, anomalies: DataFrame) -> DataFrame:
    h = (home.groupBy("home_id")
         .agg(F.count_distinct("tariff_id").alias("_nt"), F.min("tariff_id").alias("_t"),
              F.count_if(F.col("tariff_id").isNull()).alias("_nulls")))
    h = h.select("home_id", F.when((F.col("_nt") == 1) & (F.col("_nulls") == 0), F.col("_t")).alias("tariff_id"))
    t = tariffs.groupBy("tariff_id").agg(F.first("tariff_name").alias("tariff_name"),
                                         F.first("price_per_kwh").alias("price_per_kwh"))
    dev = device.groupBy("home_id").agg(F.count_distinct("device_id").alias("n_devices"))
    gen = generator.select("home_id").distinct().withColumn("has_generator", F.lit(True))
    bat = battery.select("home_id").distinct().withColumn("has_battery", F.lit(True))
    sh = (generator.select("generator_id", "home_id").distinct().join(shades.select("generator_id"), "generator_id")
          .groupBy("home_id").agg(F.count("*").alias("n_shades")))
    an = (anomalies.where(F.col("resolved") == F.lit(False)).groupBy("home_id")
          .agg(F.count("*").alias("open_anomalies")))
    pts = (points.groupBy(F.col("hogar").alias("home_id"))
           .agg(F.count("*").alias("n_points"), F.max("time").alias("last_point_time")))
    out = (h.join(t, "tariff_id", "left").join(dev, "home_id", "left").join(gen, "home_id", "left")
           .join(bat, "home_id", "left").join(sh, "home_id", "left").join(an, "home_id", "left")
           .join(pts, "home_id", "left"))
    z = F.lit(0).cast("bigint")
    return out.select("home_id", "tariff_id", "tariff_name", "price_per_kwh",
                      F.coalesce("n_devices", z).alias("n_devices"),
                      F.coalesce("has_generator", F.lit(False)).alias("has_generator"),
                      F.coalesce("has_battery", F.lit(False)).alias("has_battery"),
                      F.coalesce("n_shades", z).alias("n_shades"),
                      F.coalesce("open_anomalies", z).alias("open_anomalies"),
                      F.coalesce("n_points", z).alias("n_points"), "last_point_time")
