"""Telemetry analytics jobs over the point set and the stored context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.operators import analytics as An
from vatio.operators import series as S
from vatio.plans.common import log, points, store


def daily_device_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.daily_device_energy(points(spark, data_dir))


def home_energy_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    st = store(spark, data_dir)
    return An.home_energy_balance_daily(points(spark, data_dir), st.device, st.generator)


def rolling_power_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rolling_mean(points(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.gaps(points(spark, data_dir))


def voltage_quality_by_home(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.voltage_quality_by_home(points(spark, data_dir))


def device_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.device_type_profile(points(spark, data_dir))


def home_monthly_peak_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.home_monthly_peak_power(points(spark, data_dir))


def approx_power_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.approx_power_quantiles_by_type(points(spark, data_dir))


def approx_distinct_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.approx_distinct_devices_per_day(points(spark, data_dir))


def approx_frequent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.approx_frequent_devices(points(spark, data_dir))


def quality_flag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.quality_flag_episodes(points(spark, data_dir))


def device_power_over_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.device_power_over_rating(points(spark, data_dir), store(spark, data_dir).device)


def consumption_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.consumption_zscore_alerts(points(spark, data_dir))


def stale_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.stale_devices(points(spark, data_dir), store(spark, data_dir).device)


def unknown_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    st = store(spark, data_dir)
    return An.unknown_device_readings(points(spark, data_dir), st.device, st.generator)


def unconfigured_home_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    from vatio.operators import config as C
    configured = C.ConfigMessages(log(spark, data_dir)).elements_of("loadable").select("hogar")
    return An.unconfigured_home_readings(points(spark, data_dir), store(spark, data_dir).home, configured)


def generator_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return An.generator_capacity_factor(points(spark, data_dir), store(spark, data_dir).generator)


def home_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    st = store(spark, data_dir)
    return An.home_overview(points(spark, data_dir), st.home, st.tariffs, st.device, st.generator, st.battery,
                            st.generator_shade, st.anomalies)


def hourly_home_energy_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly home energy over the whole point set (the streaming job's final state)."""
    return An.hourly_home_energy(points(spark, data_dir))
