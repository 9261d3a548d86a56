"""Anomaly jobs: derived anomalies, report loading and anomaly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.operators import anomalies as N
from vatio.operators.analytics import generator_capacity_factor
from vatio.plans.common import points, store
from vatio.session import staged
from vatio.sources import read_table


def anomalies_from_points_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies of the whole point set (the streaming job's final state)."""
    return N.anomalies_from_points(points(spark, data_dir), store(spark, data_dir).device)


def anomaly_reports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw anomaly reports validated, attached to the home's own device and described."""
    st = store(spark, data_dir)
    accepted, _ = N.load_reports(read_table(spark, data_dir, "anomaly_reports"), st.home, st.device,
                                 st.anomalies)
    return accepted


def low_generation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generators far below the others' median yield of the day, as anomaly records."""
    st = store(spark, data_dir)
    factors = staged(generator_capacity_factor(points(spark, data_dir), st.generator), "capacity-factors")
    return N.low_generation_anomalies(factors, st.anomalies)


def open_anomalies_by_home(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.open_anomalies_by_home(store(spark, data_dir).anomalies)


def anomaly_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.anomaly_counts_rollup(store(spark, data_dir).anomalies)


def hourly_anomaly_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly alerts over the anomalies of the whole point set."""
    return N.hourly_alerts(anomalies_from_points_batch(spark, data_dir))


OPEN_ANOMALIES_BY_HOME_SQL = """
SELECT home_id, severity,
       count(*) FILTER (WHERE resolved = false) AS n_open,
       count(*) FILTER (WHERE resolved IS NULL) AS n_unknown,
       min(timestamp) FILTER (WHERE resolved = false) AS oldest_open
FROM ctx_anomalies GROUP BY home_id, severity
HAVING count(*) FILTER (WHERE resolved = false OR resolved IS NULL) > 0
"""

ANOMALY_COUNTS_ROLLUP_SQL = """
SELECT CASE WHEN grouping(anomaly_type) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'type'
            ELSE 'type_month' END AS level,
       anomaly_type, month, count(*) AS n, count(*) FILTER (WHERE resolved = true) AS n_resolved,
       avg(severity) AS avg_severity
FROM (SELECT *, date_trunc('month', timestamp AT TIME ZONE 'UTC')::DATE AS month FROM ctx_anomalies)
GROUP BY ROLLUP (anomaly_type, month)
"""
