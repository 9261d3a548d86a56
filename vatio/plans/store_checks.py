"""Data-quality jobs over the stored context tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.operators import quality as Q
from vatio.plans.common import store
from vatio.plans.jobs import import_store
from vatio.session import scratch_dir
from vatio.sinks.context_store import ContextStore

TABLES = ["tariffs", "home", "device", "generator", "battery", "generator_shade", "anomalies", "energy_bills"]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    st = store(spark, data_dir)
    return {f"ctx_{t}": st.table(t) for t in TABLES}


def store_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null values in required columns of the stored tables."""
    return Q.missing_required(_tables(spark, data_dir))


def store_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and unique key values held by more than one stored row."""
    return Q.duplicate_keys(_tables(spark, data_dir))


def store_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose foreign key matches no parent row."""
    return Q.orphan_references(_tables(spark, data_dir))


def store_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity outside 1..5 and bill periods that do not start before they end."""
    st = store(spark, data_dir)
    return Q.range_violations(st.anomalies, st.energy_bills)


def context_store_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tables imported into a fresh store that keeps the declared rules: the outcome of every row."""
    root = scratch_dir(spark, "imported-store")
    return import_store(_tables(spark, data_dir), ContextStore(spark, root), f"{root}/quarantine")


def delete_homes_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete homes with a missing or unknown tariff, under the declared delete rules."""
    st = store(spark, data_dir)
    return Q.delete_homes(st.home, st.tariffs, st.device, st.generator, st.battery, st.anomalies,
                          st.energy_bills)


def tariff_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to delete every stored tariff; those that homes or bills use are blocked."""
    st = store(spark, data_dir)
    return Q.delete_tariffs(st.tariffs, st.home, st.energy_bills)


def device_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the devices and generators of homes that were never billed."""
    st = store(spark, data_dir)
    return Q.equipment_deletes(Q.equipment_of_unbilled_homes(st.device, "device_id", st.energy_bills),
                               Q.equipment_of_unbilled_homes(st.generator, "generator_id", st.energy_bills),
                               st.device, st.generator, st.generator_shade, st.anomalies)


# Reference SQL over the stored tables (views named as the tables), used by the tests.
STORE_RANGE_VIOLATIONS_SQL = """
SELECT 'ctx_anomalies' AS table_name, anomaly_id AS row_key, 'severity_range' AS rule,
       CAST(severity AS VARCHAR) AS detail
FROM ctx_anomalies WHERE severity IS NOT NULL AND (severity < 1 OR severity > 5)
UNION ALL
SELECT 'ctx_energy_bills', bill_id, 'period_order',
       CAST(billing_period_start AS VARCHAR) || '/' || CAST(billing_period_end AS VARCHAR)
FROM ctx_energy_bills
WHERE billing_period_start IS NOT NULL AND billing_period_end IS NOT NULL
  AND billing_period_start >= billing_period_end
"""

DELETE_HOMES_CASCADE_SQL = """
WITH h AS (
  SELECT DISTINCT home_id FROM ctx_home
  WHERE tariff_id IS NULL OR tariff_id NOT IN (SELECT tariff_id FROM ctx_tariffs WHERE tariff_id IS NOT NULL)
), c AS (
  SELECT h.home_id,
    (SELECT count(*) FROM ctx_home x WHERE x.home_id = h.home_id) AS n_home,
    (SELECT count(*) FROM ctx_device x WHERE x.home_id = h.home_id)
    + (SELECT count(*) FROM ctx_generator x WHERE x.home_id = h.home_id)
    + (SELECT count(*) FROM ctx_battery x WHERE x.home_id = h.home_id) AS blockers,
    (SELECT count(*) FROM ctx_anomalies x WHERE x.home_id = h.home_id) AS n_anom,
    (SELECT count(*) FROM ctx_energy_bills x WHERE x.home_id = h.home_id) AS n_bill
  FROM h
)
SELECT home_id,
  CASE WHEN n_home = 0 THEN 'absent' WHEN blockers > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
  blockers,
  CASE WHEN n_home > 0 AND blockers = 0 THEN n_home ELSE 0 END AS home_rows_removed,
  CASE WHEN n_home > 0 AND blockers = 0 THEN n_anom ELSE 0 END AS anomalies_removed,
  CASE WHEN n_home > 0 AND blockers = 0 THEN n_bill ELSE 0 END AS bills_removed
FROM c
"""


# Reference SQL: required columns that are null (row key = the table's first column).
STORE_MISSING_REQUIRED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST({first} AS VARCHAR) AS row_key, '{col}' AS column_name "
    f"FROM {table} WHERE {col} IS NULL"
    for table, first, cols in [
        ("ctx_tariffs", "tariff_id", ["tariff_id", "tariff_name", "price_per_kwh"]),
        ("ctx_home", "home_id", ["home_id", "tariff_id"]),
        ("ctx_device", "device_id", ["device_id", "home_id", "device_type", "max_power"]),
        ("ctx_generator", "generator_id", ["generator_id", "home_id", "max_power"]),
        ("ctx_battery", "battery_id", ["battery_id", "home_id", "capacity"]),
        ("ctx_generator_shade", "shade_id", ["shade_id", "generator_id", "shade_index", "shade_label"]),
        ("ctx_anomalies", "anomaly_id", ["anomaly_id", "home_id", "timestamp", "anomaly_type"]),
        ("ctx_energy_bills", "bill_id", ["bill_id", "home_id", "tariff_id", "billing_period_start",
                                         "billing_period_end", "total_consumption_kwh", "total_cost"]),
    ]
    for col in cols)

# Reference SQL: key values held by more than one row.
STORE_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{name}' AS key_name, {value} AS key_value, count(*) AS n_rows "
    f"FROM {table} WHERE {nonnull} GROUP BY {value} HAVING count(*) > 1"
    for table, name, value, nonnull in [
        ("ctx_tariffs", "tariff_id", "CAST(tariff_id AS VARCHAR)", "tariff_id IS NOT NULL"),
        ("ctx_tariffs", "tariff_name", "tariff_name", "tariff_name IS NOT NULL"),
        ("ctx_home", "home_id", "home_id", "home_id IS NOT NULL"),
        ("ctx_device", "device_id", "device_id", "device_id IS NOT NULL"),
        ("ctx_generator", "generator_id", "generator_id", "generator_id IS NOT NULL"),
        ("ctx_generator", "home_id", "home_id", "home_id IS NOT NULL"),
        ("ctx_battery", "battery_id", "battery_id", "battery_id IS NOT NULL"),
        ("ctx_battery", "home_id", "home_id", "home_id IS NOT NULL"),
        ("ctx_generator_shade", "shade_id", "CAST(shade_id AS VARCHAR)", "shade_id IS NOT NULL"),
        ("ctx_generator_shade", "generator_id|shade_index", "generator_id || '|' || CAST(shade_index AS VARCHAR)",
         "generator_id IS NOT NULL AND shade_index IS NOT NULL"),
        ("ctx_anomalies", "anomaly_id", "CAST(anomaly_id AS VARCHAR)", "anomaly_id IS NOT NULL"),
        ("ctx_energy_bills", "bill_id", "CAST(bill_id AS VARCHAR)", "bill_id IS NOT NULL"),
    ])

# Reference SQL: non-null foreign keys matching no parent value.
STORE_ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{ccol}' AS child_column, CAST(c.{first} AS VARCHAR) AS row_key, "
    f"CAST(c.{ccol} AS VARCHAR) AS missing_value FROM {child} c "
    f"WHERE c.{ccol} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})"
    for child, first, ccol, parent, pcol in [
        ("ctx_home", "home_id", "tariff_id", "ctx_tariffs", "tariff_id"),
        ("ctx_device", "device_id", "home_id", "ctx_home", "home_id"),
        ("ctx_generator", "generator_id", "home_id", "ctx_home", "home_id"),
        ("ctx_battery", "battery_id", "home_id", "ctx_home", "home_id"),
        ("ctx_anomalies", "anomaly_id", "home_id", "ctx_home", "home_id"),
        ("ctx_energy_bills", "bill_id", "home_id", "ctx_home", "home_id"),
        ("ctx_generator_shade", "shade_id", "generator_id", "ctx_generator", "generator_id"),
        ("ctx_anomalies", "anomaly_id", "device_id", "ctx_device", "device_id"),
        ("ctx_energy_bills", "bill_id", "tariff_id", "ctx_tariffs", "tariff_id"),
    ])

TARIFF_DELETE_RESTRICT_SQL = """
SELECT tariff_id, tariff_name, CASE WHEN n_homes + n_bills > 0 THEN 'blocked' ELSE 'deleted' END AS outcome, n_homes, n_bills
FROM (
  SELECT tariff_id, min(tariff_name) AS tariff_name,
    (SELECT count(*) FROM ctx_home h WHERE h.tariff_id = t.tariff_id) AS n_homes,
    (SELECT count(*) FROM ctx_energy_bills b WHERE b.tariff_id = t.tariff_id) AS n_bills
  FROM ctx_tariffs t WHERE tariff_id IS NOT NULL GROUP BY tariff_id
)
"""

DEVICE_DELETE_CASCADE_SQL = """
SELECT 'device' AS kind, device_id AS id, 'deleted' AS outcome,
  (SELECT count(*) FROM ctx_device x WHERE x.device_id = d.device_id) AS rows_removed,
  (SELECT count(*) FROM ctx_anomalies x WHERE x.device_id = d.device_id) AS anomalies_cleared, 0 AS shades_removed
FROM (SELECT DISTINCT device_id FROM ctx_device c WHERE device_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM ctx_energy_bills b WHERE b.home_id = c.home_id)) d
UNION ALL
SELECT 'generator', generator_id, 'deleted',
  (SELECT count(*) FROM ctx_generator x WHERE x.generator_id = g.generator_id), 0,
  (SELECT count(*) FROM ctx_generator_shade x WHERE x.generator_id = g.generator_id)
FROM (SELECT DISTINCT generator_id FROM ctx_generator c WHERE generator_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM ctx_energy_bills b WHERE b.home_id = c.home_id)) g
"""
