"""Jobs that write: the context load into the store, bills, anomaly reports, backfill and exports.

The read-only query functions of the other plan modules compute the rows;
these functions persist them with the store's rules (validate first, then
one all-or-nothing commit; quarantine what cannot be loaded).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.operators import anomalies as N
from vatio.operators import billing as B
from vatio.operators import config as C
from vatio.operators import points as P
from vatio.operators import quality as Q
from vatio.operators.analytics import generator_capacity_factor
from vatio.operators.log_audit import unparseable_messages
from vatio.operators.store_import import judged_rows, outcomes
from vatio.operators.telemetry import readings_with_log
from vatio.session import staged
from vatio.sinks import files
from vatio.sinks.context_store import ContextStore
from vatio.sinks.runs import RunFolders
from vatio.sources import read_message_log, read_table
from vatio.streaming.device_failures import device_failures, failure_anomalies, renewed_anomalies

# Keys checked by insert-if-absent, per table.
INSERT_KEYS = {"tariffs": ["tariff_name"], "home": ["home_id"], "device": ["device_id"],
               "generator": ["generator_id"], "battery": ["battery_id"],
               "generator_shade": ["generator_id", "shade_index"]}


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Incoming rows whose key no stored row holds (stored rows never change)."""
    return incoming.join(existing.select(*key).distinct(), key, "left_anti")


def load_bootstrap(spark: SparkSession, data_dir: str, store: ContextStore, quarantine: str,
                   replace: bool = False) -> str | None:
    """The context job: first valid configuration message -> the store, all or nothing.

    Creates the store when absent (a fresh, empty run only on request), loads
    the six tables with insert-if-absent, and commits them together.  An
    unloadable bootstrap message is quarantined with its problems and nothing
    is written; a rerun on the same log commits nothing.
    """
    store.provision(replace=replace)
    msgs = C.ConfigMessages(read_message_log(spark, data_dir))
    first = msgs.per_msg.where("first_valid")
    bad = first.where(~F.col("loadable"))
    if bad.limit(1).count():
        files.write_quarantine(bad.join(msgs.distinct.select(*C.MSG_KEY, "text"), C.MSG_KEY)
                               .select(*C.MSG_KEY, "timestamp", "problems", "text"), quarantine, uuid.uuid4().hex)
        return None
    tables = C.bootstrap_tables(spark, None, msgs)
    current = store.tables()
    changes = {name: insert_if_absent(current[name], rows, INSERT_KEYS[name]) for name, rows in tables.items()}
    start = current["generator_shade"].agg(F.max("shade_id").alias("m")).first()["m"] or 0
    changes["generator_shade"] = changes["generator_shade"].withColumn("shade_id", F.col("shade_id") + F.lit(start))
    return store.commit(changes)


def load_incremental(spark: SparkSession, data_dir: str, store: ContextStore, skipped_path: str) -> str | None:
    """Apply every loadable message in log order to the store and commit the inserts together.

    Skipped messages (a second generator or battery for a home) are recorded
    with their reason.  The whole run is one commit, so a stop before it
    leaves the store unchanged and the next run starts from the same state.
    """
    from vatio.operators.merge import incremental_load
    from vatio.sources import StoreTables

    class _Current(StoreTables):
        def table(self, name):
            return store.table(name)

    out = incremental_load(spark, read_message_log(spark, data_dir), _Current(spark, data_dir))
    files.write_quarantine(out["skipped"], skipped_path, uuid.uuid4().hex)
    return store.commit({name: out[name].drop("source_partition", "source_offset") if name == "home" else out[name]
                         for name in ("home", "device", "generator", "battery", "generator_shade")})


def append_bills(spark: SparkSession, data_dir: str, store: ContextStore) -> tuple[str | None, DataFrame]:
    """The billing job: bills of priced homes appended to the store; homes skipped are returned.

    Period order and required columns are checked before writing (the commit
    refuses violations).
    """
    st = store.tables()
    from vatio.plans.common import points
    usage = B.metered_usage(points(spark, data_dir), st["home"], st["device"], st["generator"])
    prices = B.home_prices(st["home"], st["tariffs"])
    bills = B.build_bills(usage, prices, B.homes_generator_flag(st["home"], st["generator"]), st["energy_bills"])
    bad = Q.range_violations(st["anomalies"].limit(0), bills.select(*B.BILL_COLUMNS))
    if bad.limit(1).count():
        raise ValueError("bills with a period that does not start before it ends")
    skipped = prices.where(F.col("status") != "ok").select("home_id", "status")
    return store.commit({"energy_bills": bills.select(*B.BILL_COLUMNS)}), skipped


def load_anomaly_reports(spark: SparkSession, data_dir: str, store: ContextStore, quarantine: str) -> str | None:
    """Accepted reports appended to the anomaly table; rejected ones quarantined with their reason."""
    st = store.tables()
    accepted, rejected = N.load_reports(read_table(spark, data_dir, "anomaly_reports"), st["home"], st["device"],
                                        st["anomalies"])
    files.write_quarantine(rejected, quarantine, uuid.uuid4().hex)
    return store.commit({"anomalies": accepted})


def delete_homes(store: ContextStore, homes: DataFrame | None = None) -> DataFrame:
    """Delete homes under the declared rules and commit the smaller tables; returns the outcomes."""
    st = store.tables()
    outcomes = Q.delete_homes(st["home"], st["tariffs"], st["device"], st["generator"], st["battery"],
                              st["anomalies"], st["energy_bills"], homes).cache()
    kept = Q.apply_home_deletes(outcomes, st["home"], st["anomalies"], st["energy_bills"])
    if outcomes.where(F.col("outcome") == "deleted").limit(1).count():
        store.commit(kept, mode="replace")
    return outcomes


def backfill(spark: SparkSession, data_dir: str, points_path: str, rejects_path: str) -> None:
    """Rebuild the point store from the whole log; only the dates present are overwritten."""
    readings = readings_with_log(read_message_log(spark, data_dir))
    ok, rejected = P.split_rejected(readings)
    files.write_point_table(P.latest_point_per_key(P.to_points(ok, keep=P.LOG_ORDER)), points_path)
    files.write_rejects(rejected.select("partition", "offset", "hogar", "tipo_disp", "id_disp", "tm", "reason"),
                        rejects_path)


def export_line_protocol(spark: SparkSession, points_path: str, out_path: str) -> None:
    """Line-protocol text of a stored point table."""
    points = spark.read.parquet(points_path)
    files.write_line_protocol(P.to_line_protocol(points), out_path)


def quarantine_unparseable(spark: SparkSession, data_dir: str, quarantine: str) -> None:
    """Unusable log messages with their reason and raw value, in a side table."""
    files.write_quarantine(unparseable_messages(read_message_log(spark, data_dir)), quarantine, uuid.uuid4().hex)


def import_store(tables: dict[str, DataFrame], store: ContextStore, quarantine: str) -> DataFrame:
    """Load ``ctx_`` tables that may break the declared rules into a store; returns the outcome of every row.

    Rows that keep the rules become the new content of all eight tables in one
    commit.  The others are kept whole, with their outcome, in a quarantine
    table for each table.
    """
    judged = judged_rows(tables)
    for name, rows in judged.items():
        files.write_quarantine(rows.where("outcome <> 'loaded'"), f"{quarantine}/{name}", uuid.uuid4().hex)
    store.commit({name.removeprefix("ctx_"): rows.where("outcome = 'loaded'").drop("outcome") for name, rows in judged.items()}, mode="replace")
    return outcomes(judged)


def append_low_generation(spark: SparkSession, data_dir: str, store: ContextStore) -> str | None:
    """Append low-generation anomalies to the store's anomaly table."""
    from vatio.plans.common import points
    factors = staged(generator_capacity_factor(points(spark, data_dir), store.table("generator")), "capacity-factors")
    return store.commit({"anomalies": N.low_generation_anomalies(factors, store.table("anomalies"))})


def renew_device_failures(store: ContextStore, days: DataFrame, record: RunFolders) -> str | None:
    """Bring the stored device failures up to date with the device days of the telemetry job.

    New failures are added, and those that a late reading has filled are
    withdrawn; all other anomalies stay as they are.  ``record`` remembers
    which rows come from here.  Homes that the store doesn't know are left out.
    """
    stored = store.table("anomalies")
    known = store.table("home").select("home_id").distinct()
    current = failure_anomalies(device_failures(days), store.table("device"), stored).join(known, "home_id", "left_semi")
    key = ["home_id", "reading_device", "timestamp"]
    schema = "anomaly_id bigint, home_id string, reading_device string, timestamp timestamp"
    last = record.newest()
    earlier = record.read(last, "failures", schema) if last else store.spark.createDataFrame([], schema)
    # A run that stopped before its commit has recorded rows that the store lacks.
    earlier = staged(earlier.join(stored.where("anomaly_type = 'device_failure'"), ["anomaly_id", "home_id", "timestamp"], "left_semi"), "earlier-failures")
    current = staged(current, "device-failures")
    ids = earlier.select(*key, F.col("anomaly_id").alias("known_id"))
    record.write({"failures": current.join(ids, key, "left").select(F.coalesce("known_id", "anomaly_id").alias("anomaly_id"), *key)})
    return store.commit({"anomalies": renewed_anomalies(stored, earlier, current)}, mode="replace")


def delete_devices(store: ContextStore, device_ids: DataFrame) -> str | None:
    """Delete devices; their anomalies stay with the device set to null (one commit)."""
    st = store.tables()
    out = Q.delete_devices(device_ids, st["device"], st["anomalies"])
    return store.commit(out, mode="replace")


def delete_generators(store: ContextStore, generator_ids: DataFrame) -> str | None:
    """Delete generators and, by cascade, their shades (one commit)."""
    st = store.tables()
    out = Q.delete_generators(generator_ids, st["generator"], st["generator_shade"])
    return store.commit(out, mode="replace")


def delete_tariffs(store: ContextStore, tariff_ids: DataFrame | None = None) -> DataFrame:
    """Delete the tariffs that no home or bill uses, and return the outcome for each."""
    st = store.tables()
    outcomes = Q.delete_tariffs(st["tariffs"], st["home"], st["energy_bills"], tariff_ids)
    gone = outcomes.where("outcome = 'deleted'").select("tariff_id")
    store.commit({"tariffs": st["tariffs"].join(gone, "tariff_id", "left_anti")}, mode="replace")
    return outcomes
