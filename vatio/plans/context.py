"""Context jobs: configuration audit, bootstrap load and the bootstrap tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.operators import config as C
from vatio.operators.as_of import with_config_in_force
from vatio.plans.common import log, points
from vatio.schemas import STORE_SCHEMAS
from vatio.session import scratch_dir
from vatio.sinks.config_ledger import ConfigLedger
from vatio.sinks.device_history import DeviceHistory
from vatio.sinks.runs import RunFolders


def config_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configuration candidate: valid envelope, loadable, problems, first valid."""
    return C.audit_messages(log(spark, data_dir)).drop("topic")


def _bootstrap(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return C.bootstrap_tables(spark, log(spark, data_dir))


def context_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home table a fresh store gets from the first valid configuration message."""
    return _bootstrap(spark, data_dir)["home"]


def bootstrap_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bootstrap(spark, data_dir)["tariffs"]


def bootstrap_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bootstrap(spark, data_dir)["device"]


def bootstrap_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bootstrap(spark, data_dir)["generator"]


def bootstrap_batteries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bootstrap(spark, data_dir)["battery"]


def bootstrap_shades(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bootstrap(spark, data_dir)["generator_shade"]


#: A bootstrap table's key, and the key it refers to.
BOOTSTRAP_KEYS = {"tariffs": ("tariff_id", None), "home": ("home_id", "tariff_id"), "device": ("device_id", "home_id"),
                  "generator": ("generator_id", "home_id"), "battery": ("battery_id", "home_id"),
                  "generator_shade": ("shade_id", "generator_id")}


def commit_bootstrap(spark: SparkSession, messages: DataFrame, root: str) -> RunFolders:
    """Write the six bootstrap tables as one run; without a loadable bootstrap message nothing is written."""
    runs = RunFolders(spark, root)
    parsed = C.ConfigMessages(messages)
    if not parsed.keys("first_valid AND loadable").isEmpty():
        runs.write(dict(C.bootstrap_tables(spark, None, parsed)))
    return runs


def committed_keys(runs: RunFolders) -> DataFrame:
    """(table_name, row_key, parent_key) of all rows of the newest complete run."""
    run, rows = runs.newest(), [runs.spark.createDataFrame([], "table_name string, row_key string, parent_key string")]
    for name, (key, parent) in BOOTSTRAP_KEYS.items() if run else ():
        rows.append(runs.read(run, name, STORE_SCHEMAS[name]).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"),
            (F.col(parent) if parent else F.lit(None)).cast("string").alias("parent_key")))
    return reduce(DataFrame.unionByName, rows)


def context_bootstrap_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys of the bootstrap tables, read back from the run that committed them together."""
    return committed_keys(commit_bootstrap(spark, log(spark, data_dir), scratch_dir(spark, "bootstrap")))


def config_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each configuration message did to the stored context, one commit per message."""
    ledger = ConfigLedger(spark, scratch_dir(spark, "ledger"), data_dir)
    ledger.load(log(spark, data_dir))
    return ledger.log().select("partition", "offset", "timestamp", "outcome", "commit_no", F.col("n_home").alias("n_homes"),
                               F.col("n_device").alias("n_devices"), F.col("n_generator").alias("n_generators"),
                               F.col("n_battery").alias("n_batteries"), F.col("n_generator_shade").alias("n_shades"))


def points_with_device_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with the configuration of its device that was in force at its time."""
    history = DeviceHistory(spark, scratch_dir(spark, "device-history"))
    history.extend(log(spark, data_dir))
    return with_config_in_force(points(spark, data_dir).select("hogar", "tipo_disp", "id_disp", "time"), history.versions())


def context_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes inserted by applying every loadable message, in order, to the stored context."""
    from vatio.operators.merge import incremental_load
    from vatio.plans.common import store
    return incremental_load(spark, log(spark, data_dir), store(spark, data_dir))["home"]


def device_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each load's declared home, type and max power across loadable messages."""
    from vatio.operators.merge import device_config_history as history
    return history(log(spark, data_dir))


def config_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads added, removed or changed between the latest configuration of a home and the store."""
    from vatio.operators.merge import config_store_drift as drift
    from vatio.plans.common import store
    return drift(log(spark, data_dir), store(spark, data_dir).device)


def shared_id_home_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes linked through device, generator or battery ids claimed by more than one home."""
    from pyspark.sql import functions as F
    from vatio.operators.graph import shared_id_groups
    from vatio.plans.common import store
    elements = C.ConfigMessages(log(spark, data_dir)).elements_of("valid")
    st = store(spark, data_dir)
    claims = (C.load_items(elements).select(F.col("hogar").alias("home_id"), F.col("device_id").alias("id"))
              .unionByName(elements.select(F.col("hogar").alias("home_id"), F.col("generator_id").alias("id")))
              .unionByName(elements.select(F.col("hogar").alias("home_id"), F.col("battery_id").alias("id")))
              .unionByName(st.device.select("home_id", F.col("device_id").alias("id")))
              .unionByName(st.generator.select("home_id", F.col("generator_id").alias("id")))
              .unionByName(st.battery.select("home_id", F.col("battery_id").alias("id"))))
    return shared_id_groups(claims)
