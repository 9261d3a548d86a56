"""Incremental context loads: apply loadable messages in log order, insert-if-absent.

Keys already in the store, or inserted by an earlier message, are skipped;
stored rows never change.  A message that would give a home a second
generator or battery with a different id (counting stored rows) is skipped
whole.  Whether a message is skipped depends on earlier messages, but only on
those that claim the same ids or homes.  So each round decides all messages at
once that no undecided earlier one can affect, and the rounds follow the
longest chain of such claims, not the number of messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatio.operators import config as C
from vatio.operators.ids import assign_ids
from vatio.operators.lazy import LazyTables
from vatio.session import staged

MSG_KEY = C.MSG_KEY
#: The tables that a configuration message adds rows to.
LOADED_TABLES = ["home", "device", "generator", "battery", "generator_shade"]


def decide_skips(elements: DataFrame, store) -> DataFrame:
    """``msg_rank`` of the messages skipped because a home would get a second generator or battery.

    An id that the store or an applied message holds is inserted nowhere, so
    claims of it don't matter.  Any other claim of a home that holds an id
    already is a conflict, unless an undecided earlier message claims the id.
    """
    def claims(rows: DataFrame, kind: str, home: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), F.col(home).alias("home"), *[
            c for c in ("msg_rank", "pos") if c in rows.columns])

    new = claims(C.generator_claims(elements), "generator", "hogar").unionByName(claims(C.battery_claims(elements), "battery", "hogar"))
    # Within a message the first claim of an id counts.
    undecided = staged(new.groupBy("msg_rank", "kind", "id").agg(F.min_by("home", "pos").alias("home")), "claims")
    held = claims(store.generator, "generator", "home_id").unionByName(claims(store.battery, "battery", "home_id"))
    skipped = [undecided.where("false").select("msg_rank")]
    while not undecided.isEmpty():
        undecided = undecided.join(held.select("kind", "id").distinct(), ["kind", "id"], "left_anti")
        first_of_id = undecided.groupBy("kind", "id").agg(F.min("msg_rank").alias("first_of_id"))
        first_of_home = undecided.groupBy("kind", "home").agg(F.min("msg_rank").alias("first_of_home"))
        taken = held.select("kind", "home", F.lit(True).alias("taken")).distinct()
        first = F.col("msg_rank") == F.col("first_of_id")
        judged = staged(undecided.join(first_of_id, ["kind", "id"]).join(first_of_home, ["kind", "home"]).join(taken, ["kind", "home"], "left")
                        .select("msg_rank", "kind", "id", "home", (first & F.col("taken").isNotNull()).alias("conflict"),
                                (first & F.col("taken").isNull() & (F.col("msg_rank") == F.col("first_of_home"))).alias("free")), "judged-claims")
        decided = (judged.groupBy("msg_rank").agg(F.bool_or("conflict").alias("skip"), F.bool_and("free").alias("apply"))
                   .where("skip or apply"))
        skipped.append(decided.where("skip").select("msg_rank"))
        applied = judged.join(decided.where("not skip").select("msg_rank"), "msg_rank", "left_semi")
        held = staged(held.unionByName(applied.select("kind", "id", "home")), "held-ids")
        undecided = staged(judged.join(decided.select("msg_rank"), "msg_rank", "left_anti").select("msg_rank", "kind", "id", "home"), "claims")
    return staged(reduce(DataFrame.unionByName, skipped), "skipped-messages")


def incremental_load(spark, log: DataFrame, store, messages: C.ConfigMessages | None = None) -> LazyTables:
    """Rows each stored table gains from applying every loadable message in order.

    The tables named ``..._rows`` also have the key of the message that adds
    each row.  ``skipped`` lists the messages that are skipped, with the reason.
    """
    cm = messages or C.ConfigMessages(log)
    # Only keys are numbered: the documents themselves are large.
    ranks = assign_ids(cm.per_msg.where("loadable").select(*MSG_KEY, "timestamp"), "msg_rank", C.MSG_ORDER, 0)
    elements = staged(cm.elements_of("loadable").join(ranks.select(*MSG_KEY, "msg_rank"), MSG_KEY), "ranked-elements")
    skips = decide_skips(elements, store)
    applied = elements.join(skips, "msg_rank", "left_anti")
    order = ["msg_rank", "pos"]

    def absent(rows: DataFrame, name: str, key: list[str]) -> DataFrame:
        return rows.join(store.table(name).select(*key), key, "left_anti")

    def homes() -> DataFrame:
        tariffs = store.tariffs.groupBy("tariff_name").agg(F.min("tariff_id").alias("tariff_id"))
        return absent(C.homes_of(applied, order), "home", ["home_id"]).join(tariffs, "tariff_name", "left").select("home_id", "tariff_id", *MSG_KEY)

    def shades() -> DataFrame:
        new = absent(C.shades_of(applied, order), "generator_shade", ["generator_id", "shade_index"])
        return assign_ids(new, "shade_id", ["msg_rank", "pos", "spos"], store.generator_shade.agg(F.max("shade_id").alias("start")))

    tables = LazyTables({
        "home_rows": homes,
        "device_rows": lambda: absent(C.devices_of(C.load_items(applied), ["msg_rank", "pos", "lpos"]), "device", ["device_id"]),
        "generator_rows": lambda: absent(C.generators_of(applied, order), "generator", ["generator_id"]),
        "battery_rows": lambda: absent(C.batteries_of(applied, order), "battery", ["battery_id"]),
        "generator_shade_rows": shades,
        "home": lambda: tables["home_rows"].select("home_id", "tariff_id", F.col("partition").alias("source_partition"),
                                                   F.col("offset").alias("source_offset")),
        "device": lambda: tables["device_rows"].select("device_id", "home_id", "device_type", "max_power"),
        "generator": lambda: tables["generator_rows"].select("generator_id", "home_id", "max_power"),
        "battery": lambda: tables["battery_rows"].select("battery_id", "home_id", "capacity"),
        "generator_shade": lambda: tables["generator_shade_rows"].select("shade_id", "generator_id", "shade_index", "shade_label"),
        "skipped": lambda: ranks.join(skips, "msg_rank", "left_semi").select(
            *MSG_KEY, "timestamp", F.lit("second_generator_or_battery").alias("reason")),
    })
    return tables


def device_declarations(messages: C.ConfigMessages) -> DataFrame:
    """What each loadable message declares of each load: home, type and max power (the first listing in the message)."""
    loads = C.load_items(messages.elements_of("loadable")).where(F.col("device_id").isNotNull())
    place = F.struct("pos", "lpos")
    return (loads.groupBy(*MSG_KEY, "timestamp", "device_id")
            .agg(F.min_by(F.struct(F.col("hogar").alias("home_id"), "device_type", "max_power"), place).alias("d"))
            .select("device_id", "timestamp", "partition", "offset", "d.*"))


def device_versions(declarations: DataFrame) -> DataFrame:
    """Validity intervals of each load's declared (home, type, max power), in the order of the messages."""
    w = Window.partitionBy("device_id").orderBy(*C.MSG_ORDER)
    declared = F.struct("home_id", "device_type", "max_power")
    starts = (declarations.withColumn("_before", F.lag(declared).over(w))
              .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(declared))
              .withColumn("version", F.row_number().over(w).cast("int")))
    until = F.lead("timestamp").over(Window.partitionBy("device_id").orderBy("version"))
    return starts.select("device_id", "version", "home_id", "device_type", "max_power", F.col("timestamp").alias("valid_from"),
                         until.alias("valid_to"), until.isNull().alias("is_current"))


def device_config_history(log: DataFrame) -> DataFrame:
    """Versions of each load's declared home, type and max power across loadable messages."""
    return device_versions(device_declarations(C.ConfigMessages(log)))


def config_store_drift(log: DataFrame, stored_device: DataFrame) -> DataFrame:
    """Loads added, removed or changed between each home's latest loadable message and the store."""
    elements = C.ConfigMessages(log).elements_of("loadable").where(F.col("hogar").isNotNull())
    latest = (elements.select("hogar", *MSG_KEY, *[F.col(c).alias(f"_{c}") for c in ["timestamp"]])
              .groupBy("hogar")
              .agg(F.max(F.struct("_timestamp", "partition", "offset", "topic")).alias("m"))
              .select("hogar", F.col("m.topic").alias("topic"), F.col("m.partition").alias("partition"),
                      F.col("m.offset").alias("offset")))
    loads = C.load_items(elements).join(latest, ["hogar", *MSG_KEY], "left_semi").where(
        F.col("device_id").isNotNull())
    declared = (loads.withColumn("_rn", F.row_number().over(
        Window.partitionBy("hogar", "device_id").orderBy("pos", "lpos"))).where("_rn = 1")
        .select(F.col("hogar").alias("home_id"), "device_id",
                F.col("device_type").alias("d_type"), F.col("max_power").alias("d_power")))
    homes = latest.select(F.col("hogar").alias("home_id"))
    stored = (stored_device.join(homes, "home_id", "left_semi")
              .groupBy("home_id", "device_id")
              .agg(F.collect_list(F.struct("device_type", "max_power")).alias("rows")))
    return _drift_rows(declared, stored)


def _drift_rows(declared: DataFrame, stored: DataFrame) -> DataFrame:
    d = declared.withColumn("_declared", F.lit(True))
    s = stored.withColumn("_stored", F.lit(True))
    both = d.join(s, ["home_id", "device_id"], "full_outer")
    differs = F.exists("rows", lambda r: ~(r["device_type"].eqNullSafe(F.col("d_type"))
                                            & r["max_power"].eqNullSafe(F.col("d_power"))))
    status = (F.when(F.col("_stored").isNull(), F.lit("added"))
              .when(F.col("_declared").isNull(), F.lit("removed"))
              .when(differs, F.lit("changed")))
    return both.select("home_id", "device_id", status.alias("status")).where(F.col("status").isNotNull())
