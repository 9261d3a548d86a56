"""Integrity rules of the context store, as jobs that return the violating rows.

The store's files do not enforce their declared constraints (not-null, keys,
foreign keys, ranges), so each rule is a scan, grouped count or anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Required (not-null) columns per stored table.
REQUIRED = {
    "ctx_tariffs": ["tariff_id", "tariff_name", "price_per_kwh"],
    "ctx_home": ["home_id", "tariff_id"],
    "ctx_device": ["device_id", "home_id", "device_type", "max_power"],
    "ctx_generator": ["generator_id", "home_id", "max_power"],
    "ctx_battery": ["battery_id", "home_id", "capacity"],
    "ctx_generator_shade": ["shade_id", "generator_id", "shade_index", "shade_label"],
    "ctx_anomalies": ["anomaly_id", "home_id", "timestamp", "anomaly_type"],
    "ctx_energy_bills": ["bill_id", "home_id", "tariff_id", "billing_period_start", "billing_period_end",
                         "total_consumption_kwh", "total_cost"],
}

# Primary and unique keys per stored table; a tuple is a composite key.
UNIQUE = {
    "ctx_tariffs": ["tariff_id", "tariff_name"],
    "ctx_home": ["home_id"],
    "ctx_device": ["device_id"],
    "ctx_generator": ["generator_id", "home_id"],
    "ctx_battery": ["battery_id", "home_id"],
    "ctx_generator_shade": ["shade_id", ("generator_id", "shade_index")],
    "ctx_anomalies": ["anomaly_id"],
    "ctx_energy_bills": ["bill_id"],
}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES = [
    ("ctx_home", "tariff_id", "ctx_tariffs", "tariff_id"),
    ("ctx_device", "home_id", "ctx_home", "home_id"),
    ("ctx_generator", "home_id", "ctx_home", "home_id"),
    ("ctx_battery", "home_id", "ctx_home", "home_id"),
    ("ctx_anomalies", "home_id", "ctx_home", "home_id"),
    ("ctx_energy_bills", "home_id", "ctx_home", "home_id"),
    ("ctx_generator_shade", "generator_id", "ctx_generator", "generator_id"),
    ("ctx_anomalies", "device_id", "ctx_device", "device_id"),
    ("ctx_energy_bills", "tariff_id", "ctx_tariffs", "tariff_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame | None:
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


def missing_required(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row and required column that is null (one scan per given table)."""
    out = []
    for name, df in tables.items():
        cols = REQUIRED[name]
        first = df.columns[0]
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        out.append(df.select(F.lit(name).alias("table_name"), F.col(first).cast("string").alias("row_key"),
                             F.explode(nulls).alias("column_name")))
    return _union(out)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one stored row of the given tables (null key parts ignored)."""
    out = []
    for name, df in tables.items():
        for key in UNIQUE[name]:
            cols = list(key) if isinstance(key, tuple) else [key]
            value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
            cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            out.append(df.where(cond).groupBy(value.alias("key_value")).agg(F.count("*").alias("n_rows"))
                       .where("n_rows > 1")
                       .select(F.lit(name).alias("table_name"), F.lit("|".join(cols)).alias("key_name"),
                               "key_value", "n_rows"))
    return _union(out)


def orphan_references(tables: dict[str, DataFrame], children: dict[str, DataFrame] | None = None) -> DataFrame | None:
    """Child rows whose non-null foreign key matches no parent value.

    With ``children``, only those rows are looked at; None if no key is declared for them.
    """
    children = tables if children is None else children
    out = []
    for child, ccol, parent, pcol in REFERENCES:
        if child not in children:
            continue
        c = children[child]
        first = c.columns[0]
        parents = tables[parent].select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        out.append(c.where(F.col(ccol).isNotNull())
                   .join(parents, F.col(ccol) == F.col("_k"), "left_anti")
                   .select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                           F.col(first).cast("string").alias("row_key"),
                           F.col(ccol).cast("string").alias("missing_value")))
    return _union(out)


def range_violations(anomalies: DataFrame, bills: DataFrame) -> DataFrame:
    """Severity outside 1..5 and bill periods that do not start before they end."""
    sev = (anomalies.where(F.col("severity").isNotNull() & ((F.col("severity") < 1) | (F.col("severity") > 5)))
           .select(F.lit("ctx_anomalies").alias("table_name"), F.col("anomaly_id").alias("row_key"),
                   F.lit("severity_range").alias("rule"), F.col("severity").cast("string").alias("detail")))
    per = (bills.where(F.col("billing_period_start").isNotNull() & F.col("billing_period_end").isNotNull()
                       & (F.col("billing_period_start") >= F.col("billing_period_end")))
           .select(F.lit("ctx_energy_bills").alias("table_name"), F.col("bill_id").alias("row_key"),
                   F.lit("period_order").alias("rule"),
                   F.concat_ws("/", F.col("billing_period_start").cast("string"),
                               F.col("billing_period_end").cast("string")).alias("detail")))
    return sev.unionByName(per)


def delete_homes(home: DataFrame, tariffs: DataFrame, device: DataFrame, generator: DataFrame,
                 battery: DataFrame, anomalies: DataFrame, bills: DataFrame,
                 homes: DataFrame | None = None) -> DataFrame:
    """Outcome of deleting each home of ``homes(home_id)`` under the declared rules.

    Anomalies and bills cascade; devices, generators and batteries block the
    delete.  By default the homes to delete are those whose tariff is null
    or unknown.
    """
    if homes is None:
        known = tariffs.select("tariff_id").where(F.col("tariff_id").isNotNull()).distinct()
        homes = (home.join(known, "tariff_id", "left_anti").select("home_id")
                 .union(home.where(F.col("tariff_id").isNull()).select("home_id")).distinct())
    homes = homes.select("home_id").distinct()

    def count_by_home(df: DataFrame, name: str) -> DataFrame:
        return df.join(homes, "home_id", "left_semi").groupBy("home_id").agg(F.count("*").alias(name))

    blockers = (count_by_home(device, "b1").join(count_by_home(generator, "b2"), "home_id", "full_outer")
                .join(count_by_home(battery, "b3"), "home_id", "full_outer")
                .select("home_id", (F.coalesce("b1", F.lit(0)) + F.coalesce("b2", F.lit(0))
                                    + F.coalesce("b3", F.lit(0))).alias("blockers")))
    rows = (homes.join(count_by_home(home, "n_home"), "home_id", "left")
            .join(blockers, "home_id", "left")
            .join(count_by_home(anomalies, "n_anom"), "home_id", "left")
            .join(count_by_home(bills, "n_bill"), "home_id", "left"))
    outcome = (F.when(F.col("n_home").isNull(), F.lit("absent"))
               .when(F.coalesce("blockers", F.lit(0)) > 0, F.lit("blocked"))
               .otherwise(F.lit("deleted")))
    deleted = outcome == "deleted"
    return rows.select(
        "home_id", outcome.alias("outcome"),
        F.coalesce("blockers", F.lit(0)).cast("bigint").alias("blockers"),
        F.when(deleted, F.col("n_home")).otherwise(0).cast("bigint").alias("home_rows_removed"),
        F.when(deleted, F.coalesce("n_anom", F.lit(0))).otherwise(0).cast("bigint").alias("anomalies_removed"),
        F.when(deleted, F.coalesce("n_bill", F.lit(0))).otherwise(0).cast("bigint").alias("bills_removed"))


def apply_home_deletes(outcomes: DataFrame, home: DataFrame, anomalies: DataFrame,
                       bills: DataFrame) -> dict[str, DataFrame]:
    """The store tables without deleted homes and their cascaded anomalies and bills."""
    gone = outcomes.where(F.col("outcome") == "deleted").select("home_id")
    return {"home": home.join(gone, "home_id", "left_anti"),
            "anomalies": anomalies.join(gone, "home_id", "left_anti"),
            "energy_bills": bills.join(gone, "home_id", "left_anti")}


def delete_devices(device_ids: DataFrame, device: DataFrame, anomalies: DataFrame) -> dict[str, DataFrame]:
    """Delete devices: their anomalies keep the row with the device set to null."""
    ids = device_ids.select(F.col("device_id").alias("_gone")).distinct()
    kept = device.join(ids, F.col("device_id") == F.col("_gone"), "left_anti")
    anom = (anomalies.join(ids, F.col("device_id") == F.col("_gone"), "left")
            .withColumn("device_id", F.when(F.col("_gone").isNull(), F.col("device_id")))
            .drop("_gone"))
    return {"device": kept, "anomalies": anom}


def delete_generators(generator_ids: DataFrame, generator: DataFrame, shades: DataFrame) -> dict[str, DataFrame]:
    """Delete generators and, by cascade, their shades."""
    ids = generator_ids.select("generator_id").distinct()
    return {"generator": generator.join(ids, "generator_id", "left_anti"),
            "generator_shade": shades.join(ids, "generator_id", "left_anti")}


def delete_tariffs(tariffs: DataFrame, home: DataFrame, bills: DataFrame,
                   tariff_ids: DataFrame | None = None) -> DataFrame:
    """Outcome of deleting each tariff of ``tariff_ids(tariff_id)``; homes and bills that use one block it.

    By default every stored tariff is tried, which removes the unused ones.
    """
    ids = (tariffs if tariff_ids is None else tariff_ids).select("tariff_id").dropna().distinct()

    def uses(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("tariff_id").agg(F.count("*").alias(name))

    stored = tariffs.groupBy("tariff_id").agg(F.min("tariff_name").alias("tariff_name"), F.lit(True).alias("_stored"))
    used = (F.coalesce("n_homes", F.lit(0)) + F.coalesce("n_bills", F.lit(0))) > 0
    outcome = F.when(F.col("_stored").isNull(), "absent").when(used, "blocked").otherwise("deleted")
    return (ids.join(stored, "tariff_id", "left").join(uses(home, "n_homes"), "tariff_id", "left")
            .join(uses(bills, "n_bills"), "tariff_id", "left")
            .select("tariff_id", "tariff_name", outcome.alias("outcome"), F.coalesce("n_homes", F.lit(0)).alias("n_homes"),
                    F.coalesce("n_bills", F.lit(0)).alias("n_bills")))


def equipment_of_unbilled_homes(equipment: DataFrame, key: str, bills: DataFrame) -> DataFrame:
    """Distinct ``key`` values of devices or generators whose home has no bill."""
    return equipment.join(bills.select("home_id").distinct(), "home_id", "left_anti").select(key).dropna().distinct()


def equipment_deletes(device_ids: DataFrame, generator_ids: DataFrame, device: DataFrame, generator: DataFrame,
                      shades: DataFrame, anomalies: DataFrame) -> DataFrame:
    """What deleting the devices and generators removes or clears, one row for each kind and id.

    Nothing blocks these deletes.  Anomalies of a device stay without it;
    shades of a generator go with it.
    """
    def outcome(kind: str, ids: DataFrame, key: str, rows: DataFrame, dependants: DataFrame) -> DataFrame:
        count = lambda df, name: df.groupBy(key).agg(F.count("*").alias(name))
        removed = F.coalesce("n_rows", F.lit(0))
        touched = F.when(removed > 0, F.coalesce("n_dependants", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        none = F.lit(0).cast("bigint")
        return (ids.select(key).dropna().distinct().join(count(rows, "n_rows"), key, "left")
                .join(count(dependants, "n_dependants"), key, "left")
                .select(F.lit(kind).alias("kind"), F.col(key).alias("id"),
                        F.when(removed > 0, "deleted").otherwise("absent").alias("outcome"), removed.alias("rows_removed"),
                        (touched if kind == "device" else none).alias("anomalies_cleared"),
                        (touched if kind == "generator" else none).alias("shades_removed")))

    return (outcome("device", device_ids, "device_id", device, anomalies)
            .unionByName(outcome("generator", generator_ids, "generator_id", generator, shades)))
