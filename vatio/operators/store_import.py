"""Import of context tables that were stored without enforcing their declared rules.

Tables are judged parents first.  A row whose parent was refused is an orphan,
so a refusal spreads to children and their children in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.operators import quality as Q
from vatio.session import staged

#: Parents come before the tables that refer to them.
ORDER = ["ctx_tariffs", "ctx_home", "ctx_device", "ctx_generator", "ctx_battery", "ctx_generator_shade", "ctx_anomalies", "ctx_energy_bills"]
#: References that are cleared instead of refusing the row.
CLEARED = [("ctx_anomalies", "device_id")]
OUT_OF_RANGE = {"ctx_anomalies": "severity < 1 OR severity > 5", "ctx_energy_bills": "billing_period_start >= billing_period_end"}


def _place(columns: list[str]) -> Column:
    """Orders rows column by column, nulls last."""
    return F.struct(*[part for i, c in enumerate(columns) for part in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))])


def judged_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every row of the ``ctx_`` tables with its ``outcome``; only 'loaded' ones may enter a store that keeps the rules.

    The outcome is the first that applies: 'missing_required',
    'out_of_range', 'orphan' (a reference finds no loaded parent),
    'repeated_key' (another row of the same key is less), else 'loaded'.
    Anomalies of a device that isn't loaded lose the device and stay.
    """
    out: dict[str, DataFrame] = {}
    for name in ORDER:
        columns = tables[name].columns
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in Q.REQUIRED[name]])
        outcome = F.when(missing, "missing_required").when(F.expr(OUT_OF_RANGE.get(name, "false")), "out_of_range")
        # Equal rows are judged once and counted.
        rows = tables[name].groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("outcome", outcome)
        for i, (_, column, parent, key) in enumerate(r for r in Q.REFERENCES if r[0] == name):
            loaded = out[parent].where("outcome = 'loaded'").select(F.col(key).alias(column), F.lit(True).alias(f"_found{i}")).distinct()
            lost = F.col(column).isNotNull() & F.col(f"_found{i}").isNull()
            rows = rows.join(loaded, column, "left")
            if (name, column) in CLEARED:
                rows = rows.withColumn("_cleared", lost & F.col("outcome").isNull())
            else:
                rows = rows.withColumn("outcome", F.coalesce("outcome", F.when(lost, "orphan")))
            rows = rows.drop(f"_found{i}")
        for key in Q.UNIQUE[name]:
            parts = list(key) if isinstance(key, tuple) else [key]
            left = F.col("outcome").isNull()
            least = rows.where(left).groupBy(*parts).agg(F.min(_place(columns)).alias("_least"))
            rows = staged(rows.join(least, parts, "left").withColumn("outcome", F.when(left & (F.col("_least") != _place(columns)), "repeated_key")
                                                                     .otherwise(F.col("outcome"))).drop("_least"), "judged-keys")
        again = F.when(F.col("outcome").isNull(), F.when(F.col("_copy") == 1, "loaded").otherwise("repeated_key")).otherwise(F.col("outcome"))
        rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).withColumn("outcome", again)
        for _, column in [c for c in CLEARED if c[0] == name]:
            rows = rows.withColumn(column, F.when(~(F.col("_cleared") & (F.col("outcome") == "loaded")), F.col(column)))
        out[name] = staged(rows.select(*columns, "outcome"), "judged-rows")
    return out


def outcomes(judged: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, outcome) of every row; the key is the table's first column as text."""
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("string").alias("row_key"), "outcome")
                                          for name, rows in judged.items()])
