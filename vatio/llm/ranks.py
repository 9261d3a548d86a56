"""Running totals within groups of any size, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group: list[str], key: str, value: Column | str, ties: list[str],
                   name: str, bits: int = 12) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group, in order of ``key``.

    ``key`` is a uniform 64-bit hash.  Its leading bits split each group into
    ranges of like size; range totals are summed first, so no task sorts a
    whole group.  Nulls in the group columns form a group.  ``df`` is read
    twice and should be a stored table.
    """
    value = F.expr(value) if isinstance(value, str) else value
    ranged = df.withColumn("_range", F.shiftright(key, 64 - bits))
    totals = ranged.groupBy(*group, "_range").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    within = (Window.partitionBy(*group, "_range").orderBy(key, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranged = ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = [ranged[c].eqNullSafe(totals[c]) for c in [*group, "_range"]]
    on = same[0]
    for c in same[1:]:
        on = on & c
    joined = ranged.join(totals, on).select(*[ranged[c] for c in ranged.columns], totals["_before"])
    return joined.withColumn(name, F.col("_before") + F.col("_within")).drop("_range", "_before", "_within")
