"""A home battery simulated over metered hours.

An hour moves the charge by what is generated less what is consumed and holds it
between empty and full.  Such steps combine into one of the same kind, so each
day is reduced to one step first; running combinations of the days then give
the charge that every day starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.operators.billing import classed_totals
from vatio.session import staged


def _step(move: Column, low: Column, high: Column) -> Column:
    return F.struct(move.alias("move"), low.alias("low"), high.alias("high"))


def after(step: Column, charge: Column) -> Column:
    """The charge after a step: moved, then held between low and high."""
    return F.least(step["high"], F.greatest(step["low"], charge + step["move"]))


def combined(first: Column, second: Column) -> Column:
    """One step that does what ``first`` and then ``second`` do."""
    return _step(first["move"] + second["move"], after(second, first["low"]), after(second, first["high"]))


def battery_days(points: DataFrame, device: DataFrame, generator: DataFrame, battery: DataFrame) -> DataFrame:
    """What each home's battery charges and gives back per UTC day, and what is left to the grid.

    ``battery.capacity`` is in Wh, and a home's greatest one counts.  The
    battery starts empty and loses nothing.
    """
    capacity = battery.groupBy("home_id").agg((F.max("capacity") / 1000).alias("full")).where("full > 0")
    hourly = classed_totals(points.withColumn("hour", F.date_trunc("hour", "time")).withColumnRenamed("hogar", "home_id"),
                            device, generator, ["home_id", "hour"])
    moves = F.transform(F.array_sort(F.collect_list(F.struct("hour", (F.col("g") - F.col("c")).alias("move")))), lambda h: h["move"])
    days = hourly.groupBy("home_id", F.to_date("hour").alias("day")).agg(moves.alias("moves")).join(capacity, "home_id")
    # A step that changes nothing: the charge is within these bounds anyway.
    still = _step(F.lit(0.0), F.lit(0.0), F.col("full"))
    days = staged(days.withColumn("step", F.aggregate("moves", still, lambda done, move: combined(
        done, _step(move, F.lit(0.0), F.col("full"))))), "battery-days")

    most = days.groupBy("home_id").count().agg(F.max("count")).first()[0] or 0
    order = Window.partitionBy("home_id").orderBy("day")
    chained, back = days.withColumn("chain", F.col("step")), 1
    while back < most:  # doubles the number of days that a chain covers
        earlier = F.lag("chain", back).over(order)
        chained = chained.withColumn("earlier", earlier).withColumn(
            "chain", F.when(F.col("earlier").isNotNull(), combined(F.col("earlier"), F.col("chain"))).otherwise(F.col("chain"))).drop("earlier")
        back *= 2
    start = F.coalesce(F.lag(after(F.col("chain"), F.lit(0.0))).over(order), F.lit(0.0))

    def hour(done: Column, move: Column) -> Column:
        charge = F.least(F.col("full"), F.greatest(F.lit(0.0), done["charge"] + move))
        stored = charge - done["charge"]
        return F.struct(charge.alias("charge"), (done["charged"] + F.greatest(stored, F.lit(0.0))).alias("charged"),
                        (done["discharged"] + F.greatest(-stored, F.lit(0.0))).alias("discharged"),
                        (done["bought"] + F.greatest(stored - move, F.lit(0.0))).alias("bought"),
                        (done["sold"] + F.greatest(move - stored, F.lit(0.0))).alias("sold"))

    none = [F.lit(0.0).alias(c) for c in ("charged", "discharged", "bought", "sold")]
    total = chained.withColumn("start", start).withColumn("d", F.aggregate("moves", F.struct(F.col("start").alias("charge"), *none), hour))
    return total.select("home_id", "day", F.col("d.charged").alias("charged_kwh"), F.col("d.discharged").alias("discharged_kwh"),
                        F.col("d.bought").alias("import_kwh"), F.col("d.sold").alias("export_kwh"), F.col("d.charge").alias("charge_end_kwh"))
