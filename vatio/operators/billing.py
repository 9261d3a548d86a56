"""Billing: periods, prices, metered usage, bills and bill audits.

Periods are 30-day windows ending on a run date (not calendar months), so a
point's period offset is arithmetic on its UTC date and metered usage is an
equi-join on (home, offset) instead of a range join.  Arbitrary stored
periods are matched through per-day totals and exploded bill days, again an
equi-join.  Money and energy quantities are rounded with ``round_cents``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.rounding import round_cents

DEFAULT_AS_OF = dt.date(2024, 3, 31)
N_PERIODS = 6
PERIOD_DAYS = 30


def billing_periods(home: DataFrame, as_of: dt.date = DEFAULT_AS_OF, n: int = N_PERIODS,
                    days: int = PERIOD_DAYS) -> DataFrame:
    """Per distinct home and offset o: end = as_of - days*o, start = end - days."""
    end = F.date_sub(F.lit(as_of), F.col("period_offset") * F.lit(days))
    return (home.select("home_id").where(F.col("home_id").isNotNull()).distinct()
            .select("home_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("period_offset"))
            .select("home_id", F.col("period_offset").cast("int").alias("period_offset"),
                    F.date_sub(end, days).alias("billing_period_start"), end.alias("billing_period_end")))


def period_offset(time: Column, as_of: dt.date = DEFAULT_AS_OF, n: int = N_PERIODS,
                  days: int = PERIOD_DAYS) -> Column:
    """Offset of the period holding an instant, or null outside the n periods."""
    days_before = F.datediff(F.lit(as_of), F.to_date(time))
    o = F.floor((days_before - F.lit(1)) / F.lit(days)).cast("int")
    return F.when((days_before >= 1) & (o < n), o)


def home_prices(home: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each stored home's tariff and price, or why it has none."""
    per_home = (home.groupBy("home_id")
                .agg(F.count_distinct("tariff_id").alias("n_ids"), F.min("tariff_id").alias("tid")))
    t = tariffs.select(F.col("tariff_id").alias("tid"), "tariff_name", "price_per_kwh")
    joined = per_home.join(t, "tid", "left")
    status = (F.when(F.col("n_ids") == 0, F.lit("no_tariff"))
              .when(F.col("n_ids") > 1, F.lit("conflicting_tariffs"))
              .when(F.col("tariff_name").isNull() & F.col("price_per_kwh").isNull(), F.lit("unknown_tariff"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return joined.select(
        "home_id", status.alias("status"),
        F.when(F.col("n_ids") == 1, F.col("tid")).alias("tariff_id"),
        F.when(ok, F.col("tariff_name")).alias("tariff_name"),
        F.when(ok, F.col("price_per_kwh")).alias("price_per_kwh"))


def homes_generator_flag(home: DataFrame, generator: DataFrame) -> DataFrame:
    gens = generator.groupBy("home_id").agg(F.count_distinct("generator_id").alias("n"))
    return (home.select("home_id").distinct().join(gens, "home_id", "left")
            .select("home_id", F.col("n").isNotNull().alias("has_generator"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_generators")))


def home_device_lists(home: DataFrame, device: DataFrame) -> DataFrame:
    """Each home's distinct device ids in byte order (empty when none)."""
    lists = device.groupBy("home_id").agg(F.array_sort(F.collect_set("device_id")).alias("device_ids"))
    return (home.select("home_id").distinct().join(lists, "home_id", "left")
            .select("home_id", F.coalesce(F.col("device_ids"), F.array().cast("array<string>")).alias("device_ids"))
            .withColumn("n_devices", F.size("device_ids")))


def classify_points(points: DataFrame, device: DataFrame, generator: DataFrame) -> DataFrame:
    """Points with ``cls`` 'consumption' (a stored device id) or 'generation' (a stored generator id).

    Other points are dropped.  The id sets join as ordinary joins, so AQE
    broadcasts them only when their measured size allows.
    """
    dev = device.select(F.col("device_id").alias("id_disp")).distinct().withColumn("_dev", F.lit(True))
    gen = generator.select(F.col("generator_id").alias("id_disp")).distinct().withColumn("_gen", F.lit(True))
    cls = F.when(F.col("_dev"), F.lit("consumption")).when(F.col("_gen"), F.lit("generation"))
    return (points.join(dev, "id_disp", "left").join(gen, "id_disp", "left")
            .withColumn("cls", cls).where(F.col("cls").isNotNull()).drop("_dev", "_gen"))


def classed_totals(points: DataFrame, device: DataFrame, generator: DataFrame, keys: list[str]) -> DataFrame:
    """Consumption (``c``), generation (``g``) and classed point count (``n``) per ``keys``.

    Points are first summed per (keys, device) — partially aggregated
    map-side — so the id-set joins see one row per device and group instead
    of one per point, and a hot home or device never skews them.
    """
    per_device = (points.groupBy(*keys, "id_disp")
                  .agg(F.sum("energy_abs_kwh").alias("_e"), F.count("*").alias("_n")))
    classed = classify_points(per_device, device, generator)
    return (classed.groupBy(*keys)
            .agg(F.sum(F.when(F.col("cls") == "consumption", F.col("_e")).otherwise(0.0)).alias("c"),
                 F.sum(F.when(F.col("cls") == "generation", F.col("_e")).otherwise(0.0)).alias("g"),
                 F.sum("_n").alias("n")))


def metered_usage(points: DataFrame, home: DataFrame, device: DataFrame, generator: DataFrame,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Consumption, generation and export per home and billing period, from telemetry."""
    dated = (points.withColumn("period_offset", period_offset(F.col("time"), as_of))
             .where(F.col("period_offset").isNotNull())
             .withColumnRenamed("hogar", "home_id"))
    per = classed_totals(dated, device, generator, ["home_id", "period_offset"])
    periods = billing_periods(home, as_of)
    out = periods.join(per, ["home_id", "period_offset"], "left")
    c = F.coalesce(F.col("c"), F.lit(0.0))
    g = F.coalesce(F.col("g"), F.lit(0.0))
    return out.select("home_id", "period_offset", "billing_period_start", "billing_period_end",
                      c.alias("consumption_kwh"), g.alias("generation_kwh"),
                      F.greatest(g - c, F.lit(0.0)).alias("export_kwh"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_points"))


def build_bills(usage: DataFrame, prices: DataFrame, gen_flag: DataFrame, stored_bills: DataFrame) -> DataFrame:
    """Six bills per priced home; ids continue after the largest stored bill id."""
    priced = prices.where(F.col("status") == "ok").select("home_id", "tariff_id", "price_per_kwh")
    rows = (usage.join(priced, "home_id").join(gen_flag.select("home_id", "has_generator"), "home_id", "left")
            .withColumn("has_generator", F.coalesce(F.col("has_generator"), F.lit(False))))
    cons = round_cents(F.col("consumption_kwh"))
    gen = F.when(F.col("has_generator"), round_cents(F.col("generation_kwh"))).otherwise(F.lit(0.0))
    exp = F.when(F.col("has_generator"), round_cents(F.col("export_kwh"))).otherwise(F.lit(0.0))
    bills = rows.select("home_id", "tariff_id", "period_offset", "billing_period_start", "billing_period_end",
                        "price_per_kwh", cons.alias("total_consumption_kwh"), gen.alias("generation_kwh"),
                        exp.alias("grid_export_kwh"))
    bills = bills.withColumn("grid_import_kwh", round_cents(
        F.greatest(F.col("total_consumption_kwh") - F.col("generation_kwh"), F.lit(0.0))))
    bills = bills.withColumn("total_cost", round_cents(F.col("grid_import_kwh") * F.col("price_per_kwh")))
    start = stored_bills.agg(F.max("bill_id").alias("start"))
    with_ids = assign_bill_ids(bills, start)
    return with_ids.select("bill_id", "home_id", "tariff_id", "billing_period_start", "billing_period_end",
                           "total_consumption_kwh", "total_cost", "generation_kwh", "grid_import_kwh",
                           "grid_export_kwh", "period_offset", "price_per_kwh")


def assign_bill_ids(bills: DataFrame, start: DataFrame) -> DataFrame:
    from vatio.operators.ids import assign_ids
    return assign_ids(bills, "bill_id", ["home_id", "period_offset"], start)


BILL_COLUMNS = ["bill_id", "home_id", "tariff_id", "billing_period_start", "billing_period_end",
                "total_consumption_kwh", "total_cost", "generation_kwh", "grid_import_kwh", "grid_export_kwh"]


def tariff_what_if(bills: DataFrame, tariffs: DataFrame) -> DataFrame:
    """The newest bill of each priced home re-priced under every stored tariff.

    Every pair of a bill and a tariff is a row of the result; Spark picks how
    to send the tariffs by their size.
    """
    newest = bills.where(F.col("period_offset") == 0)
    t = tariffs.select(F.col("tariff_id").alias("t_id"), F.col("tariff_name").alias("t_name"),
                       F.col("price_per_kwh").alias("t_price"))
    paired = newest.crossJoin(t)
    cost = round_cents(F.col("grid_import_kwh") * F.col("t_price"))
    return paired.select(
        "home_id", F.col("t_id").alias("tariff_id"), F.col("t_name").alias("tariff_name"), "grid_import_kwh",
        cost.alias("cost"), F.col("total_cost").alias("current_cost"),
        (F.col("total_cost") - cost).alias("saving"),
        (F.col("t_id") == F.col("tariff_id")).alias("is_current"))


def monthly_tariff_revenue(bills: DataFrame) -> DataFrame:
    """Revenue and import per tariff and month of period end, with a total row per month."""
    month = F.trunc(F.col("billing_period_end"), "month")
    agg = (bills.withColumn("month", month)
           .rollup("month", "tariff_id")
           .agg(F.grouping("tariff_id").alias("_gt"), F.grouping("month").alias("_gm"),
                F.count("*").alias("n_bills"), F.count_distinct("home_id").alias("n_homes"),
                F.sum("total_cost").alias("revenue"), F.sum("grid_import_kwh").alias("import_kwh")))
    return agg.where(F.col("_gm") == 0).select(
        "tariff_id", "month", (F.col("_gt") == 1).alias("is_total"), "n_bills", "n_homes", "revenue",
        "import_kwh")


def top_consuming_homes(points: DataFrame, device: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The k homes with the largest metered consumption per UTC calendar month.

    Top-k runs in two steps: the best k per (month, home-hash bucket), then the
    best k of those per month, so no task ranks all homes of a month.
    """
    dev = device.select(F.col("device_id").alias("id_disp")).distinct()
    per_device = (points.groupBy(F.trunc(F.col("time"), "month").alias("month"), F.col("hogar").alias("home_id"),
                                 "id_disp")
                  .agg(F.sum("energy_abs_kwh").alias("_e")))
    per = (per_device.join(dev, "id_disp", "left_semi").groupBy("month", "home_id")
           .agg(F.sum("_e").alias("consumption_kwh")))
    order = [F.col("consumption_kwh").desc(), F.col("home_id").asc()]
    bucket = F.pmod(F.xxhash64("home_id"), F.lit(buckets))
    local = (per.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("month", "_b").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_b", "_r"))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("month", F.col("rank").cast("int"), "home_id", "consumption_kwh")


def generation_share(points: DataFrame, gen_flag: DataFrame, device: DataFrame, generator: DataFrame) -> DataFrame:
    homes = gen_flag.where("has_generator").select("home_id")
    per = classed_totals(points.withColumnRenamed("hogar", "home_id"), device, generator, ["home_id"])
    out = homes.join(per, "home_id", "left")
    c = F.coalesce(F.col("c"), F.lit(0.0))
    g = F.coalesce(F.col("g"), F.lit(0.0))
    return out.select("home_id", c.alias("consumption_kwh"), g.alias("generation_kwh"),
                      F.when(c != 0, F.try_divide(F.least(g, c), c)).alias("share"),
                      F.greatest(g - c, F.lit(0.0)).alias("surplus_kwh"))


def stored_bill_audit(bills: DataFrame, tariffs: DataFrame, generator: DataFrame) -> DataFrame:
    """One row per stored bill and billing rule it breaks."""
    t = tariffs.groupBy("tariff_id").agg(F.min("price_per_kwh").alias("_price"), F.lit(True).alias("_tk"))
    g = generator.select("home_id").distinct().withColumn("_has_gen", F.lit(True))
    b = bills.join(t, "tariff_id", "left").join(g, "home_id", "left")
    b = b.withColumn("_known", F.col("_tk").isNotNull())
    exp_import = round_cents(F.greatest(F.col("total_consumption_kwh") - F.col("generation_kwh"), F.lit(0.0)))
    exp_cost = round_cents(F.col("grid_import_kwh") * F.col("_price"))
    no_gen = F.col("_has_gen").isNull()
    rules = F.array_compact(F.array(
        F.when(~F.col("_known"), F.struct(F.lit("unknown_tariff").alias("rule"), F.lit(None).cast("double").alias("expected"), F.lit(None).cast("double").alias("actual"))),
        F.when(F.col("generation_kwh").isNull(), F.struct(F.lit("missing_generation").alias("rule"), F.lit(None).cast("double").alias("expected"), F.lit(None).cast("double").alias("actual"))),
        F.when(F.col("generation_kwh").isNotNull() & ~exp_import.eqNullSafe(F.col("grid_import_kwh")),
               F.struct(F.lit("import_mismatch").alias("rule"), exp_import.alias("expected"), F.col("grid_import_kwh").alias("actual"))),
        F.when(F.col("_known") & ~exp_cost.eqNullSafe(F.col("total_cost")),
               F.struct(F.lit("cost_mismatch").alias("rule"), exp_cost.alias("expected"), F.col("total_cost").alias("actual"))),
        F.when(no_gen & ((F.col("generation_kwh") != 0) | (F.col("grid_export_kwh") != 0)),
               F.struct(F.lit("generation_without_generator").alias("rule"), F.lit(None).cast("double").alias("expected"), F.lit(None).cast("double").alias("actual"))),
    ))
    return b.select("bill_id", F.explode(rules).alias("r")).select("bill_id", "r.rule", "r.expected", "r.actual")


def bill_period_overlaps(bills: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Pairs of bills of one home whose [start, end) periods share a day.

    Bills are matched through the ``days``-long time buckets they touch, an
    equi-join on (home, bucket), so only bills near each other in time are
    compared instead of every pair of a home's bills.
    """
    ok = bills.where(F.col("billing_period_start").isNotNull() & F.col("billing_period_end").isNotNull()
                     & (F.col("billing_period_start") < F.col("billing_period_end")))
    epoch = F.lit(dt.date(1970, 1, 1))
    first_b = F.floor(F.datediff(F.col("billing_period_start"), epoch) / days)
    last_b = F.floor((F.datediff(F.col("billing_period_end"), epoch) - 1) / days)
    buck = ok.select("home_id", "bill_id", "billing_period_start", "billing_period_end",
                     F.explode(F.sequence(first_b, last_b)).alias("bucket"))
    a = buck.select(*[F.col(c).alias(f"a_{c}") for c in buck.columns])
    b = buck.select(*[F.col(c).alias(f"b_{c}") for c in buck.columns])
    cond = ((F.col("a_home_id") == F.col("b_home_id")) & (F.col("a_bucket") == F.col("b_bucket"))
            & (F.col("a_bill_id") < F.col("b_bill_id"))
            & (F.col("a_billing_period_start") < F.col("b_billing_period_end"))
            & (F.col("b_billing_period_start") < F.col("a_billing_period_end")))
    pairs = a.join(b, cond).select(
        F.col("a_home_id").alias("home_id"), F.col("a_bill_id").alias("bill_id_a"),
        F.col("b_bill_id").alias("bill_id_b"),
        F.datediff(F.least("a_billing_period_end", "b_billing_period_end"),
                   F.greatest("a_billing_period_start", "b_billing_period_start")).cast("int").alias("overlap_days"),
        ((F.col("a_billing_period_start") == F.col("b_billing_period_start"))
         & (F.col("a_billing_period_end") == F.col("b_billing_period_end"))).alias("same_period"))
    return pairs.dropDuplicates(["bill_id_a", "bill_id_b"])


def daily_classed_totals(points: DataFrame, device: DataFrame, generator: DataFrame) -> DataFrame:
    """Per home and UTC day: consumption and generation energy and classed point count."""
    dated = points.withColumn("day", F.to_date("time")).withColumnRenamed("hogar", "home_id")
    return classed_totals(dated, device, generator, ["home_id", "day"])


def bill_meter_reconciliation(bills: DataFrame, points: DataFrame, device: DataFrame,
                              generator: DataFrame) -> DataFrame:
    """Stored bill quantities against telemetry over the same [start, end) days."""
    ok = bills.where(F.col("billing_period_start") < F.col("billing_period_end"))
    days = ok.select("bill_id", "home_id", F.explode(F.sequence(
        F.col("billing_period_start"), F.date_sub(F.col("billing_period_end"), 1))).alias("day"))
    daily = daily_classed_totals(points, device, generator)
    # Spark judges the days by the size of the bills they come from, a small part of theirs, and would broadcast them.
    metered = (days.hint("merge").join(daily, ["home_id", "day"])
               .groupBy("bill_id").agg(F.sum("c").alias("mc"), F.sum("g").alias("mg"), F.sum("n").alias("n")))
    out = ok.join(metered, "bill_id", "left")
    mc = F.coalesce(F.col("mc"), F.lit(0.0))
    mg = F.coalesce(F.col("mg"), F.lit(0.0))
    return out.select("bill_id", "home_id", "billing_period_start", "billing_period_end",
                      mc.alias("metered_consumption_kwh"), mg.alias("metered_generation_kwh"),
                      (F.col("total_consumption_kwh") - mc).alias("consumption_diff"),
                      (F.col("generation_kwh") - mg).alias("generation_diff"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_points"))
