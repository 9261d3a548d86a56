import datetime as dt
import random
import re
from pyspark.sql import functions as F
from vatio.operators import billing as B


def test_bill_rules(spark):
    # (has_generator, price, consumption, generation, export) -> expected (gen, export, import, cost)
    cases = [(False, 0.18, 300.00, 100.00, 20.00, (0.0, 0.0, 300.00, 54.00)),
             (True, 0.12, 250.25, 100.00, 20.00, (100.00, 20.00, 150.25, 18.03)),
             (True, 0.18, 150.00, 250.00, 50.00, (250.00, 50.00, 0.00, 0.00)),
             (False, 0.25, 200.50, 0.0, 0.0, (0.0, 0.0, 200.50, 50.12))]
    usage = spark.createDataFrame(
        [(f"H{i}", 0, dt.date(2024, 3, 1), dt.date(2024, 3, 31), c[2], c[3], c[4], 1) for i, c in enumerate(cases)],
        "home_id string, period_offset int, billing_period_start date, billing_period_end date, "
        "consumption_kwh double, generation_kwh double, export_kwh double, n_points bigint")
    prices = spark.createDataFrame([(f"H{i}", "ok", i + 1, "t", c[1]) for i, c in enumerate(cases)],
                                   "home_id string, status string, tariff_id int, tariff_name string, "
                                   "price_per_kwh double")
    flags = spark.createDataFrame([(f"H{i}", c[0], 1) for i, c in enumerate(cases)],
                                  "home_id string, has_generator boolean, n_generators bigint")
    stored = spark.createDataFrame([(41,)], "bill_id bigint")
    bills = {r.home_id: r for r in B.build_bills(usage, prices, flags, stored).collect()}
    for i, c in enumerate(cases):
        b = bills[f"H{i}"]
        assert (b.generation_kwh, b.grid_export_kwh, b.grid_import_kwh, b.total_cost) == c[5]
    assert sorted(b.bill_id for b in bills.values()) == [42, 43, 44, 45]


def test_periods_and_offsets(spark):
    home = spark.createDataFrame([("H1", 1), ("H1", 2), ("H2", None)], "home_id string, tariff_id int")
    rows = B.billing_periods(home).where("home_id = 'H1'").orderBy("period_offset").collect()
    assert [r.billing_period_end for r in rows] == [dt.date(2024, 3, 31), dt.date(2024, 3, 1), dt.date(2024, 1, 31),
                                                   dt.date(2024, 1, 1), dt.date(2023, 12, 2), dt.date(2023, 11, 2)]
    assert all((r.billing_period_end - r.billing_period_start).days == 30 for r in rows)
    times = spark.createDataFrame([(dt.datetime(2024, 3, 30, 23, 59),), (dt.datetime(2024, 3, 31, 0, 0),),
                                   (dt.datetime(2024, 3, 1, 0, 0),), (dt.datetime(2024, 2, 29, 23, 0),),
                                   (dt.datetime(2023, 10, 3, 0, 0),), (dt.datetime(2023, 10, 2, 23, 0),)], "t timestamp")
    got = [r.o for r in times.select(B.period_offset(F.col("t")).alias("o")).collect()]
    assert got == [0, None, 0, 1, 5, None]


def test_home_prices_status(spark):
    home = spark.createDataFrame([("A", 1), ("B", None), ("C", 1), ("C", 2), ("D", 9), ("E", None), ("E", 3)],
                                 "home_id string, tariff_id int")
    tariffs = spark.createDataFrame([(1, "flat_rate", 0.18, None), (3, "peak", 0.25, "x")],
                                    "tariff_id int, tariff_name string, price_per_kwh double, description string")
    out = {r.home_id: (r.status, r.tariff_id, r.price_per_kwh) for r in B.home_prices(home, tariffs).collect()}
    assert out == {"A": ("ok", 1, 0.18), "B": ("no_tariff", None, None), "C": ("conflicting_tariffs", None, None),
                   "D": ("unknown_tariff", 9, None), "E": ("ok", 3, 0.25)}


def test_overlaps_match_all_pairs(spark):
    rng = random.Random(3)
    bills = []
    for i in range(300):
        start = dt.date(2023, 9, 1) + dt.timedelta(days=rng.randint(0, 200))
        end = start + dt.timedelta(days=rng.choice([30, 30, 30, 1, 75, 0, -3]))
        bills.append((i, f"H{rng.randint(0, 9)}", start, end))
    df = spark.createDataFrame(bills, "bill_id bigint, home_id string, billing_period_start date, "
                                      "billing_period_end date")
    got = sorted((r.bill_id_a, r.bill_id_b, r.overlap_days, r.same_period) for r in B.bill_period_overlaps(df).collect())
    want = []
    for a in bills:
        for b in bills:
            if a[1] == b[1] and a[0] < b[0] and a[2] < a[3] and b[2] < b[3] and a[2] < b[3] and b[2] < a[3]:
                want.append((a[0], b[0], (min(a[3], b[3]) - max(a[2], b[2])).days, a[2] == b[2] and a[3] == b[3]))
    assert got == sorted(want)


def test_days_of_bills_are_not_broadcast(spark, tmp_dir, capsys):
    # A bill of ten years has 3,653 days: the days outgrow the stored bills they come from.
    day = dt.date(2020, 1, 1)
    spark.createDataFrame([(1, "H1", day, dt.date(2030, 1, 1), 5.0, 0.0)],
                          "bill_id long, home_id string, billing_period_start date, billing_period_end date, "
                          "total_consumption_kwh double, generation_kwh double").write.parquet(f"{tmp_dir}/bills")
    points = spark.createDataFrame([("H1", "D1", dt.datetime(2024, 5, 1), 2.0), ("H1", "D1", dt.datetime(2030, 1, 1), 4.0)],
                                   "hogar string, id_disp string, time timestamp, energy_abs_kwh double")
    device = spark.createDataFrame([("D1",)], "device_id string")
    generator = spark.createDataFrame([("G1",)], "generator_id string")
    got = B.bill_meter_reconciliation(spark.read.parquet(f"{tmp_dir}/bills"), points, device, generator)
    assert [(r.metered_consumption_kwh, r.n_points) for r in got.collect()] == [(2.0, 1)]
    got.explain()
    assert re.search(r"SortMergeJoin \[home_id#\d+, day#\d+\]", capsys.readouterr().out)
