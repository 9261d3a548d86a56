"""Monthly costs and device failures over made-up readings, against plain loops."""

import datetime as dt
import os
from collections import defaultdict

from tests.helpers import log_df, reading
from vatio.operators.points import LOG_ORDER, latest_point_per_key, point_rows
from vatio.operators.telemetry import readings_with_log
from vatio.plans import jobs
from vatio.sinks.context_store import ContextStore
from vatio.sinks.runs import RunFolders
from vatio.streaming.device_failures import DeviceDays, device_days, device_failures
from vatio.streaming.monthly_costs import MonthlySums, energy_changes, monthly_costs
from vatio.streaming.tables import Lots

DAY = 86_400_000
START = 1_700_000_000_000  # 2023-11-14


def at(day):
    return START + int(day * DAY)


def instant(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def silent(points, as_of, length):
    """(home, device, last point, end of silence) by looking at every point of every device."""
    found = set()
    for home, device, t in points:
        end = t + length
        later = [(d, u) for h, d, u in points if h == home and t < u <= end]
        if end <= as_of and all(d != device for d, _ in later) and any(u > t + length / 2 for _, u in later):
            found.add((home, device, t, end))
    return found


def test_followers_keep_costs_and_failures_current(spark, tmp_dir):
    device = spark.createDataFrame([("D1", "H1", "horno", 2000.0), ("D2", "H1", "horno", 2000.0)],
                                   "device_id string, home_id string, device_type string, max_power double")
    generator = spark.createDataFrame([("G1", "H1", 900.0)], "generator_id string, home_id string, max_power double")
    sums, days = MonthlySums(spark, tmp_dir, device, generator), DeviceDays(spark, tmp_dir)
    batches = [
        [reading({"tm": at(0)}), reading({"tm": at(0), "id_disp": "D2"}), reading({"tm": at(1), "id_disp": "G1", "E": -400}),
         reading({"tm": at(25), "id_disp": "D2"}), reading({"tm": at(1), "id_disp": "other"})],
        [reading({"tm": at(0), "E": 100}), reading({"tm": at(40), "id_disp": "D2", "E": 50})],  # a correction
        [reading({"tm": at(20), "E": 700})],  # late: it fills a silence
    ]
    final = {}
    store = ContextStore(spark, os.path.join(tmp_dir, "store"))
    store.commit({"tariffs": spark.createDataFrame([(1, "flat", 0.5)], "tariff_id int, tariff_name string, price_per_kwh double").selectExpr(
        "*", "'' AS description"), "home": spark.createDataFrame([("H1", 1)], "home_id string, tariff_id int"), "device": device})
    record = RunFolders(spark, os.path.join(tmp_dir, "record"))
    for i, batch in enumerate(batches):
        log = log_df(spark, batch, start_offset=10 * i, start_time=dt.datetime(2024, 1, 1 + i))
        new = point_rows(readings_with_log(log)).cache()
        merged = latest_point_per_key(old.unionByName(new) if i else new, [f"log_{c}" for c in LOG_ORDER]).cache()
        dates = [r.d for r in new.selectExpr("to_date(time) AS d").distinct().collect()]
        for _ in range(1 + (i == 1)):  # the second batch is replayed, as after a failure
            for follower in (sums, days):
                follower.update(old if i else new.where("false"), new, merged, dates, i)
        old = old.unionByName(new) if i else new
        final |= {(r["id_disp"], r["tm"]): r["E"] for r in batch}
        points = {("H1", d, instant(t)) for d, t in final}
        got = {tuple(r) for r in device_failures(days.read()).collect()}
        assert got == silent(points, dt.datetime(2024, 4, 1), dt.timedelta(days=30))
        if i:  # before and after the late reading
            jobs.renew_device_failures(store, days.read(), record)
            stored = {(r.home_id, r.device_id, r.timestamp) for r in store.table("anomalies").collect()}
            assert stored == {(h, d if d in ("D1", "D2") else None, end) for h, d, _, end in got}

    want = defaultdict(lambda: [0.0, 0.0])
    for (d, t), energy in final.items():
        if d != "other":
            want[instant(t).date().replace(day=1)][d == "G1"] += abs(energy) / 1000
    prices = spark.createDataFrame([("H1", "ok", 0.5)], "home_id string, status string, price_per_kwh double")
    for owner in (True, False):
        flags = spark.createDataFrame([("H1", owner)], "home_id string, has_generator boolean")
        got = {r.month: r for r in monthly_costs(sums.read(), prices, flags).collect()}
        assert got.keys() == want.keys()
        for month, (used, made) in want.items():
            row, made = got[month], made if owner else 0.0
            assert abs(row.consumption_kwh - used) < 1e-9 and abs(row.generation_kwh - made) < 1e-9
            assert abs(row.cost_to_date - max(used - made, 0) * 0.5) < 1e-9
            assert row.last_point_time == max(instant(t) for d, t in final if d != "other" and instant(t).date().replace(day=1) == month)


def test_energy_changes_compare_only_with_stored_points(spark, capsys):
    def points(*rows):
        return spark.createDataFrame([("H1", "x", device, dt.datetime(2024, 1, 1), energy, dt.datetime(2024, 1, 2), 0, offset)
                                      for device, energy, offset in rows],
                                     "hogar string, tipo_disp string, id_disp string, time timestamp, energy_abs_kwh double, "
                                     "log_timestamp timestamp, log_partition int, log_offset long")
    new = points(("corrected", 5.0, 9), ("late", 7.0, 1), ("added", 3.0, 9))
    old = points(("corrected", 1.0, 2), ("corrected", 2.0, 3), ("late", 4.0, 5), ("other", 8.0, 1))
    got = {r.id_disp: r.change for r in energy_changes(old, new).collect()}
    assert got == {"corrected": 3.0, "late": 0.0, "added": 3.0}
    capsys.readouterr()
    energy_changes(new.where("false"), new).explain()
    assert capsys.readouterr().out.count("Exchange") == 1  # without stored points, only the sums are shuffled


def test_device_days_use_the_dealt_out_points(spark, capsys):
    log = log_df(spark, [reading({"tm": at(0)}), reading({"tm": at(0.05)}), reading({"tm": at(1), "id_disp": "D2"})])
    points = point_rows(readings_with_log(log))
    dealt = Lots(spark, 3, 0).deal(points, points.time).persist()
    dealt.count()
    days = device_days(dealt)
    capsys.readouterr()
    days.explain()
    assert "Exchange" not in capsys.readouterr().out.split("InMemoryRelation")[0]
    assert {tuple(r)[1:4] for r in days.collect()} == {("D1", instant(at(0)), instant(at(0.05))), ("D2", instant(at(1)), instant(at(1)))}
    dealt.unpersist()
