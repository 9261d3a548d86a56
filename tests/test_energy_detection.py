"""Batteries, medians and low generation against plain versions, on made-up rows."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from vatio.operators.anomalies import low_generation_anomalies
from vatio.operators.battery import battery_days
from vatio.operators.ids import group_medians
from vatio.schemas import ANOMALY_SCHEMA, BATTERY_SCHEMA, DEVICE_SCHEMA, GENERATOR_SCHEMA

DAY = dt.datetime(2024, 1, 1)


def test_battery_matches_an_hour_by_hour_simulation(spark):
    rng = random.Random(8)
    rows = [(f"H{h}", rng.choice(["D", "D", "G", "other"]), DAY + dt.timedelta(hours=rng.randint(0, 24 * 40), minutes=rng.randint(0, 59)),
             rng.random() * 3) for h in range(5) for _ in range(rng.choice([1, 300]))]
    points = spark.createDataFrame(rows, "hogar string, id_disp string, time timestamp, energy_abs_kwh double")
    battery = spark.createDataFrame([("B0", "H0", 2000.0), ("B1", "H1", 500.0), ("B1", "H1", 4000.0), ("B2", "H2", None), ("B3", "H3", 9e6)], BATTERY_SCHEMA)
    got = battery_days(points, spark.createDataFrame([("D", "H0", "x", 1.0)], DEVICE_SCHEMA), spark.createDataFrame([("G", "H0", 1.0)], GENERATOR_SCHEMA), battery)

    want = {}
    for home, full in (("H0", 2.0), ("H1", 4.0), ("H3", 9000.0)):
        hours = defaultdict(float)
        for _, device, time, energy in (r for r in rows if r[0] == home and r[1] != "other"):
            hours[time.replace(minute=0)] += energy if device == "G" else -energy
        charge, days = 0.0, defaultdict(lambda: [0.0] * 5)
        for hour, move in sorted(hours.items()):
            now = min(full, max(0.0, charge + move))
            day = days[home, hour.date()]
            day[0] += max(now - charge, 0)
            day[1] += max(charge - now, 0)
            day[2] += max(-move - (charge - now), 0)
            day[3] += max(move - (now - charge), 0)
            day[4] = charge = now
        want |= days
    result = {(r.home_id, r.day): tuple(r)[2:] for r in got.collect()}
    assert result.keys() == want.keys()
    assert all(result[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_medians_and_low_generation(spark):
    rng = random.Random(1)
    rows = [(f"G{i}", f"H{i}", DAY.date() + dt.timedelta(days=d), rng.choice([0.01, 0.1, 0.2, rng.random(), None if d else 0.3]))
            for d in range(4) for i in range([1, 2, 9, 40][d])]
    factors = spark.createDataFrame(rows, "generator_id string, home_id string, day date, capacity_factor double")
    medians = {}
    for day in {r[2] for r in rows}:
        values = [r[3] for r in rows if r[2] == day and r[3] is not None]
        medians |= {day: statistics.median(values)} if values else {}
    assert {r.day: r.median for r in group_medians(factors, "day", "capacity_factor").collect()} == pytest.approx(medians)

    stored = spark.createDataFrame([(41, "H1", None, DAY, "x", None, 1, True)], ANOMALY_SCHEMA)
    got = low_generation_anomalies(factors, stored, severity=2).collect()
    assert {(r.generator_id, r.timestamp.date()) for r in got} == {(r[0], r[2]) for r in rows if r[3] is not None and r[3] < 0.5 * medians[r[2]]}
    assert sorted(r.anomaly_id for r in got) == list(range(42, 42 + len(got))) and len(got) > 5
    assert {(r.description, r.resolved, r.device_id) for r in got} == {("Detected low_generation with severity 2", False, None)}
    assert low_generation_anomalies(factors.limit(0), stored).count() == 0
