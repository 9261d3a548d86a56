import datetime as dt
import random

from vatio.operators import series as S
from vatio.operators.analytics import quality_flag_episodes
from vatio.operators.graph import connected_homes

SCHEMA = ("hogar string, tipo_disp string, id_disp string, time timestamp, abs_power double, voltage double, "
          "low_voltage_flag int, high_power_flag int")


def made_up_points(n=600, seed=5):
    """Random points of three series around midnight boundaries, with repeated times."""
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1, 23, 30)
    rows = []
    for _ in range(n):
        t = base + dt.timedelta(minutes=rng.choice([rng.randint(0, 3000), rng.randint(0, 60)]))
        rows.append((f"H{rng.randint(0, 1)}", rng.choice(["a", "b"]), f"D{rng.randint(0, 1)}", t,
                     float(rng.randint(0, 5000)), float(rng.randint(190, 240)), rng.randint(0, 1), rng.randint(0, 1)))
    return rows


def test_rolling_mean_brute_force(spark):
    rows = made_up_points()
    # keep one point per (hogar, tipo, id, time) as the point store does
    rows = list({(r[0], r[1], r[2], r[3]): r for r in rows}.values())
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.hogar, r.tipo_disp, r.id_disp, r.time): (r.avg_abs_power_15m, r.n_15m)
           for r in S.rolling_mean(df).collect()}
    assert len(got) == len(rows)
    for r in rows:
        window = [x[4] for x in rows if (x[0], x[2]) == (r[0], r[2])
                  and r[3] - dt.timedelta(minutes=15) < x[3] <= r[3]]
        avg, n = got[(r[0], r[1], r[2], r[3])]
        assert n == len(window) and abs(avg - sum(window) / len(window)) < 1e-9


def test_gaps_brute_force(spark):
    rows = made_up_points(200)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.hogar, r.id_disp, r.gap_start, r.gap_end) for r in S.gaps(df, 2.0).collect())
    want = []
    for key in {(r[0], r[2]) for r in rows}:
        ts = sorted({r[3] for r in rows if (r[0], r[2]) == key})
        want += [(key[0], key[1], a, b) for a, b in zip(ts, ts[1:]) if (b - a) > dt.timedelta(hours=2)]
    assert got == sorted(want)


def test_episodes_brute_force(spark):
    rows = made_up_points(400)
    rows = list({(r[0], r[1], r[2], r[3]): r for r in rows}.values())
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.flag, r.hogar, r.id_disp, r.episode_start, r.episode_end, r.n_points)
                 for r in quality_flag_episodes(df, 5.0).collect())
    want = []
    for flag, idx in (("low_voltage", 6), ("high_power", 7)):
        for key in {(r[0], r[2]) for r in rows}:
            pts = sorted(r[3] for r in rows if (r[0], r[2]) == key and r[idx] == 1)
            times = sorted(set(pts))
            start = None
            prev = None
            for t in times:
                if prev is None or t - prev > dt.timedelta(minutes=5):
                    if start is not None:
                        want.append((flag, key[0], key[1], start, prev, sum(1 for p in pts if start <= p <= prev)))
                    start = t
                prev = t
            if start is not None:
                want.append((flag, key[0], key[1], start, prev, sum(1 for p in pts if start <= p <= prev)))
    assert got == sorted(want)


def test_connected_homes_union_find(spark):
    rng = random.Random(11)
    claims = [(f"H{rng.randint(0, 60)}", f"X{rng.randint(0, 45)}") for _ in range(80)]
    df = spark.createDataFrame(claims, "home_id string, id string")
    got = {r.home_id: r.group_id for r in connected_homes(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for h, i in claims:
        a, b = find(h), find("#" + i)
        if a != b:
            parent[a] = b
    groups = {}
    for h, _ in claims:
        groups.setdefault(find(h), set()).add(h)
    want = {h: min(g) for g in groups.values() for h in g}
    assert got == want
