"""The stored context as it grows: commits per message, device history, imports and run folders.

All messages and rows here are made up for the tests.
"""

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.helpers import log_df
from vatio.operators import quality as Q
from vatio.operators.as_of import with_config_in_force
from vatio.operators.merge import incremental_load
from vatio.plans import context, jobs
from vatio.plans.store_checks import TABLES
from vatio.schemas import STORE_SCHEMAS
from vatio.sinks.config_ledger import ConfigLedger
from vatio.sinks.context_store import ContextStore
from vatio.sinks.device_history import DeviceHistory
from vatio.sinks.runs import RunFolders
from vatio.sources import StoreTables


def home(name, generator=None, battery=None, loads=(), shades=()):
    out = {"hogar": name, "cargas": [{"id": i, "tipo": "x", "pot_max": p} for i, p in loads], "sombras": list(shades)}
    if generator:
        out["generador"] = {"presente": True, "id": generator, "pot_max": 1}
        out["bateria"] = {"presente": bool(battery), "id": battery, "capacidad": 5}
    return out


def message(*homes):
    return {"info": True, "hogares": list(homes)}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stored"))
    rows = {"tariffs": [(1, "flat_rate", 0.18, None), (2, "off_peak", 0.12, None), (3, "peak", 0.25, None)],
            "home": [("H1", 1), ("H1", 1)], "device": [("D1", "H1", "x", None)], "generator": [("G1", "H1", 1.0)],
            "generator_shade": [(7, "G1", 1, "s1")]}
    for name, schema in STORE_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(folder, f"ctx_{name}.parquet"))
    return folder


def random_messages(n, seed=4):
    rng = random.Random(seed)
    one = lambda: home(f"H{rng.randint(1, 12)}", rng.choice([None, f"G{rng.randint(1, 15)}"]), rng.choice([None, f"B{rng.randint(1, 9)}"]),
                       [(f"D{rng.randint(1, 30)}", 1)], rng.sample("abc", rng.randint(0, 2)))
    return [message(*[one() for _ in range(rng.randint(1, 2))]) for _ in range(n)]


def plain_load(messages):
    """Offsets of skipped messages, and how many rows each applied one adds."""
    homes, devices, shades = {"H1"}, {"D1"}, {("G1", 1)}
    owner = {"generador": {"G1": "H1"}, "bateria": {}}
    skipped, added = [], {}
    for n, m in enumerate(messages):
        new = {kind: {} for kind in owner}
        for h in m["hogares"]:
            if "generador" in h:
                for kind in owner:
                    if h[kind]["presente"] and h[kind]["id"] not in owner[kind]:
                        new[kind].setdefault(h[kind]["id"], h["hogar"])
        own = {kind: Counter(new[kind].values()) for kind in owner}
        if any(c > 1 for kind in owner for c in own[kind].values()):
            added[n] = None  # not loadable at all
            continue
        if any(h in owner[kind].values() for kind in owner for h in own[kind]):
            skipped.append(n)
            continue
        before = len(homes), len(devices), len(shades)
        for h in m["hogares"]:
            homes.add(h["hogar"])
            devices |= {load["id"] for load in h["cargas"]}
            if "generador" in h:
                shades |= {(h["generador"]["id"], i) for i, _ in enumerate(h["sombras"], 1)}
        for kind in owner:
            owner[kind] |= new[kind]
        added[n] = (len(homes) - before[0], len(devices) - before[1], len(new["generador"]), len(new["bateria"]), len(shades) - before[2])
    return skipped, added


def test_conflicting_messages_are_skipped_as_in_a_plain_loop(spark, stored):
    messages = [m for m in random_messages(90) if len({h["hogar"] for h in m["hogares"]}) == len(m["hogares"])]
    skipped, _ = plain_load(messages)
    out = incremental_load(spark, log_df(spark, messages), StoreTables(spark, stored))
    assert len(skipped) > 20 and sorted(r.offset for r in out["skipped"].collect()) == skipped


def test_many_conflicts_take_few_jobs(spark, stored):
    messages = [message(home("H1", f"G{i}")) for i in range(2, 202)]
    group = "conflicts"
    spark.sparkContext.setJobGroup(group, group)
    out = incremental_load(spark, log_df(spark, messages), StoreTables(spark, stored))
    assert out["skipped"].count() == 200
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) < 80
    spark.sparkContext.setJobGroup("", "")


def test_a_stopped_load_resumes_after_the_last_logged_message(spark, stored, tmp_dir, monkeypatch):
    messages = [m for m in random_messages(14, seed=9) if len({h["hogar"] for h in m["hogares"]}) == len(m["hogares"])]
    messages += [message(home("H1", "G77")), {"info": True, "hogares": None}, {"info": 1}, {"hogar": "H1"}]
    log = log_df(spark, messages)
    log = log.unionByName(log.limit(3))  # re-landed copies
    whole = ConfigLedger(spark, f"{tmp_dir}/whole", stored)
    whole.load(log)

    ledger = ConfigLedger(spark, f"{tmp_dir}/stopped", stored)
    write, slices = RunFolders.write, []

    def failing(self, tables):
        if len(slices) == 5:
            raise OSError("made-up failure")
        slices.append(write(self, tables))

    monkeypatch.setattr(RunFolders, "write", failing)
    with pytest.raises(OSError):
        ledger.load(log, messages_per_slice=1)
    monkeypatch.setattr(RunFolders, "write", write)
    logged = ledger.log().collect()
    assert len(logged) == 5
    assert ledger.added("home").count() == sum(r.n_home for r in logged)  # nothing of later messages shows
    ledger.load(log)
    ledger.load(log)  # nothing is left to do

    rows = lambda book: sorted(tuple(r)[:-1] for r in book.log().collect())
    assert rows(ledger) == rows(whole)
    for name in ("home", "device", "generator", "battery", "generator_shade"):
        assert sorted(map(tuple, ledger.table(name).collect()), key=str) == sorted(map(tuple, whole.table(name).collect()), key=str)

    skipped, added = plain_load(messages[:-3])
    got = {r.offset: r for r in whole.log().collect()}
    assert [n for n, r in sorted(got.items()) if r.outcome == "second_owner"] == skipped
    assert {n: (r.n_home, r.n_device, r.n_generator, r.n_battery, r.n_generator_shade) for n, r in got.items() if r.outcome == "committed"} == added
    assert got[len(messages) - 3].outcome == "not_loadable" and len(got) == len(messages) - 2
    assert sorted(r.commit_no for r in got.values() if r.commit_no) == list(range(1, len(added) + 1))


def test_device_history_grows_as_if_read_at_once(spark, tmp_dir):
    loads = [[("D1", 1), ("D2", 5)], [("D1", 2)], [("D2", 5)], [("D1", 2), ("D2", 6)], [("D1", 1)]]
    log = log_df(spark, [message(home("H1", loads=some)) for some in loads], step_s=86400)
    history = DeviceHistory(spark, tmp_dir)
    for part in ("offset in (0, 3)", "offset = 1", "offset < 4", "true", "true"):  # the second message arrives late
        history.extend(log.where(part))
    got = sorted(tuple(r) for r in history.versions().collect())
    day = lambda n: dt.datetime(2024, 1, 1 + n)
    assert got == [("D1", 1, "H1", "x", 1.0, day(0), day(1), False), ("D1", 2, "H1", "x", 2.0, day(1), day(4), False),
                   ("D1", 3, "H1", "x", 1.0, day(4), None, True), ("D2", 1, "H1", "x", 5.0, day(0), day(3), False),
                   ("D2", 2, "H1", "x", 6.0, day(3), None, True)]
    assert len(history.runs.complete()) == 4


def test_points_get_the_configuration_of_their_time(spark):
    rng = random.Random(2)
    when = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 2400))
    versions = []
    for device in ("A", "B", "a"):
        starts = sorted({when() for _ in range(9)})
        versions += [(device, i, f"H{i}", "x", float(i), start, end, end is None) for i, (start, end) in enumerate(zip(starts, [*starts[1:], None]), 1)]
    versions.append(("B", 99, "H0", "x", 0.0, versions[10][5], versions[10][5], False))  # holds at no time
    points = [(rng.choice("ABab"), when()) for _ in range(400)] + [("A", v[5]) for v in versions] + [
        ("A", dt.datetime(9999, 12, 31)), ("A", dt.datetime(1, 1, 2)), ("B", dt.datetime(2031, 1, 1))]
    schema = ("device_id string, version int, home_id string, device_type string, max_power double, valid_from timestamp, "
              "valid_to timestamp, is_current boolean")
    got = with_config_in_force(spark.createDataFrame(points, "id_disp string, time timestamp"), spark.createDataFrame(versions, schema))
    want = []
    for device, time in points:
        v = [v for v in versions if v[0] == device and v[5] <= time and (v[6] is None or time < v[6])]
        want.append((device, time, *(v[0][1:5] if v else [None] * 4)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_weeks_of_versions_are_not_broadcast(spark, tmp_dir, capsys):
    # A version that holds for years fills hundreds of weeks: they outgrow the stored versions they come from.
    schema = ("device_id string, version int, home_id string, device_type string, max_power double, valid_from timestamp, "
              "valid_to timestamp, is_current boolean")
    start, end = dt.datetime(2010, 1, 1), dt.datetime(2024, 1, 1)
    versions = [("A", 1, "H1", "x", 1.0, start, end, False), ("A", 2, "H1", "x", 2.0, end, None, True)]
    spark.createDataFrame(versions, schema).write.parquet(f"{tmp_dir}/versions")
    points = spark.createDataFrame([("A", dt.datetime(2020, 1, 1)), ("A", end)], "id_disp string, time timestamp")
    got = with_config_in_force(points, spark.read.parquet(f"{tmp_dir}/versions"))
    assert sorted(r.config_version for r in got.collect()) == [1, 2]
    got.explain()
    assert re.search(r"SortMergeJoin \[id_disp#\d+, _period#\d+L?\]", capsys.readouterr().out)


def plain_import(tables):
    """Outcome counts of a row-by-row import, parents first."""
    loaded, out = {}, Counter()
    least = lambda row: [(v is None, v if not isinstance(v, str) else v.encode()) if v is not None else (True,) for v in row.values()]
    for name in ["ctx_tariffs", "ctx_home", "ctx_device", "ctx_generator", "ctx_battery", "ctx_generator_shade", "ctx_anomalies", "ctx_energy_bills"]:
        left = []
        for row in tables[name]:
            start, end, severity = (row.get(c) for c in ("billing_period_start", "billing_period_end", "severity"))
            orphan = any(row[column] is not None and row[column] not in {p[key] for p in loaded[parent]}
                         for child, column, parent, key in Q.REFERENCES if child == name and (name, column) != ("ctx_anomalies", "device_id"))
            outcome = ("missing_required" if any(row[c] is None for c in Q.REQUIRED[name]) else
                       "out_of_range" if (severity is not None and not 1 <= severity <= 5) or (start and start >= end) else
                       "orphan" if orphan else None)
            if outcome:
                out[name, str(next(iter(row.values()))) if next(iter(row.values())) is not None else None, outcome] += 1
            else:
                left.append(row)
        for key in Q.UNIQUE[name]:
            groups = defaultdict(list)
            for row in left:
                groups[tuple(row[c] for c in (key if isinstance(key, tuple) else [key]))].append(row)
            left = []
            for rows in groups.values():
                first, *others = sorted(rows, key=least)
                left.append(first)
                out.update((name, str(next(iter(row.values()))), "repeated_key") for row in others)
        loaded[name] = left
        out.update((name, str(next(iter(row.values()))), "loaded") for row in left)
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_import_keeps_the_rules_and_every_row(spark, data_root, tmp_dir, sf):
    source = StoreTables(spark, os.path.join(data_root, sf))
    tables = {f"ctx_{t}": source.table(t) for t in TABLES}
    plain = {name: [r.asDict() for r in rows.limit(300 if name in ("ctx_anomalies", "ctx_energy_bills") else 10**6).collect()] for name, rows in tables.items()}
    small = {name: spark.createDataFrame([tuple(r.values()) for r in rows], tables[name].schema) for name, rows in plain.items()}
    store = ContextStore(spark, f"{tmp_dir}/store")
    got = jobs.import_store(small, store, f"{tmp_dir}/quarantine")
    assert Counter(map(tuple, got.collect())) == plain_import(plain)
    loaded = {f"ctx_{name}": rows for name, rows in store.tables().items()}
    assert Q.orphan_references(loaded).isEmpty() and Q.duplicate_keys(loaded).isEmpty()
    refused = sum(spark.read.schema(rows.schema).parquet(f"{tmp_dir}/quarantine/{name}").count() for name, rows in tables.items())
    assert refused + sum(rows.count() for rows in loaded.values()) == sum(map(len, plain.values()))


def test_readers_see_only_complete_runs(spark, tmp_dir, monkeypatch):
    log = log_df(spark, [message(home("H1", "G1", "B1", [("D1", 1)], ["a"]), home(" h2 "))])
    runs = context.commit_bootstrap(spark, log, tmp_dir)
    want = [("battery", "B1", "H1"), ("device", "D1", "H1"), ("generator", "G1", "H1"), ("generator_shade", "1", "G1"), ("home", " h2 ", "2"),
            ("home", "H1", "1"), ("tariffs", "1", None), ("tariffs", "2", None), ("tariffs", "3", None)]
    assert sorted(map(tuple, context.committed_keys(runs).collect())) == want
    monkeypatch.setattr(RunFolders, "finish", lambda self, run: None)  # all tables are written, the marker isn't
    context.commit_bootstrap(spark, log_df(spark, [message(home("H9"))]), tmp_dir)
    assert sorted(map(tuple, context.committed_keys(runs).collect())) == want
    monkeypatch.undo()
    context.commit_bootstrap(spark, log_df(spark, [message(home("H9"))]), tmp_dir)
    assert ("home", "H9", "1") in map(tuple, context.committed_keys(runs).collect())
    assert context.committed_keys(context.commit_bootstrap(spark, log.limit(0), f"{tmp_dir}/none")).isEmpty()
