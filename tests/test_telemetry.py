import calendar
import math
import re

from pyspark.sql import functions as F

from tests.helpers import log_df, reading
from vatio.operators import points as P
from vatio.operators.telemetry import enriched_readings, readings_with_log

# (override, removed members) -> power, energy_kwh, has_measurements, low_voltage_flag, high_power_flag
CASES = [
    ({}, (), 2300.0, 1.5, 1, 0, 0),
    ({"V": 210}, (), 2100.0, 1.5, 1, 0, 0),
    ({"V": 209.5}, (), 2095.0, 1.5, 1, 1, 0),
    ({"V": 250, "I": 12}, (), 3000.0, 1.5, 1, 0, 0),
    ({"V": 250, "I": -12.5, "E": -500}, (), -3125.0, -0.5, 1, 0, 1),
    ({}, ("V",), 0.0, 1.5, 0, 0, 0),
    ({"V": 0}, (), 0.0, 1.5, 1, 1, 0),
    ({"V": 200}, ("I",), 0.0, 1.5, 0, 1, 0),
    ({}, ("E", "Pmax", "tipo_disp"), 2300.0, 0.0, 1, 0, 0),
    ({"V": "230"}, (), 0.0, 1.5, 0, 0, 0),
]


def test_reading_rules(spark):
    payloads = [reading(c[0], c[1]) for c in CASES]
    df = enriched_readings(log_df(spark, payloads)).orderBy("offset").collect()
    assert len(df) == len(CASES)
    for row, case in zip(df, CASES):
        assert (row.power, row.energy_kwh, row.has_measurements, row.low_voltage_flag,
                row.high_power_flag) == case[2:]


def test_nan_voltage_raises_high_power(spark):
    # Made-up payload with a non-standard NaN literal, as some meters send.
    text = '{"hogar":"H1","tipo_disp":"horno","id_disp":"D1","E":1500,"Pmax":2000,"V":NaN,"I":10,"tm":1}'
    row = enriched_readings(log_df(spark, [text])).first()
    assert math.isnan(row.power) and row.high_power_flag == 1 and row.has_measurements == 1
    assert row.low_voltage_flag == 0


def test_dropped_payloads(spark):
    dropped = [reading(remove=("hogar",)), reading(remove=("id_disp",)), reading(remove=("tm",)),
               reading({"tm": 1.5}), reading({"tm": "1"}), '{"hogar":"H1","id_disp":"D1","tm":17',
               "", [reading()], {"info": True, "hogares": []}, None, "ping", "null", '"text"',
               '{"Hogar":"H1","id_disp":"D1","tm":5}']
    kept = [reading({"hogar": 7}), reading({"hogar": ""})]
    out = enriched_readings(log_df(spark, dropped + kept)).collect()
    assert sorted(r.hogar for r in out) == ["", "7"]


def test_unknown_type_tag_and_reject_reasons(spark):
    payloads = [reading(remove=("tipo_disp",)), reading({"tm": 9000000000000000000}),
                '{"hogar":"H1","tipo_disp":"x","id_disp":"D1","V":NaN,"I":1,"tm":5}', reading({"tm": 42})]
    r = enriched_readings(log_df(spark, payloads))
    rejected = {x.offset: x.reason for x in P.rejected_points(r).collect()}
    assert rejected == {1: "time_out_of_range", 2: "non_finite_value"}
    pts = P.point_rows(readings_with_log(log_df(spark, payloads))).collect()
    assert sorted(p.tipo_disp for p in pts) == ["horno", "unknown"]


def test_latest_reading_wins_per_key(spark):
    # The correction arrives later in the log with the same key; an earlier-offset copy loses.
    first = reading({"E": 100})
    fixed = reading({"E": 250})
    rows = log_df(spark, [first, fixed, first], partition=3)
    pts = P.point_rows(readings_with_log(rows)).collect()
    assert len(pts) == 1 and pts[0].energy_wh == 100.0  # offset 2 (a re-send of the first) is the latest
    pts = P.point_rows(readings_with_log(log_df(spark, [first, fixed], partition=3))).collect()
    assert pts[0].energy_wh == 250.0


def parse_line(line):
    """Parse one line-protocol line back to (measurement, tags, fields, time)."""
    head, fields, ts = re.split(r"(?<!\\) ", line)
    parts = re.split(r"(?<!\\),", head)
    tags = dict(re.sub(r"\\([,= ])", r"\1", p).split("=", 1) for p in parts[1:])
    out = {}
    for kv in fields.split(","):
        k, v = kv.split("=", 1)
        out[k] = int(v[:-1]) if v.endswith("i") else float(v)
    return parts[0], tags, out, int(ts)


def test_line_protocol_round_trip(spark):
    payloads = [reading({"tipo_disp": "horno grande,2=x", "E": 0.00037, "V": 231.1, "I": 0.034}),
                reading({"tipo_disp": "", "id_disp": "D 2", "E": -47.68, "tm": 1700000000001})]
    pts = P.point_rows(readings_with_log(log_df(spark, payloads)))
    lines = P.to_line_protocol(pts).join(pts, ["hogar", "tipo_disp", "id_disp", "time"]).collect()
    assert len(lines) == 2
    for row in lines:
        m, tags, fields, ts = parse_line(row.line)
        assert m == "electricidad"
        expect_tags = {k: row[k] for k in ("hogar", "id_disp", "tipo_disp") if row[k]}
        assert tags == expect_tags
        assert ts == calendar.timegm(row.time.timetuple()) * 1000 + row.time.microsecond // 1000
        for name in ("energy_wh", "energy_kwh", "power_calc", "Pmax", "voltage", "current", "abs_power",
                     "energy_abs_kwh", "has_measurements", "low_voltage_flag", "high_power_flag"):
            assert fields[name] == row[name]


def test_enriched_counts_on_odd_tables(spark, data_root):
    from vatio.sources import read_message_log
    log = read_message_log(spark, f"{data_root}/sf0.001")
    r = enriched_readings(log)
    assert r.where(F.col("hogar").isNull() | F.col("id_disp").isNull() | F.col("tm").isNull()).count() == 0
    # every reading row keeps its log position (re-landed copies give their own rows)
    assert r.count() >= r.select("partition", "offset").distinct().count()


def test_point_corrections(spark):
    # A made-up reading re-sent with a corrected energy, then an identical re-send of another key.
    rows = log_df(spark, [reading({"E": 100}), reading({"E": 250, "I": 11}), reading({"tm": 7}), reading({"tm": 7})])
    ok, _ = P.split_rejected(readings_with_log(rows))
    out = P.point_corrections(ok).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.n_readings, r.first_energy_wh, r.final_energy_wh, r.first_current, r.final_current) == (2, 100.0, 250.0,
                                                                                                     10.0, 11.0)
