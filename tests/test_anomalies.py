"""Loading of anomaly reports, on rows made up for the test."""

import datetime as dt

from vatio.operators.anomalies import load_reports

T = dt.datetime(2024, 1, 1)


def test_reports_are_checked_described_and_open_by_default(spark):
    home = spark.createDataFrame([("H1",), ("H1",)], "home_id string")
    device = spark.createDataFrame([("D1", "H1"), ("D2", "H2")], "device_id string, home_id string")
    stored = spark.createDataFrame([(41,)], "anomaly_id bigint")
    reports = spark.createDataFrame(
        [("H1", "D1", T, "power_spike", 3), ("H1", "D2", T, "overheat", None), ("H9", None, T, "power_spike", 3),
         (None, None, T, "power_spike", 3), ("H1", None, T, "power_spike", 6)],
        "home_id string, device_id string, timestamp timestamp, anomaly_type string, severity int")
    accepted, rejected = load_reports(reports, home, device, stored)
    rows = accepted.collect()
    assert {(r.device_id, r.description, r.severity, r.resolved) for r in rows} == {
        ("D1", "Detected power_spike with severity 3", 3, False), (None, "Detected overheat with severity None", None, False)}
    assert len({r.anomaly_id for r in rows}) == 2 and min(r.anomaly_id for r in rows) > 41
    assert sorted(r.reason for r in rejected.collect()) == ["missing_home", "severity_out_of_range", "unknown_home"]
