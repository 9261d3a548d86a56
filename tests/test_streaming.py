"""The streaming telemetry job against the batch backfill over the same log."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import log_df, reading
from vatio.operators.analytics import hourly_home_energy
from vatio.operators.points import latest_readings, point_time, reading_points, sift_readings
from vatio.operators.telemetry import readings_with_log
from vatio.plans.common import store
from vatio.sources import read_message_log
from vatio.streaming.tables import LOT, Lots


def rows(df):
    """Sorted rows, sums compared to 9 significant digits (summation order differs by batch)."""
    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def split_log(spark, data_root):
    """The small log written as several files, so the stream runs several micro-batches."""
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = read_message_log(spark, os.path.join(data_root, "sf0.001"))
    parts = log.randomSplit([0.3, 0.3, 0.4], seed=1)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, "energy_log", f"part{i}"))
    return folder


def shuffles(df, capsys):
    """Shuffles of a query that hasn't run yet, without those of the cached rows it reads."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("InMemoryRelation")[0].count("Exchange")


def test_hours_need_no_further_shuffle(spark, capsys):
    # Made-up readings: one is sent again with another value, and one that claims an impossible time comes twice.
    impossible = reading({"tm": 9 * 10 ** 18}, remove=("tipo_disp",))
    log = log_df(spark, [reading(), reading({"E": 700}), reading({"id_disp": "D2"}), impossible, impossible])
    sifted = sift_readings(readings_with_log(log))
    readings = latest_readings(Lots(spark, 5, 0).deal(sifted, point_time(F.col("tm"))), [LOT]).persist()
    assert [(r.tipo_disp, r.offset) for r in readings.where("reason is not null").orderBy("offset").collect()] == [(None, 3), (None, 4)]
    points = reading_points(readings, [LOT])
    assert {r.id_disp: (r.energy_wh, r.log_offset) for r in points.collect()} == {"D1": (700.0, 1), "D2": (1500.0, 2)}
    hours = hourly_home_energy(points, [LOT])
    assert shuffles(hours, capsys) == 0
    assert [r.n_points for r in hours.collect()] == [2]
    readings.unpersist()
