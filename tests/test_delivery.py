"""Delivery of made-up points to receivers that fail in several ways."""

import os

from tests.helpers import log_df, reading
from vatio.operators.points import point_rows
from vatio.operators.telemetry import readings_with_log
from vatio.schemas import POINT_COLUMNS
from vatio.sinks.delivery import FileReceiver, PassingFault, deliver


def points(spark, *readings):
    return point_rows(readings_with_log(log_df(spark, list(readings)))).select(*POINT_COLUMNS)


def rows(df):
    return sorted(tuple(r) for r in df.selectExpr("unix_millis(time)", *[c for c in POINT_COLUMNS if c != "time"]).collect())


def test_points_arrive_once_and_unchanged(spark, tmp_dir):
    far = 9_300_000_000_000  # the year 2264, past the last 64-bit nanosecond
    odd = [reading({"hogar": " Casa\nÁ\\ ", "tipo_disp": ""}), reading({"tm": -far}), reading({"tm": far}), reading({"id_disp": "D2"})]
    sent = points(spark, *odd)
    root, failures = os.path.join(tmp_dir, "held"), os.path.join(tmp_dir, "failures")
    lost = deliver(sent, FileReceiver(root), failures, batch_size=2)
    assert sorted((r.outcome, r.ms) for r in lost.selectExpr("outcome", "unix_millis(time) AS ms").collect()) == [("refused", -far), ("refused", far)]
    fits = sent.where(f"abs(unix_millis(time)) < {far}")
    assert rows(FileReceiver(root).points(spark)) == rows(fits)
    # A second run with a corrected value replaces the point, in other batches too.
    deliver(points(spark, reading({"id_disp": "D2", "E": 7})), FileReceiver(root), failures)
    held = FileReceiver(root).points(spark)
    assert held.count() == 2 and held.where("id_disp = 'D2'").first().energy_wh == 7


class Closed:
    """Never takes a batch."""

    def send(self, key, points):
        raise PassingFault("closed")


def test_a_batch_that_keeps_failing_is_reported(spark, tmp_dir):
    sent = points(spark, reading(), reading({"id_disp": "D2"}))
    lost = deliver(sent, Closed(), os.path.join(tmp_dir, "failures"), attempts=2, wait_seconds=0)
    assert rows(lost) == rows(sent) and {(r.outcome, r.error) for r in lost.collect()} == {("undelivered", "closed")}
