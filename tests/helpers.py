"""Builders of small, made-up log rows for the tests."""

from __future__ import annotations

import datetime as dt
import json

from vatio.schemas import LOG_SCHEMA

BASE_READING = {"hogar": "H1", "tipo_disp": "horno", "id_disp": "D1", "E": 1500, "Pmax": 2000, "V": 230,
                "I": 10, "tm": 1700000000000}
T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def reading(override=None, remove=()):
    r = {k: v for k, v in BASE_READING.items() if k not in remove}
    r.update(override or {})
    return r


def encode(v):
    if v is None:
        return None
    if isinstance(v, bytes):
        return v
    if isinstance(v, str):
        return v.encode("utf-8")
    return json.dumps(v).encode("utf-8")


def log_rows(values, partition=0, start_offset=0, start_time=T0, step_s=1):
    """Log rows (key, value, topic, partition, offset, timestamp, type) for the given payloads."""
    rows = []
    for i, v in enumerate(values):
        rows.append((None, encode(v), "energia", partition, start_offset + i,
                     start_time + dt.timedelta(seconds=step_s * i), 0))
    return rows


def log_df(spark, values, **kw):
    return spark.createDataFrame(log_rows(values, **kw), LOG_SCHEMA)
