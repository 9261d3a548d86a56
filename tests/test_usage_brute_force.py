"""Telemetry usage jobs against direct pandas computations over the same points (sf0.01)."""

import datetime as dt
import os

import pandas as pd
import pytest

from vatio.operators import analytics as An
from vatio.operators import billing as B
from vatio.plans.common import points, store


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    st = store(spark, d)
    pts = points(spark, d)
    pdf = pts.select("hogar", "id_disp", "tipo_disp", "time", "energy_abs_kwh").toPandas()
    devices = set(st.device.toPandas().device_id)
    gens = set(st.generator.toPandas().generator_id)
    pdf["cls"] = [("c" if i in devices else "g" if i in gens else None) for i in pdf.id_disp]
    return st, pts, pdf


def close(a, b):
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_metered_usage(spark, inputs):
    st, pts, pdf = inputs
    got = {(r.home_id, r.period_offset): r for r in B.metered_usage(pts, st.home, st.device, st.generator).collect()}
    homes = set(st.home.toPandas().home_id.dropna())
    assert len(got) == 6 * len(homes)
    as_of = dt.datetime(2024, 3, 31)
    for (h, o), r in got.items():
        end = as_of - dt.timedelta(days=30 * o)
        sel = pdf[(pdf.hogar == h) & (pdf.time >= end - dt.timedelta(days=30)) & (pdf.time < end) & pdf.cls.notna()]
        c = sel[sel.cls == "c"].energy_abs_kwh.sum()
        g = sel[sel.cls == "g"].energy_abs_kwh.sum()
        assert close(r.consumption_kwh, c) and close(r.generation_kwh, g) and r.n_points == len(sel)
        assert close(r.export_kwh, max(g - c, 0.0))


def test_daily_balance_and_share(spark, inputs):
    st, pts, pdf = inputs
    cl = pdf[pdf.cls.notna()].assign(day=lambda x: x.time.dt.date)
    want = cl.groupby(["hogar", "day", "cls"]).energy_abs_kwh.sum().unstack(fill_value=0.0)
    got = {(r.hogar, r.day): r for r in An.home_energy_balance_daily(pts, st.device, st.generator).collect()}
    assert len(got) == len(want)
    for (h, d), row in want.iterrows():
        r = got[(h, d)]
        assert close(r.consumption_kwh, row.get("c", 0.0)) and close(r.generation_kwh, row.get("g", 0.0))
    flag = B.homes_generator_flag(st.home, st.generator)
    share = {r.home_id: r for r in B.generation_share(pts, flag, st.device, st.generator).collect()}
    tot = cl.groupby(["hogar", "cls"]).energy_abs_kwh.sum().unstack(fill_value=0.0)
    for h, r in share.items():
        c = tot.loc[h].get("c", 0.0) if h in tot.index else 0.0
        g = tot.loc[h].get("g", 0.0) if h in tot.index else 0.0
        assert close(r.consumption_kwh, c) and close(r.generation_kwh, g)


def test_top_consuming_homes(spark, inputs):
    st, pts, pdf = inputs
    c = pdf[pdf.cls == "c"].assign(month=lambda x: x.time.dt.to_period("M").dt.start_time.dt.date)
    sums = c.groupby(["month", "hogar"]).energy_abs_kwh.sum().reset_index()
    got = sorted((r.month, r.rank, r.home_id) for r in B.top_consuming_homes(pts, st.device).collect())
    want = []
    for m, g in sums.groupby("month"):
        g = g.sort_values(["energy_abs_kwh", "hogar"], ascending=[False, True]).head(10)
        want += [(m, i + 1, h) for i, h in enumerate(g.hogar)]
    assert got == sorted(want)


def test_bill_reconciliation(spark, inputs):
    st, pts, pdf = inputs
    bills = st.energy_bills.toPandas()
    got = {r.bill_id: r for r in B.bill_meter_reconciliation(st.energy_bills, pts, st.device, st.generator).collect()}
    ok = bills[bills.billing_period_start < bills.billing_period_end]
    assert set(got) == set(ok.bill_id)
    for b in ok.itertuples():
        s = pd.Timestamp(b.billing_period_start)
        e = pd.Timestamp(b.billing_period_end)
        sel = pdf[(pdf.hogar == b.home_id) & (pdf.time >= s) & (pdf.time < e) & pdf.cls.notna()]
        r = got[b.bill_id]
        assert close(r.metered_consumption_kwh, sel[sel.cls == "c"].energy_abs_kwh.sum())
        assert close(r.metered_generation_kwh, sel[sel.cls == "g"].energy_abs_kwh.sum())
        assert r.n_points == len(sel)
