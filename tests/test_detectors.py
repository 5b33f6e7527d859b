"""Detectors and window rules against plain-Python versions of their definitions, on the
cleaned sample lines and on small value sets the tests build."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from orderlens import jobs
from orderlens.config import DEFAULT
from orderlens.operators import density
from orderlens.operators.density import density_quantile

ORG_WORDS = ("供电局", "分公司", "支行", "大厦", "大楼", "中心", "学校", "医院",
             "学院", "局", "部", "院", "集团", "公司", "厂", "所")
PLACEHOLDERS = {"-", "", "无", "N/A", "none", "null", "nan"}


def brute_threshold(values, floor, points=2000, q=0.95):
    v = np.asarray(values, dtype=float)
    g = max(1.5 * v.max(), floor)
    grid = np.linspace(0.0, g, points)
    h = len(v) ** -0.2
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1)
    cum = np.cumsum(dens)
    if not cum[-1] > 0:
        return 0.0
    return float(grid[int(np.argmax(cum / cum[-1] >= q))])


def brute_address(a):
    a = "nan" if a is None else a
    if " " in a:
        prefix, detail = a.split(" ", 1)
    else:
        prefix = detail = a
    for w in ORG_WORDS:
        pos = detail.find(w)
        if pos >= 0:
            org = detail[max(0, pos - 20):pos + len(w)].strip(" ")
            return f"{prefix}|{org}" if prefix != detail else org
    return a


@pytest.fixture(scope="module")
def cleaned(spark, tiny):
    return jobs.clean_order_lines(spark, tiny).toPandas().sort_values(["submit_time", "load_seq"])


def test_density_threshold_small_and_blocked(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.integers(1, 40, 30).tolist(), "b": [5.0] * 12 + [400.0],
              "c": (rng.lognormal(3, 1, 200)).round(2).tolist()}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs]
    values = spark.createDataFrame(rows, "key string, v double")
    for block in (512, 7):
        got = {r["key"]: r["kde_threshold"]
               for r in density_quantile(values, 50.0, DEFAULT.with_(kde_block_values=block)).collect()}
        for k, vs in groups.items():
            assert abs(got[k] - brute_threshold(vs, 50.0)) < 1e-6 * max(1.0, got[k]), (block, k)


def test_qty_density_flags(spark, tiny, cleaned):
    got = {r["load_seq"]: r["threshold"] for r in jobs.qty_density_flags(spark, tiny).collect()}
    want = {}
    for sku, part in cleaned.dropna(subset=["sku_name"]).groupby("sku_name"):
        if len(part) < 10:
            continue
        q = part.pur_qty.to_numpy(dtype=float)
        thr = max(brute_threshold(q, 50.0), 2 * float(np.median(q)), 10.0)
        for seq, qty in zip(part.load_seq, q):
            if qty >= thr:
                want[seq] = thr
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6 * max(1.0, want[k])


def test_qty_cluster_outliers(spark, tiny, cleaned):
    got = {r["load_seq"] for r in jobs.qty_cluster_outliers(spark, tiny).collect()}
    want = set()
    for sku, part in cleaned.dropna(subset=["sku_name"]).groupby("sku_name"):
        n = len(part)
        if n < 2:
            continue
        q = part.pur_qty.to_numpy(dtype=float)
        lx = np.log1p(q)
        sd = lx.std()
        x = np.round((lx - lx.mean()) / sd, 9) if sd > 0 else np.zeros(n)
        near = np.abs(x[:, None] - x[None, :]) <= 0.5
        core = near.sum(axis=1) >= 3
        clustered = core | (near & core[None, :]).any(axis=1)
        if n >= 3 and clustered.any():
            med = float(np.median(q[clustered]))
            fire = (~clustered) & (q > 2 * med) if med > 0 else np.zeros(n, bool)
        else:
            med = float(np.median(q))
            fire = (q > 2 * med) if med > 0 else np.zeros(n, bool)
        want |= set(part.load_seq[fire])
    assert got == want


def test_inverted_v_filter(spark, tiny, cleaned):
    got = {r["load_seq"]: r["keep"] for r in jobs.inverted_v_filter(spark, tiny).collect()}
    want = {}
    for sku, part in cleaned.groupby("sku_name", dropna=False):
        t = list(part.submit_time)
        p = list(part.tax_price)
        for i, seq in enumerate(part.load_seq):
            if pd.isna(sku):
                want[seq] = 0
                continue
            later = set(range(i + 1, min(i + 6, len(p))))
            later |= {j for j in range(len(p)) if j != i and t[i] <= t[j] <= t[i] + dt.timedelta(days=14)
                      and (t[j] > t[i] or j > i)}
            want[seq] = int(any(p[j] <= 0.95 * p[i] for j in later))
    assert got == want


def test_rule_s6_frequency(spark, tiny, cleaned):
    got = {r["load_seq"]: (r["score"], r["mode"]) for r in jobs.rule_s6_frequency(spark, tiny).collect()}
    df = cleaned.copy()
    df["addr"] = [brute_address(a) for a in df.rec_address]
    df["proj"] = ["__NOPROJ__" if (p is None or p in PLACEHOLDERS) else p for p in df.proj_name]
    want = {}
    key = ["smtr_name", "sku_name", "addr", "proj", "consigner_name"]
    for _, part in df.groupby(key, dropna=False):
        t = list(part.submit_time)
        week, fortnight = dt.timedelta(days=7), dt.timedelta(days=14)
        for i, seq in enumerate(part.load_seq):
            if any(j != i and abs(t[j] - t[i]) <= week for j in range(len(t))):
                want[seq] = (80.0, "高频7d")
            elif any(t[i] <= t[y] <= t[i] + fortnight and sum(t[y] - fortnight <= t[z] <= t[y] for z in range(len(t))) >= 3
                     for y in range(len(t))):
                want[seq] = (70.0, "高频14d")
    assert got == want


def test_local_day_medians(spark):
    from orderlens.operators.density import local_day_medians

    rng = np.random.default_rng(5)
    rows = [(f"k{k}", int(d), float(v)) for k in range(3) for d, v in
            zip(rng.integers(0, 200, 150), rng.integers(1, 50, 150))]
    df = spark.createDataFrame(rows, "k string, day int, v double")
    got = {(r["k"], r["day"]): (r["n_near"], r["near_median"]) for r in local_day_medians(df, "k", "v", "day", 30).collect()}
    present = {(k, d) for k, d, _ in rows}
    assert set(got) == present
    for k, d in present:
        near = [v for kk, dd, v in rows if kk == k and abs(dd - d) <= 30]
        assert got[(k, d)][0] == len(near)
        assert abs(got[(k, d)][1] - float(np.median(near))) < 1e-9


def test_change_points_at_every_period():
    from orderlens.operators.detectors import best_split

    for step in (3, 7, 13):
        series = np.array([5.0] * step + [50.0] * (18 - step)) + np.arange(18) % 2
        assert best_split(series, 3.0) == [step]
    assert best_split(np.array([3.0] * 12), 3.0) == []
    assert best_split(np.array([1.0, 9.0, 1.0]), 0.1) == []


def test_density_is_worked_out_only_near_the_values(monkeypatch):
    values, counts, points = np.linspace(1000.0, 9000.0, 300)[::-1], np.arange(1.0, 301.0), 2000
    grid = np.linspace(0.0, 13500.0, points)
    expected = (np.exp(-0.5 * ((grid[:, None] - values) / 0.3) ** 2) * counts).sum(axis=1)
    seen, exp = [], np.exp
    monkeypatch.setattr(density.np, "exp", lambda x: seen.append(x.size) or exp(x))
    np.testing.assert_allclose(density._grid_density(values, counts, 13500.0, 0.3, points), expected, rtol=1e-12)
    assert sum(seen) < 0.2 * points * len(values)
