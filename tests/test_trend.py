"""The price trend against a least-squares fit over all points, and what its bends are good for."""

from __future__ import annotations

import dataclasses
import datetime as dt

import numpy as np
import pytest

from orderlens.config import DEFAULT
from orderlens.operators.trend import trend_band

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(4)
    out = []
    for day in range(200):
        at = START + dt.timedelta(days=day)
        bent = 100 + max(0, day - 80) * 0.5 + rng.normal()
        out += [("bent", at, bent), ("flat", at, 50 + rng.normal()), ("same time", START, 7.0 + day % 2)]
    out += [("flat", START + dt.timedelta(days=150, hours=1), 60.0), ("short", START, 1.0), (None, START, 1.0)]
    counts = {"bent": 200, "flat": 201, "same time": 200, "short": 1, None: 1}
    return [(i, sku, at, float(price), counts[sku], 50.0, 1) for i, (sku, at, price) in enumerate(out)]


def band(spark, rows, settings=DEFAULT):
    df = spark.createDataFrame(rows, "load_seq long, sku_name string, submit_time timestamp, tax_price double, "
                                     "sku_sample_count long, sku_prev_median double, price_run_rank int")
    return {r.load_seq: r for r in trend_band(df, settings).collect()}


def test_band_equals_a_fit_over_all_points(spark, rows):
    found = band(spark, rows)
    for sku in ("bent", "flat"):
        own = [r for r in rows if r[1] == sku]
        u = np.array([(r[2] - START).total_seconds() for r in own])
        u, y = u / u.max(), np.array([r[3] for r in own])
        terms = np.stack([np.ones_like(u), u, *(np.maximum(u - 0.8 * k / DEFAULT.trend_bends, 0) for k in range(1, DEFAULT.trend_bends + 1))], 1)
        held = np.sqrt(np.diag([0, 1e-6] + [DEFAULT.trend_bend_penalty] * DEFAULT.trend_bends))
        weights = np.linalg.lstsq(np.vstack([terms, held]), np.append(y - y.mean(), np.zeros(len(held))), rcond=None)[0]
        inverse = np.linalg.inv(terms.T @ terms + held**2)
        left = y - y.mean() - terms @ weights
        noise = np.sqrt(left @ left / (len(y) - np.trace(inverse @ terms.T @ terms)))
        upper = y.mean() + terms @ weights + 1.96 * noise * np.sqrt(1 + ((terms @ inverse) * terms).sum(1))
        np.testing.assert_allclose([found[r[0]].confidence_interval for r in own], upper, rtol=1e-6)


def test_lines_without_a_trend_and_high_prices(spark, rows):
    found = band(spark, rows)
    assert {r[0] for r in rows if r[1] in ("bent", "flat", "same time")} == set(found)
    assert [rows[i][3] for i, r in found.items() if r.trend_anomaly and rows[i][1] == "flat" and rows[i][3] > 55] == [60.0]
    for i, r in found.items():
        assert r.deviation == pytest.approx(rows[i][3] / r.confidence_interval - 1)
        assert not r.trend_anomaly or rows[i][3] > max(r.confidence_interval, 52)


def test_a_bend_narrows_the_band(spark, rows):
    bent, straight = band(spark, rows), band(spark, rows, dataclasses.replace(DEFAULT, trend_bends=0))
    above = [[r.confidence_interval - rows[i][3] for i, r in found.items() if rows[i][1] == "bent"] for found in (bent, straight)]
    assert np.mean(above[0]) < 0.5 * np.mean(above[1])
    assert np.mean(np.array(above[0]) >= 0) >= 0.93
