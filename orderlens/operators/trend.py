"""Price trend of each product, with a band that its next prices should stay below.

The trend is a line whose slope may change at a few times, spread evenly over the first 80 % of the
product's history. All that a fit needs are sums of products over the product's prices, which Spark
adds up before it shuffles them, so a product of any size costs one small row per task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings

FIT = "sku_name string, start double, length double, weights array<double>, doubt array<double>, noise double"


def _terms(s: Settings) -> list[Column]:
    """What the trend is a weighted sum of, at the time ``at``: one, the time since the first price
    (the whole history being 1), and the time since each bend."""
    u = (F.col("at") - F.col("start")) / F.col("length")
    bends = [0.8 * k / s.trend_bends for k in range(1, s.trend_bends + 1)]
    return [F.lit(1.0), u, *(F.greatest(u - b, F.lit(0.0)) for b in bends)]


def fit_trends(prices: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One trend per product from ``sku_name``, ``at`` (days) and ``price``: the ``weights`` of its terms, the
    ``noise`` around it (a standard deviation), and their ``doubt`` (covariance over squared noise, by rows).

    Changes of slope are held back by ``trend_bend_penalty``, so a short history stays near a straight line."""
    spans = prices.groupBy("sku_name").agg(
        F.min("at").alias("start"), (F.max("at") - F.min("at")).alias("length"), F.avg("price").alias("level"))
    spans = spans.withColumn("length", F.when(F.col("length") > 0, F.col("length")).otherwise(1.0))
    size = s.trend_bends + 2
    names = [f"term{i}" for i in range(size + 1)]
    terms = [*_terms(s), F.col("price") - F.col("level")]
    points = prices.join(spans, "sku_name").select(*spans.columns, *[t.alias(n) for t, n in zip(terms, names, strict=True)])
    sums = points.groupBy(*spans.columns).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]).alias("sums"))
    penalty = np.diag([0.0, 1e-6] + [s.trend_bend_penalty] * s.trend_bends)

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            products = np.zeros((len(frame), size + 1, size + 1))
            rows, columns = np.triu_indices(size + 1)
            products[:, rows, columns] = products[:, columns, rows] = np.stack(frame["sums"])
            xx, xy, yy = products[:, :size, :size], products[:, :size, size], products[:, size, size]
            doubt = np.linalg.inv(xx + penalty)
            weights = np.einsum("pij,pj->pi", doubt, xy)
            left = yy - 2 * (weights * xy).sum(axis=1) + np.einsum("pi,pij,pj->p", weights, xx, weights)
            free = np.maximum(frame["n"] - np.einsum("pij,pji->p", doubt, xx), 1)
            weights[:, 0] += frame["level"]
            yield frame[["sku_name", "start", "length"]].assign(
                weights=list(weights), doubt=list(doubt.reshape(len(frame), -1)), noise=np.sqrt(np.maximum(left, 0) / free))

    return sums.mapInPandas(solve, FIT)


def trend_band(features: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Lines of products with at least ``trend_min_lines`` lines against the product's price trend.

    Returns ``load_seq``, ``confidence_interval`` (the upper end of the 95 % prediction band),
    ``deviation`` (of the price from it, as a share; null if there is none) and ``trend_anomaly``: the price
    is above the band, above 1.04 x the median before it, and among the first lines of its price run.
    Of lines with the same time, the first to arrive gives the trend its price."""
    lines = features.filter((F.col("sku_sample_count") >= s.trend_min_lines) & F.col("sku_name").isNotNull()).select(
        "load_seq", "sku_name", "tax_price", "sku_prev_median", "price_run_rank",
        (F.unix_micros("submit_time") / 86_400_000_000.0).alias("at"))
    prices = lines.groupBy("sku_name", "at").agg(F.min_by("tax_price", "load_seq").alias("price"))
    terms = [f"term{i}" for i in range(s.trend_bends + 2)]
    lines = lines.join(fit_trends(prices, s), "sku_name").select("*", *[t.alias(n) for t, n in zip(_terms(s), terms, strict=True)])
    expected = sum(F.col("weights")[i] * F.col(t) for i, t in enumerate(terms))
    doubt = sum(F.col("doubt")[i * len(terms) + j] * F.col(a) * F.col(b) for i, a in enumerate(terms) for j, b in enumerate(terms))
    lines = lines.withColumn("confidence_interval", expected + s.trend_z * F.col("noise") * F.sqrt(1 + doubt))
    price, upper = F.col("tax_price"), F.col("confidence_interval")
    high = (price > upper) & (price > s.trend_median_ratio * F.col("sku_prev_median")) & (F.col("price_run_rank") <= s.trend_run_keep)
    return lines.select("load_seq", "confidence_interval", F.when(upper != 0, (price - upper) / upper).alias("deviation"),
                        F.coalesce(high, F.lit(False)).alias("trend_anomaly"))
