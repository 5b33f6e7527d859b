"""Kernel-density thresholds per product, and the price and quantity density flags.

The density of a product's values is evaluated on an evenly spaced grid; the
threshold is the first grid point where the normalised running sum reaches the
quantile. Values are first compressed to (product, value, count); distinct values
of a product are cut into blocks of bounded size, and each block's contribution to
the grid is computed in one Arrow batch. Block contributions are summed per grid
point with an ordinary aggregation, so no task ever holds more than one block of
one product, however skewed the products are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.operators.common import whole

BLOCK_SCHEMA = "key string, k int, dens double"
THRESHOLD_SCHEMA = "key string, kde_threshold double"


# Bandwidths from a value at which its density is 0 in double precision.
REACH = 39


def _grid_density(v: np.ndarray, w: np.ndarray, g_max: float, h: float, points: int) -> np.ndarray:
    """Unnormalised Gaussian density of weighted values on ``points`` grid points of [0, g_max].

    Neighbouring values are taken together, and only at the grid points that they can reach."""
    grid = np.linspace(0.0, g_max, points)
    dens = np.zeros(points)
    order = np.argsort(v)
    v, w = v[order], w[order]
    for start in range(0, len(v), 32):
        near = v[start:start + 32]
        low, high = np.searchsorted(grid, (near[0] - REACH * h, near[-1] + REACH * h))
        z = (grid[low:high, None] - near) / h
        dens[low:high] += (np.exp(-0.5 * z * z) * w[start:start + 32]).sum(axis=1)
    return dens


def _first_reaching(dens: np.ndarray, g_max: float, quantile: float) -> float:
    """Grid value where the normalised running sum first reaches ``quantile``; 0 if all densities are 0."""
    cum = np.cumsum(dens)
    total = cum[-1] if len(cum) else 0.0
    if not total > 0:
        return 0.0
    k = int(np.argmax(cum / total >= quantile))
    points = len(dens)
    return g_max if k == points - 1 else k * (g_max / (points - 1))


def _keys_thresholds(points: int, quantile: float):
    """Thresholds of every key in one batch of small keys (rows of several keys, whole keys only)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, values = [], []
        for key, part in pdf.groupby("key", sort=False):
            g_max = float(part["grid_max"].iloc[0])
            dens = _grid_density(part["v"].to_numpy(dtype=float), part["cnt"].to_numpy(dtype=float), g_max,
                                 float(part["bandwidth"].iloc[0]), points)
            keys.append(key)
            values.append(_first_reaching(dens, g_max, quantile))
        return pd.DataFrame({"key": pd.Series(keys, dtype=object), "kde_threshold": pd.Series(values, dtype="float64")})
    return run


# Distinct (key, value) rows handed to one grouped-map call when many small keys share it.
BATCH_ROWS = 50_000


def _block_density(points: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        dens = _grid_density(pdf["v"].to_numpy(dtype=float), pdf["cnt"].to_numpy(dtype=float),
                             float(pdf["grid_max"].iloc[0]), float(pdf["bandwidth"].iloc[0]), points)
        return pd.DataFrame({"key": pd.Series([pdf["key"].iloc[0]] * points, dtype=object),
                             "k": np.arange(points, dtype=np.int32), "dens": dens})
    return run


def density_quantile(values: DataFrame, grid_floor: float, s: Settings = DEFAULT) -> DataFrame:
    """``values(key, v)`` -> ``(key, kde_threshold)``.

    Gaussian kernel with bandwidth n^(-1/5) in the values' own units; grid of
    ``kde_grid_points`` points on [0, max(1.5 * max, grid_floor)]; 0 when every
    density underflows.

    A key with at most ``kde_block_values`` distinct values is solved in one grouped-map
    call that returns its threshold. A key with more distinct values (a hot product) is cut
    into hash blocks of about that size; each block returns its grid densities, which are
    summed per grid point by an aggregation and searched with a running-sum window, so no
    task holds more than one block."""
    points = s.kde_grid_points
    comp = values.groupBy("key", "v").agg(F.count(F.lit(1)).cast("double").alias("cnt"))
    stats = comp.groupBy("key").agg(F.sum("cnt").alias("n"), F.max("v").alias("vmax"),
                                    F.count(F.lit(1)).alias("distinct_values"))
    stats = stats.select("key", F.pow(F.col("n"), -0.2).alias("bandwidth"),
                         F.greatest(F.col("vmax") * 1.5, F.lit(float(grid_floor))).alias("grid_max"),
                         F.ceil(F.col("distinct_values") / s.kde_block_values).alias("blocks"))
    comp = comp.join(stats, "key")
    small = comp.filter(F.col("blocks") <= 1)
    # Small keys are packed into batches of about BATCH_ROWS distinct values (whole keys per
    # batch), so the number of Python calls follows the data volume, not the number of keys.
    batches = max(1, -(-small.count() // BATCH_ROWS))
    small = small.withColumn("batch", F.pmod(F.xxhash64("key"), F.lit(batches))).groupBy("batch").applyInPandas(
        _keys_thresholds(points, s.kde_quantile), THRESHOLD_SCHEMA)
    big = comp.filter(F.col("blocks") > 1).withColumn("block", F.pmod(F.xxhash64("v"), F.col("blocks")))
    partial = big.groupBy("key", "block").applyInPandas(_block_density(points), BLOCK_SCHEMA)
    dens = partial.groupBy("key", "k").agg(F.sum("dens").alias("dens"))
    running = F.sum("dens").over(Window.partitionBy("key").orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
    dens = dens.withColumn("cum", running)
    dens = dens.withColumn("total", F.max("cum").over(whole("key")))
    first = dens.filter((F.col("total") > 0) & (F.col("cum") / F.col("total") >= s.kde_quantile)).groupBy(
        "key").agg(F.min("k").alias("k"))
    out = stats.filter(F.col("blocks") > 1).join(first, "key", "left")
    grid_value = F.when(F.col("k") == points - 1, F.col("grid_max")).otherwise(
        F.col("k") * (F.col("grid_max") / (points - 1)))
    large = out.select("key", F.coalesce(grid_value, F.lit(0.0)).alias("kde_threshold"))
    return small.unionByName(large)


def qty_density_flags(features: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per line of products with at least ``small_sample`` lines in all and ``qty_kde_min_lines``
    here: the product's threshold max(kde95, 2 x median, 10) over the lines given, and whether the
    line reaches it."""
    big = features.filter((F.col("sku_sample_count") >= s.small_sample) & F.col("sku_name").isNotNull())
    big = big.select("load_seq", "sku_name", "pur_qty")
    medians = big.groupBy("sku_name").agg(F.count(F.lit(1)).alias("_n"), F.percentile("pur_qty", F.lit(0.5)).alias("_median"))
    medians = medians.filter(F.col("_n") >= s.qty_kde_min_lines)
    kde = density_quantile(big.join(medians, "sku_name", "left_semi").select(
        F.col("sku_name").alias("key"), F.col("pur_qty").cast("double").alias("v")), s.qty_kde_grid_floor, s)
    out = big.join(medians, "sku_name").join(kde.withColumnRenamed("key", "sku_name"), "sku_name")
    threshold = F.greatest(F.col("kde_threshold"), s.qty_kde_median_ratio * F.col("_median"),
                           F.lit(s.qty_kde_floor))
    return out.select("load_seq", threshold.alias("threshold"),
                      F.when(F.col("pur_qty") >= threshold, 100.0).otherwise(0.0).alias("score"))


def local_day_medians(lines: DataFrame, key: str, value: str, day: str, days: int) -> DataFrame:
    """``key, day, n_near, near_median``: per key and day with lines, the count and exact median of
    ``value`` over the key's lines dated within ``days`` days of that day (bounds included).

    Every line of a day shares the same frame, so the frame is evaluated once per (key, day):
    lines compress to (key, day, value, count), and time is cut into stretches as long as a frame.
    A compressed row goes to the one or two stretches with days whose frame can hold it, and meets
    the days with lines there. No window or task holds a whole hot key."""
    width = 2 * days + 1
    stretch = lambda at: F.floor(at / width)
    comp = lines.groupBy(key, day, value).agg(F.count(F.lit(1)).alias("_cnt"))
    present = lines.select(key, F.col(day).alias("_day")).distinct().withColumn("_stretch", stretch(F.col("_day")))
    spread = comp.withColumn("_stretch", F.explode(F.array_distinct(F.array(stretch(F.col(day) - days), stretch(F.col(day) + days)))))
    near = spread.join(present, [key, "_stretch"]).where(F.abs(F.col(day) - F.col("_day")) <= days)
    return near.groupBy(key, "_stretch", F.col("_day").alias(day)).agg(
        F.sum("_cnt").alias("n_near"), F.percentile(value, F.lit(0.5), F.col("_cnt")).alias("near_median")).drop("_stretch")


def price_density_flags(features: DataFrame, price_rule_score: str = "price_rule_score",
                        s: Settings = DEFAULT) -> DataFrame:
    """Per line of the subset (products with >= 10 lines, no price rule scoring 80): the
    threshold max(kde95, 1.15 x local ±30-day median) and whether the price exceeds it.

    Only products with at least 5 subset lines and a price CV of at least 0.03 are scored.
    Product statistics are aggregations joined back; the ±30-day medians come from
    ``local_day_medians``."""
    sub = features.filter((F.col("sku_sample_count") >= s.small_sample) & F.col("sku_name").isNotNull()
                          & (F.col(price_rule_score) < s.price_rule_cutoff))
    sub = sub.select("load_seq", "sku_name", "tax_price", "day_number")
    stats = sub.groupBy("sku_name").agg(
        F.count(F.lit(1)).alias("_n"), (F.stddev_pop("tax_price") / F.avg("tax_price")).alias("_cv"),
        F.percentile("tax_price", F.lit(0.5)).alias("_all_median"))
    stats = stats.filter((F.col("_n") >= s.price_kde_min_lines) & (F.col("_cv") >= s.price_kde_min_cv))
    scored = sub.join(stats, "sku_name", "left_semi")
    near = local_day_medians(scored, "sku_name", "tax_price", "day_number", s.price_kde_local_days)
    kde = density_quantile(scored.select(F.col("sku_name").alias("key"), F.col("tax_price").alias("v")),
                           s.price_kde_grid_floor, s)
    out = scored.join(stats, "sku_name").join(near, ["sku_name", "day_number"]).join(
        kde.withColumnRenamed("key", "sku_name"), "sku_name")
    local = F.when(F.col("n_near") >= 3, F.col("near_median")).otherwise(F.col("_all_median"))
    threshold = F.greatest(F.col("kde_threshold"), s.price_kde_local_ratio * local)
    return out.select("load_seq", threshold.alias("threshold"),
                      F.when(F.col("tax_price") > threshold, 100.0).otherwise(0.0).alias("score"))
