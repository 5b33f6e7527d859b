"""Statistical detectors beside the rules: quantity clustering, price fall-back (inverted V)
and period change points."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.operators.common import days, time_micros
from orderlens.operators.history import part, with_near_values


# ---------------------------------------------------------------- quantity clustering

def qty_cluster_outliers(lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Lines whose quantity is an isolated high value of its product (1-D density clustering).

    x = ln(1 + qty) standardised per product; a value is core if at least
    ``cluster_min_points`` lines lie within ``cluster_eps`` of it, clustered if core or within
    eps of a core value, noise otherwise. Quantities are compressed to (product, qty, count)
    first, so the neighbourhood windows run over distinct values, not lines.
    Returns ``(load_seq)`` of firing lines."""
    base = lines.filter(F.col("sku_name").isNotNull())
    comp = base.groupBy("sku_name", "pur_qty").agg(F.count(F.lit(1)).alias("cnt"))
    comp = comp.withColumn("lx", F.log1p(F.col("pur_qty").cast("double")))
    mean = comp.groupBy("sku_name").agg((F.sum(F.col("lx") * F.col("cnt")) / F.sum("cnt")).alias("mu"),
                                        F.sum("cnt").alias("n"))
    comp = comp.join(mean, "sku_name")
    var = comp.groupBy("sku_name").agg(
        (F.sum(F.col("cnt") * (F.col("lx") - F.col("mu")) ** 2) / F.sum("cnt")).alias("var"))
    comp = comp.join(var, "sku_name").filter(F.col("n") >= 2)
    sd = F.sqrt(F.col("var"))
    comp = comp.withColumn("x", F.when(sd > 0, F.round((F.col("lx") - F.col("mu")) / sd, 9)).otherwise(0.0))
    eps = float(s.cluster_eps)
    frame = (f"partition by sku_name order by x range between cast({eps} as double) preceding "
             f"and cast({eps} as double) following")
    comp = comp.withColumn("core", (F.expr(f"sum(cnt) over ({frame})") >= s.cluster_min_points).cast("int"))
    comp = comp.withColumn("clustered", F.expr(f"max(core) over ({frame})") == 1)
    per_sku = comp.groupBy("sku_name").agg(
        F.max(F.col("clustered").cast("int")).alias("any_cluster"),
        F.percentile(F.when(F.col("clustered"), F.col("pur_qty")), F.lit(0.5), F.col("cnt")).alias("med_cluster"),
        F.percentile("pur_qty", F.lit(0.5), F.col("cnt")).alias("med_all"),
    )
    comp = comp.join(per_sku, "sku_name")
    r = s.cluster_median_ratio
    by_cluster = ((F.col("n") >= 3) & (F.col("any_cluster") == 1) & ~F.col("clustered")
                  & (F.col("med_cluster") > 0) & (F.col("pur_qty") > r * F.col("med_cluster")))
    no_cluster = (((F.col("n") == 2) | (F.col("any_cluster") == 0)) & (F.col("med_all") > 0)
                  & (F.col("pur_qty") > r * F.col("med_all")))
    fired = comp.filter(by_cluster | no_cluster).select("sku_name", "pur_qty")
    return base.join(fired, ["sku_name", "pur_qty"], "left_semi").select("load_seq")


# ---------------------------------------------------------------- inverted V

def least_soon_after(lines: DataFrame, key: str, value: str, n_days: int) -> DataFrame:
    """``load_seq, soon``: the least ``value`` among the later lines of the same ``key`` up to ``n_days`` after each line.

    Time is cut into stretches of that length. The lines to look at are the rest of the line's own stretch
    and the start of the next one, so two running minima answer it, and no task holds a whole key."""
    at, span = time_micros(), days(n_days)
    stretch = F.floor(at / span)
    ends = F.array(F.struct(stretch.alias("stretch"), at.alias("at"), F.lit(True).alias("own")),
                   F.struct((stretch + 1).alias("stretch"), (at + span).alias("at"), F.lit(False).alias("own")))
    rows = lines.select(key, "load_seq", value, F.explode(ends).alias("e")).select(
        key, "load_seq", "e.*", F.when(F.col("e.own"), F.col(value)).alias("v"))
    by_stretch = Window.partitionBy(key, "stretch")
    rest = F.min("v").over(by_stretch.orderBy(F.desc("at"), F.desc("load_seq")).rowsBetween(Window.unboundedPreceding, -1))
    start = F.min("v").over(by_stretch.orderBy("at"))
    return rows.select("load_seq", F.when(F.col("own"), rest).otherwise(start).alias("soon")).groupBy("load_seq").agg(F.min("soon").alias("soon"))


def with_fallback_keep(df: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """``fallback_keep``: the product's price falls to <= 95 % of this line's within the next
    5 lines or within 14 days after it (later lines at the same time included)."""
    lines = df.where("sku_name is not null").select("load_seq", "submit_time", "tax_price", *part(df, "sku_name"))
    soon = least_soon_after(lines, "sku_name", "tax_price", s.fallback_days)
    lines = with_near_values(lines, "sku_name", "tax_price", s.fallback_next_lines, "_next", later=True)
    falls = F.least("soon", F.array_min("_next")) <= s.fallback_drop * F.col("tax_price")
    kept = lines.join(soon, "load_seq").where(falls).select("load_seq", F.lit(1).alias("fallback_keep"))
    return df.join(kept, "load_seq", "left").fillna(0, ["fallback_keep"])


# ---------------------------------------------------------------- change points

def best_split(values: np.ndarray, penalty: float, shortest: int = 2) -> list[int]:
    """Starts of the segments after the first, in the cheapest split of a series.

    A segment costs how far its values are from being alike (one minus their mean likeness, times
    its length; likeness falls off with the squared distance over the median one), and every
    further segment costs ``penalty``. All splits into segments of at least ``shortest`` values are
    weighed: the cheapest split up to a point is the cheapest up to some earlier point and one more
    segment."""
    n = len(values)
    if n < 2 * shortest:
        return []
    distance = np.subtract.outer(values, values) ** 2
    scale = np.median(distance[np.triu_indices(n, 1)]) or 1.0
    corner = np.pad(np.exp(-distance / scale), ((1, 0), (1, 0))).cumsum(axis=0).cumsum(axis=1)
    total, origin = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    total[0] = -penalty
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        length = end - start
        likeness = corner[end, end] - 2 * corner[start, end] + corner[start, start]
        price = total[start] + penalty + length - likeness / length
        origin[end] = price.argmin()
        total[end] = price.min()
    found, at = [], n
    while at := int(origin[at]):
        found.append(at)
    return found[::-1]


CP_SCHEMA = "entity string, period string, score double"


def _changed_periods(penalty: float, score: float):
    """Searches many series in one call; each row holds one entity's periods and values in order."""

    def run(batches):
        for batch in batches:
            found = [(entity, points[i]["period"]) for entity, points in zip(batch["entity"], batch["points"], strict=True)
                     for i in best_split(np.array([p["value"] for p in points], dtype=float), penalty)]
            yield pd.DataFrame({"entity": [e for e, _ in found], "period": [p for _, p in found], "score": score}).astype(
                {"entity": object, "period": object, "score": "float64"})
    return run


def change_points(lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Change points of buyer monthly counts, product-id monthly mean prices and supplier weekly
    counts. Each series is aggregated by Spark and is short (one value per period); a batch holds
    many series. Returns the scored lines:
    ``load_seq, source, period, score``."""
    from orderlens.functions.calendar import month_label, week_label
    lines = lines.select("load_seq", "smtr_name", "sku_id", "sup_short_name", "tax_price",
                         month_label(F.col("submit_time")).alias("month"),
                         week_label(F.col("submit_time")).alias("week"))
    specs = [("buyer", "smtr_name", "month", F.count(F.lit(1)), s.cp_penalty_buyer, s.cp_score_buyer),
             ("sku", "sku_id", "month", F.avg("tax_price"), s.cp_penalty_sku, s.cp_score_sku),
             ("supplier", "sup_short_name", "week", F.count(F.lit(1)), s.cp_penalty_supplier, s.cp_score_supplier)]
    out = None
    for source, entity, period, agg, pen, score in specs:
        series = lines.groupBy(F.col(entity).alias("entity"), F.col(period).alias("period")).agg(
            agg.cast("double").alias("value")).filter(F.col("entity").isNotNull())
        points = series.groupBy("entity").agg(F.sort_array(F.collect_list(F.struct("period", "value"))).alias("points"))
        cps = points.mapInPandas(_changed_periods(pen, score), CP_SCHEMA)
        hit = lines.join(cps, (lines[entity] == cps["entity"]) & (lines[period] == cps["period"]))
        hit = hit.select("load_seq", F.lit(source).alias("source"), cps["period"].alias("period"), "score")
        out = hit if out is None else out.unionByName(hit)
    return out


def level_changes(counts: DataFrame, penalty: float = DEFAULT.cp_penalty_buyer) -> DataFrame:
    """The months in which series of monthly ``lines`` change their level, with the mean ``before`` and ``after``.

    ``counts`` holds ``series_id``, ``month`` and ``lines``. Missing months are skipped; series with fewer than
    5 months have no change. Returns one row per change: ``series_id, month, before, after``."""
    points = counts.groupBy("series_id").agg(F.sort_array(F.collect_list(F.struct("month", "lines"))).alias("points")).where(F.size("points") >= 5)

    def run(batches):
        for batch in batches:
            found = []
            for series, rows in zip(batch["series_id"], batch["points"], strict=True):
                values = np.array([r["lines"] for r in rows], dtype=float)
                starts = best_split(values, penalty)
                means = [float(part.mean()) for part in np.split(values, starts)]
                found += [(series, rows[at]["month"], *pair) for at, pair in zip(starts, zip(means, means[1:]), strict=True)]
            yield pd.DataFrame(found, columns=["series_id", "month", "before", "after"]).astype({"series_id": "int64", "before": float, "after": float})

    return points.mapInPandas(run, "series_id long, month string, before double, after double")
