"""Deterministic rules, compiled to column expressions.

Each rule is a frozen ``Rule``: a condition column, a score column, the dimension it
scores and a short id. Rules with group context (month groups, time ranges, period
series) first add their helper columns with window functions; the conditions then
read only columns of the line. ``merge_rules`` folds the hits of a dimension into one
score (maximum), the violated flag (a hit scoring 100) and the ordered list of ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.operators.common import broadcast_if_small, by_time, days, time_micros, whole
from orderlens.operators.features import distinct_count_column
from orderlens.operators.history import across_borders, part
from orderlens.operators.series import buyer_monthly_series, sku_monthly_price_series
from orderlens.session import materialize


@dataclass(frozen=True)
class Rule:
    rule_id: str
    dim: str
    condition: Callable[[Settings], Column]
    score: Callable[[Settings], Column]
    mode: str | None = None

    def hit(self, s: Settings) -> Column:
        return F.coalesce(self.condition(s), F.lit(False))


def c(name: str) -> Column:
    return F.col(name)


def const(v: float) -> Callable[[Settings], Column]:
    return lambda s: F.lit(float(v))


# ---------------------------------------------------------------- helper columns

def with_supplier_gap_columns(df: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Month-group price extremes per product and whether a cheapest-of-month line is within ±N days.

    Runs in the product partitioning (all windows are keyed by the product first)."""
    keys = part(df, "sku_name")
    month = [*keys, "submit_month"]
    g = whole(*month)
    price = c("tax_price")
    df = df.withColumn("_g_min", F.min(price).over(g)).withColumn("_g_max", F.max(price).over(g))
    df = df.withColumn("_low", (F.col("sku_name").isNotNull() & (price == c("_g_min"))).cast("int"))
    dr, _ = distinct_count_column(month, "sup_short_name")
    df = df.withColumn("_sup_dr", dr)
    df = df.select("*", F.max("_sup_dr").over(g).alias("_g_sups"), F.sum("_low").over(g).alias("_g_lows"))
    # The nearest cheapest lines before and after decide; both come from running windows.
    at = time_micros()
    low_at = F.when(c("_low") == 1, at)
    since = at - F.max(low_at).over(by_time(*keys))
    until = F.min(low_at).over(Window.partitionBy(*keys).orderBy(at.desc())) - at
    near = F.least(since, until) <= days(s.p1_overlap_days)
    df = across_borders(df, "sku_name", s.p1_overlap_days, lambda x: x.withColumn("_low_near", near.cast("int")))
    qualifies = ((c("_g_sups") >= 2) & (c("_g_min") > 0) & (c("_g_lows") >= 2)
                 & (c("_g_max") > s.p1_gap_ratio * c("_g_min")))
    hit = F.col("sku_name").isNotNull() & qualifies & (price == c("_g_max")) & (c("_low_near") == 1)
    return df.withColumn("p1_hit", F.coalesce(hit, F.lit(False))).drop(
        "_g_min", "_g_max", "_low", "_sup_dr", "_g_sups", "_g_lows", "_low_near")


S2_KEY = ["smtr_name", "sup_short_name", "sku_name", "proj_group", "address_norm", "consigner_name"]
S6_KEY = ["smtr_name", "sku_name", "address_norm", "proj_group", "consigner_name"]


def cross_day_trigger(s: Settings = DEFAULT, extra: Sequence[str] = ()) -> Column:
    """Whether a line and those of its key in the week before it exceed the threshold that it stays below."""
    back = by_time(*S2_KEY, *extra).rangeBetween(-days(s.split_window_days), 0)
    trigger = ((F.count(F.lit(1)).over(back) >= 2) & (F.sum("sub_ttl").over(back) > c("split_threshold"))
               & (c("sub_ttl") < c("split_threshold")))
    return F.coalesce(trigger, F.lit(False))


def with_split_window_columns(df: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Cross-day and frequency windows; every key starts with the buyer, so they run in the
    buyer partitioning without another shuffle."""
    month = part(df, "smtr_name")[1:]
    week = by_time(*S2_KEY, *month).rangeBetween(0, days(s.split_window_days))
    places = by_time(*S6_KEY, *month)
    short, long_ = days(s.freq_short_days), days(s.freq_long_days)

    def add(lines: DataFrame) -> DataFrame:
        lines = lines.withColumn("_s2_trigger", cross_day_trigger(s, month).cast("int"))
        lines = lines.withColumn("s2_hit", F.max("_s2_trigger").over(week) == 1)
        lines = lines.withColumn("s6_short_hit", F.count(F.lit(1)).over(places.rangeBetween(-short, short)) >= 2)
        lines = lines.withColumn("_c14", (F.count(F.lit(1)).over(places.rangeBetween(-long_, 0)) >= 3).cast("int"))
        return lines.withColumn("s6_long_hit", F.max("_c14").over(places.rangeBetween(0, long_)) == 1)

    reach = max(s.split_window_days, s.freq_short_days, s.freq_long_days)
    return across_borders(df, "smtr_name", reach, add).drop("_s2_trigger", "_c14")


def with_period_jump_columns(df: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Buyer monthly count jumps and product-id monthly mean price jumps, joined back by period."""
    lines = df.select("smtr_name", "sku_id", "submit_time", "tax_price")
    bm = buyer_monthly_series(lines)
    bm = bm.select(
        "smtr_name", F.col("month").alias("submit_month"),
        F.coalesce((c("ratio") > s.t1_up_ratio) | (c("ratio") < s.t1_down_ratio), F.lit(False)).alias("t1_hit"))
    sm = sku_monthly_price_series(lines)
    sm = sm.select("sku_id", F.col("month").alias("submit_month"),
                   F.coalesce(c("change") > s.t2_change, F.lit(False)).alias("t2_hit"))
    bm, sm = (broadcast_if_small(materialize(months, "monthly-jumps")) for months in (bm, sm))
    out = df.join(bm, ["smtr_name", "submit_month"], "left").join(sm, ["sku_id", "submit_month"], "left")
    return out.fillna(False, subset=["t1_hit", "t2_hit"])


# ---------------------------------------------------------------- the rules

def _p2_score(s: Settings) -> Column:
    return F.greatest(F.lit(50.0), F.least(F.lit(100.0), F.abs(c("price_dev")) * 100.0))


PRICE_RULES = (
    Rule("P1", "price", lambda s: c("p1_hit"), const(100)),
    Rule("P2", "price", lambda s: (c("sku_purchase_count") >= 1) & (c("sku_sample_count") < s.small_sample)
         & (c("price_dev") > s.p2_deviation), _p2_score),
    Rule("P3", "price", lambda s: (c("sku_purchase_count") >= 1) & (c("sku_sample_count") >= s.p3_min_samples)
         & (c("tax_price") > s.p3_max_break * c("sku_max_price")), const(85)),
    Rule("P4", "price", lambda s: (c("sku_purchase_count") >= 1) & (c("price_run_rank") <= s.p4_run_rank)
         & (c("tax_price") > s.p4_median_break * c("sku_prev10")), const(85)),
)

QTY_RULES = (
    Rule("Q1", "qty", lambda s: (c("sku_purchase_count") >= 1) & (c("sku_sample_count") >= 5)
         & (c("sku_sample_count") < s.small_sample) & (c("pur_qty") > s.q1_ratio * c("sku_qty_median")), const(90)),
    Rule("Q3", "qty", lambda s: (c("sku_purchase_count") >= 1) & (c("pur_qty") > s.q3_sku_ratio * c("sku_qty_median"))
         & (c("pur_qty") > s.q3_dept_ratio * c("dept_qty_median")), const(90)),
)

SPLIT_RULES = (
    Rule("S1", "split", lambda s: (c("same_day_lines") >= 2) & (c("same_day_amount") > c("split_threshold"))
         & (c("same_day_max_amount") < c("split_threshold")), const(100), "same_day"),
    Rule("S2", "split", lambda s: c("s2_hit"), const(80), "cross_day"),
    Rule("S3", "split", lambda s: (c("consigner_day_lines") >= 2)
         & (c("consigner_day_amount") > c("split_threshold")), const(80), "consigner"),
    Rule("S6", "split", lambda s: c("s6_short_hit"), const(80), "高频7d"),
    Rule("S6", "split", lambda s: c("s6_long_hit"), const(70), "高频14d"),
)

CONCEN_RULES = (
    Rule("C2", "concen", lambda s: (c("sku_purchase_count") >= 1) & (c("sku_sample_count") >= 5)
         & (c("buyer_sup_pair_count") >= s.c2_min_pair_count) & (c("buyer_sup_pair_ratio") > s.c2_pair_ratio)
         & (c("buyer_sku_diversity") >= s.c2_min_sku_diversity)
         & (c("tax_price") / F.greatest(c("sku_prev10"), F.lit(s.clip_floor)) > s.c2_price_ratio), const(95)),
    Rule("C3", "concen", lambda s: (c("buyer_sup_pair_count") >= 3) & (c("price_score") > s.c3_score_floor)
         & (c("qty_score") > s.c3_score_floor) & (c("buyer_sup_pair_ratio") > s.c3_pair_ratio), const(100)),
    Rule("C4", "concen", lambda s: (c("sku_purchase_count") >= 1) & (c("sku_sample_count") >= 5)
         & (c("sku_max_price") > 0) & (c("tax_price") > s.c4_price_ratio * c("sku_max_price"))
         & (c("pur_qty") > s.c4_qty_ratio * c("sku_avg_qty")), const(100)),
)

# Features and line columns that the rules of a dimension read, helper columns of the rules aside.
PRICE_INPUTS = ("sup_short_name", "submit_month", "sku_purchase_count", "sku_sample_count", "price_dev", "sku_max_price",
                "price_run_rank", "sku_prev10")
QTY_INPUTS = ("sku_purchase_count", "sku_sample_count", "sku_qty_median", "dept_qty_median")
SPLIT_INPUTS = (*S2_KEY, "split_threshold", "same_day_lines", "same_day_amount", "same_day_max_amount", "consigner_day_lines",
                "consigner_day_amount")
CONCEN_INPUTS = ("sku_purchase_count", "sku_sample_count", "buyer_sup_pair_count", "buyer_sup_pair_ratio", "buyer_sku_diversity",
                 "sku_prev10", "sku_max_price", "sku_avg_qty")
TIME_INPUTS = ("smtr_name", "sku_id", "submit_month")

TIME_RULES = (
    Rule("T1", "ts", lambda s: c("t1_hit"), const(85)),
    Rule("T2", "ts", lambda s: c("t2_hit"), const(80)),
)

ALL_RULES = PRICE_RULES + QTY_RULES + SPLIT_RULES + CONCEN_RULES + TIME_RULES
RULES_BY_ID = {}
for _r in ALL_RULES:
    RULES_BY_ID.setdefault(_r.rule_id, []).append(_r)


def rule_hits(df: DataFrame, rule_id: str, s: Settings = DEFAULT) -> DataFrame:
    """Lines a single rule fires on, with its score and violated flag."""
    rules = RULES_BY_ID[rule_id]
    score = F.greatest(*[F.when(r.hit(s), r.score(s)) for r in rules]) if len(rules) > 1 else \
        F.when(rules[0].hit(s), rules[0].score(s))
    out = df.select("load_seq", score.cast("double").alias("score")).filter(F.col("score").isNotNull())
    return out.withColumn("violated", (F.col("score") >= 100).cast("int") if rule_id not in ("P2",)
                          else F.lit(0))


def merge_rules(df: DataFrame, rules, s: Settings = DEFAULT) -> DataFrame:
    """Per dimension: ``{dim}_score`` (max over hits, 0 without), ``{dim}_reasons`` (ids in rule
    order, repeated ids once), ``{dim}_modes`` (split modes); plus ``rule_violated`` (0/100):
    a hit whose score reaches 100 (P2 never counts, its score is a severity, not a violation)."""
    dims: dict[str, list[Rule]] = {}
    for r in rules:
        dims.setdefault(r.dim, []).append(r)
    cols = []
    violated = []
    for dim, rs in dims.items():
        scores = [F.when(r.hit(s), r.score(s)) for r in rs]
        cols.append(F.coalesce(F.greatest(*scores) if len(scores) > 1 else scores[0], F.lit(0.0))
                    .cast("double").alias(f"{dim}_rule_score"))
        ids = [F.when(r.hit(s), F.lit(r.rule_id)) for r in rs]
        cols.append(F.array_distinct(F.filter(F.array(*ids), lambda x: x.isNotNull())).alias(f"{dim}_reasons"))
        modes = [F.when(r.hit(s), F.lit(r.mode)) for r in rs if r.mode]
        if modes:
            cols.append(F.filter(F.array(*modes), lambda x: x.isNotNull()).alias(f"{dim}_modes"))
        violated += [r.hit(s) & (r.score(s) >= 100) for r in rs if r.rule_id != "P2"]
    v = F.lit(False)
    for x in violated:
        v = v | x
    return df.select("*", *cols, F.when(v, 100).otherwise(0).alias("rule_violated"))


def with_sparse_attention(df: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Lines scoring low everywhere but whose product prices are very volatile."""
    low = F.lit(True)
    for dim in ("price", "qty", "split", "concen", "ts"):
        low = low & (F.coalesce(c(f"{dim}_score"), F.lit(0.0)) < s.i1_low_score)
    return df.withColumn("invis_attention", low & (c("sku_price_cv") > s.i1_cv))
