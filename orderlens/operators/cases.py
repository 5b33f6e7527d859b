"""Gathers split-purchase hits into cases: lines that exceed the threshold together form one case."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.operators.common import by_time, days, ordered, time_micros
from orderlens.operators.components import components
from orderlens.operators.features import CONSIGNEE_DAY_KEY, SAME_DAY_KEY
from orderlens.operators.rules import RULES_BY_ID, S2_KEY, cross_day_trigger
from orderlens.session import materialize


def _hit(rule_id: str, s: Settings):
    return RULES_BY_ID[rule_id][0].hit(s)


def split_purchase_cases(features: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One row per case: ``case_id`` (its least load_seq), lines, buyers, first_time, last_time, amount, rules.

    Two lines belong together if they share a firing same-day group or consignee-day group, or lie in
    one firing week of the cross-day rule; this carries over through shared lines, however long the chain."""
    # A line follows the one before it if the next firing week that reaches it reaches that one too.
    next_trigger = F.min(F.when(cross_day_trigger(s), time_micros())).over(
        by_time(*S2_KEY).rangeBetween(0, Window.unboundedFollowing))
    follows = next_trigger - days(s.split_window_days) <= F.lag(time_micros()).over(ordered(*S2_KEY))
    lines = features.withColumn("_start", F.when(follows, 0).otherwise(1)).withColumn(
        "_stretch", F.sum("_start").over(ordered(*S2_KEY).rowsBetween(Window.unboundedPreceding, 0)))
    keys = {"S1": SAME_DAY_KEY, "S2": [*S2_KEY, "_stretch"], "S3": CONSIGNEE_DAY_KEY}
    columns = sorted({c for key in keys.values() for c in key} | {"load_seq", "smtr_name", "submit_time", "sub_ttl"})
    hits = materialize(lines.select(*columns, *[_hit(r, s).alias(r) for r in keys]).where("S1 or S2 or S3"), "split-hits")
    links = None
    for rule, key in keys.items():
        one = hits.where(rule).select(F.col("load_seq").alias("a"), F.min("load_seq").over(Window.partitionBy(*key)).alias("b"))
        links = one if links is None else links.union(one)
    found = components(links)
    cases = hits.join(found, hits["load_seq"] == found["node"], "left").groupBy(
        F.coalesce("component", "load_seq").alias("case_id"))
    return cases.agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("smtr_name").alias("buyers"),
        F.min("submit_time").alias("first_time"), F.max("submit_time").alias("last_time"), F.sum("sub_ttl").alias("amount"),
        F.concat_ws("+", *[F.when(F.max(r), F.lit(r)) for r in keys]).alias("rules"))
