"""Approved exemptions: resolve the list and mark lines whose buyer, supplier or product is on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.operators.common import broadcast_if_small

OPEN_END = dt.date(2099, 12, 31)

# Entity columns of a line checked against the list, in reason order.
ENTITY_COLUMNS = ("smtr_name", "sup_short_name", "sku_name")


def resolve_whitelist(entries: DataFrame) -> DataFrame:
    """One current entry per entity: the latest entry wins; no expiry means open-ended."""
    valid = entries.filter(F.col("entity_id").isNotNull() & (F.col("entity_id") != ""))
    latest = valid.groupBy("entity_id").agg(
        F.max_by(F.struct("reason", "expiry_date", "approved_by"), F.col("entry_seq")).alias("e"))
    return latest.select(
        "entity_id",
        F.col("e.reason").alias("reason"),
        F.coalesce(F.col("e.expiry_date"), F.lit(OPEN_END)).alias("expiry_date"),
        F.col("e.approved_by").alias("approved_by"),
    )


def apply_whitelist(lines: DataFrame, resolved: DataFrame | None, s: Settings = DEFAULT) -> DataFrame:
    """Adds ``is_whitelisted`` (any match, expired or not unless ``honor_expiry``) and
    ``whitelist_reason`` (``entity:reason`` of unexpired matches, buyer, supplier, product)."""
    if resolved is None:
        return lines.withColumn("is_whitelisted", F.lit(0)).withColumn("whitelist_reason", F.lit(""))
    side = broadcast_if_small(resolved.select("entity_id", "reason", "expiry_date"))
    out = lines
    parts, hits = [], []
    for i, col in enumerate(ENTITY_COLUMNS):
        tag = f"_wl{i}"
        matched = side.select(F.col("entity_id").alias(f"{tag}_id"), F.col("reason").alias(f"{tag}_reason"),
                              F.col("expiry_date").alias(f"{tag}_exp"))
        out = out.join(matched, out[col] == matched[f"{tag}_id"], "left")
        valid = F.col(f"{tag}_exp") >= F.lit(s.whitelist_as_of)
        hit = F.col(f"{tag}_id").isNotNull()
        hits.append(hit & valid if s.honor_expiry else hit)
        parts.append(F.when(hit & valid, F.concat(F.col(f"{tag}_id"), F.lit(":"),
                                                  F.coalesce(F.col(f"{tag}_reason"), F.lit("")))))
    any_hit = hits[0] | hits[1] | hits[2]
    out = out.withColumn("is_whitelisted", any_hit.cast("int")).withColumn(
        "whitelist_reason", F.array_join(F.array(*parts), ";"))
    return out.drop(*[c for c in out.columns if c.startswith("_wl")])


def whitelist_ids(entries: DataFrame) -> DataFrame:
    """All listed entity ids, expired or not, exactly as stored."""
    return entries.filter(F.col("entity_id").isNotNull()).select("entity_id").distinct()


def whitelist_exposure(lines: DataFrame, resolved: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per entity of the list: whether it has ``expired``, the ``lines`` and ``amount`` it covers, the
    ``alarms`` it hides, and those that ``only_here`` are hidden. ``lines`` carry ``alarm`` (0 or 1)."""
    names = F.array_distinct(F.array(*ENTITY_COLUMNS))
    covered = lines.select("load_seq", "sub_ttl", "alarm", F.explode(names).alias("entity_id")).join(
        broadcast_if_small(resolved.select("entity_id")), "entity_id")
    single = covered.where("alarm = 1").groupBy("load_seq").agg(
        F.count(F.lit(1)).alias("n"), F.first("entity_id").alias("entity_id")).where("n = 1").groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("only_here"))
    sums = covered.groupBy("entity_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("sub_ttl").alias("amount"),
                                            F.sum("alarm").alias("alarms"))
    return resolved.join(sums, "entity_id", "left").join(single, "entity_id", "left").select(
        "entity_id", (F.col("expiry_date") < F.lit(s.whitelist_as_of)).cast("int").alias("expired"),
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("alarms", F.lit(0)).alias("alarms"), F.coalesce("only_here", F.lit(0)).alias("only_here"))
