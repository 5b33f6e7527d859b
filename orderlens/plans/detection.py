"""The detection pipeline: features -> rules -> detectors -> merged dimension scores.

Order matters only where a step reads another's output: the price density subset
excludes lines a price rule already scored 80; the high-price/high-quantity rule (C3)
reads price and quantity scores after the density detectors; the concentration step
reads the trend band, quantity clustering and the fall-back filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.operators import features as feat
from orderlens.operators.density import price_density_flags, qty_density_flags
from orderlens.operators.detectors import qty_cluster_outliers, with_fallback_keep
from orderlens.operators.rules import (CONCEN_RULES, PRICE_RULES, QTY_RULES, SPLIT_RULES, TIME_RULES, merge_rules,
                                       with_period_jump_columns, with_sparse_attention, with_split_window_columns,
                                       with_supplier_gap_columns)
from orderlens.operators.trend import trend_band
from orderlens.session import materialize


def build_features(lines: DataFrame, s: Settings = DEFAULT, stage: bool = True, columns: Iterable[str] | None = None) -> DataFrame:
    """Full feature table plus the group-context columns the rules read, in shuffle order:
    whole groups, product (with month-group and fall-back windows), category, order, buyer
    (with the split windows), then period jumps.

    With ``stage`` the product-family result is written to the shared folder before the
    order and buyer families run: the two halves are planned separately (dozens of window
    expressions in one plan make analysis slower than execution on small inputs), and a
    lost executor re-reads stored files instead of recomputing the product windows.

    With ``columns``, only those features and the columns that they are computed from, beside the rules' own;
    ``lines`` are then the chosen lines of these columns."""
    wanted = feat.EVERY if columns is None else feat.needed(columns)
    keyed = feat.with_line_keys(lines, s) if columns is None else lines
    df = feat.with_group_stats(keyed if columns is not None else with_fallback_keep(keyed, s), wanted)
    if columns is None:
        df = feat.with_price_spread(df, keyed)
    df = with_supplier_gap_columns(feat.by_product(df), s)
    df = feat.with_category_history(feat.with_sku_history(df, s, wanted), keyed)
    df = feat.with_filled_history(df, s, wanted)
    df = feat.zero_filled(df)
    if stage:
        df = materialize(df, "product_features")
    if columns is None:
        df = feat.with_order_stats(df)
    df = feat.with_buyer_stats(df, wanted)
    df = with_split_window_columns(df, s)
    df = with_period_jump_columns(df, s)
    return feat.zero_filled(df)


def _flag_join(df: DataFrame, flags: DataFrame, name: str) -> DataFrame:
    f = flags.select("load_seq", F.lit(True).alias(name))
    return df.join(f, "load_seq", "left").fillna(False, subset=[name])


def _append(reasons: str, cond, tag: str):
    return F.when(cond, F.array_append(F.col(reasons), F.lit(tag))).otherwise(F.col(reasons))


def rule_and_density_scores(features: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per line: ``{price,qty,split,concen,ts}_score``, ``{dim}_reasons``, ``split_modes`` and
    ``is_violated`` (0/100) by the rules and the density detectors; stored."""
    df = merge_rules(features, PRICE_RULES + QTY_RULES + SPLIT_RULES + TIME_RULES, s)
    for dim in ("price", "qty", "split", "ts"):
        df = df.withColumnRenamed(f"{dim}_rule_score", f"{dim}_score")
    df = df.withColumn("price_rule_score", F.col("price_score")).withColumnRenamed("rule_violated", "_violated_first")

    price_kde = price_density_flags(df, "price_rule_score", s).filter(F.col("score") >= 100)
    qty_kde = qty_density_flags(df, s).filter(F.col("score") >= 100)
    df = _flag_join(df, price_kde, "price_kde_hit")
    df = materialize(_flag_join(df, qty_kde, "qty_kde_hit"), "density_flags")
    df = df.withColumn("price_score", F.when(F.col("price_kde_hit"), F.greatest("price_score", F.lit(100.0)))
                       .otherwise(F.col("price_score")))
    df = df.withColumn("price_reasons", _append("price_reasons", F.col("price_kde_hit"), "KDE"))
    df = df.withColumn("qty_score", F.when(F.col("qty_kde_hit"), F.greatest("qty_score", F.lit(100.0)))
                       .otherwise(F.col("qty_score")))
    df = df.withColumn("qty_reasons", _append("qty_reasons", F.col("qty_kde_hit"), "KDE"))

    # Concentration rules read the price and quantity scores after the density detectors.
    df = merge_rules(df, CONCEN_RULES, s).withColumnRenamed("concen_rule_score", "concen_score")
    df = df.withColumn("is_violated", F.greatest("_violated_first", "rule_violated")).drop(
        "_violated_first", "rule_violated")
    return materialize(df, "rule_scores")


def alarms(scored: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """``scored`` (by rules and densities) with ``violated`` and ``alarm``, both 0 or 1."""
    violated = F.col("is_violated") > 0
    alarm = (violated | (F.greatest("price_score", "qty_score") >= s.verdict_threshold)
             | (F.col("split_score") >= s.split_verdict_threshold) | F.array_contains("concen_reasons", "C2"))
    return scored.withColumn("violated", violated.cast("int")).withColumn("alarm", alarm.cast("int"))


def score_dimensions(features: DataFrame, s: Settings = DEFAULT, trend: bool = True) -> DataFrame:
    """The scores of ``rule_and_density_scores``, raised by clustering, trend band and the
    concentration step, with those detectors' columns and ``invis_attention``."""
    df = rule_and_density_scores(features, s)
    cluster = qty_cluster_outliers(df, s)
    df = _flag_join(df, cluster, "qty_cluster_hit")
    if trend:
        band = trend_band(df, s)
        df = df.join(band, "load_seq", "left")
    else:
        df = df.withColumn("confidence_interval", F.lit(None).cast("double")).withColumn(
            "deviation", F.lit(None).cast("double")).withColumn("trend_anomaly", F.lit(False))
    df = df.withColumn("trend_anomaly", F.coalesce("trend_anomaly", F.lit(False)) & (F.col("fallback_keep") == 1))
    price_signal = F.col("trend_anomaly") | (F.col("price_score") >= s.signal_floor)
    qty_signal = (F.col("qty_score") >= s.signal_floor) | F.col("qty_cluster_hit")
    df = df.withColumn("concen_hit", price_signal & qty_signal & (F.col("fallback_keep") == 1))
    c34 = F.arrays_overlap(F.col("concen_reasons"), F.array(F.lit("C3"), F.lit("C4")))
    df = df.withColumn("concen_score", F.when(c34 & (F.col("fallback_keep") == 0), 0.0)
                       .otherwise(F.col("concen_score")))
    df = df.withColumn("concen_score", F.when(F.col("concen_hit"), F.greatest("concen_score", F.lit(100.0)))
                       .otherwise(F.col("concen_score")))
    df = df.withColumn("price_score", F.when(F.col("trend_anomaly"), F.greatest("price_score",
                                                                                 F.lit(s.trend_score)))
                       .otherwise(F.col("price_score")))
    df = df.withColumn("price_reasons", _append("price_reasons", F.col("trend_anomaly"), "TREND"))
    df = df.withColumn("concen_reasons", _append("concen_reasons", F.col("concen_hit"), "TREND"))
    return with_sparse_attention(df, s)


def detect(lines: DataFrame, s: Settings = DEFAULT, trend: bool = True, persist: bool = True) -> DataFrame:
    """Clean lines -> scored lines. The feature table is written once to the shared folder
    (lineage cut, re-read by every detector)."""
    features = build_features(lines, s)
    if persist:
        features = materialize(features, "features")
    return score_dimensions(features, s, trend)
