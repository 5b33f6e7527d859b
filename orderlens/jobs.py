"""Jobs: one function per query, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` holds one Parquet file per table (order_lines, whitelist, category_requests,
score_baseline). Each job builds only the feature families its result needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.functions.calendar import time_part_columns
from orderlens.functions.text import normalized_address, price_roundness, project_group, valid_or_order
from orderlens.operators import clean as cl
from orderlens.operators import features as feat
from orderlens.operators import rules as rl
from orderlens.operators.audit import audit_top_lines as audit_list
from orderlens.operators.audit import score_drift, updated_baseline
from orderlens.operators.cases import split_purchase_cases as split_cases
from orderlens.operators.category import match_categories
from orderlens.operators.density import price_density_flags as price_kde
from orderlens.operators.density import qty_density_flags as qty_kde
from orderlens.operators.detectors import change_points as find_change_points
from orderlens.operators.detectors import qty_cluster_outliers as cluster_outliers
from orderlens.operators.detectors import level_changes, with_fallback_keep
from orderlens.operators.fusion import category_summary as summarize_categories
from orderlens.operators.fusion import fuse
from orderlens.operators.graph import GRAPH_DIMS, communities, graph_nodes, keyed, node_scores, pagerank
from orderlens.operators.graph import graph_edges as build_edges
from orderlens.operators.groups import price_spread
from orderlens.operators.median import prior_price_medians
from orderlens.operators.series import buyer_monthly_series as buyer_series
from orderlens.operators.series import sku_monthly_price_series as sku_series
from orderlens.operators.series import supplier_weekly_series as supplier_series
from orderlens.operators.offers import cheaper_offers
from orderlens.operators.trend import trend_band
from orderlens.operators.whitelist import apply_whitelist as mark_whitelisted
from orderlens.operators.whitelist import resolve_whitelist
from orderlens.operators.whitelist import whitelist_exposure as exposure
from orderlens.plans import runs
from orderlens.plans.detection import build_features, score_dimensions
from orderlens.session import materialize, new_table_path, prepare
from orderlens.sources import read_category_requests, read_order_lines, read_score_baseline, read_whitelist
from orderlens.sources.tables import read_order_lines_csv, read_table, table_path

S = DEFAULT


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_order_lines(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str, *columns: str, s: Settings = S) -> DataFrame:
    """Cleaned lines, or the ``columns`` of them, as stored in the shared folder."""
    return cl.clean_lines(_raw(spark, data_dir), s, columns or None)


def _chosen(spark: SparkSession, data_dir: str, *columns: str, s: Settings = S) -> DataFrame:
    """Cleaned lines with what the features ``columns`` are computed from."""
    return feat.clean_chosen_lines(_raw(spark, data_dir), columns, s)


def _product(spark, data_dir, *columns: str, s: Settings = S) -> DataFrame:
    """The product-family features ``columns``, with the columns that they are computed from."""
    return feat.zero_filled(feat.with_product_features(_chosen(spark, data_dir, *columns, s=s), s, False, feat.needed(columns)))


def _all_features(spark, data_dir, s: Settings = S) -> DataFrame:
    return build_features(_clean(spark, data_dir, s=s), s)


def _scored(spark, data_dir, s: Settings = S) -> DataFrame:
    return runs.scored_lines(spark, data_dir, s)


# ---------------------------------------------------------------- cleaning

def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated, de-duplicated lines, written once as the cleaned-lines table.
    Row counts before and after are recorded as observed metrics of the write."""
    raw_seen, kept_seen = Observation("raw_lines"), Observation("clean_lines")
    raw = _raw(spark, data_dir).observe(raw_seen, F.count(F.lit(1)).alias("rows"))
    cleaned = cl.clean_lines(raw, S, cl.CLEAN_COLUMNS).select(*cl.CLEAN_COLUMNS).observe(kept_seen, F.count(F.lit(1)).alias("rows"))
    table = materialize(cleaned, "clean_order_lines")
    spark.conf.set("orderlens.clean.rows_before", str(raw_seen.get.get("rows")))
    spark.conf.set("orderlens.clean.rows_after", str(kept_seen.get.get("rows")))
    return table


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.clean_report(_raw(spark, data_dir), S)


def parse_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.parse_numbers(_raw(spark, data_dir))


def amount_deviation_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cl.amount_deviation(_clean(spark, data_dir, "load_seq", "tax_price", "pur_qty", "sub_ttl"), S)
    return df.select("load_seq", F.col("amount_deviation").alias("deviation"),
                     F.col("amount_deviation_flag").alias("flag"))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "load_seq", "submit_time").select("load_seq", *time_part_columns(F.col("submit_time")))


def address_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "load_seq", "rec_address").select("load_seq", normalized_address(F.col("rec_address")).alias("address_norm"))


def placeholder_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "load_seq", "order_id", "consigner_name", "proj_name").select(
        "load_seq", valid_or_order(F.col("consigner_name"), F.col("order_id")).alias("consigner_valid"),
        valid_or_order(F.col("proj_name"), F.col("order_id")).alias("proj_valid"),
        project_group(F.col("proj_name")).alias("proj_group"))


def price_roundness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "load_seq", "tax_price").select("load_seq", price_roundness(F.col("tax_price")).alias("roundness"))


def load_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return resolve_whitelist(read_whitelist(spark, data_dir))


def apply_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = load_whitelist(spark, data_dir)
    return mark_whitelisted(_clean(spark, data_dir, "load_seq", "smtr_name", "sup_short_name", "sku_id", "sku_name"), resolved, S).select(
        "load_seq", F.col("is_whitelisted").alias("whitelisted"), "whitelist_reason")


def category_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_categories(read_category_requests(spark, data_dir), materialize(
        _clean(spark, data_dir, "four_cat_name").distinct(), "categories"))


# ---------------------------------------------------------------- features

def sku_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product(spark, data_dir, "sku_avg_price", "sku_median_price", "sku_std_price", "sku_max_price", "sku_min_price", "cat_avg_price").select(
        "load_seq", F.col("sku_avg_price").alias("avg_price"), F.col("sku_median_price").alias("median_price"),
        F.col("sku_std_price").alias("std_price"), F.col("sku_max_price").alias("max_price"),
        F.col("sku_min_price").alias("min_price"), "cat_avg_price")


def sku_qty_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product(spark, data_dir, "sku_avg_qty", "sku_std_qty", "sku_max_qty").select(
        "load_seq", F.col("sku_avg_qty").alias("avg_qty"), F.col("sku_std_qty").alias("std_qty"),
        F.col("sku_max_qty").alias("max_qty"))


def sku_prior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product(spark, data_dir, "sku_purchase_count", "sku_supplier_count", "sku_sample_count", "is_small_sample").select(
        "load_seq", F.col("sku_purchase_count").alias("purchase_count"),
        F.col("sku_supplier_count").alias("supplier_count"), F.col("sku_sample_count").alias("sample_count"),
        F.col("is_small_sample").alias("is_small"))


def split_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product(spark, data_dir, "split_threshold").select("load_seq", F.col("split_threshold").alias("threshold"))


def sku_recent_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product(spark, data_dir, "sku_prev_median", "sku_prev10").select("load_seq", F.col("sku_prev_median").alias("prev_median"),
                                            F.col("sku_prev10").alias("prev10"))


def sku_qty_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product(spark, data_dir, "sku_qty_median", "dept_qty_median").select("load_seq", "sku_qty_median", "dept_qty_median")


def price_run_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product(spark, data_dir, "price_run_rank").select("load_seq", F.col("price_run_rank").alias("run_rank"))


def sku_price_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_spread(_clean(spark, data_dir, "sku_name", "tax_price")).select(
        "sku_name", *[F.col(f"sku_price_{m}").alias(m) for m in ("cv", "iqr", "gini", "gap")])


def supplier_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product(spark, data_dir, "sup_price_rank", "sup_price_premium").filter(F.col("sku_name").isNotNull()).select(
        "load_seq", F.col("sup_price_rank").alias("sup_rank"), F.col("sup_price_premium").alias("premium"))


def price_qty_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product(spark, data_dir, "price_dev", "price_z", "price_vs_max", "price_vs_median", "price_vs_category", "price_percentile", "qty_dev", "qty_z").select(
        "load_seq", "price_dev", "price_z", F.col("price_vs_max").alias("vs_max"),
        F.col("price_vs_median").alias("vs_median"), F.col("price_vs_category").alias("vs_category"),
        F.col("price_percentile").alias("percentile"), "qty_dev", "qty_z")


def _buyer(spark, data_dir, *columns: str) -> DataFrame:
    """The buyer-family features ``columns``."""
    return feat.zero_filled(feat.with_buyer_stats(_chosen(spark, data_dir, *columns), feat.needed(columns)))


def buyer_prior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _buyer(spark, data_dir, "buyer_avg_amount", "buyer_supplier_diversity", "buyer_sku_diversity", "buyer_sup_pair_ratio", "buyer_sup_pair_count").select(
        "load_seq", F.col("buyer_avg_amount").alias("avg_amount"),
        F.col("buyer_supplier_diversity").alias("supplier_diversity"),
        F.col("buyer_sku_diversity").alias("sku_diversity"), F.col("buyer_sup_pair_ratio").alias("pair_ratio"),
        F.col("buyer_sup_pair_count").alias("pair_count"))


def buyer_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _buyer(spark, data_dir, "buyer_daily_qty", "buyer_daily_orders", "buyer_monthly_orders").select(
        "load_seq", F.col("buyer_daily_qty").alias("daily_qty"), F.col("buyer_daily_orders").alias("daily_orders"),
        F.col("buyer_monthly_orders").alias("monthly_orders"))


def same_day_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _buyer(spark, data_dir, "same_day_lines", "same_day_amount", "same_day_max_amount").select(
        "load_seq", F.col("same_day_lines").alias("group_lines"), F.col("same_day_amount").alias("merged_amount"),
        F.col("same_day_max_amount").alias("max_amount"))


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = feat.zero_filled(feat.with_order_stats(_clean(spark, data_dir, "load_seq", "order_id", "sku_id", "sub_ttl")))
    return df.select("load_seq", "order_total", F.col("order_sku_count").alias("sku_count"),
                     F.col("order_single_sku").alias("single_sku"))


def consigner_day_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product(spark, data_dir, "consigner_day_lines", "consigner_day_amount").select("load_seq", F.col("consigner_day_lines").alias("group_lines"),
                                            F.col("consigner_day_amount").alias("amount"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-line feature table, written once to the shared folder."""
    return materialize(_all_features(spark, data_dir), "feature_table")


def sku_expanding_median_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per priced line, the exact median of its product's earlier prices, however large the product."""
    prepare(spark)
    return prior_price_medians(read_table(spark, data_dir, "price_lines"))


# ---------------------------------------------------------------- series

def buyer_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_series(_clean(spark, data_dir, "smtr_name", "submit_time"))


def sku_monthly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sku_series(_clean(spark, data_dir, "sku_id", "submit_time", "tax_price"))


def supplier_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_series(_clean(spark, data_dir, "sup_short_name", "submit_time"))


# ---------------------------------------------------------------- rules

# What the rules on product and buyer features read.
RULE_FEATURES = {
    "P2": ("sku_purchase_count", "sku_sample_count", "price_dev"),
    "P3": ("sku_purchase_count", "sku_sample_count", "sku_max_price"),
    "P4": ("sku_purchase_count", "price_run_rank", "sku_prev10"),
    "Q1": ("sku_purchase_count", "sku_sample_count", "sku_qty_median"),
    "Q3": rl.QTY_INPUTS,
    "C4": ("sku_purchase_count", "sku_sample_count", "sku_max_price", "sku_avg_qty"),
    "S3": ("consigner_day_lines", "consigner_day_amount", "split_threshold"),
    "C2": ("sku_purchase_count", "sku_sample_count", "buyer_sup_pair_count", "buyer_sup_pair_ratio", "buyer_sku_diversity", "sku_prev10"),
    "S1": ("same_day_lines", "same_day_amount", "same_day_max_amount", "split_threshold"),
}


def _product_and_buyer(spark, data_dir, *columns: str) -> DataFrame:
    """The features ``columns`` of both families, with the columns that they are computed from."""
    return feat.zero_filled(feat.with_buyer_stats(materialize(_product(spark, data_dir, *columns), "product"), feat.needed(columns)))


def _split_windows(spark, data_dir, *columns: str) -> DataFrame:
    return rl.with_split_window_columns(_product_and_buyer(spark, data_dir, *rl.S2_KEY, "sub_ttl", "split_threshold", *columns), S)


def _rule_frame(spark, data_dir, rule_id: str) -> DataFrame:
    s = S
    if rule_id == "P1":
        df = rl.with_supplier_gap_columns(_chosen(spark, data_dir, "sku_name", "sup_short_name", "submit_month"), s)
    elif rule_id in ("P2", "P3", "P4", "Q1", "Q3", "C4", "S3"):
        df = _product(spark, data_dir, *RULE_FEATURES[rule_id])
    elif rule_id in ("C2", "S1"):
        df = _product_and_buyer(spark, data_dir, *RULE_FEATURES[rule_id])
    elif rule_id == "S2":
        df = _split_windows(spark, data_dir)
    elif rule_id in ("T1", "T2"):
        df = rl.with_period_jump_columns(_chosen(spark, data_dir, *rl.TIME_INPUTS), s)
    else:
        raise ValueError(rule_id)
    return rl.rule_hits(df, rule_id, s)


def rule_p1_supplier_gap(spark, data_dir):
    return _rule_frame(spark, data_dir, "P1")


def rule_p2_small_sample_price(spark, data_dir):
    return _rule_frame(spark, data_dir, "P2")


def rule_p3_history_max_break(spark, data_dir):
    return _rule_frame(spark, data_dir, "P3")


def rule_p4_recent_norm_break(spark, data_dir):
    return _rule_frame(spark, data_dir, "P4")


def rule_q1_small_sample_qty(spark, data_dir):
    return _rule_frame(spark, data_dir, "Q1")


def rule_q3_two_way_qty(spark, data_dir):
    return _rule_frame(spark, data_dir, "Q3")


def rule_c4_first_jump_surge(spark, data_dir):
    return _rule_frame(spark, data_dir, "C4")


def rule_c2_supplier_dependence(spark, data_dir):
    return _rule_frame(spark, data_dir, "C2")


def rule_s1_same_day_split(spark, data_dir):
    return _rule_frame(spark, data_dir, "S1")


def rule_s2_cross_day_split(spark, data_dir):
    return _rule_frame(spark, data_dir, "S2")


def rule_s3_consignee_split(spark, data_dir):
    return _rule_frame(spark, data_dir, "S3")


def rule_s6_frequency(spark, data_dir):
    df = _split_windows(spark, data_dir)
    score = F.when(F.col("s6_short_hit"), 80.0).when(F.col("s6_long_hit"), 70.0)
    mode = F.when(F.col("s6_short_hit"), "高频7d").when(F.col("s6_long_hit"), "高频14d")
    return df.select("load_seq", score.alias("score"), mode.alias("mode"), F.lit(0).alias("violated")).filter(
        F.col("score").isNotNull())


def rule_t1_buyer_monthly_jump(spark, data_dir):
    return _rule_frame(spark, data_dir, "T1")


def rule_t2_sku_monthly_price_jump(spark, data_dir):
    return _rule_frame(spark, data_dir, "T2")


def rule_c3_high_price_high_qty(spark, data_dir):
    """Lines the high-price/high-quantity rule fires on (after the density detectors)."""
    df = score_dimensions(materialize(_all_features(spark, data_dir), "features"), S)
    return df.filter(F.array_contains("concen_reasons", "C3")).select(
        "load_seq", F.lit(100.0).alias("score"), F.lit(1).alias("violated"), "price_score", "qty_score",
        "buyer_sup_pair_count", "buyer_sup_pair_ratio")


def rule_i1_sparse_attention(spark, data_dir):
    """Lines marked for manual attention: low scores everywhere, very volatile product prices."""
    df = score_dimensions(materialize(_all_features(spark, data_dir), "features"), S)
    return df.filter(F.col("invis_attention")).select("load_seq", "sku_price_cv", "price_score", "qty_score",
                                                      "split_score", "concen_score", "ts_score")


def rule_scores(spark, data_dir):
    """All rule hits merged per dimension: score, reasons (rule ids in order) and violated flag."""
    inputs = {*rl.PRICE_INPUTS, *rl.QTY_INPUTS, *rl.SPLIT_INPUTS, *rl.CONCEN_INPUTS, *rl.TIME_INPUTS}
    feats = build_features(_chosen(spark, data_dir, *inputs), S, columns=inputs)
    df = rl.merge_rules(feats, rl.PRICE_RULES + rl.QTY_RULES + rl.SPLIT_RULES + rl.TIME_RULES, S)
    df = df.withColumnRenamed("rule_violated", "_v")
    for dim in ("price", "qty"):
        df = df.withColumn(f"{dim}_score", F.col(f"{dim}_rule_score"))
    df = rl.merge_rules(df, rl.CONCEN_RULES, S)
    return df.select("load_seq", *[f"{d}_rule_score" for d in ("price", "qty", "split", "concen", "ts")],
                     *[f"{d}_reasons" for d in ("price", "qty", "split", "concen", "ts")], "split_modes",
                     F.greatest("_v", "rule_violated").alias("is_violated"))


# ---------------------------------------------------------------- detectors

def qty_density_flags(spark, data_dir):
    return qty_kde(materialize(_product(spark, data_dir, "sku_sample_count", "pur_qty"), "product"), S).filter(F.col("score") >= 100)


def _price_rules(spark, data_dir, *columns: str) -> DataFrame:
    """Lines with the merged price rules, stored: the price detectors read them in several branches."""
    df = rl.with_supplier_gap_columns(_product(spark, data_dir, *rl.PRICE_INPUTS, *columns), S)
    df = rl.merge_rules(df, rl.PRICE_RULES, S)
    return materialize(df.select("load_seq", "submit_time", "sku_name", "sup_short_name", "tax_price", "sku_sample_count",
                                 *columns, "price_rule_score", "price_reasons"), "price-rules")


def price_density_flags(spark, data_dir):
    df = _price_rules(spark, data_dir, "day_number")
    return price_kde(df, "price_rule_score", S).filter(F.col("score") >= 100)


def cheaper_offer_evidence(spark, data_dir):
    """Per price alarm (price rules and price density), the cheapest offer of another supplier around that time."""
    df = _price_rules(spark, data_dir, "day_number", "pur_qty")
    dense = price_kde(df, "price_rule_score", S).filter(F.col("score") >= 100)
    alarms = df.where(F.size("price_reasons") > 0).select("load_seq").union(dense.select("load_seq")).distinct()
    return cheaper_offers(df, materialize(alarms, "price-alarms"))


def qty_cluster_outliers(spark, data_dir):
    return cluster_outliers(_clean(spark, data_dir, "load_seq", "sku_name", "pur_qty"), S)


def inverted_v_filter(spark, data_dir):
    df = with_fallback_keep(_chosen(spark, data_dir, "sku_name"), S)
    return df.select("load_seq", F.col("fallback_keep").alias("keep"))


def price_trend_band(spark, data_dir):
    """Per line of products with >= 10 lines: upper band, deviation and whether the line is a trend
    anomaly."""
    return trend_band(materialize(_product(spark, data_dir, "sku_sample_count", "sku_prev_median", "price_run_rank"), "product"), S).select(
        "load_seq", "confidence_interval", "deviation", F.col("trend_anomaly").alias("anomaly"))


def high_price_concentration(spark, data_dir):
    df = _scored(spark, data_dir)
    return df.filter(F.col("concen_hit")).select("load_seq", F.lit(100.0).alias("score"), "trend_anomaly",
                                                 "price_score", "qty_score", "qty_cluster_hit", "fallback_keep")


def change_points(spark, data_dir):
    return find_change_points(_clean(
        spark, data_dir, "load_seq", "submit_time", "smtr_name", "sku_id", "sup_short_name", "tax_price"), S)


def change_points_steps(spark, data_dir):
    """Months in which a stored monthly series changes its level."""
    return level_changes(read_table(spark, data_dir, "monthly_counts"), S.cp_penalty_buyer)


# ---------------------------------------------------------------- graph

def _graph_inputs(spark, data_dir):
    lines = _clean(spark, data_dir, "submit_time", "order_id", "smtr_name", "sup_short_name", "sku_name", "pur_qty", "sub_ttl")
    ids = read_whitelist(spark, data_dir).filter(F.col("entity_id").isNotNull()).select("entity_id").distinct()
    return lines, ids


def graph_edges(spark, data_dir):
    """Edges of the recent trade graph of every scoring dimension."""
    lines, ids = _graph_inputs(spark, data_dir)
    out = None
    for dim in GRAPH_DIMS:
        e = build_edges(keyed(lines, dim), ids, dim, S).drop("g")
        out = e if out is None else out.unionByName(e)
    return out


def _all_graphs(lines, ids):
    nodes = edges = None
    for dim in GRAPH_DIMS:
        k = keyed(lines, dim)
        n, e = graph_nodes(k, ids, S), build_edges(k, ids, dim, S)
        nodes = n if nodes is None else nodes.unionByName(n)
        edges = e if edges is None else edges.unionByName(e)
    return nodes, materialize(edges, "graph-edges")


def graph_pagerank(spark, data_dir):
    """Weighted PageRank of every node of the three dimensions' graphs (ranked together)."""
    lines, ids = _graph_inputs(spark, data_dir)
    nodes, edges = _all_graphs(materialize(lines, "graph_lines"), ids)
    return pagerank(nodes, edges, S).select(F.col("g").alias("dim"), "node", "pr")


def graph_communities(spark, data_dir):
    """Modularity communities of every node of the three dimensions' graphs."""
    lines, ids = _graph_inputs(spark, data_dir)
    nodes, edges = _all_graphs(materialize(lines, "graph_lines"), ids)
    return communities(nodes, edges).select(F.col("g").alias("dim"), "node", "community")


def graph_communities_small(spark, data_dir):
    """Communities of the stored trade graph, each named by its least node, with their sizes."""
    links = read_table(spark, data_dir, "trade_links").withColumn("g", F.lit("trade"))
    nodes = links.select("g", F.explode(F.array("src", "dst")).alias("node")).distinct()
    found = materialize(communities(nodes, links), "small-communities")
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return found.join(sizes, "community").select("node", "community", "members")


def graph_node_scores(spark, data_dir):
    scored = materialize(_scored(spark, data_dir), "scored")
    out = None
    for dim in GRAPH_DIMS:
        n = node_scores(keyed(scored, dim), f"{dim}_score").select(F.col("g").alias("dim"), "node", "score")
        out = n if out is None else out.unionByName(n)
    return out


def graph_boost(spark, data_dir):
    scored = materialize(_scored(spark, data_dir), "scored")
    boosted = runs.with_graph_boosts(scored, read_whitelist(spark, data_dir), S)
    return boosted.select("load_seq", *[f"graph_{d}_boost" for d in GRAPH_DIMS])


# ---------------------------------------------------------------- fusion, outputs, runs

def dimension_scores(spark, data_dir):
    df = _scored(spark, data_dir)
    return df.select("load_seq", *[f"{d}_score" for d in ("price", "qty", "split", "concen", "ts")],
                     *[f"{d}_reasons" for d in ("price", "qty", "split", "concen")], "split_modes", "is_violated",
                     "invis_attention")


def fuse_verdicts(spark, data_dir):
    fused = fuse(_scored(spark, data_dir), S)
    return fused.select("load_seq", "risk_level", "anomaly_type", "price_type", "qty_type", "split_type",
                        "concen_type", "is_whitelisted", "is_violated")


def write_labelled_lines(spark, data_dir):
    return runs.full_detection_run(spark, data_dir)


def category_summary(spark, data_dir):
    return summarize_categories(materialize(fuse(_scored(spark, data_dir), S), "fused"))


def audit_top_lines(spark, data_dir):
    return audit_list(materialize(fuse(_scored(spark, data_dir), S), "fused"), S)


def score_drift_check(spark, data_dir, out_dir: str | None = None):
    """Mean scores against the stored baseline; the updated baseline is written to ``out_dir`` for the next run."""
    drift = materialize(score_drift(materialize(_scored(spark, data_dir), "scored"), read_score_baseline(spark, data_dir), S), "drift")
    updated_baseline(drift).write.parquet(table_path(out_dir or new_table_path(spark, "drift"), "score_baseline"))
    return drift


def full_detection_run(spark, data_dir):
    return runs.full_detection_run(spark, data_dir)


def complete_flow_run(spark, data_dir):
    return runs.complete_flow_run(spark, data_dir)


def quantity_only_run(spark, data_dir):
    return runs.quantity_only_run(spark, data_dir)


def quantity_hit_counts(spark, data_dir):
    """Cleaned lines by the quantity checks that flag them, with their share of all lines."""
    return runs.quantity_hit_counts(runs.quantity_only_run(spark, data_dir))


def quantity_labelled_lines(spark, data_dir):
    return runs.quantity_labelled_lines(spark, data_dir)


def category_detection_run(spark, data_dir):
    return runs.category_detection_run(spark, data_dir)


def scheduled_category_run(spark, data_dir):
    return runs.scheduled_category_run(spark, data_dir)


def category_detection_run_lines(spark, data_dir):
    return runs.category_line_alarms(spark, data_dir)


def alarm_changes_between_runs(spark, data_dir, previous_run=dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)):
    """Lines whose alarm was raised or cleared since the run of ``previous_run``."""
    return runs.alarm_changes(_raw(spark, data_dir), previous_run)


def whitelist_exposure(spark, data_dir):
    """Per whitelist entry: the lines, money and alarms that it exempts."""
    return exposure(runs.line_alarms(_raw(spark, data_dir)), load_whitelist(spark, data_dir))


def split_purchase_cases(spark, data_dir):
    """Split-purchase hits, gathered into cases for review."""
    features = _split_windows(spark, data_dir, *rl.SPLIT_INPUTS)
    return split_cases(materialize(features, "split-features"), S)


def clean_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned lines of a CSV extract; ``row_no`` is the row's position in it."""
    prepare(spark)
    lines = cl.clean_lines(read_order_lines_csv(spark, path), S, cl.CLEAN_COLUMNS)
    return lines.select(*cl.CLEAN_COLUMNS).withColumnRenamed("load_seq", "row_no")


def incremental_clean_ingest(spark, data_dir):
    from orderlens.streaming.ingest import ingest_clean_lines
    return ingest_clean_lines(spark, data_dir)


# ---------------------------------------------------------------- hidden patterns

def _hidden_inputs(spark, data_dir):
    from orderlens.operators import hidden
    feats = materialize(_all_features(spark, data_dir), "features")
    z, cols = hidden.standardized(feats)
    return materialize(z, "hidden_z"), cols


def _isolation(z, cols):
    from orderlens.operators import hidden
    raw = materialize(hidden.isolation_scores(z, cols, S), "isolation_raw")
    return hidden.flag_and_scale(raw, "if_raw", "if_score", S)


def _outlier_factor(z, cols):
    from orderlens.operators import hidden
    raw = materialize(hidden.lof_scores(z, cols, S), "lof_raw")
    return hidden.flag_and_scale(raw, "lof_raw", "lof_score", S)


def isolation_forest_scores(spark, data_dir):
    """Per line: isolation-forest raw score, whether it is in the top 2 %, and the 40-100 scaled score."""
    z, cols = _hidden_inputs(spark, data_dir)
    return _isolation(z, cols)


def local_outlier_scores(spark, data_dir):
    """Per line: local outlier factor (20 neighbours, standardised features), top-2 % flag, scaled score."""
    z, cols = _hidden_inputs(spark, data_dir)
    return _outlier_factor(z, cols)


def hidden_pattern_score(spark, data_dir):
    """Per line: mean of the isolation and outlier scores, its top-5 features and price/quantity overlap."""
    from orderlens.operators import hidden
    z, cols = _hidden_inputs(spark, data_dir)
    return hidden.hidden_pattern_scores(_isolation(z, cols), _outlier_factor(z, cols))
