"""Product-history features against plain-Python versions, including the block-wise median
of earlier prices when a group spans many blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import brute
from conftest import close, rows_by_key
from orderlens import jobs
from orderlens.config import DEFAULT
from orderlens.operators.density import local_day_medians
from orderlens.operators.detectors import least_soon_after
from orderlens.operators.features import by_product, product_features
from orderlens.operators.history import running, with_near_values, with_slices
from orderlens.operators.median import prior_median
from orderlens.plans.detection import build_features
from orderlens.session import materialize


def test_prior_median_across_blocks(spark):
    rng = np.random.default_rng(1)
    rows, seq = [], 0
    for key, n in (("hot", 230), ("a", 7), ("b", 1), ("c", 40)):
        for i, v in enumerate(rng.integers(1, 30, n).astype(float)):
            seq += 1
            rows.append((seq, key, float(v), i + 1, n))
    rows.append((seq + 1, None, 3.0, 1, 1))
    df = spark.createDataFrame(rows, "load_seq long, k string, v double, pos long, n long")
    for block in (7, 50, 100_000):
        got = {r[0]: r[1] for r in prior_median(df, "k", "v", "pos", "n", block).collect()}
        assert seq + 1 not in got
        for key in ("hot", "a", "b", "c"):
            part = [r for r in rows if r[1] == key]
            for i, r in enumerate(part):
                prior = [x[2] for x in part[:i]]
                if prior:
                    assert close(got[r[0]], float(np.median(prior))), (block, key, i)
                else:
                    assert got[r[0]] is None or got[r[0]] != got[r[0]], (block, key, i)


def test_product_history_odd_rows(spark, odd):
    cleaned = jobs.clean_order_lines(spark, odd).toPandas()
    want = brute.prior_stats(cleaned).set_index("load_seq")
    price = {r["load_seq"]: r for r in jobs.sku_price_history(spark, odd).collect()}
    qty = {r["load_seq"]: r for r in jobs.sku_qty_history(spark, odd).collect()}
    counts = {r["load_seq"]: r for r in jobs.sku_prior_counts(spark, odd).collect()}
    assert set(price) == set(want.index)
    for seq, w in want.iterrows():
        for c in ("avg_price", "median_price", "std_price", "max_price", "min_price", "cat_avg_price"):
            assert close(price[seq][c], w[c]), (seq, c)
        for c in ("avg_qty", "std_qty", "max_qty"):
            assert close(qty[seq][c], w[c]), (seq, c)
        assert counts[seq]["purchase_count"] == w["purchase_count"]
        assert counts[seq]["supplier_count"] == w["supplier_count"]


def test_large_groups_cut_by_month_give_the_same_features(spark, tiny):
    """One product, buyer and category each hold a third of the lines and are cut into months."""
    lines = jobs.clean_order_lines(spark, tiny)
    raw = spark.read.parquet(f"{tiny}/order_lines.parquet")
    lines = lines.select("load_seq", "submit_time", "tax_price", "pur_qty", "sub_ttl").join(
        raw.drop("submit_time", "tax_price", "pur_qty", "sub_ttl"), "load_seq")
    third = F.col("load_seq") % 3 == 0
    for i, key in enumerate(("sku_name", "smtr_name", "four_cat_name")):
        lines = lines.withColumn(key, F.when(third, "hot" if i else None).otherwise(F.col(key)))
    # Few prices and close times, so that runs of equal prices and time windows reach over the borders of months.
    lines = lines.withColumn("tax_price", F.when(third, F.lit(5.0) + (F.col("load_seq") % 41 == 0).cast("int")).otherwise(F.col("tax_price")))
    lines = materialize(lines, "third")
    whole, cut = (build_features(lines, DEFAULT.with_(slice_lines=n)) for n in (10**6, 200))
    assert {"sku_slice", "buyer_slice", "category_slice"} == set(cut.columns) - set(whole.columns)
    want, got = rows_by_key(whole), rows_by_key(cut)
    assert set(want) == set(got) and max(r["price_run_rank"] for r in want.values()) > 30
    for seq, row in want.items():
        for name, value in row.items():
            same = close(value, got[seq][name], 1e-9) if isinstance(value, float) else value == got[seq][name]
            assert same, (seq, name, value, got[seq][name])


def test_lines_of_large_groups_stay_dealt_out_between_windows(spark):
    rows = [(i, f"2024-0{1 + i % 3}-05", "hot", float(i % 5)) for i in range(60)]
    lines = spark.createDataFrame(rows, "load_seq long, day string, sku_name string, tax_price double").withColumn("submit_time", F.to_timestamp("day"))
    lines = by_product(with_slices(lines, DEFAULT.with_(slice_lines=20)))
    found = running(with_near_values(lines, "sku_name", "tax_price", 3, "near"), "sku_name", {"prices": F.col("tax_price")})
    assert {r["load_seq"]: r["prices"]["n"] for r in found.collect()}[59] == 59
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The windows run on the lines as by_product dealt them out, not on a stored copy that is dealt out again.
    assert "REPARTITION_BY_COL" in plan


def test_only_columns_behind_the_wanted_features_are_kept(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/order_lines.parquet")
    lines = raw.withColumns({"submit_time": F.to_timestamp(F.lit("2024-01-01")), **{c: F.lit(2.0) for c in ("tax_price", "pur_qty", "sub_ttl")}})
    few = product_features(lines, DEFAULT, sparsity=False, columns=["sku_qty_median"])
    assert set(few.columns) == {"load_seq", "submit_time", "tax_price", "sku_name", "pur_qty", "sku_qty_median"}


def test_least_later_value_and_near_medians_of_one_busy_product(spark):
    rng = np.random.default_rng(5)
    day = 86_400
    rows = [(i, "hot", int(at), float(v)) for i, (at, v) in enumerate(zip(rng.integers(0, 90, 300) * day // 2, rng.integers(1, 500, 300), strict=True))]
    df = spark.createDataFrame(rows, "load_seq long, k string, at long, v double").select(
        "*", F.timestamp_seconds("at").alias("submit_time"), F.floor(F.col("at") / day).alias("day"))
    soon = {r["load_seq"]: r["soon"] for r in least_soon_after(df, "k", "v", 14).collect()}
    for seq, _, at, _ in rows:
        later = [v for i, _, t, v in rows if (at, seq) < (t, i) and t <= at + 14 * day]
        assert soon[seq] == (min(later) if later else None), seq
    for r in local_day_medians(df, "k", "v", "day", 9).collect():
        near = [v for _, _, t, v in rows if abs(t // day - r["day"]) <= 9]
        assert (r["n_near"], r["near_median"]) == (len(near), float(np.median(near)))
