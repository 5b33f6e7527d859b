"""Each rule fires on a line just past all its thresholds, and on none that misses one of them."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from orderlens.operators.rules import rule_hits
from orderlens.plans.detection import alarms

BOUGHT = {"sku_purchase_count": 1.0}
PAIR = {"buyer_sup_pair_count": 3.0}
# Rule: score, a line that fires, and the changes of which each one stops it.
CASES = {
    "P2": (81.0, BOUGHT | {"sku_sample_count": 9.0, "price_dev": 0.81},
           {"sku_purchase_count": 0.0, "sku_sample_count": 10.0, "price_dev": 0.8}),
    "P3": (85.0, BOUGHT | {"sku_sample_count": 5.0, "tax_price": 151.0, "sku_max_price": 100.0},
           {"sku_purchase_count": 0.0, "sku_sample_count": 4.0, "tax_price": 150.0}),
    "P4": (85.0, BOUGHT | {"price_run_rank": 3.0, "tax_price": 116.0, "sku_prev10": 100.0},
           {"sku_purchase_count": 0.0, "price_run_rank": 4.0, "tax_price": 114.0}),
    "Q1": (90.0, BOUGHT | {"sku_sample_count": 5.0, "pur_qty": 41.0, "sku_qty_median": 10.0},
           {"sku_purchase_count": 0.0, "sku_sample_count": 4.0, "pur_qty": 40.0}),
    "Q3": (90.0, BOUGHT | {"pur_qty": 101.0, "sku_qty_median": 10.0, "dept_qty_median": 33.0},
           {"sku_purchase_count": 0.0, "pur_qty": 100.0, "dept_qty_median": 34.0}),
    "S1": (100.0, {"same_day_lines": 2.0, "same_day_amount": 101.0, "same_day_max_amount": 99.0, "split_threshold": 100.0},
           {"same_day_lines": 1.0, "same_day_amount": 100.0, "same_day_max_amount": 100.0}),
    "S3": (80.0, {"consigner_day_lines": 2.0, "consigner_day_amount": 101.0, "split_threshold": 100.0},
           {"consigner_day_lines": 1.0, "consigner_day_amount": 100.0}),
    "C2": (95.0, BOUGHT | PAIR | {"sku_sample_count": 5.0, "buyer_sup_pair_ratio": 0.81, "buyer_sku_diversity": 5.0,
                                  "tax_price": 141.0, "sku_prev10": 100.0},
           {"sku_purchase_count": 0.0, "sku_sample_count": 4.0, "buyer_sup_pair_count": 2.0, "buyer_sup_pair_ratio": 0.8,
            "buyer_sku_diversity": 4.0, "tax_price": 140.0}),
    "C3": (100.0, PAIR | {"price_score": 61.0, "qty_score": 61.0, "buyer_sup_pair_ratio": 0.51},
           {"buyer_sup_pair_count": 2.0, "price_score": 60.0, "qty_score": 60.0, "buyer_sup_pair_ratio": 0.5}),
    "C4": (100.0, BOUGHT | {"sku_sample_count": 5.0, "sku_max_price": 100.0, "tax_price": 121.0, "pur_qty": 101.0, "sku_avg_qty": 10.0},
           {"sku_purchase_count": 0.0, "sku_sample_count": 4.0, "tax_price": 120.0, "pur_qty": 100.0}),
}


@pytest.mark.parametrize("rule_id", CASES)
def test_rule_thresholds(spark, rule_id):
    score, fires, stops = CASES[rule_id]
    lines = [fires, *[fires | {name: value} for name, value in stops.items()]]
    columns = sorted(fires)
    df = spark.createDataFrame([(i, *[line[c] for c in columns]) for i, line in enumerate(lines)],
                               "load_seq long, " + ", ".join(f"{c} double" for c in columns))
    assert [tuple(r) for r in rule_hits(df, rule_id).collect()] == [(0, score, int(score >= 100))]


def test_alarm_thresholds(spark):
    rows = [(0.0, 89.0, 89.0, 79.0, ["C3"], 0), (100.0, 0.0, 0.0, 0.0, [], 1), (0.0, 90.0, 0.0, 0.0, [], 1),
            (0.0, 0.0, 90.0, 0.0, [], 1), (0.0, 0.0, 0.0, 80.0, [], 1), (0.0, 0.0, 0.0, 0.0, ["C2"], 1)]
    df = spark.createDataFrame(rows, "is_violated double, price_score double, qty_score double, split_score double, "
                                     "concen_reasons array<string>, want int")
    wrong = reduce(lambda a, b: a | b, [F.col("alarm") != F.col("want"), F.col("violated") != (F.col("is_violated") / 100)])
    assert alarms(df).where(wrong).isEmpty()
