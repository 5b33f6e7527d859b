"""Split cases, whitelist exposure and medians of a dominant product, on small rows made here."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from orderlens.config import DEFAULT
from orderlens.operators.cases import split_purchase_cases
from orderlens.operators.median import prior_price_medians
from orderlens.operators.rules import with_split_window_columns
from orderlens.operators.whitelist import whitelist_exposure

START = dt.datetime(2025, 3, 1)


def test_split_cases_carry_over_shared_lines(spark):
    # (load_seq, buyer, day, consignee-day lines): a chain of weeks, a lone pair, and a line that only shares a consignee.
    lines = [(1, "x", 0, 1), (2, "x", 5, 1), (3, "x", 10, 2), (4, "x", 30, 1), (5, "x", 33, 1), (6, "y", 10, 2), (7, "x", 60, 1)]
    rows = [(seq, buyer, START + dt.timedelta(days=day), f"d{day}", 60.0, n, 60.0 * n) for seq, buyer, day, n in lines]
    df = spark.createDataFrame(rows, "load_seq long, smtr_name string, submit_time timestamp, submit_day string, sub_ttl double, "
                                     "consigner_day_lines long, consigner_day_amount double")
    same = ["sup_short_name", "sku_name", "proj_name", "proj_group", "proj_valid", "address_norm", "consigner_name", "consigner_valid"]
    df = df.selectExpr("*", *[f"'same' AS {c}" for c in same], "100D AS split_threshold", "1L AS same_day_lines",
                       "60D AS same_day_amount", "60D AS same_day_max_amount")
    got = {r["case_id"]: (r["lines"], r["buyers"], r["amount"], r["rules"])
           for r in split_purchase_cases(with_split_window_columns(df)).collect()}
    assert got == {1: (4, 2, 240.0, "S2+S3"), 4: (2, 1, 120.0, "S2")}


def test_whitelist_exposure(spark):
    lines = spark.createDataFrame([
        (1, "ann", "acme", "pen", 10.0, 1), (2, "ann", "acme", "ink", 5.0, 0), (3, "ann", "ann", "pen", 2.0, 1), (4, None, "z", "z", 9.0, 1),
    ], "load_seq long, smtr_name string, sup_short_name string, sku_name string, sub_ttl double, alarm int")
    listed = spark.createDataFrame([("ann", dt.date(2025, 12, 31)), ("acme", dt.date(2026, 1, 1)), ("nobody", dt.date(2099, 1, 1))],
                                   "entity_id string, expiry_date date")
    got = {tuple(r) for r in whitelist_exposure(lines, listed, DEFAULT).collect()}
    assert got == {("ann", 1, 3, 17.0, 2, 1), ("acme", 0, 2, 15.0, 1, 0), ("nobody", 0, 0, 0.0, 0, 0)}


def test_prior_medians_of_a_dominant_product(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["big", "big", "big", "small", None]), START + dt.timedelta(minutes=rng.randrange(200)),
             rng.choice([7.0, rng.uniform(1, 20)])) for i in range(600)]
    bad = [(700, "big", START, float("nan")), (701, "big", START, float("inf")), (702, "big", START, 0.0)]
    df = spark.createDataFrame(rows + bad, "line_seq long, sku_name string, submit_time timestamp, tax_price double")
    want = {seq: (0, 0.0) for seq, sku, _, _ in rows if sku is None}
    for sku in ("big", "small"):
        own = sorted((t, seq, price) for seq, name, t, price in rows if name == sku)
        for i, (_, seq, _) in enumerate(own):
            want[seq] = (i, median([p for _, _, p in (own[:i] or own)]))
    for block_rows in (17, 20_000):
        assert {r[0]: (r[1], r[2]) for r in prior_price_medians(df, block_rows).collect()} == want
