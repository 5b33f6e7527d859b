"""Cleaning: parsing of dirty numeric and time texts, filters and de-duplication,
checked against the plain-Python version in ``brute.py``."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

import brute
from conftest import close
from orderlens.functions.parse import amount_number, order_time, plain_number, whole_quantity
from orderlens.operators import clean as cl
from orderlens.operators import common
from orderlens.sources.tables import ORDER_LINE_COLUMNS, conform_order_lines, read_order_lines


def _raw_rows(rows: list[dict]):
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in ORDER_LINE_COLUMNS}
        base.update({"load_seq": i + 1, "loaded_at": dt.datetime(2024, 1, 1), "ord_status_name": "交易完成",
                     "smtr_name": "b1", "thd_dept_short_name": "d1", "sup_short_name": "s1", "sku_id": "10000001",
                     "sku_name": "sku a", "four_cat_name": "c1", "order_id": f"o{i}", "ord_item_id": f"i{i}",
                     "submit_time": "2024-03-01 10:00:00", "tax_price": "10", "pur_qty": "2", "sub_ttl": "20"})
        base.update(r)
        full.append(base)
    return pd.DataFrame(full)


def test_number_texts(spark):
    texts = ["8,550.00", "1.3405万", "nan", "待定", "", None, "0", "3.0", "1.5", "1,200", " 12 ", "1e3", "-4", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", amount_number(F.col("t")).alias("a"), plain_number(F.col("t")).alias("p"),
                    whole_quantity(F.col("t")).alias("q")).collect()
    for row in got:
        assert close(row["a"], brute.amount(row["t"])), row
        assert close(row["p"], brute.plain(row["t"])), row
        expected_q = int(brute.amount(row["t"]) or 0)
        assert row["q"] == expected_q, row


def test_time_texts(spark):
    texts = ["2024-01-02 03:04:05", "2024/01/02 03:04", "0000-00-00 00:00:00", "", None, "2024-13-01 00:00:00",
             "2024-01-02", "2024/1/2 3:04"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", order_time(F.col("t")).alias("ts")).collect()}
    assert got["2024-01-02 03:04:05"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got["2024/01/02 03:04"] == dt.datetime(2024, 1, 2, 3, 4)
    for t in texts[2:]:
        assert got[t] is None, t


def test_clean_handmade_rows(spark):
    rows = [
        {},                                                     # kept
        {"ord_status_name": "取消"},                             # dropped: status
        {"ord_status_name": None},                               # kept: null status
        {"pur_qty": "0"},                                        # dropped: zero quantity
        {"sub_ttl": "0.00"},                                     # dropped: zero amount
        {"tax_price": None, "origin_tax_price": "12.5"},         # price from the original price
        {"tax_price": "0", "origin_tax_price": "12.5"},          # zero price does not fall back: dropped
        {"submit_time": "2019-12-31 23:59:59"},                  # dropped: before the cut-off
        {"submit_time": "2031-01-01 00:00:00"},                  # dropped: future
        {"submit_time": "2024/03/02 10:00"},                     # kept: short layout
        {"sku_id": None},                                        # dropped: missing key
        {"ord_item_id": "i0"},                                   # dropped: repeated item id
        {"ord_item_id": None}, {"ord_item_id": None, "order_id": "x"},  # null ids: one group, first kept
        {"order_id": "o0", "ord_item_id": "new"},                # dropped: same business key as row 1
        {"tax_price": "1.2万", "pur_qty": "1,200", "sub_ttl": "8,550.00"},
    ]
    raw = _raw_rows(rows)
    got = cl.clean_lines(conform_order_lines(spark.createDataFrame(raw)))
    got = got.select("load_seq", "tax_price", "pur_qty", "sub_ttl").toPandas().sort_values("load_seq")
    want = brute.clean(raw).sort_values("load_seq")
    assert list(got.load_seq) == list(want.load_seq)
    assert list(got.load_seq) == [1, 3, 6, 10, 13, 16]
    for g, w in zip(got.itertuples(), want.itertuples()):
        assert close(g.tax_price, w.tax_price) and g.pur_qty == w.pur_qty and close(g.sub_ttl, w.sub_ttl)


def test_clean_odd_tables(spark, odd):
    raw = read_order_lines(spark, odd)
    got = cl.clean_lines(raw).select("load_seq", "tax_price", "pur_qty", "sub_ttl", "submit_time").toPandas()
    want = brute.clean(raw.toPandas())
    assert sorted(got.load_seq) == sorted(want.load_seq)
    g = got.set_index("load_seq").sort_index()
    w = want.set_index("load_seq").sort_index()
    assert (g.pur_qty == w.pur_qty).all()
    assert ((g.tax_price - w.tax_price).abs() < 1e-9).all()


def test_clean_report_adds_up(spark, odd):
    raw = read_order_lines(spark, odd)
    report = {r["step"]: r["rows"] for r in cl.clean_report(raw).collect()}
    assert sum(report.values()) == raw.count()
    assert report["kept"] == cl.clean_lines(raw).count()


def test_whole_lines_are_not_dealt_out(spark, monkeypatch):
    """Repeated lines are few: they are left out where the stored lines lie, and only those columns are
    stored that are asked for. With very many of them the result is the same."""
    rows = [{}, {"ord_item_id": "i0"}, {"order_id": "o0", "ord_item_id": "new"}, {"ord_item_id": None}, {"ord_item_id": None}, {}]
    raw = conform_order_lines(spark.createDataFrame(_raw_rows(rows)))
    got = cl.clean_lines(raw, columns=["load_seq", "sub_ttl"])
    assert got.columns == ["load_seq", "sub_ttl"]
    assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.load_seq for r in got.collect()) == [1, 4, 6]
    monkeypatch.setattr(common, "BROADCAST_MAX_IDS", 0)
    assert sorted(r.load_seq for r in cl.clean_lines(raw).collect()) == [1, 4, 6]


def test_checks_read_parsed_values(spark):
    """The steps that drop lines do not parse a line's texts again."""
    raw = conform_order_lines(spark.createDataFrame(_raw_rows([{}, {"submit_time": "2024/03/01 10:00"}, {"submit_time": "2024-03-01 10:00:00\n"}])))
    found = cl.passing_rows(raw).select("load_seq", F.col("submit_time").cast("string").alias("at"))
    assert sorted((r.load_seq, r.at) for r in found.collect()) == [(1, "2024-03-01 10:00:00"), (2, "2024-03-01 10:00:00")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count(r"^\d{4}-") == 1
