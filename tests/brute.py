"""Plain-pandas brute-force versions of the cleaning and feature semantics, used as test oracles.

They loop over groups in Python and are only meant for the small tables tests build or read.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

INVALID = {"交易关闭", "取消", "新建", "待付款"}
DEC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def plain(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    t = str(x).strip(" ")
    if not DEC.match(t):
        return None
    v = float(t)
    return None if math.isnan(v) or math.isinf(v) else v


def amount(x):
    if x is None:
        return None
    t = str(x).replace(",", "")
    wan = "万" in t
    v = plain(t.replace("万", ""))
    return v * 10000 if (v is not None and wan) else v


def parse_time(x):
    if x is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M"):
        try:
            return pd.Timestamp(pd.to_datetime(x, format=fmt))
        except (ValueError, TypeError):
            pass
    return None


def clean(raw: pd.DataFrame, min_time="2020-01-01", as_of="2026-01-01") -> pd.DataFrame:
    df = raw.copy()
    df = df[~df.ord_status_name.isin(INVALID)]
    df["qty"] = [int(amount(x) or 0) if amount(x) is not None else 0 for x in df.pur_qty]
    df["amt"] = [amount(x) for x in df.sub_ttl]
    df = df[(df.qty > 0) & df.amt.notna() & (df.amt > 0)]
    price = [amount(x) for x in df.tax_price]
    origin = [plain(x) for x in df.origin_tax_price]
    df["price"] = [p if p is not None else o for p, o in zip(price, origin)]
    df["t"] = [parse_time(x) for x in df.submit_time]
    lo, hi = pd.Timestamp(min_time), pd.Timestamp(as_of)
    df = df[[t is not None and lo <= t <= hi for t in df.t]]
    for c in ["sku_id", "price", "smtr_name", "sup_short_name", "thd_dept_short_name", "four_cat_name"]:
        df = df[df[c].notna()]
    df = df.sort_values("load_seq")
    df = df[~df.ord_item_id.fillna("\0null").duplicated()]
    key = df[["order_id", "sku_id", "price", "qty", "t"]].astype(str)
    df = df[~key.duplicated()]
    df = df[df.price > 0]
    out = df.drop(columns=["tax_price", "pur_qty", "sub_ttl", "submit_time"]).rename(
        columns={"price": "tax_price", "qty": "pur_qty", "amt": "sub_ttl", "t": "submit_time"})
    return out.sort_values(["submit_time", "load_seq"]).reset_index(drop=True)


def group_lists(df, key):
    """Row positions per group (nulls are one group), in (submit_time, load_seq) order."""
    k = df[key].astype(object).where(df[key].notna(), "\0null") if isinstance(key, str) else \
        df[key].astype(object).where(df[key].notna(), "\0null").apply(tuple, axis=1)
    return k


def prior_stats(df: pd.DataFrame) -> pd.DataFrame:
    """Product history with fills, as the feature semantics define it."""
    df = df.sort_values(["submit_time", "load_seq"]).reset_index(drop=True)
    rows = []
    cat_prior: dict = {}
    sku_prior: dict = {}
    for r in df.itertuples():
        cp = cat_prior.setdefault(r.four_cat_name, [])
        cat_avg = float(np.mean(cp)) if cp else None
        sp = sku_prior.setdefault(r.sku_name, []) if r.sku_name is not None else []
        prices = [p for p, _, _ in sp]
        qtys = [q for _, q, _ in sp]
        has = r.sku_name is not None and len(sp) > 0
        rows.append(dict(
            load_seq=r.load_seq,
            avg_price=float(np.mean(prices)) if has else cat_avg,
            median_price=float(np.median(prices)) if has else cat_avg,
            std_price=float(np.std(prices, ddof=1)) if has and len(prices) >= 2 else 1.0,
            max_price=float(max(prices)) if has else cat_avg,
            min_price=float(min(prices)) if has else cat_avg,
            cat_avg_price=cat_avg,
            avg_qty=float(np.mean(qtys)) if has else 1.0,
            std_qty=float(np.std(qtys, ddof=1)) if has and len(qtys) >= 2 else 1.0,
            max_qty=float(max(qtys)) if has else float(r.pur_qty),
            purchase_count=len(sp) if r.sku_name is not None else 0,
            supplier_count=(len({s for _, _, s in sp}) if sp else 1) if r.sku_name is not None else 0,
        ))
        cp.append(r.tax_price)
        if r.sku_name is not None:
            sp.append((r.tax_price, r.pur_qty, r.sup_short_name))
    out = pd.DataFrame(rows)
    return out.fillna(0.0)
