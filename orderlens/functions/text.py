"""Text keys: address normalisation, placeholder replacement, price roundness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Organisation words that end the core of an address, in priority order (first listed wins).
ORG_WORDS = ("供电局", "分公司", "支行", "大厦", "大楼", "中心", "学校", "医院",
             "学院", "局", "部", "院", "集团", "公司", "厂", "所")

# Texts that stand for "no value" in consignee and project fields (exact, case-sensitive).
PLACEHOLDERS = ("-", "", "无", "N/A", "none", "null", "nan")

NO_PROJECT = "__NOPROJ__"

ORG_CONTEXT_CHARS = 20


def normalized_address(address: Column) -> Column:
    """Reduce an address to ``city|organisation`` so near-identical addresses share a key.

    The part before the first space is the prefix and the rest the detail. The first
    organisation word (in priority order) found in the detail ends the core; the core
    is that word plus up to 20 characters before it. Without any word the address is kept.
    """
    addr = F.coalesce(address, F.lit("nan"))
    space = F.instr(addr, " ")
    prefix = F.when(space > 0, F.substring_index(addr, " ", 1)).otherwise(addr)
    detail = F.when(space > 0, addr.substr(space + 1, F.lit(1 << 30))).otherwise(addr)
    candidates = []
    for word in ORG_WORDS:
        pos = F.instr(detail, word)
        start = F.greatest(pos - ORG_CONTEXT_CHARS, F.lit(1))
        core = F.trim(detail.substr(start, pos + len(word) - start))
        candidates.append(F.when(pos > 0, core))
    org = F.coalesce(*candidates)
    keyed = F.when(prefix != detail, F.concat(prefix, F.lit("|"), org)).otherwise(org)
    return F.when(org.isNull(), addr).otherwise(keyed)


def is_placeholder(c: Column) -> Column:
    return c.isNull() | c.isin(*PLACEHOLDERS)


def valid_or_order(c: Column, order_id: Column) -> Column:
    """Placeholder text replaced by the line's own order id, so unrelated lines never group."""
    return F.when(is_placeholder(c), F.coalesce(order_id, F.lit("nan"))).otherwise(c)


def project_group(proj: Column) -> Column:
    return F.when(is_placeholder(proj), F.lit(NO_PROJECT)).otherwise(proj)


def price_roundness(price: Column) -> Column:
    """Trailing zeros of the whole-number part of a price; a zero whole part counts 1."""
    whole = price.try_cast("long").cast("string")
    zeros = F.length(whole) - F.length(F.regexp_replace(whole, "0+$", ""))
    return F.when(whole == "0", F.lit(1)).otherwise(zeros).cast("int")
