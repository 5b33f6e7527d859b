"""Cleaning: raw order lines to typed, validated, de-duplicated lines.

Steps, in order: drop cancelled/closed/new/unpaid statuses (null status kept); parse
the numeric texts; drop zero quantity or amount; fall back to the original price
where the price is missing; parse and range-check the order time; drop lines
missing a key field; keep the earliest arrival per order-line id, then per business
key; drop non-positive prices.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.functions.parse import amount_number, order_time, plain_number, whole_quantity
from orderlens.operators.common import keep_first, with_ids, without_ids
from orderlens.session import materialize

REQUIRED_FIELDS = ("submit_time", "sku_id", "tax_price", "smtr_name", "sup_short_name",
                   "thd_dept_short_name", "four_cat_name")
BUSINESS_KEY = ["order_id", "sku_id", "tax_price", "pur_qty", "submit_time"]

# Cleaning steps in the order they are applied; each removes lines.
CLEAN_STEPS = ("status", "zero_qty_or_amount", "bad_time", "missing_key", "dup_item_id",
               "dup_business_key", "bad_price", "kept")

# Columns of the cleaned-lines table.
CLEAN_COLUMNS = ("load_seq", "order_id", "ord_item_id", "submit_time", "smtr_name", "thd_dept_short_name",
                 "sec_dept_short_name", "sup_short_name", "sku_id", "sku_name", "four_cat_name", "tax_price",
                 "pur_qty", "sub_ttl", "consigner_name", "proj_name", "rec_address")


def parse_numbers(raw: DataFrame) -> DataFrame:
    """Per raw line: parsed price (with original-price fallback), original price, quantity, amount."""
    origin = plain_number(F.col("origin_tax_price"))
    return raw.select(
        "load_seq",
        F.coalesce(amount_number(F.col("tax_price")), origin).alias("price"),
        origin.alias("origin_price"),
        whole_quantity(F.col("pur_qty")).alias("qty"),
        amount_number(F.col("sub_ttl")).alias("amount"),
    )


def _typed(raw: DataFrame) -> tuple[list[str], list[Column]]:
    """The columns of ``raw`` that stay as they are, and the parsed ones."""
    parsed = {"submit_time": order_time(F.col("submit_time")),
              "tax_price": F.coalesce(amount_number(F.col("tax_price")), plain_number(F.col("origin_tax_price"))),
              "pur_qty": whole_quantity(F.col("pur_qty")), "sub_ttl": amount_number(F.col("sub_ttl"))}
    return [c for c in raw.columns if c not in parsed], [value.alias(name) for name, value in parsed.items()]


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with price, quantity, amount and order time replaced by parsed values."""
    kept, parsed = _typed(raw)
    return raw.select(*kept, *parsed)


def row_step(s: Settings = DEFAULT):
    """The first row-local cleaning step a typed line fails, or null if it passes them all."""
    status_bad = F.coalesce(F.col("ord_status_name").isin(*s.invalid_statuses), F.lit(False))
    zero = (F.col("pur_qty") <= 0) | F.col("sub_ttl").isNull() | (F.col("sub_ttl") <= 0)
    t = F.col("submit_time")
    bad_time = t.isNull() | (t < F.lit(s.min_time)) | (t > F.lit(s.as_of))
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull()
    return (F.when(status_bad, "status").when(zero, "zero_qty_or_amount")
            .when(bad_time, "bad_time").when(missing, "missing_key"))


def passing_rows(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Typed lines that pass all row-local steps.

    The parsed values come out of ``inline``, so that the filter reads them instead of parsing the texts
    again for each of its conditions."""
    kept, parsed = _typed(raw)
    return raw.select(*kept, F.inline(F.array(F.struct(*parsed)))).filter(row_step(s).isNull())


def dedup_item(df: DataFrame) -> DataFrame:
    return keep_first(df, ["ord_item_id"])


def dedup_business(df: DataFrame) -> DataFrame:
    return keep_first(df, BUSINESS_KEY)


def repeated_ids(lines: DataFrame) -> DataFrame:
    """``load_seq`` of the lines that repeat an earlier one, by order-line id or then by business key; stored.

    Few lines do. Counts per hash of a key leave out nearly all others, so that only lines whose hash
    occurs twice are dealt out and compared by the keys themselves."""
    hashes = F.explode(F.array(F.xxhash64(F.lit("item"), "ord_item_id"), F.xxhash64(F.lit("business"), *BUSINESS_KEY)))
    shared = lines.select(hashes.alias("_hash")).groupBy("_hash").count().where("count > 1").select("_hash")
    suspects = lines.select("load_seq", "ord_item_id", *BUSINESS_KEY, hashes.alias("_hash"))
    suspects = materialize(with_ids(suspects, materialize(shared, "shared-hashes"), "_hash").drop("_hash"), "suspects")
    kept = dedup_business(dedup_item(suspects)).select("load_seq")
    return materialize(suspects.select("load_seq").distinct().join(kept, "load_seq", "left_anti"), "repeated-lines")


def clean_lines(raw: DataFrame, s: Settings = DEFAULT, columns: Collection[str] | None = None,
                add: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The kept lines with all raw columns, or those of them in ``columns``, numbers and time typed.

    ``add`` may add columns to the typed lines first. The lines that pass the row-local steps are stored
    with the wanted columns, so that texts are parsed once and whole lines are never dealt out; the few
    repeated ones are left out when the stored lines are read."""
    lines = passing_rows(raw, s).where("load_seq is not null")
    lines = add(lines) if add else lines
    names = [c for c in lines.columns if columns is None or c in columns]
    stored = materialize(lines.select(*dict.fromkeys(["load_seq", "ord_item_id", *BUSINESS_KEY, *names])), "passing-lines")
    return without_ids(stored, repeated_ids(stored)).where("tax_price > 0").select(*names)


def clean_report(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Lines removed by each cleaning step (and the lines kept); the rows add up to the input."""
    spark = raw.sparkSession
    typed = typed_lines(raw)
    local = typed.groupBy(row_step(s).alias("step")).agg(F.count(F.lit(1)).alias("rows"))
    survivors = typed.filter(row_step(s).isNull())
    after_item = dedup_item(survivors)
    after_key = dedup_business(after_item)
    final = after_key.filter(F.col("tax_price") > 0)
    counts = (
        local.filter(F.col("step").isNull()).select(F.col("rows").alias("n0"))
        .crossJoin(after_item.agg(F.count(F.lit(1)).alias("n1")))
        .crossJoin(after_key.agg(F.count(F.lit(1)).alias("n2")))
        .crossJoin(final.agg(F.count(F.lit(1)).alias("n3")))
    )
    dedup_rows = counts.select(F.explode(F.array(
        F.struct(F.lit("dup_item_id").alias("step"), (F.col("n0") - F.col("n1")).alias("rows")),
        F.struct(F.lit("dup_business_key").alias("step"), (F.col("n1") - F.col("n2")).alias("rows")),
        F.struct(F.lit("bad_price").alias("step"), (F.col("n2") - F.col("n3")).alias("rows")),
        F.struct(F.lit("kept").alias("step"), F.col("n3").alias("rows")),
    )).alias("r")).select("r.*")
    steps = spark.createDataFrame([(i + 1, name) for i, name in enumerate(CLEAN_STEPS)], "step_no int, step string")
    measured = local.filter(F.col("step").isNotNull()).unionByName(dedup_rows)
    return (steps.join(measured, "step", "left")
            .select("step_no", "step", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
            .orderBy("step_no"))


def amount_deviation(lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Relative gap between price x quantity and the stated amount, and its > 5 % flag."""
    expected = F.col("pur_qty") * F.col("tax_price")
    dev = F.abs(expected - F.col("sub_ttl")) / expected
    return lines.withColumn("amount_deviation", dev).withColumn(
        "amount_deviation_flag", F.coalesce((dev > s.amount_deviation_limit).cast("int"), F.lit(0)))
