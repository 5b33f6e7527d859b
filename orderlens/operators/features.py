"""Per-line features read by rules and detectors.

History features are "as of the line before": over the strictly earlier lines of a
group, ordered by (submit_time, load_seq). Features are computed in families that
share one shuffle each: product (sku_name), category (four_cat_name), order
(order_id) and buyer (smtr_name). A window keyed by a superset of the family key
(product+supplier, ...) reuses the family's partitioning, so each family costs a
single exchange. Groups with very many lines are worked on month by month
(``history``); statistics of whole groups are aggregated and joined back.

Operators add only the ``wanted`` features, and ``chosen_lines`` keeps only the columns behind them, so
that a job on a few features does not deal out and store whole lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.functions.calendar import time_part_columns
from orderlens.functions.text import normalized_address, price_roundness, project_group, valid_or_order
from orderlens.operators.clean import amount_deviation, clean_lines
from orderlens.operators.common import broadcast_if_small, whole
from orderlens.operators.groups import price_spread, with_medians
from orderlens.operators.history import median_of, part, running, with_near_values, with_slices
from orderlens.operators.median import prior_median
from orderlens.session import materialize


def _c(name: str):
    return lambda: F.col(name)


_price, _qty, _amount, _sku = _c("tax_price"), _c("pur_qty"), _c("sub_ttl"), _c("sku_name")

# What each feature of the product and buyer families is computed from, down to columns of the line.
_OFFER, _PAST = ("sku_name", "sup_short_name", "tax_price"), ("sku_name", "tax_price")
_BUYER, _DAY = ("smtr_name", "sub_ttl"), ("smtr_name", "order_id")
SAME_DAY_KEY = ["smtr_name", "sup_short_name", "sku_name", "submit_day", "proj_name", "address_norm",
                "consigner_name"]
CONSIGNEE_DAY_KEY = ["consigner_valid", "sku_name", "proj_valid", "submit_day"]
INPUTS = {
    "sku_min_price_all": _OFFER, "sup_price_rank": _OFFER, "_first_offer": _OFFER,
    "cat_median_amount": ("four_cat_name", "sub_ttl"), "cat_median_qty": ("four_cat_name", "pur_qty"),
    "dept_cat_median_qty": ("sec_dept_short_name", "four_cat_name", "pur_qty"),
    "sku_median_price_all": _PAST, "sku_qty_median": ("sku_name", "pur_qty"), "sku_median_amount": ("sku_name", "sub_ttl"),
    "sku_sample_count": ("sku_name",), "dept_sku_lines": ("dept_sku_median_qty",),
    "dept_sku_median_qty": ("sec_dept_short_name", "sku_name", "pur_qty"),
    "cat_avg_price": ("four_cat_name", "tax_price"),
    "consigner_day_lines": tuple(CONSIGNEE_DAY_KEY), "consigner_day_amount": (*CONSIGNEE_DAY_KEY, "sub_ttl"),
    "_place": _PAST, "_p_avg": _PAST, "_p_std": _PAST, "_p_max": _PAST, "_p_min": _PAST,
    "_q_avg": ("_q",), "_q_std": ("_q",), "_q_max": ("_q",), "_q": ("sku_name", "pur_qty"),
    "_p_med": ("_place", "sku_sample_count"), "_p_med_recent": _PAST, "_n_recent": _PAST,
    "sku_purchase_count": ("_place",), "sku_supplier_count": ("_place", "_first_offer"), "price_run_rank": ("_place",),
    "sku_avg_price": ("_p_avg", "cat_avg_price"), "sku_median_price": ("_p_med", "cat_avg_price"), "sku_std_price": ("_p_std",),
    "sku_max_price": ("_p_max", "cat_avg_price"), "sku_min_price": ("_p_min", "cat_avg_price"),
    "sku_avg_qty": ("_q_avg",), "sku_std_qty": ("_q_std",), "sku_max_qty": ("_q_max",),
    "sku_prev_median": ("_p_med", "sku_median_price_all"), "sku_prev10": ("_n_recent", "_p_med_recent", "sku_prev_median"),
    "is_small_sample": ("sku_sample_count",),
    "split_threshold": ("sku_sample_count", "sku_median_amount", "cat_median_amount"),
    "dept_qty_median": ("dept_sku_lines", "dept_cat_median_qty", "cat_median_qty"),
    "price_dev": ("sku_avg_price",), "price_z": ("sku_avg_price", "sku_std_price"), "price_vs_max": ("sku_max_price",),
    "price_vs_median": ("sku_median_price",), "price_vs_category": ("tax_price", "cat_avg_price"),
    "price_percentile": ("sku_max_price", "sku_min_price"), "qty_dev": ("sku_avg_qty",), "qty_z": ("sku_avg_qty", "sku_std_qty"),
    "sup_price_premium": ("sku_min_price_all",),
    "buyer_daily_qty": ("smtr_name", "submit_day", "pur_qty"), "buyer_daily_orders": (*_DAY, "submit_day"),
    "buyer_monthly_orders": (*_DAY, "submit_month"),
    "same_day_lines": tuple(SAME_DAY_KEY), "same_day_amount": (*SAME_DAY_KEY, "sub_ttl"), "same_day_max_amount": (*SAME_DAY_KEY, "sub_ttl"),
    "buyer_avg_amount": _BUYER, "buyer_supplier_diversity": ("_pairs",), "buyer_sku_diversity": (*_BUYER, "sku_name"),
    "buyer_sup_pair_ratio": ("_pairs",), "buyer_sup_pair_count": ("_pairs",), "_pairs": (*_BUYER, "sup_short_name"),
}


def needed(columns: Iterable[str]) -> frozenset[str]:
    """``columns`` and everything that they are computed from."""
    found, open_ = set(), list(columns)
    while open_:
        if (name := open_.pop()) not in found:
            found.add(name)
            open_ += INPUTS.get(name, ())
    return frozenset(found)


# The features that an operator adds unless it is told which ones are wanted.
EVERY = needed(INPUTS)


def clip(c: Column, floor: float) -> Column:
    """At least ``floor``; a missing value stays missing, so that ratios to it do too."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(floor)))


def distinct_count_column(key: list[str], value: str) -> tuple[Column, Column]:
    """Exact distinct non-null ``value`` count per group via a dense rank; no set is built."""
    dr = F.dense_rank().over(Window.partitionBy(*key).orderBy(F.col(value).asc_nulls_first()))
    has_null = F.max(F.col(value).isNull().cast("int")).over(whole(*key))
    return dr, has_null


# ---------------------------------------------------------------- row-local keys

def line_keys(lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Calendar parts, address and placeholder keys, price roundness, amount deviation."""
    t = F.col("submit_time")
    out = lines.select(
        "*",
        *time_part_columns(t),
        normalized_address(F.col("rec_address")).alias("address_norm"),
        valid_or_order(F.col("consigner_name"), F.col("order_id")).alias("consigner_valid"),
        valid_or_order(F.col("proj_name"), F.col("order_id")).alias("proj_valid"),
        project_group(F.col("proj_name")).alias("proj_group"),
        price_roundness(_price()).alias("price_roundness"),
        F.unix_date(F.to_date(t)).alias("day_number"),
    )
    return amount_deviation(out, s)


def with_line_keys(lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Line keys, and the months of very large groups."""
    return with_slices(line_keys(lines, s), s)


def _chosen(columns: Iterable[str]) -> frozenset[str]:
    return needed([*columns, "load_seq", "submit_time", "tax_price"])


def chosen_lines(lines: DataFrame, columns: Iterable[str], s: Settings = DEFAULT) -> DataFrame:
    """As ``with_line_keys``, with only the columns that the features ``columns`` are computed from; stored."""
    wanted, keyed = _chosen(columns), line_keys(lines, s)
    return with_slices(materialize(keyed.select(*[c for c in keyed.columns if c in wanted]), "chosen-lines"), s)


def clean_chosen_lines(raw: DataFrame, columns: Iterable[str], s: Settings = DEFAULT) -> DataFrame:
    """``chosen_lines`` of raw lines: they are cleaned, keyed and stored in one pass."""
    return with_slices(clean_lines(raw, s, _chosen(columns), lambda lines: line_keys(lines, s)), s)


# ---------------------------------------------------------------- whole groups

# Medians over whole groups: per group its columns, and per median the column it is taken of.
GROUP_MEDIANS = {
    "category": (["four_cat_name"], {"cat_median_amount": "sub_ttl", "cat_median_qty": "pur_qty"}),
    "dept_cat": (["sec_dept_short_name", "four_cat_name"], {"dept_cat_median_qty": "pur_qty"}),
    "sku": (["sku_name"], {"sku_median_price_all": "tax_price", "sku_qty_median": "pur_qty", "sku_median_amount": "sub_ttl"}),
    "dept_sku": (["sec_dept_short_name", "sku_name"], {"dept_sku_median_qty": "pur_qty"}),
}


def with_group_stats(df: DataFrame, wanted: frozenset[str] = EVERY) -> DataFrame:
    """Whole-history medians of category, product and department groups, the product's number of lines
    and least price, the rank of the supplier's mean price among the product's suppliers, and whether
    the line is the supplier's first one for the product."""
    has = _sku().isNotNull()
    if wanted & {"sku_min_price_all", "sup_price_rank", "_first_offer"}:
        offers = df.where(has).groupBy("sku_name", "sup_short_name").agg(
            F.avg(_price()).alias("_mean"), F.min(_price()).alias("_min"), F.min_by("load_seq", F.struct("submit_time", "load_seq")).alias("_first"))
        ranked = materialize(offers.select(
            F.col("sku_name").alias("_sku"), F.col("sup_short_name").alias("_sup"), F.min("_min").over(whole("sku_name")).alias("sku_min_price_all"),
            F.dense_rank().over(Window.partitionBy("sku_name").orderBy("_mean")).cast("long").alias("sup_price_rank"), "_first"), "supplier-ranks")
        df = df.join(broadcast_if_small(ranked), (_sku() == F.col("_sku")) & F.col("sup_short_name").eqNullSafe(F.col("_sup")), "left")
        df = df.withColumn("_first_offer", F.col("_first") == F.col("load_seq")).drop("_sku", "_sup", "_first")
    groups = {label: (keys, {name: value for name, value in stats.items() if name in wanted}) for label, (keys, stats) in GROUP_MEDIANS.items()}
    if "sku_sample_count" in wanted:
        groups["sku"][1]["_any"] = F.lit(1)
    df = with_medians(df, {label: group for label, group in groups.items() if group[1]}).drop("category_lines", "dept_cat_lines", "_any")
    if "sku_sample_count" in wanted:
        df = df.withColumn("sku_sample_count", F.when(has, F.col("sku_lines")).otherwise(0).cast("long"))
    return df.drop("sku_lines").withColumns({c: F.when(has, F.col(c)) for c in ("sku_median_price_all", "sku_qty_median") if c in wanted})


def with_price_spread(df: DataFrame, lines: DataFrame) -> DataFrame:
    """The spread of each product's prices in ``lines`` on every line of ``df``; 0 for lines without a product."""
    spread = materialize(price_spread(lines), "price-spread")
    return df.join(broadcast_if_small(spread), "sku_name", "left").fillna(0.0, [c for c in spread.columns if c != "sku_name"])


# ---------------------------------------------------------------- category family

def with_category_history(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean price of the category's earlier lines, taken from the same ``lines`` (with line keys) in a
    narrow table and joined by line, so that wide rows aren't dealt out by the few categories."""
    narrow = lines.select("load_seq", "submit_time", "tax_price", *part(lines, "four_cat_name"))
    means = running(narrow, "four_cat_name", {"_cat": _price()}).select("load_seq", F.col("_cat.mean").alias("cat_avg_price"))
    return df.join(means, "load_seq", "left")


# ---------------------------------------------------------------- product family

def by_product(df: DataFrame) -> DataFrame:
    """``df`` dealt out by product, and month of very large ones, for all windows of the product family."""
    return df.repartition(*part(df, "sku_name"))


def with_sku_history(df: DataFrame, s: Settings = DEFAULT, wanted: frozenset[str] = EVERY) -> DataFrame:
    """Prices, quantities and suppliers of the product's earlier lines, the run of equal prices a line
    stands in, and its consignee-day group. Needs ``with_group_stats`` and the product partitioning."""
    has = _sku().isNotNull()
    if wanted & {"consigner_day_lines", "consigner_day_amount"}:
        same_day = whole(*CONSIGNEE_DAY_KEY, *part(df, "sku_name")[1:])
        df = df.select("*", F.count(F.lit(1)).over(same_day).alias("consigner_day_lines"),
                       F.sum(_amount()).over(same_day).alias("consigner_day_amount"))
    states = {"_price": _price()} if wanted & {"_place", "_p_avg", "_p_std", "_p_max", "_p_min"} else {}
    if "_q" in wanted:
        states["_qty"] = _qty()
    if "sku_supplier_count" in wanted:
        states["_sups"] = F.when(F.col("_first_offer"), 1)
    if states:
        df = running(df, "sku_name", states)
    deviation = lambda state: F.when(F.col(f"{state}.n") >= 2, F.sqrt(F.col(f"{state}.m2") / (F.col(f"{state}.n") - 1)))
    found = {
        "_p_avg": lambda: F.col("_price.mean"), "_p_std": lambda: deviation("_price"), "_p_max": lambda: F.col("_price.high"),
        "_p_min": lambda: F.col("_price.low"), "_q_avg": lambda: F.col("_qty.mean"), "_q_std": lambda: deviation("_qty"),
        "_q_max": lambda: F.col("_qty.high"), "sku_purchase_count": lambda: F.col("_price.n"),
        "sku_supplier_count": lambda: F.when(F.col("_price.n") == 0, 1).otherwise(F.col("_sups.n"))}
    values = {name: F.when(has, value()) for name, value in found.items() if name in wanted}
    counts = {name: F.coalesce(values[name], F.lit(0)).cast("long") for name in ("sku_purchase_count", "sku_supplier_count") if name in values}
    if "_place" in wanted:
        counts["_place"] = F.col("_price.n") + 1
    df = df.withColumns(values | counts).drop("_price", "_qty", "_sups", "_first_offer")
    recent = "_p_med_recent" in wanted
    if recent or "price_run_rank" in wanted:
        df = with_near_values(df, "sku_name", "tax_price", s.recent_window if recent else 1, "_recent")
        last = F.get("_recent", F.lit(0))
        df = df.withColumns({"_last": last, "_p_med_recent": F.when(has, median_of(F.col("_recent"))), "_n_recent": F.size("_recent")}).drop("_recent")
    if "price_run_rank" in wanted:
        # A run of equal consecutive prices starts where the line before has another price, or there is none.
        df = df.withColumn("_start", F.when(F.col("_last").isNull() | (F.col("_last") != _price()), F.col("_place")))
        df = running(df, "sku_name", {"_runs": F.col("_start")})
        df = df.withColumn("price_run_rank", (F.col("_place") - F.coalesce("_start", "_runs.high") + 1).cast("int")).drop("_start", "_runs")
    df = df.drop("_last")
    if "_p_med" not in wanted:
        return df.drop("_place")
    # Median of the earlier prices: block-wise exact median over a narrow projection, joined back.
    df = materialize(df, "product-history")
    lines = df.select("load_seq", "sku_name", "tax_price", "_place", F.col("sku_sample_count").alias("_size"))
    medians = prior_median(lines, "sku_name", "tax_price", "_place", "_size").withColumnRenamed("prior_median", "_p_med")
    return df.drop("_place").join(medians, "load_seq", "left")


# ---------------------------------------------------------------- order family

def with_order_stats(df: DataFrame) -> DataFrame:
    """Amount and number of products of the whole order; lines without an order id stand alone."""
    df = df.withColumn("_order", F.coalesce("order_id", F.concat(F.lit("\u0001"), F.col("load_seq")))).repartition("_order")
    dr, has_null = distinct_count_column(["_order"], "sku_id")
    df = df.withColumn("_dr", dr).withColumn("_hn", has_null)
    sku_count = F.max("_dr").over(whole("_order")) - F.col("_hn")
    has = F.col("order_id").isNotNull()
    df = df.select(
        "*",
        F.when(has, F.sum(_amount()).over(whole("_order"))).otherwise(0.0).alias("order_total"),
        F.when(has, sku_count).otherwise(0).cast("long").alias("order_sku_count"),
    ).drop("_dr", "_hn", "_order")
    return df.withColumn("order_single_sku", (F.col("order_sku_count") == 1).cast("int"))


# ---------------------------------------------------------------- buyer family

def with_buyer_stats(df: DataFrame, wanted: frozenset[str] = EVERY) -> DataFrame:
    """Buyer history, buyer-day and buyer-month order counts, and same-day purchase groups."""
    mean = df.agg(F.avg(_amount()).alias("_global_avg_amount")) if "buyer_avg_amount" in wanted else None
    keys = part(df, "smtr_name")
    df = df.repartition(*keys)
    day, month, same_day = [*keys, "submit_day"], [*keys, "submit_month"], whole(*SAME_DAY_KEY, *keys[1:])
    for name, period in (("buyer_daily_orders", day), ("buyer_monthly_orders", month)):
        if name in wanted:
            rank, null = distinct_count_column(period, "order_id")
            df = df.select("*", rank.alias("_rank"), null.alias("_null"))
            df = df.withColumn(name, (F.max("_rank").over(whole(*period)) - F.col("_null")).cast("long")).drop("_rank", "_null")
    groups = {"buyer_daily_qty": lambda: F.sum(_qty()).over(whole(*day)).cast("long"),
              "same_day_lines": lambda: F.count(F.lit(1)).over(same_day).cast("long"),
              "same_day_amount": lambda: F.sum(_amount()).over(same_day), "same_day_max_amount": lambda: F.max(_amount()).over(same_day)}
    df = df.select("*", *[value().alias(name) for name, value in groups.items() if name in wanted])
    history = {"_buyer": _amount()} if wanted & {"buyer_avg_amount", "buyer_sup_pair_ratio"} else {}
    if "_pairs" in wanted:
        df = running(df, "smtr_name", {"_bs": _amount()}, ["sup_short_name"])
        df = df.withColumns({"_bs_total": F.col("_bs.total"), "buyer_sup_pair_count": F.col("_bs.n").cast("long")}).drop("_bs")
        history["_sups"] = F.when(F.col("buyer_sup_pair_count") == 0, 1)
    if "buyer_sku_diversity" in wanted:
        df = running(df, "smtr_name", {"_bk": _amount()}, ["sku_name"])
        df = df.withColumn("_new_sku", F.when(F.col("_bk.n") == 0, 1)).drop("_bk")
        history["_skus"] = F.col("_new_sku")
    if not history:
        return df
    df = running(df, "smtr_name", history)
    if mean is not None:
        df = df.crossJoin(F.broadcast(mean))
    spent = lambda: F.greatest(F.coalesce("_buyer.total", F.lit(0.0)), F.lit(1.0))
    found = {
        "buyer_avg_amount": lambda: F.coalesce("_buyer.mean", "_global_avg_amount"),
        "buyer_supplier_diversity": lambda: F.greatest(F.col("_sups.n"), F.lit(1)).cast("long"),
        "buyer_sku_diversity": lambda: F.greatest(F.col("_skus.n"), F.lit(1)).cast("long"),
        "buyer_sup_pair_ratio": lambda: F.least(F.greatest(F.coalesce("_bs_total", F.lit(0.0)) / spent(), F.lit(0.0)), F.lit(1.0))}
    df = df.select("*", *[value().alias(name) for name, value in found.items() if name in wanted])
    return df.drop("_bs_total", "_new_sku", "_buyer", "_sups", "_skus", "_global_avg_amount")


# ---------------------------------------------------------------- derived values

def with_filled_history(df: DataFrame, s: Settings = DEFAULT, wanted: frozenset[str] = EVERY) -> DataFrame:
    """Fill rules for product history and the ratios built on it."""
    cat_avg, f, has = F.col("cat_avg_price"), s.clip_floor, _sku().isNotNull()
    avg_p, std_p = F.col("sku_avg_price"), F.col("sku_std_price")
    max_p, min_p = F.col("sku_max_price"), F.col("sku_min_price")
    dept = F.when(F.col("dept_sku_lines") >= 3, F.col("dept_sku_median_qty")).otherwise(F.col("dept_cat_median_qty"))
    base = F.when(F.col("sku_sample_count") >= 3, F.col("sku_median_amount")).otherwise(F.col("cat_median_amount"))
    # Each step may read what the steps before it added.
    steps = [{
        "sku_avg_price": F.coalesce("_p_avg", cat_avg),
        "sku_median_price": F.coalesce("_p_med", cat_avg),
        "sku_std_price": F.coalesce("_p_std", F.lit(1.0)),
        "sku_max_price": F.coalesce("_p_max", cat_avg),
        "sku_min_price": F.coalesce("_p_min", cat_avg),
        "sku_avg_qty": F.coalesce("_q_avg", F.lit(1.0)),
        "sku_std_qty": F.coalesce("_q_std", F.lit(1.0)),
        "sku_max_qty": F.coalesce("_q_max", _qty().cast("double")),
        "sku_prev_median": F.when(has, F.coalesce("_p_med", "sku_median_price_all")),
        "is_small_sample": F.when(has, (F.col("sku_sample_count") < s.small_sample).cast("int")).otherwise(0),
        "split_threshold": F.greatest(base, F.lit(s.split_floor)),
        "dept_qty_median": F.coalesce(dept, F.col("cat_median_qty")),
    }, {
        "sku_prev10": F.when(has, F.when(F.col("_n_recent") >= s.recent_min_rows, F.col("_p_med_recent")).otherwise(F.col("sku_prev_median"))),
        "price_dev": (_price() - avg_p) / clip(avg_p, f),
        "price_z": (_price() - avg_p) / clip(std_p, f),
        "price_vs_max": _price() / clip(max_p, f),
        "price_vs_median": _price() / clip(F.col("sku_median_price"), f),
        "price_vs_category": _price() / clip(cat_avg, f),
        "price_percentile": F.least(F.greatest((_price() - min_p) / clip(max_p - min_p, f), F.lit(0.0)), F.lit(1.0)),
        "qty_dev": (_qty() - F.col("sku_avg_qty")) / clip(F.col("sku_avg_qty"), f),
        "qty_z": (_qty() - F.col("sku_avg_qty")) / clip(F.col("sku_std_qty"), f),
        "sup_price_premium": _price() / clip(F.col("sku_min_price_all"), f),
    }]
    for step in steps:
        df = df.select("*", *[value.alias(name) for name, value in step.items() if name in wanted])
    return df.drop(*[c for c in df.columns if c.startswith("_p_") or c.startswith("_q_")], "_n_recent")


# Numeric feature columns the zero-fill applies to.
FEATURE_COLUMNS = (
    "year", "quarter", "month", "day", "weekday", "is_weekend", "is_month_end", "hour", "is_off_hour",
    "price_roundness", "amount_deviation", "amount_deviation_flag", "day_number",
    "cat_avg_price", "cat_median_amount", "cat_median_qty", "dept_cat_median_qty",
    "sku_purchase_count", "sku_supplier_count", "sku_sample_count", "is_small_sample",
    "sku_avg_price", "sku_median_price", "sku_std_price", "sku_max_price", "sku_min_price",
    "sku_avg_qty", "sku_std_qty", "sku_max_qty", "sku_prev_median", "sku_prev10", "sku_median_price_all",
    "sku_min_price_all", "sku_qty_median", "sku_median_amount", "dept_sku_lines", "dept_sku_median_qty",
    "dept_qty_median", "split_threshold", "price_run_rank", "sup_price_rank", "sup_price_premium",
    "consigner_day_lines", "consigner_day_amount",
    "sku_price_cv", "sku_price_iqr", "sku_price_gini", "sku_price_gap",
    "price_dev", "price_z", "price_vs_max", "price_vs_median", "price_vs_category", "price_percentile",
    "qty_dev", "qty_z",
    "order_total", "order_sku_count", "order_single_sku",
    "buyer_avg_amount", "buyer_supplier_diversity", "buyer_sku_diversity", "buyer_sup_pair_ratio",
    "buyer_sup_pair_count", "buyer_daily_qty", "buyer_daily_orders", "buyer_monthly_orders",
    "same_day_lines", "same_day_amount", "same_day_max_amount",
)


def zero_filled(df: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    from orderlens.operators.common import fill_zero

    return fill_zero(df, [c for c in columns if c in df.columns])


def product_features(lines: DataFrame, s: Settings = DEFAULT, sparsity: bool = True, columns: Iterable[str] | None = None) -> DataFrame:
    """Line keys, category and product families with fills (no buyer or order family).

    With ``columns``, only those features and the columns that they are computed from."""
    wanted = EVERY if columns is None else needed(columns)
    return with_product_features(with_line_keys(lines, s) if columns is None else chosen_lines(lines, columns, s), s, sparsity, wanted)


def with_product_features(keyed: DataFrame, s: Settings = DEFAULT, sparsity: bool = True, wanted: frozenset[str] = EVERY) -> DataFrame:
    """The ``wanted`` features of the category and product families on lines that have their line keys."""
    df = with_group_stats(keyed, wanted)
    if sparsity:
        df = with_price_spread(df, keyed)
    df = with_sku_history(by_product(df), s, wanted)
    if "cat_avg_price" in wanted:
        df = with_category_history(df, keyed)
    return with_filled_history(df, s, wanted)


def feature_table(lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The full per-line feature table (about 65 feature columns beside the line itself)."""
    df = product_features(lines, s)
    df = with_buyer_stats(with_order_stats(df))
    return zero_filled(df)
