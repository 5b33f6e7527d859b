"""Exact medians and spread of whole groups, from ranked counts of their distinct values.

Values are counted per group first, which combines before the shuffle. The counts are then
range-partitioned by group and value, so that a group with very many different values is spread over
several tasks, and the values of middle rank are picked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.common import broadcast_if_small
from orderlens.operators.median import running_total
from orderlens.session import materialize

SEPARATOR, MISSING = "\u0001", "\u0002"


def _group(label: str, keys: list[str]) -> Column:
    return F.concat_ws(SEPARATOR, F.lit(label), *[F.coalesce(F.col(k), F.lit(MISSING)) for k in keys])


def with_medians(df: DataFrame, groups: dict[str, tuple[list[str], dict[str, str | Column]]]) -> DataFrame:
    """Add exact medians of whole groups (the mean of the two middle values for even counts).

    ``groups``: per label the text columns that form the group (nulls are equal) and, per new column, the
    numeric column whose median it holds. ``<label>_lines`` is added too: the number of values."""
    if not groups:
        return df
    entries = [F.struct(_group(label, keys).alias("grp"), F.lit(name).alias("stat"), (F.col(value) if isinstance(value, str) else value).cast("double").alias("v"))
               for label, (keys, stats) in groups.items() for name, value in stats.items()]
    counts = df.select(F.explode(F.array(*entries)).alias("e")).groupBy("e.grp", "e.stat", "e.v").agg(F.count("e.v").alias("n"))
    counts = counts.where("n > 0").withColumn("key", F.concat_ws(SEPARATOR, "grp", "stat"))
    ranked = materialize(running_total(counts, "key", ["v"], F.col("n"), "below"), "ranked-values")
    sizes = ranked.groupBy("key").agg(F.sum("n").alias("lines"))
    middle = ranked.join(sizes, "key").where("below <= lines div 2 and below + n > (lines - 1) div 2")
    names = [name for _, stats in groups.values() for name in stats]
    found = materialize(middle.groupBy("grp").agg(
        F.max("lines").alias("lines"), *[F.avg(F.when(F.col("stat") == name, F.col("v"))).alias(name) for name in names]), "medians")
    for label, (keys, stats) in groups.items():
        own = found.where(F.substring_index("grp", SEPARATOR, 1) == label).select(
            F.col("grp").alias("_grp"), F.col("lines").alias(f"{label}_lines"), *stats)
        df = df.join(broadcast_if_small(own), _group(label, keys) == F.col("_grp"), "left").drop("_grp")
    return df


def price_spread(lines: DataFrame) -> DataFrame:
    """Per product how uneven its prices are: coefficient of variation, interquartile range over the mean,
    Gini coefficient, and the largest gap between neighbouring prices over their range."""
    counts = lines.where("sku_name is not null").groupBy("sku_name", F.col("tax_price").alias("v")).agg(F.count("*").alias("c"))
    ranked = materialize(running_total(counts, "sku_name", ["v"], F.col("c"), "below", following="v"), "ranked-prices")
    totals = ranked.groupBy("sku_name").agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.col("v")).alias("total"))
    rows = ranked.join(totals, "sku_name")

    def quantile(share: float) -> Column:
        """Linear interpolation between the values at the two ranks around the share."""
        place = (F.col("n") - 1) * share
        low = F.floor(place)
        at = lambda rank: ((F.col("below") <= rank) & (rank < F.col("below") + F.col("c"))).cast("int")
        return F.sum(F.col("v") * (at(low) * (1 - place + low) + at(F.least(low + 1, F.col("n") - 1)) * (place - low)))

    mean = F.col("total") / F.col("n")
    found = rows.groupBy("sku_name", "n", "total").agg(
        F.sum(F.col("c") * (F.col("v") - mean) ** 2).alias("squares"), (quantile(0.75) - quantile(0.25)).alias("middle"),
        F.sum(F.col("v") * (F.col("c") * (F.col("n") - F.col("below")) - F.col("c") * (F.col("c") - 1) / 2)).alias("climb"),
        F.max(F.col("following") - F.col("v")).alias("gap"), (F.max("v") - F.min("v")).alias("span"))
    many = F.col("n") >= 2
    return found.select(
        "sku_name",
        F.when(many & (mean > 0), F.sqrt(F.col("squares") / F.col("n")) / mean).otherwise(0.0).alias("sku_price_cv"),
        F.when(many & (mean != 0), F.col("middle") / mean).otherwise(0.0).alias("sku_price_iqr"),
        F.when(many & (F.col("total") != 0), (F.col("n") + 1 - 2 * F.col("climb") / F.col("total")) / F.col("n")).otherwise(0.0)
        .alias("sku_price_gini"),
        F.when(many & (F.col("span") != 0), F.col("gap") / F.col("span")).otherwise(0.0).alias("sku_price_gap"))
