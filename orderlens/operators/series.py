"""Per-entity period series: buyer monthly line counts, product monthly mean prices,
supplier weekly line counts, each with its previous active period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_label, week_label


def buyer_monthly_series(lines: DataFrame) -> DataFrame:
    monthly = lines.groupBy("smtr_name", month_label(F.col("submit_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"))
    prev = F.lag("lines").over(Window.partitionBy("smtr_name").orderBy("month"))
    return monthly.select("smtr_name", "month", "lines", prev.alias("prev_lines")).withColumn(
        "ratio", F.col("lines") / F.col("prev_lines"))


def sku_monthly_price_series(lines: DataFrame) -> DataFrame:
    monthly = lines.groupBy("sku_id", month_label(F.col("submit_time")).alias("month")).agg(
        F.avg("tax_price").alias("mean_price"))
    prev = F.lag("mean_price").over(Window.partitionBy("sku_id").orderBy("month"))
    return monthly.select("sku_id", "month", "mean_price", prev.alias("prev_mean")).withColumn(
        "change", F.abs(F.col("mean_price") - F.col("prev_mean")) / F.col("prev_mean"))


def supplier_weekly_series(lines: DataFrame) -> DataFrame:
    return lines.groupBy("sup_short_name", week_label(F.col("submit_time")).alias("week")).agg(
        F.count(F.lit(1)).alias("lines"))
