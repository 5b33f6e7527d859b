"""Calendar features of the order time (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def monday_week(ts: Column) -> Column:
    """Week of the year with Monday as first day; days before the first Monday are week 0."""
    d = F.to_date(ts)
    return F.floor((F.dayofyear(d) - 1 + 7 - F.weekday(d)) / 7).cast("int")


def week_label(ts: Column) -> Column:
    """Year followed by the two-digit Monday-based week, e.g. 202401."""
    return F.concat(F.date_format(ts, "yyyy"), F.lpad(monday_week(ts).cast("string"), 2, "0"))


def day_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd")


def month_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMM")


def time_part_columns(ts: Column) -> list[Column]:
    d = F.to_date(ts)
    wd = F.weekday(d)
    hour = F.hour(ts)
    return [
        F.year(ts).alias("year"),
        F.quarter(ts).alias("quarter"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        wd.alias("weekday"),
        (wd >= 5).cast("int").alias("is_weekend"),
        day_label(ts).alias("submit_day"),
        month_label(ts).alias("submit_month"),
        week_label(ts).alias("submit_week"),
        (F.datediff(F.last_day(d), d) <= 2).cast("int").alias("is_month_end"),
        hour.alias("hour"),
        ((hour < 7) | (hour >= 22)).cast("int").alias("is_off_hour"),
    ]
