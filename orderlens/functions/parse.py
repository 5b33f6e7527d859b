"""Tolerant parsing of the raw text fields of order lines, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

TEN_THOUSAND = "万"


def plain_number(text: Column) -> Column:
    """Text read as a decimal number (blanks around it allowed); anything else is null."""
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def amount_number(text: Column) -> Column:
    """Amount text: thousands commas removed, a 万 suffix multiplies by 10,000."""
    value = plain_number(F.translate(text, "," + TEN_THOUSAND, ""))
    return F.when(F.instr(text, TEN_THOUSAND) > 0, value * F.lit(10000.0)).otherwise(value)


def whole_quantity(text: Column) -> Column:
    """Quantity text parsed like an amount, null counted as 0, truncated toward zero."""
    return F.coalesce(amount_number(text), F.lit(0.0)).try_cast("long")


# The two order-time layouts found in the extracts, to the end of the text.
TIME_SHAPES = (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}\z")


def order_time(text: Column) -> Column:
    """Order time text in either known layout, read as UTC wall-clock; otherwise null."""
    out = F.when(text.rlike(TIME_SHAPES[0]), text.try_cast("timestamp"))
    return out.when(text.rlike(TIME_SHAPES[1]), F.concat(F.translate(text, "/", "-"), F.lit(":00")).try_cast("timestamp"))


def zero_if_missing(c: Column) -> Column:
    """Null, NaN and infinite numbers become 0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)
