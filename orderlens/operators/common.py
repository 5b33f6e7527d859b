"""Small helpers shared by operators: ordering windows, size-checked broadcasts, de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

# Lines of a group are ordered by order time, ties broken by arrival sequence.
LINE_ORDER = ("submit_time", "load_seq")

DAY_MICROS = 86_400 * 1_000_000

# Side tables at most this many rows are broadcast; larger ones take a shuffled join.
BROADCAST_MAX_ROWS = 200_000

# The same for tables of a single number, such as line ids (about 30 bytes each in memory).
BROADCAST_MAX_IDS = 4_000_000


def ordered(*keys: str | Column):
    return Window.partitionBy(*keys).orderBy(*LINE_ORDER)


def prior(*keys: str | Column):
    """All strictly earlier lines of the group, no look-ahead."""
    return ordered(*keys).rowsBetween(Window.unboundedPreceding, -1)


def whole(*keys: str | Column):
    return Window.partitionBy(*keys)


def time_micros(c: str = "submit_time") -> Column:
    return F.unix_micros(F.col(c))


def epoch_day(c: str = "submit_time") -> Column:
    return F.unix_date(F.to_date(F.col(c)))


def by_time(*keys: str | Column):
    """Window ordered by order time in microseconds, for RANGE frames in days."""
    return Window.partitionBy(*keys).orderBy(time_micros())


def days(n: int) -> int:
    return n * DAY_MICROS


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a side table only after counting it; beyond the bound it stays a shuffled join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def with_ids(df: DataFrame, ids: DataFrame, column: str = "load_seq") -> DataFrame:
    """The rows of ``df`` whose number is among the stored ``ids``."""
    return df.join(broadcast_if_small(ids, BROADCAST_MAX_IDS), column, "left_semi")


def without_ids(df: DataFrame, ids: DataFrame, column: str = "load_seq") -> DataFrame:
    """The rows of the stored ``df`` whose number isn't among the stored ``ids``.

    Few ids are sent to all tasks each time that the result is read. With very many, the result is stored."""
    if ids.count() <= BROADCAST_MAX_IDS:
        return df.join(F.broadcast(ids), column, "left_anti")
    return materialize(df.join(ids, column, "left_anti"), "without-ids")


def first_ids(df: DataFrame, keys: list[str], order_col: str = "load_seq") -> DataFrame:
    """``order_col`` of the first row per key (nulls equal): a narrow hash aggregate.

    The aggregate combines map-side, so a key holding a large share of the rows (for
    example every row with a null key) shrinks to one value per task before the shuffle."""
    return df.select(*keys, order_col).groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(order_col)


def keep_first(df: DataFrame, keys: list[str], order_col: str = "load_seq") -> DataFrame:
    """One row per key (nulls equal), the row with the smallest ``order_col``.

    Only the key columns travel through the aggregate; the rows are then picked by a semi
    join on the (unique) ``order_col``, so column pruning still reaches the scan."""
    return df.join(first_ids(df, keys, order_col), order_col, "left_semi")


def fill_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null, NaN and infinite results of numeric columns become 0."""
    from orderlens.functions.parse import zero_if_missing

    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in columns:
            z = zero_if_missing(F.col(c))
            if types[c] in ("bigint", "int"):
                out.append(F.coalesce(F.col(c), F.lit(0)).cast(types[c]).alias(c))
            else:
                out.append(z.cast(types[c]).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
