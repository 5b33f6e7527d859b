"""What came before (or soon after) each line in its group, however large the group is.

Products, buyers and categories with very many lines are cut into calendar months, so that no task
holds such a group whole. Windows run within a month; what the earlier months add is carried over:
mergeable states (count, mean, squared deviations, extremes, sum), the last few lines, or copies of
the lines near the border. Groups of ordinary size stay in one piece and need none of this.

What is carried over comes from a separate, narrow pass over the lines of the large groups alone. All
lines stay dealt out by group between one window and the next, and aren't stored in between.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.operators.common import broadcast_if_small, ordered, prior
from orderlens.session import materialize

# The column that holds the month of a line whose group is cut, and 0 for other lines. It is there
# only if some group of this kind is cut.
SLICES = {"sku_name": "sku_slice", "smtr_name": "buyer_slice", "four_cat_name": "category_slice"}

STATE = "struct<n:bigint,mean:double,m2:double,low:double,high:double,total:double>"


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def with_slices(lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Mark the months of groups with more than ``slice_lines`` lines, as far as ``lines`` has their columns."""
    kinds = [k for k in SLICES if k in lines.columns]
    if not kinds:
        return lines
    names = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in kinds]))
    large = lines.select(names.alias("g")).groupBy("g.kind", "g.name").count().where(F.col("count") > s.slice_lines)
    large = materialize(large.select("kind", F.col("name").alias("_name"), F.lit(True).alias("_large")), "large-groups")
    for kind in sorted(r.kind for r in large.select("kind").distinct().collect()):
        one = broadcast_if_small(large.where(F.col("kind") == kind).drop("kind"))
        marked = lines.join(one, F.col(kind).eqNullSafe(F.col("_name")), "left")
        lines = marked.withColumn(SLICES[kind], F.when(F.col("_large"), _month(F.col("submit_time"))).otherwise(0)).drop("_name", "_large")
    return lines


def is_cut(df: DataFrame, key: str) -> bool:
    return SLICES[key] in df.columns


def part(df: DataFrame, key: str) -> list[str]:
    """The columns that keep a group, or a month of a large one, together."""
    return [key, SLICES[key]] if is_cut(df, key) else [key]


def _same(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Column]:
    """``df`` with its key columns renamed, and the condition that joins it on them, nulls being equal."""
    condition = F.lit(True)
    for i, c in enumerate(columns):
        df = df.withColumnRenamed(c, f"_key{i}")
        condition = condition & F.col(c).eqNullSafe(F.col(f"_key{i}"))
    return df, condition


def _add(df: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed, condition = _same(materialize(found, "earlier-months"), keys)
    return df.join(broadcast_if_small(renamed), condition, "left").drop(*[f"_key{i}" for i in range(len(keys))])


def _state(value: Column, over: WindowSpec | None = None) -> Column:
    value = value.cast("double")
    n, *others = (a if over is None else a.over(over) for a in (F.count(value), *[f(value) for f in (F.avg, F.var_pop, F.min, F.max, F.sum)]))
    mean, variance, low, high, total = others
    return F.struct(n.alias("n"), mean.alias("mean"), (variance * n).alias("m2"), low.alias("low"), high.alias("high"), total.alias("total"))


def _merged(a: Column, b: Column) -> Column:
    """The state of two sets of lines together; either may be null or empty."""
    n, gap = a["n"] + b["n"], b["mean"] - a["mean"]
    both = F.struct(
        n.alias("n"), (a["mean"] + gap * b["n"] / n).alias("mean"), (a["m2"] + b["m2"] + gap * gap * a["n"] * b["n"] / n).alias("m2"),
        F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"), (a["total"] + b["total"]).alias("total"))
    return F.when(F.coalesce(a["n"], F.lit(0)) == 0, b).when(F.coalesce(b["n"], F.lit(0)) == 0, a).otherwise(both)


def running(df: DataFrame, key: str, values: dict[str, Column], extra: Sequence[str] = ()) -> DataFrame:
    """Add, under each name, the state of a value over the strictly earlier lines of the same ``key``
    (and ``extra`` columns): ``n`` non-null values, ``mean``, ``m2`` (summed squared deviations), ``low``,
    ``high`` and ``total``. Without earlier lines n is 0 and the rest null."""
    keys = [*part(df, key), *extra]
    out = df.select("*", *[_state(v, prior(*keys)).alias(name) for name, v in values.items()])
    if not is_cut(df, key):
        return out
    months = df.where(F.col(SLICES[key]) > 0).groupBy(*keys).agg(*[_state(v).alias(name) for name, v in values.items()])
    before = Window.partitionBy(key, *extra).orderBy(SLICES[key]).rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.reduce(F.collect_list(name).over(before), F.lit(None).cast(STATE), _merged).alias(f"_earlier_{name}") for name in values]
    out = _add(out, months.select(*keys, *carried), keys)
    for name in values:
        out = out.withColumn(name, _merged(F.col(f"_earlier_{name}"), F.col(name))).drop(f"_earlier_{name}")
    return out


def with_near_values(df: DataFrame, key: str, value: str, n: int, name: str, later: bool = False) -> DataFrame:
    """Add the values of the ``n`` lines before each one in its group (or after it), the nearest first."""
    keys = part(df, key)
    frame = ordered(*keys).rowsBetween(1, n) if later else ordered(*keys).rowsBetween(-n, -1)
    near = F.collect_list(value).over(frame)
    out = df.withColumn(name, near if later else F.reverse(near))
    if not is_cut(df, key):
        return out
    direction = F.asc if later else F.desc
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(direction("submit_time"), direction("load_seq")))
    ends = df.where(F.col(SLICES[key]) > 0).select(*keys, "submit_time", "load_seq", value, place.alias("_place")).where(F.col("_place") <= n)
    ends = ends.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_place", value))).alias("_ends"))
    # Every month has a line, so the nearest n months hold the nearest n lines.
    beyond = F.flatten(F.collect_list("_ends").over(Window.partitionBy(key).orderBy(direction(SLICES[key])).rowsBetween(1, n)))
    out = _add(out, ends.select(*keys, F.transform(beyond, lambda x: x[value]).alias("_beyond")), keys)
    return out.withColumn(name, F.slice(F.concat(name, F.coalesce("_beyond", F.array().cast(out.schema[name].dataType))), 1, n)).drop("_beyond")


def across_borders(df: DataFrame, key: str, days: int, add: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``add`` columns by windows over ``part(df, key)`` that reach up to ``days`` (at most 28) before or after a line.

    Lines near the border of a month are there in the next month too while the windows run."""
    if not is_cut(df, key):
        return add(df)
    column = SLICES[key]
    months = F.array(*[_month(F.expr(f"submit_time + interval '{d}' day")) for d in (-days, 0, days)])
    copied = df.withColumnRenamed(column, "_month").withColumn(
        column, F.explode(F.when(F.col("_month") > 0, F.array_distinct(months)).otherwise(F.array(F.lit(0)))))
    # Dealt out once by group and month, for all of the windows.
    return add(copied.repartition(key, column)).where(F.col(column) == F.col("_month")).drop("_month")


def median_of(values: Column) -> Column:
    """Median of a short list; null for an empty one."""
    in_order, n = F.sort_array(values), F.size(values)
    return (F.get(in_order, ((n - 1) / 2).cast("int")) + F.get(in_order, (n / 2).cast("int"))) / 2
