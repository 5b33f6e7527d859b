"""Exact median of the earlier lines of a group, for every line, without one task per group.

The lines of a group, in line order, are cut into blocks. Within a block of B lines the median can
only be one of the about B earlier values whose ranks lie around the middle, or a value of the
block itself. So each block gets just those middle values (with the number of values below them)
and walks its own lines on top of them. Blocks and middle values together grow in line with the
number of lines, whatever the number of distinct values, and a hot group is spread over as many
tasks as it has blocks. Small groups are packed several per call.
"""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.common import broadcast_if_small
from orderlens.session import materialize

BLOCK_ROWS = 20_000

OUT_SCHEMA = "load_seq long, prior_median double"


def running_total(rows: DataFrame, key: str, order: list[str], weight: Column, name: str, following: str | None = None) -> DataFrame:
    """``rows`` with the sum of ``weight`` over the earlier rows of the same ``key`` (0 for the first).

    Rows are range-partitioned by key and order, so a hot key is cut over many tasks; sums within a
    part and the totals of the parts before it add up. ``order`` must be unique within a key.
    ``following`` names the first column of ``order`` if a column ``following`` is to hold its next value."""
    parts = materialize(rows.withColumn("_w", weight).repartitionByRange(key, *order).withColumn(
        "_part", F.spark_partition_id()), "ranges")
    earlier = (Window.unboundedPreceding, -1)
    by_part = Window.partitionBy(key).orderBy("_part")
    totals = parts.groupBy(key, "_part").agg(F.sum("_w").alias("_t"), F.min(following or "_w").alias("_first")).select(
        F.col(key).alias("_k"), F.col("_part").alias("_p"), F.lead("_first").over(by_part).alias("_next"),
        F.coalesce(F.sum("_t").over(by_part.rowsBetween(*earlier)), F.lit(0)).alias("_before"))
    within = F.coalesce(F.sum("_w").over(Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(*earlier)), F.lit(0))
    numbered = parts.withColumn("_within", within)
    if following:
        numbered = numbered.withColumn("following", F.lead(following).over(Window.partitionBy(key, "_part").orderBy(*order)))
    found = numbered.join(totals, (F.col(key) == F.col("_k")) & (F.col("_part") == F.col("_p"))).withColumn(
        name, F.col("_before") + F.col("_within"))
    if following:
        found = found.withColumn("following", F.coalesce("following", "_next"))
    return found.drop("_w", "_part", "_k", "_p", "_before", "_within", "_next")


def _middle_values(lines: DataFrame, block_rows: int) -> DataFrame:
    """Per later block of a large group: the earlier values of middle rank with their counts
    (``key, block, v, cnt``), the number ``below`` the values' bucket and the ``total`` of earlier lines."""
    hist = materialize(lines.groupBy("key", "block", "v").agg(F.count(F.lit(1)).alias("cnt")), "value-counts")
    # Neighbouring values share a bucket of about one block of lines.
    values = running_total(hist.groupBy("key", "v").agg(F.sum("cnt").alias("n")), "key", ["v"], F.col("n"), "rank")
    values = materialize(values.select("key", "v", F.floor(F.col("rank") / block_rows).alias("bucket")), "buckets")
    cells = hist.join(values, ["key", "v"]).groupBy("key", "bucket", "block").agg(F.sum("cnt").alias("cnt"))
    last = hist.groupBy("key").agg(F.max("block").alias("last"))
    grid = cells.groupBy("key", "bucket").agg(F.min("block").alias("first")).join(last, "key").where("first < last").select(
        "key", "bucket", F.explode(F.expr("sequence(first + 1, last)")).alias("block"))
    so_far = Window.partitionBy("key", "bucket").orderBy("block")
    filled = grid.join(cells.withColumn("block", F.col("block") + 1), ["key", "bucket", "block"], "left").select(
        "key", "bucket", "block", F.sum(F.coalesce("cnt", F.lit(0))).over(so_far).alias("n"))
    by_value = Window.partitionBy("key", "block")
    ranked = filled.select("*", F.sum("n").over(by_value).alias("total"),
                           (F.sum("n").over(by_value.orderBy("bucket")) - F.col("n")).alias("below"))
    reach = block_rows / 2 + 2
    middle = ranked.where((F.col("below") <= F.col("total") / 2 + reach) & (F.col("below") + F.col("n") >= F.col("total") / 2 - reach))
    middle = broadcast_if_small(materialize(middle.select("key", "bucket", "block", "below", "total"), "middle-buckets"))
    wanted = values.repartition("key", "v").join(middle, ["key", "bucket"]).select(
        "key", "v", "block", F.lit(0).cast("long").alias("cnt"), "below", "total")
    known = hist.select("key", "v", (F.col("block") + 1).alias("block"), "cnt", F.lit(None).cast("long").alias("below"),
                        F.lit(None).cast("long").alias("total"))
    before = Window.partitionBy("key", "v").orderBy("block").rangeBetween(Window.unboundedPreceding, 0)
    return wanted.union(known).withColumn("cnt", F.sum("cnt").over(before)).where("below is not null and cnt > 0")


def _medians_of_blocks(block_rows: int):
    def middle(base: pd.DataFrame) -> tuple[list[float], int, int]:
        """Earlier values of middle rank in order, how many lie below them, and how many there are."""
        if base.empty:
            return [], 0, 0
        base = base.sort_values("v")
        total, low = int(base["total"].iloc[0]), int(base["below"].min())
        ends = low + base["cnt"].to_numpy(dtype="int64").cumsum()
        starts = ends - base["cnt"].to_numpy(dtype="int64")
        first, last = max(low, total // 2 - block_rows // 2 - 2), total // 2 + block_rows // 2 + 3
        kept = np.clip(ends, first, last) - np.clip(starts, first, last)
        return np.repeat(base["v"].to_numpy(dtype=float), kept).tolist(), first, total

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        block, own = pdf.groupby(["key", "block"], sort=False).ngroup().to_numpy(), pdf["load_seq"].notna().to_numpy()
        earlier = {b: middle(part) for b, part in pdf[~own].groupby(block[~own])}
        order = np.lexsort((pdf["pos"].to_numpy(dtype=float), block))
        order = order[own[order]]
        values, blocks, medians = pdf["v"].to_numpy(dtype=float)[order].tolist(), block[order], []
        ends = (np.flatnonzero(np.diff(blocks, append=-1)) + 1).tolist()
        for start, end in zip([0, *ends], ends):
            seen, below, total = earlier.get(blocks[start]) or ([], 0, 0)
            for v in values[start:end]:
                medians.append((seen[(total - 1) // 2 - below] + seen[total // 2 - below]) / 2 if total else None)
                insort(seen, v)
                total += 1
        return pd.DataFrame({"load_seq": pdf["load_seq"].to_numpy()[order].astype("int64"), "prior_median": pd.Series(medians, dtype="float64")})
    return run


def prior_median(lines: DataFrame, key: str, value: str, pos: str, size: str,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``load_seq, prior_median``: median of ``value`` over the strictly earlier lines of the
    same ``key`` (mean of the two middle values for even counts; null without earlier lines).

    ``pos`` is the 1-based position of the line in its group's line order and ``size`` the
    number of lines of the group. Lines with a null key or value get no row."""
    blk = lines.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        "load_seq", F.col(key).alias("key"), F.col(value).cast("double").alias("v"), F.col(pos).alias("pos"),
        F.col(size).alias("size"), F.floor((F.col(pos) - 1) / block_rows).alias("block"))
    blk = materialize(blk, "median-lines")
    n_lines, largest = blk.agg(F.count(F.lit(1)), F.max("size")).first()
    batches = max(1, -(-n_lines // block_rows))
    small_group = F.concat(F.lit("s"), F.pmod(F.xxhash64("key"), F.lit(batches)).cast("string"))
    big_group = F.concat(F.lit("b"), F.xxhash64("key").cast("string"), F.lit("/"), F.col("block").cast("string"))
    none = F.lit(None).cast("long")
    rows = blk.select("key", "block", "load_seq", "pos", "v", none.alias("cnt"), none.alias("below"), none.alias("total"),
                      F.when(F.col("size") > block_rows, big_group).otherwise(small_group).alias("grp"))
    if largest and largest > block_rows:
        rows = rows.union(_middle_values(blk.where(F.col("size") > block_rows), block_rows).select(
            "key", "block", none, none, "v", "cnt", "below", "total", big_group))
    return rows.groupBy("grp").applyInPandas(_medians_of_blocks(block_rows), OUT_SCHEMA)


def prior_price_medians(lines: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``line_seq, prior_lines, prior_median`` per line with a finite price above 0.

    Lines of a product are ordered by (submit_time, line_seq). The first line of a product takes the
    median of all its lines; lines without a product get 0 in both columns."""
    priced = lines.where("tax_price > 0 and tax_price < double('Infinity')")
    named = running_total(priced.where("sku_name is not null").select("line_seq", "sku_name", "submit_time", "tax_price"),
                          "sku_name", ["submit_time", "line_seq"], F.lit(1), "prior_lines")
    named = materialize(named, "numbered-lines")
    sizes = named.groupBy("sku_name").agg(F.count(F.lit(1)).alias("size"), F.min_by("line_seq", "prior_lines").alias("first"))
    placed = named.join(sizes, "sku_name").select(
        F.col("line_seq").alias("load_seq"), "sku_name", "tax_price", (F.col("prior_lines") + 1).alias("pos"), (F.col("size") + 1).alias("size"))
    # One more line after the last sees all lines of the product; its median belongs to the first line.
    after = sizes.select((-1 - F.col("first")).alias("load_seq"), "sku_name", F.lit(0.0), F.col("size") + 1, F.col("size") + 1)
    medians = prior_median(placed.union(after), "sku_name", "tax_price", "pos", "size", block_rows).where("prior_median is not null")
    medians = medians.select(F.when(F.col("load_seq") < 0, -1 - F.col("load_seq")).otherwise(F.col("load_seq")).alias("line_seq"), "prior_median")
    return named.select("line_seq", F.col("prior_lines").cast("long")).join(medians, "line_seq").union(
        priced.where("sku_name is null").select("line_seq", F.lit(0).cast("long"), F.lit(0.0)))
