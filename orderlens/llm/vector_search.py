"""Exact search for the vectors with the greatest inner product, by a vector-approximation file.

The components of all vectors are reduced to cells: each dimension's values are cut into ranges that
hold about equally many vectors, and a vector is one byte per dimension. From the cells alone follow
bounds for the product with a query. A scan of the cells leaves each query the few vectors that
could be among its best. Their exact vectors are then read, those with the best bounds first, until
no other vector's bound reaches the k-th best exact score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import small
from orderlens.llm.vectors import matrix, scaled
from orderlens.session import materialize

# Cells of a dimension: as many as one byte can tell apart.
CELLS = 256

# Queries compared with a block of cells at a time, and the most vectors or queries in a block.
QUERY_STEP, BLOCK = 256, 10_000

# Blocks of queries that are broadcast (5 MB each with 64 dimensions); more take a shuffled join.
BROADCAST_BLOCKS = 8

BLOCKS = "ids binary, vectors binary"


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """One row per id, and of equal vectors only those that can be among a query's ``k`` best.

    Equal vectors have equal scores and ties go to the smaller id, so the k + 1 smallest ids (one
    may be the query itself) give the same results as all of them."""
    by_id = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return by_id.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")


class Cells:
    """The ranges of every dimension: ``borders`` between them, and the middle and half width of each."""

    def __init__(self, borders: list[np.ndarray], low: np.ndarray, high: np.ndarray):
        self.borders = borders
        size = max(map(len, borders)) + 1
        self.middle, self.half = np.zeros((len(borders), size)), np.zeros((len(borders), size))
        for d, inner in enumerate(borders):
            first, last = np.r_[low[d], inner], np.r_[inner - 1, high[d]]
            self.middle[d, : len(first)], self.half[d, : len(first)] = (first + last) / 2, (last - first) / 2

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, vectors[:, d], "right") for d, b in enumerate(self.borders)], 1).astype(np.uint8)

    def ranges(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dimension = np.arange(len(self.borders))
        return self.middle[dimension, cells], self.half[dimension, cells]


def fit_cells(vectors: DataFrame, dimensions: int, cells: int) -> Cells:
    """Ranges that hold about equally many of all vectors; the driver gets a few numbers per dimension."""
    shares = F.array(*[F.lit(i / cells) for i in range(1, cells)])
    long = vectors.select(F.posexplode("vector").alias("dimension", "x"))
    found = long.groupBy("dimension").agg(F.percentile_approx("x", shares, 1_000).alias("cuts"), F.min("x"), F.max("x")).orderBy("dimension").collect()
    low, high = (np.array([r[i] for r in found], np.int64) for i in (2, 3))
    borders = [np.unique([c for c in r.cuts if c > r[2]]).astype(np.int64) for r in found]
    return Cells(borders, low, high)


def packed(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Blocks of vectors: their ids, and what ``change`` makes of their matrix, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                ids, values = part.column(0).to_numpy(), change(matrix(part.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([values.tobytes()])], names=["ids", "vectors"])

    return vectors.select("vec_id", "vector").mapInArrow(run, BLOCKS)


def scan(blocks: DataFrame, queries: DataFrame, cells: Cells, k: int) -> DataFrame:
    """(query_id, vec_id, bound) of the vectors whose greatest possible score could be among the ``k`` best.

    ``blocks`` holds cells, ``queries`` whole vectors with the number of their block. Within a task, each
    block of cells also profits from the scores that the blocks before it are sure to reach."""
    n_blocks = queries.count()
    pairs = blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(
        small(queries, BROADCAST_BLOCKS), "block").select("block", "ids", "vectors", "query_ids", "query_vectors")
    dimensions = len(cells.borders)

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sure: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, ids, codes, query_ids, query_vectors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                middle, half = cells.ranges(np.frombuffer(codes, np.uint8).reshape(-1, dimensions))
                asked = np.frombuffer(query_vectors, np.int64).reshape(-1, dimensions).astype(float)
                if block not in sure and len(sure) >= BROADCAST_BLOCKS:
                    sure.clear()
                best = sure.setdefault(block, np.full((len(asked), k), -np.inf))
                for start in range(0, len(asked), QUERY_STEP):
                    step = slice(start, start + QUERY_STEP)
                    centre, spread = asked[step] @ middle.T, np.abs(asked[step]) @ half.T
                    own = query_ids[step, None] == ids
                    least = np.where(own, -np.inf, centre - spread)
                    if len(ids) > k:
                        least = np.partition(least, len(ids) - k, axis=1)[:, -k:]
                    best[step] = np.partition(np.concatenate([best[step], least], 1), -k, axis=1)[:, -k:]
                    most = centre + spread
                    query, vector = np.nonzero((most >= best[step].min(axis=1)[:, None]) & ~own)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[step][query]), pa.array(ids[vector]), pa.array(most[query, vector])],
                        names=["query_id", "vec_id", "bound"])

    return pairs.mapInArrow(bounds, "query_id long, vec_id long, bound double")


def exact_scores(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Read the exact vectors of (query_id, vec_id) pairs and add their inner product, ``score``."""
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
    both = pairs.select("query_id", "vec_id").join(vectors, "vec_id").join(asked, "query_id")
    product = F.aggregate(F.zip_with("asked", "vector", lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
    return both.select("query_id", "vec_id", product.alias("score"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, cells: int = CELLS) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query, with ``rank`` (from 1) and ``score``.

    Both tables hold ``vec_id`` and ``vector``, a list of whole numbers; other columns are ignored.
    A query isn't compared with vectors of its own id. Ties go to the smaller id; fewer than k
    vectors give as many rows; rows that share an id count once (the one with the least vector).
    Ids and vectors must not be null. Where vectors differ in length, the shorter ones are filled
    up with zeros. Without vectors or queries there is no result. Scores must stay below 2**53."""
    spark = vectors.sparkSession
    lengths = vectors.union(queries.select(*vectors.columns)).agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not lengths[1]:
        return empty
    if lengths[0] < lengths[1]:
        filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), lengths[1] - F.size("vector")))
        vectors, queries = vectors.withColumn("vector", filled), queries.withColumn("vector", filled)
    kept = materialize(distinct_vectors(vectors, k), "vectors")
    asked = materialize(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    if kept.isEmpty() or asked.isEmpty():
        return empty
    ranges = fit_cells(kept, lengths[1], cells)
    blocks = materialize(packed(kept, ranges.cut), "cells")
    query_blocks = packed(asked.coalesce(1 + asked.count() // (4 * BLOCK)), lambda v: v)
    query_blocks = materialize(query_blocks.select(
        F.monotonically_increasing_id().alias("place"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")), "query-blocks")
    numbers = query_blocks.select("place", (F.row_number().over(Window.orderBy("place")) - 1).alias("block"))
    query_blocks = materialize(query_blocks.join(numbers, "place").drop("place"), "query-blocks")
    likely = materialize(scan(blocks, query_blocks, ranges, k), "candidates")

    in_order = Window.partitionBy("query_id").orderBy(F.desc("bound"), "vec_id")
    first = likely.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= k)
    first = materialize(exact_scores(first, kept, asked), "first-scores")
    reached = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
    more = likely.join(reached, "query_id").where("bound >= least").join(first, ["query_id", "vec_id"], "left_anti")
    scored = first.union(exact_scores(more, kept, asked))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings most like every twentieth one, by the product of their 64-fold components."""
    vectors = scaled(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), 64)
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
