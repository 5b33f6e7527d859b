"""Vectors of whole numbers, made from embeddings, and their way through Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~wrong


def scaled(df: DataFrame, scale: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: each component x as the whole number floor(scale * x).

    Vectors that are null, or hold a null, NaN or infinite component, are left out."""
    whole = df.select(F.col(id_column).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(is_whole(F.col("vector")))
    return whole.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
