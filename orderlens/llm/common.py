"""Helpers shared by the corpus operators: reading, per-batch columns, size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows in one Arrow batch. Texts can be very long, so batches are kept far below Spark's default.
BATCH_ROWS = 1_000

# A side table is broadcast only if a count shows at most this many (narrow) rows.
BROADCAST_ROWS = 1_000_000


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns that an operator is about to add, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def fresh(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it: for helper columns beside the input's own."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times, also inside lambdas.

    A column that a lambda refers to is computed again for every element; a lambda's own
    variable is not."""
    return F.transform(F.array(value), use)[0]


def add_columns(
    df: DataFrame, source: str, fields: list[T.StructField],
    make: Callable[[], Callable[[list], list[pa.Array]]],
) -> DataFrame:
    """Add ``fields``, computed from column ``source`` in Arrow batches.

    ``make`` runs once per task and returns the function from a batch's values to one Arrow
    array per field. Input columns named like a new one are replaced."""
    kept = without(df, [f.name for f in fields])
    schema = T.StructType(kept.schema.fields + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        names = [f.name for f in schema.fields]
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                new = compute(part.column(part.schema.get_field_index(source)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=names)

    return kept.mapInArrow(run, schema)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if a count proves it small; else as it is, for a shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
