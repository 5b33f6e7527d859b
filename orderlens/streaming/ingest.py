"""Maintain a stored table of cleaned lines from an append-only stream of raw order lines.

Each micro-batch parses the new raw lines, keeps those passing the row-local cleaning steps, and
updates only what they touch. Two tables lie in the state folder, both by the period of the order time
(``Settings.stored_period``):

* ``items``: the earliest arrival per order-line id;
* ``cleaned``: of those, the earliest per business key, with a positive price.

Lines of one business key share their order time, so a batch rewrites the periods of its new lines
and of the lines that they replace (a late line can have a smaller ``load_seq`` than the one kept so
far); all other periods stay as they are. New versions go to a folder of their own. They count from
the moment when one file in ``versions`` names them, so that readers and restarts never see half a
batch, and a batch replayed after a restart starts from the versions before it. Replaced versions are
left to the storage's own retention rules.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.config import DEFAULT, Settings
from orderlens.operators.clean import dedup_business, dedup_item, passing_rows
from orderlens.session import new_table_path, prepare
from orderlens.sources.tables import ORDER_LINE_SCHEMA, conform_order_lines, table_path

# Columns of the incrementally maintained cleaned table.
INGEST_COLUMNS = ("load_seq", "order_id", "ord_item_id", "submit_time", "smtr_name", "sup_short_name", "sku_id",
                  "sku_name", "four_cat_name", "tax_price", "pur_qty", "sub_ttl")

# One row per period that a batch has rewritten: where its lines lie, and how many there are.
VERSION_SCHEMA = "batch long, period date, folder string, items long, cleaned long"


def _line_schema(spark: SparkSession) -> T.StructType:
    return passing_rows(spark.createDataFrame([], ORDER_LINE_SCHEMA)).select(*INGEST_COLUMNS).schema


def _stored_lines(spark: SparkSession, state_dir: str, table: str, before: int | None = None,
                  periods: list[date] | None = None) -> DataFrame:
    """The newest version of a table's periods; only batches ``before`` one, and only some ``periods``, if given."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(os.path.join(state_dir, "versions"))
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    if periods is not None:
        versions = versions.where(F.col("period").isin(periods))
    newest = versions.groupBy("period").agg(F.max(F.struct("batch", "folder", "items", "cleaned")).alias("v"))
    paths = [os.path.join(state_dir, r["folder"], table, f"period={r['period']}")
             for r in newest.where(F.col("v")[table] > 0).select("period", "v.folder").collect()]
    schema = _line_schema(spark)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _merge_batch(state_dir: str, s: Settings):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        folder = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        schema = T.StructType([*_line_schema(spark).fields, T.StructField("period", T.DateType())])

        period = F.date_trunc(s.stored_period, "submit_time").cast("date")

        def written(rows: DataFrame, name: str) -> DataFrame:
            path = os.path.join(state_dir, folder, name)
            rows.write.parquet(path)
            return spark.read.parquet(path)

        def stored(lines: DataFrame, table: str) -> DataFrame:
            path = os.path.join(state_dir, folder, table)
            split = lines.select(*INGEST_COLUMNS, period.alias("period")).hint("rebalance", F.col("period"))
            split.write.partitionBy("period").parquet(path)
            return spark.read.schema(schema).parquet(path)

        arrived = written(dedup_item(passing_rows(conform_order_lines(batch), s)).select(*INGEST_COLUMNS, period.alias("period")), "arrived")
        known = _stored_lines(spark, state_dir, "items", before=batch_id).select(
            F.col("ord_item_id").alias("known_id"), F.col("load_seq").alias("known_seq"), period.alias("known_period"))
        met = written(arrived.join(known, F.col("ord_item_id").eqNullSafe(F.col("known_id"))).select(
            "load_seq", "known_seq", "known_period"), "met")
        fresh = arrived.join(met.where("known_seq <= load_seq"), "load_seq", "left_anti")
        replaced = met.where("known_seq > load_seq").select(F.col("known_seq").alias("load_seq"), F.col("known_period").alias("period"))
        periods = [r["period"] for r in fresh.select("period").union(replaced.select("period")).distinct().collect()]

        items = _stored_lines(spark, state_dir, "items", before=batch_id, periods=periods)
        items = stored(items.join(replaced, "load_seq", "left_anti").unionByName(fresh.drop("period")), "items")
        cleaned = stored(dedup_business(items).where("tax_price > 0"), "cleaned")
        n_items, n_cleaned = ({r["period"]: r["count"] for r in t.groupBy("period").count().collect()} for t in (items, cleaned))
        rows = [(batch_id, p, folder, n_items.get(p, 0), n_cleaned.get(p, 0)) for p in periods]
        spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(state_dir, "versions"))
    return run


def start_ingest(spark: SparkSession, source: str, state_dir: str, files_per_batch: int = 100, s: Settings = DEFAULT):
    """Start (or resume) the stream over the Parquet files that ``source`` names (a folder or a
    pattern), oldest first; consumes what is available now and stops. Returns the streaming query."""
    prepare(spark)
    # An empty file makes the table of versions readable before the first batch.
    spark.createDataFrame([], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(state_dir, "versions"))
    stream = (spark.readStream.schema(ORDER_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source))
    return (stream.writeStream.foreachBatch(_merge_batch(state_dir, s))
            .option("checkpointLocation", os.path.join(state_dir, "_checkpoint"))
            .trigger(availableNow=True).start())


def cleaned_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cleaned lines as of everything ingested so far, as they are stored."""
    return _stored_lines(spark, state_dir, "cleaned")


def ingest_clean_lines(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``order_lines`` of ``data_dir`` into a fresh (or given) state folder and return the
    cleaned table it maintains."""
    state_dir = state_dir or new_table_path(spark, "ingest")
    # The pattern names the table whether it is one file or a folder of files.
    query = start_ingest(spark, table_path(data_dir, "order_line[s]"), state_dir)
    query.awaitTermination()
    return cleaned_table(spark, state_dir)
