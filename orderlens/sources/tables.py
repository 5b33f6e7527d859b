"""Parquet/CSV readers. Numeric fields of order lines stay text until cleaning parses them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import materialize

# Raw order-line columns as delivered; every one is text except the arrival fields.
ORDER_LINE_COLUMNS = (
    "order_id", "order_no", "ord_item_id", "submit_time", "ord_type_name", "ord_status_name",
    "smtr_name", "thd_dept_short_name", "sec_dept_short_name", "sec_dept_type", "sup_short_name",
    "company_name", "store_name", "sku_id", "sku_code", "stnd_sku_code", "sku_name",
    "material_type_name", "one_cat_name", "two_cat_name", "three_cat_name", "four_cat_name",
    "material_type", "store_pzn_level", "is_povt_alevt", "measure_unit_name", "tax_price",
    "origin_tax_price", "pur_qty", "sub_ttl", "consigner_name", "proj_name", "rec_address",
    "apply_people_name",
)

ORDER_LINE_SCHEMA = T.StructType(
    [T.StructField("load_seq", T.LongType(), False), T.StructField("loaded_at", T.TimestampType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in ORDER_LINE_COLUMNS]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform_order_lines(df: DataFrame) -> DataFrame:
    """Bring any order-line source to the raw schema; absent optional columns become null text."""
    cols = []
    for field in ORDER_LINE_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "load_seq":
            cols.append(F.monotonically_increasing_id().alias("load_seq"))
        elif field.name == "loaded_at":
            cols.append(F.current_timestamp().alias("loaded_at"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields fewer splits than cores.

    A large table arrives as many files and row groups and is left as read; a table
    stored as one row group would otherwise be parsed and cleaned by a single task."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_order_lines(spread(read_table(spark, data_dir, "order_lines")))


# Extracts quote a field that holds commas, quotes or line breaks, and double the quotes in it.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "emptyValue": "",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_order_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order lines from a CSV extract (a file or a folder of files), by the names in its header.

    Every field is text as stored; empty ones are null. An extract without ``load_seq`` gets the
    row's position, from 1, over the files in name order, the same on every read. Line breaks inside
    fields mean that a file is read by one task, so large extracts should come as many files."""
    raw = spark.read.options(**CSV_FORMAT, multiLine=True).csv(path)
    fields = [F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in raw.columns]
    if "load_seq" in raw.columns:
        return conform_order_lines(raw.select(*fields))
    # The rows of a file follow each other within one partition, so their running ids are gapless.
    rows = materialize(raw.select(*fields, F.col("_metadata.file_path").alias("_file"),
                                  F.monotonically_increasing_id().alias("_id")), "csv-rows")
    files = rows.groupBy("_file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("_file", "_first", F.coalesce(earlier, F.lit(0)).alias("_before"))
    # The few files go to all tasks, so that the rows stay where they are.
    return conform_order_lines(rows.join(F.broadcast(files), "_file").withColumn(
        "load_seq", F.col("_id") - F.col("_first") + F.col("_before") + 1))


def read_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "whitelist").select(
        F.col("entry_seq").cast("long"),
        F.col("entity_id").cast("string"),
        F.col("reason").cast("string"),
        F.col("expiry_date").cast("date"),
        F.col("approved_by").cast("string"),
    )


def read_category_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_requests").select(
        F.col("request_seq").cast("long"),
        F.col("requested_name").cast("string"),
        F.col("keyword").cast("string"),
    )


def read_score_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_baseline").select(
        F.col("dimension").cast("string"),
        F.col("mean_score").cast("double"),
        F.col("std_score").cast("double"),
        F.col("saved_at").cast("timestamp"),
    )
