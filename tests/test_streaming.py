"""Incremental cleaning: the raw lines arrive as several files in arrival order, the stream is
stopped and restarted between files, and the maintained table must equal a batch clean."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.config import Settings
from orderlens.operators.clean import clean_lines
from orderlens.sources.tables import ORDER_LINE_SCHEMA, read_order_lines
from orderlens.streaming.ingest import (
    INGEST_COLUMNS,
    VERSION_SCHEMA,
    _merge_batch,
    cleaned_table,
    ingest_clean_lines,
    start_ingest,
)


def test_ingest_with_restarts_equals_batch_clean(spark, odd):
    raw = read_order_lines(spark, odd)
    work = tempfile.mkdtemp(prefix="ingest-test-")
    source, state = os.path.join(work, "source"), os.path.join(work, "state")
    ordered = raw.withColumn("_part", F.ntile(3).over(Window.orderBy("loaded_at", "load_seq")))
    # Later files are written first, so a late file carries lines older than those already kept.
    for part in (3, 1, 2):
        rows = ordered.filter(F.col("_part") == part).drop("_part")
        rows.coalesce(1).write.parquet(os.path.join(work, f"staging{part}"))
        staged = [f for f in os.listdir(os.path.join(work, f"staging{part}")) if f.endswith(".parquet")][0]
        os.makedirs(source, exist_ok=True)
        os.rename(os.path.join(work, f"staging{part}", staged), os.path.join(source, f"order_lines_{part}.parquet"))
        start_ingest(spark, source, state).awaitTermination()
    start_ingest(spark, source, state).awaitTermination()
    got = cleaned_table(spark, state).toPandas().sort_values("load_seq").reset_index(drop=True)
    want = clean_lines(raw).select(*INGEST_COLUMNS).toPandas().sort_values("load_seq").reset_index(drop=True)
    assert list(got.load_seq) == list(want.load_seq)
    assert got.load_seq.is_unique
    assert ((got.tax_price - want.tax_price).abs() < 1e-9).all()


def test_batch_rewrites_only_the_periods_it_touches(spark):
    """A late line replaces the kept one of another day, and a replayed batch changes nothing."""
    def raw(seq, item, time, price="5"):
        return {"load_seq": seq, "loaded_at": datetime(2025, 4, 1), "ord_item_id": item, "order_id": f"o{seq}", "submit_time": time, "tax_price": price, "pur_qty": "2",
                "sub_ttl": "10", "sku_id": "s", "smtr_name": "b", "sup_short_name": "p", "thd_dept_short_name": "d", "four_cat_name": "c"}

    def batch(*rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in ORDER_LINE_SCHEMA.fields) for r in rows], ORDER_LINE_SCHEMA)

    state = tempfile.mkdtemp(prefix="ingest-test-")
    spark.createDataFrame([], VERSION_SCHEMA).write.mode("append").parquet(os.path.join(state, "versions"))
    merge = _merge_batch(state, Settings(stored_period="day"))
    first = batch(raw(5, "a", "2025-03-01 10:00:00"), raw(6, "b", "2025-03-02 10:00:00"), raw(7, None, "2025-03-03 10:00:00"))
    late = batch(raw(2, "a", "2025-03-04 10:00:00"), raw(9, "b", "2025-03-05 10:00:00"), raw(3, None, "2025-03-03 11:00:00"))
    merge(first, 0)
    assert sorted(r["load_seq"] for r in cleaned_table(spark, state).collect()) == [5, 6, 7]
    for batch_id in (1, 1):
        merge(late, batch_id)
        assert sorted(r["load_seq"] for r in cleaned_table(spark, state).collect()) == [2, 3, 6]
    merge(late.limit(0), 2)
    assert sorted(r["load_seq"] for r in cleaned_table(spark, state).collect()) == [2, 3, 6]
    days = spark.read.parquet(os.path.join(state, "versions")).where("batch = 1").select(F.dayofmonth("period")).distinct().collect()
    assert sorted(r[0] for r in days) == [1, 3, 4]


def test_ingest_reads_a_table_stored_as_a_folder(spark, odd):
    raw = read_order_lines(spark, odd)
    folder = tempfile.mkdtemp(prefix="ingest-test-")
    raw.repartition(3).write.parquet(os.path.join(folder, "order_lines.parquet"))
    got = [r["load_seq"] for r in ingest_clean_lines(spark, folder).collect()]
    assert sorted(got) == sorted(r["load_seq"] for r in clean_lines(raw).collect())
