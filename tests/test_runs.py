"""Run presets read back from the tables they write, and evidence for alarms."""

from __future__ import annotations

import datetime as dt

import numpy as np

from orderlens import jobs
from orderlens.operators.detectors import level_changes
from orderlens.plans import runs
from orderlens.sources import read_category_requests


def test_a_failing_category_leaves_the_others_complete(spark, tiny, tmp_path):
    stored = read_category_requests(spark, tiny).select("request_seq", "requested_name", "keyword")
    together = runs.category_line_alarms(spark, tiny).toPandas()
    largest = int(together.groupby("request_seq").size().idxmax())
    asked = spark.createDataFrame([(-1, "broken", "("), (-2, "nothing", "no such category")], stored.schema).union(
        stored.where(f"request_seq = {largest}"))
    found = {r.request_seq: r for r in runs.run_categories_apart(spark, tiny, asked, str(tmp_path)).collect()}
    assert (found[-1].outcome, found[-2].outcome, found[largest].outcome) == ("failed", "empty", "done") and found[-1].error
    want = together[together.request_seq == largest].drop(columns="request_seq").sort_values("load_seq").reset_index(drop=True)
    got = spark.read.parquet(str(tmp_path / f"request_seq={largest}")).toPandas().sort_values("load_seq").reset_index(drop=True)
    assert got[want.columns].equals(want) and found[largest].lines == len(want)
    assert found[largest].alarms == ((want.alarm == 1) & (want.whitelisted == 0)).sum()
    assert all(r.seconds >= 0 for r in found.values()) and found[-1].seconds < found[largest].seconds


def test_quantity_table_agrees_with_its_parts(spark, tiny, tmp_path):
    table = {r.load_seq: r for r in runs.quantity_labelled_lines(spark, tiny, str(tmp_path / "q")).collect()}
    exempt = {r.load_seq for r in jobs.apply_whitelist(spark, tiny).where("whitelisted = 1").collect()}
    parts = {name: {r.load_seq: r.score for r in job(spark, tiny).collect()} for name, job in (
        ("Q1", jobs.rule_q1_small_sample_qty), ("Q3", jobs.rule_q3_two_way_qty), ("KDE", jobs.qty_density_flags))}
    for seq, row in table.items():
        names = [] if seq in exempt else [n for n, hits in parts.items() if seq in hits]
        score = max((parts[n][seq] for n in names), default=0.0)
        assert (row.qty_sources, row.qty_score, row.qty_label) == ("+".join(names), score, "异常" if score >= 90 else "无异常")
    assert any(r.qty_sources for r in table.values())


def test_level_changes(spark):
    rows = [(1, f"2024{m:02}", 10 + m % 2 if m < 7 else 40 + m % 2) for m in range(1, 13) if m != 3]
    rows += [(2, f"2024{m:02}", 5) for m in range(1, 13)] + [(3, f"2024{m:02}", m * 100) for m in range(1, 5)]
    found = level_changes(spark.createDataFrame(rows, "series_id long, month string, lines long")).collect()
    assert [(r.series_id, r.month) for r in found] == [(1, "202407")]
    assert abs(found[0].before - 10.4) < 1e-9 and abs(found[0].after - 40.5) < 1e-9


def test_reload_keeps_the_table_and_replaces_its_rows(spark, tmp_path):
    spark.sql(f"CREATE TABLE results (remark string, price double, load_seq bigint) USING parquet LOCATION '{tmp_path}/t' "
              "TBLPROPERTIES ('team' = 'audit')")
    try:
        spark.sql("INSERT INTO results VALUES ('old', 1.5, 1), ('old', 2.5, 2), ('old', 3.5, 3)")
        lines = spark.createDataFrame([(2, "x", 7), (5, None, None)], "load_seq int, extra string, price int")
        for _ in range(2):
            table = runs.reload_result_table(lines, "results")
            assert table.columns == ["remark", "price", "load_seq"]
            assert sorted(map(tuple, table.collect()), key=lambda r: r[2]) == [(None, 7.0, 2), (None, None, 5)]
        assert runs.reload_result_table(lines.limit(0), "results").count() == 0
        assert ("team", "audit") in [tuple(r) for r in spark.sql("SHOW TBLPROPERTIES results").collect()]
    finally:
        spark.sql("DROP TABLE results")
