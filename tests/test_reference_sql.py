"""Queries with an exact SQL statement are compared with DuckDB running that statement
over the same Parquet tables (the sample tables and the odd-rows tables)."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from orderlens import jobs
from orderlens.sql import cleaned_lines_sql, reference_sql

KEYS = {
    "buyer_monthly_series": ["smtr_name", "month"],
    "sku_monthly_price_series": ["sku_id", "month"],
    "supplier_weekly_series": ["sup_short_name", "week"],
    "order_features": ["load_seq"],
    "sku_price_history": ["load_seq"],
    "load_whitelist": ["entity_id"],
    "apply_whitelist": ["load_seq"],
}


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("order_lines", "whitelist"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, table + '.parquet')}')")
    return con.execute(sql).df()


def same_frames(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    assert sorted(got.columns) == sorted(want.columns)
    assert len(got) == len(want)
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)[list(got.columns)]
    for c in got.columns:
        for a, b in zip(got[c], want[c]):
            a_missing = a is None or bool(pd.isna(a))
            b_missing = b is None or bool(pd.isna(b))
            if a_missing or b_missing:
                assert a_missing and b_missing, (c, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                assert abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b))), (c, a, b)
            else:
                assert str(a) == str(b) or pd.Timestamp(a) == pd.Timestamp(b), (c, a, b)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_cleaned_lines_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = jobs.clean_order_lines(spark, folder).toPandas()
    want = duck(folder, cleaned_lines_sql())
    same_frames(got, want, ["load_seq"])


@pytest.mark.parametrize("name", sorted(KEYS))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_query_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duck(folder, reference_sql(name))
    same_frames(got, want, KEYS[name])
