"""Readers for the order-line table and the small side tables of the jobs."""

from orderlens.sources.tables import (
    ORDER_LINE_COLUMNS,
    read_category_requests,
    read_order_lines,
    read_score_baseline,
    read_table,
    read_whitelist,
)

__all__ = [
    "ORDER_LINE_COLUMNS",
    "read_category_requests",
    "read_order_lines",
    "read_score_baseline",
    "read_table",
    "read_whitelist",
]
