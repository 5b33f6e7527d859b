"""Every threshold and parameter of the anomaly jobs, in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    # cleaning
    invalid_statuses: tuple[str, ...] = ("交易关闭", "取消", "新建", "待付款")
    min_time: dt.datetime = dt.datetime(2020, 1, 1)
    as_of: dt.datetime = dt.datetime(2026, 1, 1)
    amount_deviation_limit: float = 0.05

    # features
    small_sample: int = 10
    split_floor: float = 30.0
    recent_window: int = 10
    recent_min_rows: int = 3
    clip_floor: float = 0.01
    # Products, buyers and categories with more lines are worked on month by month.
    slice_lines: int = 200_000

    # price rules
    p1_gap_ratio: float = 2.0
    p1_overlap_days: int = 7
    p2_deviation: float = 0.8
    p3_max_break: float = 1.5
    p3_min_samples: int = 5
    p4_median_break: float = 1.15
    p4_run_rank: int = 3
    # quantity rules
    q1_ratio: float = 4.0
    q3_sku_ratio: float = 10.0
    q3_dept_ratio: float = 3.0
    # split rules
    split_window_days: int = 7
    freq_short_days: int = 7
    freq_long_days: int = 14
    # concentration rules
    c2_pair_ratio: float = 0.8
    c2_price_ratio: float = 1.4
    c2_min_pair_count: int = 3
    c2_min_sku_diversity: int = 5
    c3_score_floor: float = 60.0
    c3_pair_ratio: float = 0.5
    c4_price_ratio: float = 1.2
    c4_qty_ratio: float = 10.0
    # time-series rules
    t1_up_ratio: float = 4.0
    t1_down_ratio: float = 0.3
    t2_change: float = 0.6
    # sparse-data attention
    i1_low_score: float = 30.0
    i1_cv: float = 1.0

    # density detectors
    kde_grid_points: int = 2000
    kde_quantile: float = 0.95
    kde_block_values: int = 512
    price_kde_min_cv: float = 0.03
    price_kde_min_lines: int = 5
    price_kde_local_ratio: float = 1.15
    price_kde_local_days: int = 30
    price_kde_grid_floor: float = 10.0
    qty_kde_grid_floor: float = 50.0
    qty_kde_median_ratio: float = 2.0
    qty_kde_floor: float = 10.0
    qty_kde_min_lines: int = 5
    price_rule_cutoff: float = 80.0

    # trend band, clustering, inverted-V
    trend_min_lines: int = 10
    trend_bends: int = 4
    trend_bend_penalty: float = 0.1
    trend_z: float = 1.96
    trend_median_ratio: float = 1.04
    trend_run_keep: int = 3
    trend_score: float = 90.0
    cluster_eps: float = 0.5
    cluster_min_points: int = 3
    cluster_median_ratio: float = 2.0
    fallback_drop: float = 0.95
    fallback_days: int = 14
    fallback_next_lines: int = 5
    signal_floor: float = 80.0

    # change points
    cp_penalty_buyer: float = 3.0
    cp_penalty_sku: float = 4.0
    cp_penalty_supplier: float = 3.0
    cp_score_buyer: float = 85.0
    cp_score_sku: float = 80.0
    cp_score_supplier: float = 75.0

    # hidden-pattern detectors
    forest_trees: int = 100
    forest_sample: int = 256
    contamination: float = 0.02
    lof_neighbours: int = 20
    # Share of the true nearest lines that the neighbour search must find, measured on a sample.
    lof_recall: float = 0.95
    seed: int = 42

    # Unit by which the stream's cleaned table is stored and rewritten (day, week, month, year); smaller
    # ones suit larger tables. It stays the same as long as a state folder is used.
    stored_period: str = "month"

    # graph
    graph_days: int = 30
    pagerank_damping: float = 0.85
    pagerank_iterations: int = 200
    pagerank_tolerance: float = 1e-9
    boost_rank_weight: float = 0.7
    boost_community_weight: float = 0.3
    boost_min_node_score: float = 30.0
    boost_community_cap: float = 30.0
    boost_cap: float = 50.0

    # fusion, audit, drift
    verdict_threshold: float = 90.0
    split_verdict_threshold: float = 80.0
    violated_floor: float = 80.0
    audit_top_n: int = 50
    drift_limit: float = 0.20
    drift_alpha: float = 0.3
    honor_expiry: bool = False
    whitelist_as_of: dt.date = dt.date(2026, 1, 1)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
