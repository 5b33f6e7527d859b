"""Hidden-pattern scores: flagged share, score ranges, ordering by raw score and the averaging."""

from __future__ import annotations

import numpy as np

from orderlens import jobs


def test_hidden_scores(spark, tiny):
    rows = jobs.hidden_pattern_score(spark, tiny).collect()
    forest = {r["load_seq"]: r for r in jobs.isolation_forest_scores(spark, tiny).collect()}
    n = len(rows)
    assert n == len(forest) > 0
    flagged = [r for r in forest.values() if r["if_score_flag"]]
    assert 0 < len(flagged) <= 0.05 * n
    for r in forest.values():
        assert r["if_score"] == 0.0 or 40.0 - 1e-9 <= r["if_score"] <= 100.0 + 1e-9
    lowest_flagged = min(r["if_raw"] for r in flagged)
    assert all(r["if_raw"] <= lowest_flagged for r in forest.values() if not r["if_score_flag"])
    for r in rows:
        assert abs(r["invis_score"] - round((r["if_score"] + r["lof_score"]) / 2, 1)) < 1e-9
        assert len(r["top_features"]) == (5 if r["invis_score"] > 60 else 0)
        assert (r["invis_reason"] == "IF+LOF") == (r["invis_score"] > 0)
