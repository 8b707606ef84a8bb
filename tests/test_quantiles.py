"""Approximate area-growth quartiles against a brute-force rank check."""

from __future__ import annotations

import math

from pricewell.plans import areas, marts


def test_quartiles_are_actual_values_within_the_rank_tolerance(spark, odd_root):
    yoy = marts.cpi_yoy_state(spark, odd_root).where("yoy_pct IS NOT NULL")
    by_month: dict = {}
    for r in yoy.select("month_date", "yoy_pct").collect():
        by_month.setdefault(r.month_date, []).append(r.yoy_pct)
    out = areas.state_yoy_quantiles_approx(spark, odd_root).collect()
    assert {r.month_date for r in out} == set(by_month)
    for r in out:
        values = sorted(by_month[r.month_date])
        n = len(values)
        assert r.n_states == n
        tolerance = max(0, math.ceil(0.01 * n))
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.month_date, q, got)
            assert min(abs(k - target) for k in ranks) <= tolerance
        assert r.p25 <= r.p50 <= r.p75
