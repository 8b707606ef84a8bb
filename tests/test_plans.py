"""Plan properties that matter at scale: no Python in the hot path, pushdown,
partial aggregation, bounded broadcasts and no single-task window over facts."""

from __future__ import annotations

import contextlib
import io

import pytest

from pricewell.plans import areas, clean, marts, report, star


def plan(df, mode: str = "simple") -> str:
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    "fn",
    [
        clean.clean_cpi_state,
        star.fact_cpi_national,
        marts.cpi_yoy_state,
        marts.transport_vs_fuel,
        areas.state_inflation_spread,
        areas.series_gap_report,
        report.kpi_values,
    ],
)
def test_no_python_evaluation(spark, small_root, fn):
    text = plan(fn(spark, small_root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_clean_filters_reach_the_scan_and_aggregate_partially(spark, small_root):
    text = plan(clean.clean_cpi_state(spark, small_root), "formatted")
    assert "PushedFilters: [IsNotNull(date), IsNotNull(state), IsNotNull(index), GreaterThanOrEqual(index,10.0)" in text
    assert "partial_min" in text


def test_series_filter_is_pushed_through_window_and_aggregate(spark, small_root):
    text = plan(report.headline_series(spark, small_root), "formatted")
    assert "EqualTo(division,overall)" in text


def test_fixed_division_dimension_is_broadcast(spark, small_root):
    text = plan(marts.cpi_yoy_national(spark, small_root))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_area_growth_window_is_partitioned_by_area(spark, small_root):
    text = plan(marts.cpi_yoy_state(spark, small_root))
    assert "Window [lag(cpi_index" in text
    assert "hashpartitioning(state_name" in text


def test_top_k_limits_each_group_before_the_shuffle(spark, small_root):
    text = plan(areas.division_top_states(spark, small_root))
    assert "WindowGroupLimit" in text and "Partial" in text
