"""Every job of the library by name, each a function of (spark, feed_root)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricewell.plans import (
    areas, audit, breaks, clean, conformed, contributions, extracts, forecast, fuel, marts, outliers, pass_through,
    quality, report, revisions, seasonal, snapshot_build, snapshots, star, warehouse,
)
from pricewell.streaming import landing, state_clean

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # clean layer and its audit
    "clean_fuel_price": clean.clean_fuel_price,
    "clean_cpi_national": clean.clean_cpi_national,
    "clean_cpi_state": clean.clean_cpi_state,
    "clean_quarantine": audit.clean_quarantine,
    "state_revision_conflicts": clean.state_revision_conflicts,
    "dq_raw_duplicates": audit.dq_raw_duplicates,
    # star schema
    "dim_date": star.dim_date,
    "dim_division": star.dim_division,
    "dim_state": star.dim_state,
    "fact_cpi_national": star.fact_cpi_national,
    "fact_cpi_state": star.fact_cpi_state,
    "fact_fuel_price": star.fact_fuel_price,
    # marts
    "cpi_yoy_national": marts.cpi_yoy_national,
    "cpi_mom_national": marts.cpi_mom_national,
    "division_momentum_flags": marts.division_momentum_flags,
    "cpi_yoy_state": marts.cpi_yoy_state,
    "cpi_yoy_state_divisions": marts.cpi_yoy_state_divisions,
    "cpi_yoy_calendar": marts.cpi_yoy_calendar,
    "cpi_yoy_state_calendar": marts.cpi_yoy_state_calendar,
    "cpi_yoy_state_divisions_calendar": marts.cpi_yoy_state_divisions_calendar,
    "fuel_monthly": marts.fuel_monthly,
    "transport_vs_fuel": marts.transport_vs_fuel,
    # report and dashboard
    "headline_series": report.headline_series,
    "headline_latest": report.headline_latest,
    "headline_moving_average": report.headline_moving_average,
    "division_latest_ranking": report.division_latest_ranking,
    "state_latest_ranking": report.state_latest_ranking,
    "fuel_price_history": report.fuel_price_history,
    "transport_fuel_pairs": report.transport_fuel_pairs,
    "transport_fuel_correlation": report.transport_fuel_correlation,
    "latest_extremes": report.latest_extremes,
    "fuel_latest_non_null": report.fuel_latest_non_null,
    "findings_summary": report.findings_summary,
    "latest_division_snapshot": report.latest_division_snapshot,
    "fuel_latest_row": report.fuel_latest_row,
    "kpi_values": report.kpi_values,
    "kpi_labels": report.kpi_labels,
    "division_list": report.division_list,
    "division_explorer": report.division_explorer,
    "fuel_prices_long": report.fuel_prices_long,
    # fuel findings
    "price_level_count": fuel.price_level_count,
    "yearly_price_range": fuel.yearly_price_range,
    "price_peak": fuel.price_peak,
    "price_plateau_runs": fuel.price_plateau_runs,
    "fuel_change_reconciliation": fuel.fuel_change_reconciliation,
    "fuel_weekly_changes": fuel.fuel_weekly_changes,
    # area analytics
    "state_explorer": areas.state_explorer,
    "state_inflation_spread": areas.state_inflation_spread,
    "state_rank_history": areas.state_rank_history,
    "state_growth_dispersion": areas.state_growth_dispersion,
    "state_yoy_quantiles_approx": areas.state_yoy_quantiles_approx,
    "state_national_correlation": areas.state_national_correlation,
    "state_division_national_correlation": areas.state_division_national_correlation,
    "state_vs_national_gap": areas.state_vs_national_gap,
    "division_fuel_correlation": areas.division_fuel_correlation,
    "division_top_states": areas.division_top_states,
    "latest_month_coverage": areas.latest_month_coverage,
    "series_gap_report": areas.series_gap_report,
    # single series
    "outlier_review": outliers.outlier_review,
    "inflation_contributions": contributions.inflation_contributions,
    "state_cpi_forecast": forecast.state_cpi_forecast,
    "cpi_seasonal_adjustment": seasonal.cpi_seasonal_adjustment,
    "cpi_trend_breaks": breaks.cpi_trend_breaks,
    "conformed_state_cpi": conformed.conformed_state_cpi,
    "fuel_pass_through": pass_through.fuel_pass_through,
    # data quality
    "dq_min_rows": quality.dq_min_rows,
    "dq_exact_cardinality": quality.dq_exact_cardinality,
    "dq_unmapped_codes": quality.dq_unmapped_codes,
    "dq_unique_keys": quality.dq_unique_keys,
    "dq_index_range": quality.dq_index_range,
    "dq_price_range": quality.dq_price_range,
    "dq_growth_bound": quality.dq_growth_bound,
    "dq_referential_integrity": quality.dq_referential_integrity,
    "dq_month_gaps": quality.dq_month_gaps,
    "dq_freshness": quality.dq_freshness,
    "dq_suite": quality.dq_suite,
    # extracts
    "export_cpi_national": extracts.export_cpi_national,
    "export_cpi_state": extracts.export_cpi_state,
    "export_fuel_prices": extracts.export_fuel_prices,
    "export_transport_vs_fuel": extracts.export_transport_vs_fuel,
    "export_extracts": extracts.export_extracts,
    # deliveries and snapshots
    "snapshot_landing": snapshots.snapshot_landing,
    "snapshot_fallback": snapshots.snapshot_fallback,
    "raw_json_scan": snapshots.raw_json_scan,
    "snapshot_revisions": revisions.snapshot_revisions,
    "figures_as_known": revisions.figures_as_known,
    "streaming_snapshot_landing": landing.streaming_snapshot_landing,
    # warehouse
    "warehouse_build": warehouse.warehouse_build,
    "warehouse_inventory": warehouse.warehouse_inventory,
    "snapshot_warehouse_build": snapshot_build.snapshot_warehouse_build,
    "streaming_state_clean": state_clean.streaming_state_clean,
}
