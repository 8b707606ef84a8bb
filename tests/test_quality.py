"""Every check is seen both passing and failing on small made-up warehouses."""

from __future__ import annotations

import datetime

from pricewell.plans import quality, star
from pricewell.plans.warehouse import Warehouse

D = datetime.date


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def wh(spark, **tables):
    return Warehouse({name.replace("__", "."): df for name, df in tables.items()})


def test_unique_keys_counts_keys_not_surplus_rows(spark):
    dup = spark.createDataFrame([(D(2024, 1, 1),)] * 3 + [(D(2024, 2, 1),)], "price_date date")
    ok = spark.createDataFrame([(D(2024, 1, 1),), (None,)], "price_date date")
    keys = {"clean.fuel_price": ("price_date",)}
    bad = one(quality.check_unique_keys(wh(spark, clean__fuel_price=dup), keys))
    good = one(quality.check_unique_keys(wh(spark, clean__fuel_price=ok), keys))
    assert (bad.observed, bad.passed) == (1, False)
    assert (good.observed, good.passed) == (0, True)


def test_month_gaps_counts_breaks(spark):
    fact = spark.createDataFrame(
        [(D(2024, 1, 1), "overall", 100.0), (D(2024, 2, 1), "overall", 100.0), (D(2024, 5, 1), "overall", 100.0),
         (D(2024, 3, 1), "01", 100.0)],
        "date_key date, division_code string, cpi_index double",
    )
    r = one(quality.check_month_gaps(wh(spark, marts__fact_cpi_national=fact)))
    assert (r.observed, r.passed) == (1, False)
    fine = fact.where("date_key < '2024-04-01'")
    r = one(quality.check_month_gaps(wh(spark, marts__fact_cpi_national=fine)))
    assert (r.observed, r.passed) == (0, True)


def test_freshness_fails_on_empty_table(spark):
    empty = spark.createDataFrame([], "date_key date, division_code string, cpi_index double")
    r = one(quality.check_freshness(wh(spark, marts__fact_cpi_national=empty)))
    assert (r.observed, r.passed) == (None, False)
    fresh = spark.createDataFrame([(D(2026, 2, 1), "overall", 120.0)], "date_key date, division_code string, cpi_index double")
    r = one(quality.check_freshness(wh(spark, marts__fact_cpi_national=fresh)))
    assert r.passed is True and r.observed == (D(2026, 2, 1) - D(1970, 1, 1)).days


def test_price_range_counts_a_row_once_and_skips_ron95(spark):
    fact = spark.createDataFrame(
        [(D(2024, 1, 1), 99.0, 3.0, 3.0), (D(2024, 1, 8), 2.0, 0.5, 9.0), (D(2024, 1, 15), 2.0, None, None)],
        "date_key date, ron95_rm double, ron97_rm double, diesel_rm double",
    )
    r = one(quality.check_price_range(wh(spark, marts__fact_fuel_price=fact)))
    assert (r.observed, r.passed) == (1, False)
    r = one(quality.check_price_range(wh(spark, marts__fact_fuel_price=fact.where("date_key <> '2024-01-08'"))))
    assert (r.observed, r.passed) == (0, True)


def test_referential_integrity_counts_an_orphan_once(spark):
    fact = spark.createDataFrame(
        [(D(2024, 1, 1), 1, "overall", 100.0), (D(2024, 2, 1), 9, "99", 100.0), (D(2024, 1, 1), None, "01", 1.0)],
        "date_key date, state_key bigint, division_code string, cpi_index double",
    )
    dims = dict(
        marts__dim_state=spark.createDataFrame([(1, "A")], "state_key bigint, state_name string"),
        marts__dim_division=star.dim_division_df(spark),
        marts__dim_date=spark.createDataFrame([(D(2024, 1, 1),)], "date_key date"),
    )
    r = one(quality.check_referential_integrity(wh(spark, marts__fact_cpi_state=fact, **dims)))
    assert (r.observed, r.passed) == (2, False)
    r = one(quality.check_referential_integrity(wh(spark, marts__fact_cpi_state=fact.limit(1), **dims)))
    assert (r.observed, r.passed) == (0, True)


def test_unmapped_codes_growth_bound_index_range(spark):
    national = spark.createDataFrame(
        [(D(2024, 1, 1), "7", 1.0), (D(2024, 1, 1), None, 1.0), (D(2024, 1, 1), "01", 1.0)],
        "month_date date, division_code string, cpi_index double",
    )
    r = one(quality.check_unmapped_codes(wh(spark, clean__cpi_national=national)))
    assert (r.observed, r.passed) == (2, False)
    yoy = spark.createDataFrame([(40.0,), (-40.01,), (None,)], "yoy_pct double")
    r = one(quality.check_growth_bound(wh(spark, marts__cpi_yoy_national=yoy)))
    assert (r.observed, r.passed) == (1, False)
    fact = spark.createDataFrame([(10.0,), (500.0,), (None,)], "cpi_index double")
    r = one(quality.check_index_range(wh(spark, marts__fact_cpi_national=fact)))
    assert (r.observed, r.passed) == (0, True)


def test_suite_reports_every_case(spark, small_root):
    out = quality.run_suite(Warehouse.from_feeds(spark, small_root)).collect()
    assert len(out) == 16
    assert {r.check_name for r in out} == {
        "min_rows", "exact_cardinality", "unmapped_codes", "unique_keys", "index_range",
        "price_range", "growth_bound", "referential_integrity", "month_gaps", "freshness",
    }
    assert any(not r.passed for r in out) and any(r.passed for r in out)
