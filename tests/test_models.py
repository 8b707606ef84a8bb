"""Clean layer, star schema and growth marts on small made-up feeds with odd rows."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from pricewell.operators.ranking import global_row_number
from pricewell.operators.timeseries import series_breaks, value_runs
from pricewell.plans import audit, clean, marts, star

NATIONAL = "date string, division string, index double"
STATE = "date string, state string, division string, index double"
FUEL = "date string, series_type string, ron95 double, ron97 double, diesel double"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_fuel_keeps_level_and_untyped_rows(spark):
    raw = spark.createDataFrame(
        [
            ("2024-01-04", "level", 2.05, 3.1, 2.15),
            ("2024-01-04", "change_weekly", 0.0, 0.02, 0.0),
            ("2024-01-11", None, 2.05, None, 2.1),  # a missing type counts as a level row
            ("2024-01-18", "Level", 2.0, 3.0, 2.0),  # another case is another type
            (None, "level", 1.0, 1.0, 1.0),
            ("2024-01-25", "level", None, None, None),  # all prices missing: kept
            ("2024-02-01", "level", 2.06, 3.2, 2.2),
            ("2024-02-01", "level", 2.06, None, 2.1),  # NULLs sort last, so 3.2 wins
            ("2024-02-01", "level", 2.06, 3.2, 2.2),  # exact repeat
        ],
        FUEL,
    )
    got = rows(clean.clean_fuel_price_df(raw), "price_date")
    assert got == [
        (datetime.date(2024, 1, 4), 2.05, 3.1, 2.15),
        (datetime.date(2024, 1, 11), 2.05, None, 2.1),
        (datetime.date(2024, 1, 25), None, None, None),
        (datetime.date(2024, 2, 1), 2.06, 3.2, 2.2),
    ]


def test_national_range_filter_and_smallest_level(spark):
    raw = spark.createDataFrame(
        [
            ("2024-01-01", "01", 9.99),
            ("2024-02-01", "01", 10.0),
            ("2024-03-01", "01", 500.0),
            ("2024-04-01", "01", 500.01),
            ("2024-05-01", "01", 102.0),
            ("2024-05-01", "01", 101.0),
            ("2024-06-01", "01", 5.0),  # out of range: never wins
            ("2024-06-01", "01", 102.0),
            ("2024-07-01", None, 100.0),  # a NULL division is its own key
            ("2024-07-01", "99", 100.0),
            (None, "01", 100.0),
            ("2024-08-01", "01", None),
        ],
        NATIONAL,
    )
    got = rows(clean.clean_cpi_national_df(raw), "month_date", F.col("division_code").asc_nulls_first())
    d = datetime.date
    assert got == [
        (d(2024, 2, 1), "01", 10.0),
        (d(2024, 3, 1), "01", 500.0),
        (d(2024, 5, 1), "01", 101.0),
        (d(2024, 6, 1), "01", 102.0),
        (d(2024, 7, 1), None, 100.0),
        (d(2024, 7, 1), "99", 100.0),
    ]
    fact = star.fact_cpi_national_df(clean.clean_cpi_national_df(raw))
    assert fact.where(F.col("division_code").isNull() | (F.col("division_code") == "99")).count() == 0


def test_state_trims_before_keying(spark):
    raw = spark.createDataFrame(
        [
            ("2024-01-01", "A", "overall", 101.0),
            ("2024-01-01", " A ", "overall", 100.5),  # same area after trimming
            ("2024-01-01", "A ", "overall", 100.7),
            ("2024-01-01", "A\t", "overall", 100.0),  # tab kept: another area
            ("2024-01-01", "a", "overall", 99.0),  # case kept: another area
            ("2024-01-01", None, "overall", 99.0),
            ("2024-01-01", "B", "OVERALL", 99.0),
        ],
        STATE,
    )
    got = rows(clean.clean_cpi_state_df(raw), "state_name", "division_code")
    assert got == [
        (datetime.date(2024, 1, 1), "A", "overall", 100.5),
        (datetime.date(2024, 1, 1), "A\t", "overall", 100.0),
        (datetime.date(2024, 1, 1), "B", "OVERALL", 99.0),
        (datetime.date(2024, 1, 1), "a", "overall", 99.0),
    ]
    dim = rows(star.dim_state_df(clean.clean_cpi_state_df(raw)), "state_key")
    assert dim == [(1, "A"), (2, "A\t"), (3, "B"), (4, "a")]  # code-point order
    fact = star.fact_cpi_state_df(clean.clean_cpi_state_df(raw), star.dim_state_df(clean.clean_cpi_state_df(raw)))
    assert sorted(r.state_key for r in fact.collect()) == [1, 2, 4]  # 'OVERALL' is not a division


def test_invalid_date_fails_the_job(spark):
    raw = spark.createDataFrame([("2024-13-45", "01", 100.0)], NATIONAL)
    with pytest.raises(Exception, match="invalid date"):
        clean.clean_cpi_national_df(raw).collect()
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="invalid date"):
            clean.clean_cpi_national_df(raw).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_clean_results_do_not_depend_on_row_order(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/cpi_state_feed.parquet")
    shuffled = raw.orderBy(F.rand(5)).repartition(5)
    a = clean.clean_cpi_state_df(raw)
    b = clean.clean_cpi_state_df(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_accounts_for_every_row(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/cpi_national_feed.parquet")
    rules = {r.feed: r for r in audit._rules()}["cpi_headline"]
    dropped = audit.dropped_rows(raw, rules)
    kept = clean.clean_cpi_national_df(raw)
    assert dropped.count() + kept.count() == raw.count()
    # The dropped rows are raw rows, unchanged: together with one row per key they rebuild the feed.
    assert dropped.drop("feed", "reason").exceptAll(raw).count() == 0


def test_expand_copies_spreads_large_counts(spark):
    df = spark.createDataFrame([("x", 250_003), ("y", 1), ("z", 0)], "k string, n long")
    out = audit.expand_copies(df, "n", chunk=10_000)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"x": 250_003, "y": 1}


def _monthly(spark, months, value=100.0, step=1.0, division="07"):
    data = [(datetime.date(2020 + (m - 1) // 12, (m - 1) % 12 + 1, 1), division, value + i * step) for i, m in enumerate(months)]
    return spark.createDataFrame(data, "date_key date, division_code string, cpi_index double")


def test_row_lag_counts_rows_and_calendar_lag_counts_months(spark):
    months = [m for m in range(1, 27) if m != 5]  # May 2020 is missing
    fact = _monthly(spark, months)
    by_rows = {r.month_date: r.yoy_pct for r in marts.cpi_yoy_national_df(fact, star.dim_division_df(spark)).collect()}
    by_months = {r.month_date: r.yoy_pct for r in marts.cpi_yoy_calendar_df(fact).collect()}
    jan21 = datetime.date(2021, 1, 1)
    # Row lag: the 13th row is Feb 2021 (Jan 2020 base); calendar lag: Jan 2021 vs Jan 2020.
    assert by_rows[jan21] is None
    assert by_months[jan21] == round(100 * ((100.0 + 11) / 100.0 - 1), 2)
    assert by_months[datetime.date(2021, 5, 1)] is None  # no May 2020 base
    assert sum(v is None for v in by_rows.values()) == 12


def test_short_series_and_zero_base(spark):
    fact = _monthly(spark, range(1, 13))
    out = marts.cpi_yoy_national_df(fact, star.dim_division_df(spark)).collect()
    assert len(out) == 12 and all(r.yoy_pct is None for r in out)
    zero = spark.createDataFrame(
        [(datetime.date(2020, 1, 1), 0.0)] + [(datetime.date(2020, m, 1), 2.0) for m in range(2, 13)]
        + [(datetime.date(2021, 1, 1), 2.5)],
        "month_date date, ron97_rm double",
    ).withColumn("transport_cpi_yoy_pct", F.lit(1.0)).withColumn("ron95_rm", F.lit(2.0))
    tvf = marts.transport_vs_fuel_df(
        zero.select("month_date", F.lit("07").alias("division_code"), F.col("transport_cpi_yoy_pct").alias("yoy_pct")),
        zero.select("month_date", "ron95_rm", "ron97_rm", F.lit(1.0).alias("diesel_rm")),
    )
    assert [r.ron97_yoy_pct for r in tvf.orderBy("month_date").collect()][-1] is None


def test_series_breaks_counts_breaks_and_missing_months(spark):
    df = spark.createDataFrame(
        [(d, "overall") for d in [datetime.date(2024, 1, 1), datetime.date(2024, 2, 1), datetime.date(2024, 5, 1)]],
        "date_key date, division_code string",
    )
    r = series_breaks(df, ["division_code"], "date_key").collect()[0]
    assert (r.n_rows, r.n_breaks, r.n_missing_months) == (3, 1, 2)


def test_value_runs_skip_nulls(spark):
    prices = [2.05, 2.05, None, 2.05, 2.1, 2.05, 2.05]
    df = spark.createDataFrame(
        [(datetime.date(2024, 1, 1) + datetime.timedelta(days=7 * i), p) for i, p in enumerate(prices)],
        "date_key date, ron95_rm double",
    )
    runs = sorted((r.ron95_rm, r.n_obs) for r in value_runs(df, [], "date_key", "ron95_rm", 2).collect())
    assert runs == [(2.05, 2), (2.05, 3)]


def test_global_row_number_matches_sorting(spark):
    rnd = random.Random(1)
    names = list({"".join(rnd.choice("abcXYZ é") for _ in range(rnd.randint(1, 6))) for _ in range(3000)})
    df = spark.createDataFrame([(n,) for n in names], "state_name string").repartition(6)
    numbered = global_row_number(df, [F.col("state_name").asc()], "k", num_partitions=5)
    got = sorted((r.k, r.state_name) for r in numbered.collect())
    expected = list(enumerate(sorted(names, key=lambda s: s.encode("utf-8")), start=1))
    assert got == expected


def test_row_lag_equals_calendar_lag_on_gap_free_series(spark, small_root):
    from pricewell.plans import areas

    fact = star.fact_cpi_national_df(clean.clean_cpi_national_df(spark.read.parquet(f"{small_root}/cpi_national_feed.parquet")))
    gaps = areas.series_gap_report_df(fact, spark.createDataFrame([], "month_date date, state_name string, division_code string, cpi_index double"))
    broken = [r.division_code for r in gaps.collect()]
    rows_based = marts.cpi_yoy_national_df(fact, star.dim_division_df(spark)).drop("division_name")
    calendar = marts.cpi_yoy_calendar_df(fact)
    gap_free = rows_based.where(~F.col("division_code").isin(broken))
    assert gap_free.count() > 0
    assert gap_free.exceptAll(calendar.where(~F.col("division_code").isin(broken))).count() == 0


def test_cleaning_is_idempotent(spark, odd_root):
    cleaned = clean.clean_cpi_state_df(spark.read.parquet(f"{odd_root}/cpi_state_feed.parquet"))
    as_raw = cleaned.select(
        F.col("month_date").cast("string").alias("date"),
        F.col("state_name").alias("state"),
        F.col("division_code").alias("division"),
        F.col("cpi_index").alias("index"),
    )
    again = clean.clean_cpi_state_df(as_raw)
    assert cleaned.exceptAll(again).count() == 0 and again.exceptAll(cleaned).count() == 0


def test_grouped_numbering_matches_sorting_per_group(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["m1", "m2", "m3", None]), f"n{i:04d}", rnd.randint(0, 40)) for i in range(2500)]
    df = spark.createDataFrame(rows, "g string, name string, v int").repartition(5)
    out = global_row_number(df, [F.col("v").asc(), F.col("name").asc()], "k", num_partitions=7, group=["g"])
    got = sorted((r.g or "", r.k, r.name) for r in out.collect())
    expected = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        expected += [(g or "", i, r[1]) for i, r in enumerate(members, start=1)]
    assert got == sorted(expected)
