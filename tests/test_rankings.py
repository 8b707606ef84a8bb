"""Tie rules of the rankings and extremes, and independence from partition counts."""

from __future__ import annotations

import datetime

from pricewell.plans import areas, marts, report

D = datetime.date(2026, 7, 1)
EARLIER = datetime.date(2026, 6, 1)


def _state_yoy(spark, rows):
    return spark.createDataFrame(rows, "month_date date, state_name string, cpi_index double, yoy_pct double")


def test_state_ranking_breaks_ties_by_name_and_uses_newest_month(spark):
    # Made up for the test: areas with tied growth and one that lags a month.
    yoy = _state_yoy(
        spark,
        [(D, "b", 100.0, 1.0), (D, "a", 100.0, 1.0), (D, "C", 100.0, 0.5), (D, "d", 100.0, None), (EARLIER, "e", 100.0, -9.0)],
    )
    got = [(r.state_name, r.rank_asc) for r in report.state_latest_ranking_df(yoy).orderBy("rank_asc").collect()]
    assert got == [("C", 1), ("a", 2), ("b", 3)]


def test_extremes_tie_rules(spark):
    divisions = spark.createDataFrame(
        [("Food", 2.0), ("Health", 2.0), ("Transport", -1.0), ("Education", -1.0)], "division_name string, yoy_pct double"
    )
    states = spark.createDataFrame([("x", 1.0), ("y", 1.0)], "state_name string, yoy_pct double")
    got = {r.indicator: r.label for r in report.latest_extremes_df(divisions, states).collect()}
    assert got == {
        "hottest_division": "Health",  # ties to the name that sorts last
        "coolest_division": "Education",  # ties to the name that sorts first
        "highest_state": "y",
        "lowest_state": "x",
    }
    empty = spark.createDataFrame([], "state_name string, yoy_pct double")
    assert {r.indicator for r in report.latest_extremes_df(divisions, empty).collect()} == {
        "hottest_division", "coolest_division"
    }


def test_spread_ties_go_to_the_smallest_name(spark):
    yoy = _state_yoy(spark, [(D, "b", 1.0, 3.0), (D, "a", 1.0, 3.0), (D, "d", 1.0, -1.0), (D, "c", 1.0, -1.0)])
    r = areas.state_inflation_spread_df(yoy).collect()[0]
    assert (r.n_states, r.highest_state, r.lowest_state, r.spread_pct) == (4, "a", "c", 4.0)


def test_top_states_keeps_k_per_division(spark):
    rows = [(D, f"s{i}", "01", 100.0, float(i % 3)) for i in range(7)] + [(D, "z", "02", 100.0, 1.0)]
    yoy = spark.createDataFrame(rows, "month_date date, state_name string, division_code string, cpi_index double, yoy_pct double")
    got = [(r.division_code, r.rank, r.state_name) for r in areas.division_top_states_df(yoy, k=3).orderBy("division_code", "rank").collect()]
    assert got == [("01", 1, "s2"), ("01", 2, "s5"), ("01", 3, "s1"), ("02", 1, "z")]


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_root):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append(
                [
                    sorted(map(tuple, marts.cpi_yoy_state(spark, odd_root).collect()), key=str),
                    sorted(map(tuple, report.state_latest_ranking(spark, odd_root).collect()), key=str),
                    sorted(map(tuple, areas.series_gap_report(spark, odd_root).collect()), key=str),
                ]
            )
        assert outs[0] == outs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_global_numbering_of_nothing_is_empty(spark):
    from pyspark.sql import functions as F

    from pricewell.operators.ranking import global_row_number

    empty = spark.createDataFrame([], "state_name string")
    assert global_row_number(empty, [F.col("state_name").asc()], "k").count() == 0
    yoy = _state_yoy(spark, [(D, "a", 100.0, None)])
    assert report.state_latest_ranking_df(yoy).count() == 0
