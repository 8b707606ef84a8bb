"""Outliers, contributions, forecasts, trend breaks and quartiles on small made-up series."""

from __future__ import annotations

import datetime
import math
import random
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewell.functions.segments import best_divisions
from pricewell.functions.smoothing import forecast
from pricewell.operators.timeseries import calendar_lag_growth, rolling_median, value_in_force
from pricewell.plans import breaks, conformed, contributions, forecast as forecasts, pass_through, quartiles


def month(n: int) -> datetime.date:
    return datetime.date(2010 + n // 12, n % 12 + 1, 1)


def test_rolling_median_counts_readings_not_dates(spark):
    numbers = random.Random(1)
    series = {name: [numbers.randint(10, 99) / 10 for _ in range(n)] for name, n in (("one", 1), ("two", 2), ("six", 6), (None, 30))}
    # Dates with gaps of any length.
    rows = [(name, month(k * k), v) for name, values in series.items() for k, v in enumerate(values)]
    found = rolling_median(spark.createDataFrame(rows, "s string, d date, v double"), ["s"], "d", "v").collect()
    expected = {(name, month(k * k)): median(values[max(0, k - 2) : k + 3]) for name, values in series.items() for k in range(len(values))}
    assert {(r["s"], r["d"]): r["expected"] for r in found} == pytest.approx(expected)


def test_calendar_growth_starts_from_the_earliest_reading_of_a_month(spark):
    rows = [("a", datetime.date(2020, 1, 20), 50.0), ("a", datetime.date(2020, 1, 3), 100.0), ("a", datetime.date(2021, 1, 9), 110.0)]
    for order in (rows, rows[::-1]):
        found = calendar_lag_growth(spark.createDataFrame(order, "s string, d date, v double").coalesce(1), ["s"], "d", "v").collect()
        assert [r["yoy_pct"] for r in found if r["d"].year == 2021] == [10.0]


def test_a_weight_applies_until_the_next_one(spark):
    levels = spark.createDataFrame([("a", month(k), k) for k in range(6)] + [("b", month(9), 1), (None, month(3), 1)], "s string, d date, n int")
    weights = spark.createDataFrame([("a", month(1), 10.0), ("a", month(4), 20.0), ("b", month(10), 5.0), (None, month(0), 7.0)], "s string, d date, w double")
    found = value_in_force(levels, weights, ["s"], "d", "w").collect()
    assert sorted((r["n"], r["w"]) for r in found if r["s"] == "a") == [(0, None), (1, 10.0), (2, 10.0), (3, 10.0), (4, 20.0), (5, 20.0)]
    assert {r["s"]: r["w"] for r in found if r["s"] != "a"} == {"b": None, None: 7.0}


def test_contributions_by_hand(spark):
    """Food rises from 100 to 110 at a weight of 30%, headline stood at 120: 30 * 10 / 120 points."""
    rows = [("x", "01", month(0), 100.0), ("x", "01", month(12), 110.0), ("x", "overall", month(0), 120.0),
            ("x", "02", month(12), 50.0), ("y", "01", month(0), 100.0), ("y", "01", month(12), 110.0)]
    levels = spark.createDataFrame(rows, "state_name string, division_code string, date_key date, cpi_index double")
    weights = spark.createDataFrame(
        [("2010-03-01", " x", "01", 30.0), ("2012-01-01", "x", "01", 99.0), ("2010-01-01", "x", "01", 101.0), ("2010-03-01", "x", "02", 5.0)],
        "date string, state string, division string, weight double",
    )
    found = contributions.inflation_contributions_df(levels, contributions.clean_weights_df(weights)).collect()
    assert [tuple(r) for r in found] == [(month(12), "x", "01", 30.0, pytest.approx(2.5))]


def test_forecasts_follow_growth_and_survive_odd_series():
    steady = 100 * 1.01 ** np.arange(60)
    gaps = np.where(np.arange(60) % 7 == 3, np.nan, steady)
    wrong = np.where(np.arange(60) == 58, 10.0, steady)
    flat = np.full(60, 50.0)
    once = np.where(np.arange(60) == 59, 80.0, np.nan)
    found = forecast(np.stack([steady, gaps, wrong, flat, once]), 12)
    assert found[:3] == pytest.approx(np.tile(100 * 1.01 ** np.arange(60, 72), (3, 1)), rel=1e-6)
    assert found[3] == pytest.approx(50) and found[4] == pytest.approx(80)


def test_backtests_do_not_see_later_levels_and_beat_the_last_level(spark, small_root):
    found = forecasts.state_cpi_forecast(spark, small_root).toPandas()
    keys = ["state_name", "division_code"]
    assert (found.groupby(keys).size() == 24).all() and (found["predicted"] > 0).all()
    tested = found.dropna()
    newest = tested["month_date"].max()
    levels = forecasts.levels.area_levels(spark, small_root).toPandas()
    known = levels[levels["date_key"] < newest.replace(year=newest.year - 1) + datetime.timedelta(days=1)]
    last = known.sort_values("date_key").groupby(keys)["cpi_index"].last().rename("last")
    tested = tested.join(last, on=keys)
    assert (tested["predicted"] - tested["actual"]).abs().median() < (tested["last"] - tested["actual"]).abs().median()
    # The same series with other levels in its last year.
    rng = np.random.default_rng(5)
    rows = [(str(s), [(back, 100.0 + s + (rng.normal() * 30 if late and back < 12 else -back / 5)) for back in range(40)]) for s in range(3) for late in (0, 1)]
    made = spark.createDataFrame(rows, "s string, readings array<struct<back:int,value:double>>")
    pairs: dict = {}
    for r in forecasts.forecast_series(made).collect():
        pairs.setdefault(r["s"], []).append(r["predicted"][:12])
    assert all(a == pytest.approx(b) for a, b in pairs.values())


def _exhaustive(values: list[float], shortest: int) -> list[int]:
    n = len(values)
    spread = np.var(values)
    best = None
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            ends = [*cuts, n]
            starts = [0, *cuts]
            if any(b - a < shortest for a, b in zip(starts, ends)):
                continue
            cost = sum(np.var(values[a:b]) * (b - a) for a, b in zip(starts, ends)) + 2 * math.log(n) * spread * len(ends)
            if best is None or cost < best[0] - 1e-9:
                best = (cost, ends)
    return best[1]


def test_divisions_equal_an_exhaustive_search():
    rng = np.random.default_rng(3)
    series = [rng.normal(size=n) * 0.3 + np.repeat([0, 3, 1, 5], 8)[:n] * (n % 3) for n in range(3, 26)] + [np.zeros(20), np.full(9, 0.1)]
    sizes = np.array([len(s) for s in series])
    values = np.zeros((len(series), sizes.max()))
    for i, s in enumerate(series):
        values[i, : len(s)] = s
    found = best_divisions(values, sizes, 3)
    assert [f.tolist() for f in found] == [_exhaustive(s.tolist(), 3) for s in series]
    assert max(map(len, found)) > 2


def test_a_change_of_pace_is_found(spark):
    growth = [0.1] * 30 + [0.9] * 20 + [0.2] * 25
    wobble = [(k % 3 - 1) / 50 for k in range(75)]
    rows = [("x", [(month(k), g + w) for k, (g, w) in enumerate(zip(growth, wobble))])]
    found = breaks.steady_stretches(spark.createDataFrame(rows, "s string, readings array<struct<month:date,growth:double>>")).collect()
    assert [(r["first_month"], r["last_month"], r["n_months"]) for r in found] == [(month(0), month(29), 30), (month(30), month(49), 20), (month(50), month(74), 25)]
    assert [r["mean_growth_pct"] for r in found] == pytest.approx([0.1, 0.9, 0.2], abs=0.01)


def test_fits_equal_a_known_line_and_refuse_ambiguous_ones():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 4))
    effects, share = pass_through.fit_line(x, 3 + x @ [1, 0.5, 0, -2])
    assert effects == pytest.approx([1, 0.5, 0, -2]) and share == pytest.approx(1)
    assert pass_through.fit_line(np.column_stack([x[:, 0]] * 4), x[:, 1]) is None
    assert pass_through.fit_line(x, np.full(40, 7.0))[1] is None


def test_spellings_of_an_area_become_one(spark):
    names = ["North  Hill", "north hill", "north hill", "\tNORTH HILL ", "Nörth Hill", "b\n", "B", "a b"]
    rows = [(month(0 if name == "north hill" else k), name, None, 10.0 + k) for k, name in enumerate(names)]
    table = spark.createDataFrame(rows, "month_date date, state_name string, division_code string, cpi_index double")
    spellings = conformed.spellings_df(table)
    assert {r["state_name"]: r["area_name"] for r in spellings.collect()} == (
        dict.fromkeys(names[:4], "north hill") | {"Nörth Hill": "Nörth Hill", "b\n": "B", "B": "B", "a b": "a b"}
    )
    found = conformed.conform_areas(table, spellings).collect()
    assert sum(r["n_spellings"] for r in found) == len(rows)
    first = next(r for r in found if r["state_name"] == "north hill" and r["month_date"] == month(0))
    assert (first["cpi_index"], first["n_spellings"]) == (10.0, 3)


def test_quartiles_of_batches_in_any_order(spark, scratch):
    """Made-up deliveries; a batch that comes again changes nothing."""
    numbers = random.Random(6)
    values = [round(numbers.lognormvariate(4.6, 0.3), 1) for _ in range(9000)]
    rows = spark.createDataFrame([("2020-01-01", "a", None, v) for v in values] + [("2020-02-01", "a", "01", 5.0)], "date string, state string, division string, index double")
    batches = rows.randomSplit([1.0, 3.0, 0.2], seed=1)
    plausible = sorted(v for v in values if 10 <= v <= 500)
    for order in ((0, 1, 2), (2, 1, 1, 0, 2)):
        path = f"{scratch}/quartiles-{len(order)}"
        for k in order:
            quartiles.add_batch(spark, path, str(k), batches[k])
        (row,) = quartiles.level_quartiles(spark, path).collect()
        assert row["n_readings"] == len(plausible) and row["division_code"] is None
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            ranks = [k for k, v in enumerate(plausible, 1) if v == row[name]]
            assert min(abs(rank - math.ceil(q * len(plausible))) for rank in ranks) <= math.ceil(0.01 * len(plausible))
    assert quartiles.level_quartiles(spark, f"{scratch}/nothing").count() == 0


def test_a_batch_of_many_months_is_summarised_without_sorting_its_readings(spark, scratch):
    setting = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"

    @F.udf("double")
    def groups_in_memory(_):
        from pyspark import TaskContext

        return min(500.0, float(TaskContext.get().getLocalProperty(setting) or 128))

    # Made up for the test: 300 months whose only level is the number of groups a task holds before it sorts, up to 500.
    months = spark.range(300).select(F.expr("string(add_months(date'2000-01-01', int(id)))").alias("date"), F.lit("A").alias("state"))
    before = spark.conf.get(setting)
    path = f"{scratch}/many-months"
    quartiles.add_batch(spark, path, "0", months.select("*", F.lit("01").alias("division"), groups_in_memory("date").alias("index")))
    rows = quartiles.level_quartiles(spark, path).collect()
    assert len(rows) == 300 and all(r.p50 > 300 for r in rows)
    assert spark.conf.get(setting) == before
