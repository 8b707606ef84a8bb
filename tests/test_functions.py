"""Column helpers: rounding, growth, month ordinals, trimming, exact means, correlation."""

from __future__ import annotations

import datetime
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewell.functions.columns import (
    SPACE_SEPARATORS,
    exact_mean_rounded,
    month_ordinal,
    pct_change,
    pearson_r,
    round_half_away,
    strip_space_separators,
)
from pricewell.operators import cleaning
from pricewell.plans import clean


def _round_ref(x: float, decimals: int) -> float:
    scaled = Decimal(repr(x * 10**decimals)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return float(scaled) / 10**decimals


def test_round_half_away_matches_decimal_rounding(spark):
    rnd = random.Random(7)
    values = [1.005, 2.675, -2.675, 0.125, -0.125, 12.345, 0.0, -0.004, 99.995]
    values += [round(rnd.uniform(-50, 50), 4) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert got == [_round_ref(v, 2) for v in values]


def test_pct_change_zero_and_null_base(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (5.0, None), (None, 4.0)], "v double, b double")
    got = [r[0] for r in df.select(pct_change(F.col("v"), F.col("b"))).collect()]
    assert got[0] == pytest.approx(10.0)
    assert got[1:] == [None, None, None]


def test_month_ordinal_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(datetime.date(2024, 1, 31), datetime.date(2024, 2, 1)), (datetime.date(2023, 12, 1), datetime.date(2024, 1, 1))],
        "a date, b date",
    )
    got = [r[0] for r in df.select(month_ordinal(F.col("b")) - month_ordinal(F.col("a"))).collect()]
    assert got == [1, 1]


def test_strip_space_separators(spark):
    cases = {
        " A ": "A",
        "A\u00a0": "A",  # trailing no-break space
        "\u3000B\u00a0": "B",  # ideographic space before, no-break space after
        "A\t": "A\t",  # a tab is not a space separator
        " A\t ": "A\t",
        "   ": "",
        "Inner  Space": "Inner  Space",
        "a": "a",
        "A \n": "A \n",  # the line break is the last character, so nothing trails
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = [r[0] for r in df.select(strip_space_separators(F.col("s"))).collect()]
    assert got == list(cases.values())


def test_space_separator_set_is_the_unicode_category():
    assert {" ", "\u00a0", "\u3000", "\u202f"} <= set(SPACE_SEPARATORS)
    assert "\t" not in SPACE_SEPARATORS and "\n" not in SPACE_SEPARATORS


@pytest.mark.parametrize(
    "prices, expected",
    [
        ([2.01, 2.02, 2.0, 2.02], 2.013),  # exact mean 2.0125
        ([4.16, 4.17, 4.15, 4.17], 4.163),  # exact mean 4.1625
        ([3.07, 3.07, 3.14, 3.21], 3.123),  # exact mean 3.1225
        ([3.19, 3.19, 3.22, 3.25], 3.213),  # exact mean 3.2125
        ([-1.01, -1.02], -1.015),
        ([1.0, None, 2.0], 1.5),
        ([None, None], None),
    ],
)
def test_exact_mean_rounded(spark, prices, expected):
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    got = df.agg(exact_mean_rounded(F.col("p"))).collect()[0][0]
    assert got == expected


def test_exact_mean_does_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    prices = [round(rnd.uniform(1, 5), 2) for _ in range(999)]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    one = df.coalesce(1).agg(exact_mean_rounded(F.col("p"))).collect()[0][0]
    many = df.repartition(7).agg(exact_mean_rounded(F.col("p"))).collect()[0][0]
    exact = (Decimal(sum(round(p * 100) for p in prices)) / Decimal(len(prices)) / 100).quantize(
        Decimal("0.001"), rounding=ROUND_HALF_UP
    )
    assert one == many == float(exact)


def test_pearson_r_against_numpy_and_guards(spark):
    rnd = random.Random(11)
    xs = [rnd.uniform(-5, 5) for _ in range(60)]
    ys = [x * 0.7 + rnd.uniform(-2, 2) for x in xs]
    rows = list(zip(xs, ys)) + [(None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    r = df.agg(pearson_r(F.col("x"), F.col("y"))).collect()[0][0]
    assert r == _round_ref(float(np.corrcoef(xs, ys)[0, 1]), 6)
    swapped = df.agg(pearson_r(F.col("y"), F.col("x"))).collect()[0][0]
    assert swapped == r
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert constant.agg(pearson_r(F.col("x"), F.col("y"))).collect()[0][0] is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert single.agg(pearson_r(F.col("x"), F.col("y"))).collect()[0][0] is None


def test_labels_round_before_formatting(spark):
    from pricewell.functions.formatting import price_label, signed_pct_label

    df = spark.createDataFrame([(0.25,), (-0.04,), (2.95,), (-1.25,), (None,)], "v double")
    pct = [r[0] for r in df.select(signed_pct_label(F.col("v"))).collect()]
    assert pct == ["+0.3%", "+0.0%", "+3.0%", "-1.3%", "n/a"]
    price = [r[0] for r in df.select(price_label(F.col("v"))).collect()]
    assert price == ["RM 0.25", "RM -0.04", "RM 2.95", "RM -1.25", "n/a"]


def test_values_side_by_side_give_the_same_rows_with_fewer_to_shuffle(spark):
    table = [(k, part, float(v)) for k in ("a", "b", None) for part in ("x", "y", "new", None) for v in (3, 1, 2)]
    df = spark.createDataFrame([*table, ("c", "x", 5.0)], "k string, part string, v double")
    packed = cleaning.keep_min_side_by_side(df, ["k"], "part", ["x", "y", "z"], "v")
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted(packed.collect(), key=key) == sorted(cleaning.keep_min_per_key(df, ["k", "part"], "v").collect(), key=key)
    typed = spark.range(1400).selectExpr(
        "date'2020-01-01' as month_date", "concat('area ', id div 14) as state_name",
        "case id % 14 when 0 then 'overall' else lpad(id % 14, 2, '0') end as division_code", "100D + id as cpi_index",
    )
    least = clean.least_cpi_state(typed)
    assert len(least.collect()) == 1400
    keys = least._jdf.queryExecution().executedPlan().toString().split("hashpartitioning(")[1].split("ENSURE")[0]
    assert "state_name" in keys and "division_code" not in keys
