"""Figures that stand far off the surrounding readings of their own series.

Cleaning only drops impossible levels. A misplaced decimal point or a figure
of another series passes it, and shows only beside its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators.timeseries import rolling_median
from pricewell.plans import clean, levels, star

THRESHOLD = 0.25
SERIES = ["feed", "state_name", "series"]
FUELS = {"ron95": "ron95_rm", "ron97": "ron97_rm", "diesel": "diesel_rm"}


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL reading of the three feeds: feed, state_name, series, date_key and value."""
    prices = star.fact_fuel_price(spark, root).select(
        "date_key",
        F.explode(F.create_map(*[x for fuel, column in FUELS.items() for x in (F.lit(fuel), F.col(column))])).alias("series", "value"),
    )

    def of(feed: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "state_name", F.col("division_code").alias("series"), "date_key", F.col("cpi_index").alias("value"))

    fuel = prices.select(F.lit("fuelprice").alias("feed"), F.lit(None).cast("string").alias("state_name"), "series", "date_key", "value")
    return (
        of("cpi_state", levels.area_levels(spark, root))
        .unionByName(of("cpi_headline", levels.national_levels(spark, root)))
        .unionByName(fuel.where(F.col("value").isNotNull()))
    )


def far_off(value: str = "value", expected: str = "expected", threshold: float = THRESHOLD):
    """Whether a value differs from what was expected by more than ``threshold`` of that."""
    return F.abs(F.col(value) - F.col(expected)) > F.lit(threshold) * F.abs(F.col(expected))


def outlier_review(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Readings more than ``threshold`` off the median of the five readings around them."""
    return rolling_median(readings(spark, root), SERIES, "date_key", "value").where(far_off(threshold=threshold))


def usual_levels(df: DataFrame) -> DataFrame:
    """CPI levels (date_key, state_name, division_code, cpi_index) without those that stand far off."""
    rated = rolling_median(df, levels.SERIES, "date_key", "cpi_index", "_expected")
    return rated.where(~far_off("cpi_index", "_expected")).drop("_expected")


OUTLIER_REVIEW_SQL = f"""
WITH readings AS (
  SELECT 'cpi_state' AS feed, state_name, division_code AS series, date_key, cpi_index AS value FROM ({levels.AREA_LEVELS_SQL})
  UNION ALL SELECT 'cpi_headline', NULL, division_code, date_key, cpi_index FROM ({star.FACT_CPI_NATIONAL_SQL})
  UNION ALL SELECT 'fuelprice', NULL, 'ron95', price_date, ron95_rm FROM ({clean.CLEAN_FUEL_PRICE_SQL}) WHERE ron95_rm IS NOT NULL
  UNION ALL SELECT 'fuelprice', NULL, 'ron97', price_date, ron97_rm FROM ({clean.CLEAN_FUEL_PRICE_SQL}) WHERE ron97_rm IS NOT NULL
  UNION ALL SELECT 'fuelprice', NULL, 'diesel', price_date, diesel_rm FROM ({clean.CLEAN_FUEL_PRICE_SQL}) WHERE diesel_rm IS NOT NULL),
rated AS (
  SELECT *, median(value) OVER (PARTITION BY feed, state_name, series ORDER BY date_key
                                ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS expected FROM readings)
SELECT * FROM rated WHERE abs(value - expected) > {THRESHOLD} * abs(expected)
"""
