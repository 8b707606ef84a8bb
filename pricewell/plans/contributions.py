"""Headline inflation split into what each spending division contributes.

A division counts by its share of household spending. Shares are revised every
few years and apply until the next revision, so each month takes the newest
weight that is not after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import strict_date, strip_space_separators
from pricewell.operators.cleaning import keep_min_per_key, require_present
from pricewell.operators.timeseries import value_in_force
from pricewell.plans import levels, star
from pricewell.sources import feeds

WEIGHT_LOW, WEIGHT_HIGH = 0.0, 100.0
_KEYS = ["date_key", *levels.SERIES]


def clean_weights_df(raw: DataFrame) -> DataFrame:
    """Plausible weights, one per date, area and division; national ones have no ``state`` column."""
    local = "state" in raw.columns
    kept = require_present(raw, ["date", "weight", *(["state"] if local else [])])
    name = strip_space_separators(F.col("state").cast("string")) if local else F.lit(None).cast("string")
    typed = kept.where(F.col("weight").between(WEIGHT_LOW, WEIGHT_HIGH)).select(
        strict_date(F.col("date")).alias("date_key"),
        name.alias("state_name"),
        F.col("division").cast("string").alias("division_code"),
        F.col("weight").cast("double").alias("weight_pct"),
    )
    return keep_min_per_key(typed, _KEYS, "weight_pct")


def inflation_contributions_df(all_levels: DataFrame, weights: DataFrame) -> DataFrame:
    """Percentage points of yearly inflation from each division.

    The base is dated the same day a year earlier. On a date as yyyymmdd that
    is 10,000 less, which finds nothing for 29 February. All steps use one
    dealing of the rows by area; an area has a bounded number of them.
    """
    weighted = value_in_force(all_levels, weights, levels.SERIES, "date_key", "weight_pct", within=["state_name"])
    day = F.date_format("date_key", "yyyyMMdd").cast("int")
    year_before = Window.orderBy(day).rangeBetween(-10_000, -10_000)
    own = year_before.partitionBy(*levels.SERIES)
    area = year_before.partitionBy("state_name")
    headline = F.when(F.col("division_code") == star.ALL_ITEMS, F.col("cpi_index"))
    based = weighted.withColumn("_before", F.first("cpi_index").over(own)).withColumn("_headline", F.max(headline).over(area))
    change = F.col("weight_pct") * (F.col("cpi_index") - F.col("_before")) / F.col("_headline")
    return based.where((F.col("division_code") != star.ALL_ITEMS) & change.isNotNull()).select(
        F.col("date_key").alias("month_date"), *levels.SERIES, "weight_pct", change.alias("contribution_pp")
    )


def inflation_contributions(spark: SparkSession, root: str) -> DataFrame:
    """What every division adds to yearly inflation, for the nation and every area."""
    weights = clean_weights_df(feeds.state_weights(spark, root)).unionByName(
        clean_weights_df(feeds.national_weights(spark, root))
    )
    return inflation_contributions_df(levels.all_levels(spark, root), weights)


INFLATION_CONTRIBUTIONS_SQL = f"""
WITH levels AS ({levels.ALL_LEVELS_SQL}),
weights AS (
  SELECT CAST(date AS DATE) AS date_key, regexp_replace(state, '^\\p{{Zs}}+|\\p{{Zs}}+\\z', '', 'g') AS state_name,
         division AS division_code, min(weight) AS weight_pct FROM state_weights_feed
  WHERE date IS NOT NULL AND state IS NOT NULL AND weight BETWEEN 0 AND 100 GROUP BY ALL
  UNION ALL
  SELECT CAST(date AS DATE), NULL, division, min(weight) FROM national_weights_feed
  WHERE date IS NOT NULL AND weight BETWEEN 0 AND 100 GROUP BY ALL),
periods AS (
  SELECT *, lead(date_key) OVER (PARTITION BY state_name, division_code ORDER BY date_key) AS until FROM weights)
SELECT l.date_key AS month_date, l.state_name, l.division_code, w.weight_pct,
       w.weight_pct * (l.cpi_index - b.cpi_index) / h.cpi_index AS contribution_pp
FROM levels l
JOIN levels b ON b.state_name IS NOT DISTINCT FROM l.state_name AND b.division_code = l.division_code
     AND strftime(l.date_key, '%Y%m%d')::INT - 10000 = strftime(b.date_key, '%Y%m%d')::INT
JOIN levels h ON h.state_name IS NOT DISTINCT FROM l.state_name AND h.division_code = 'overall' AND h.date_key = b.date_key
JOIN periods w ON w.state_name IS NOT DISTINCT FROM l.state_name AND w.division_code = l.division_code
     AND l.date_key >= w.date_key AND (w.until IS NULL OR l.date_key < w.until)
WHERE l.division_code <> 'overall'
"""
