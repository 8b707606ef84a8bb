"""Seasonal adjustment: every series without the pattern that comes back each year.

The trend of a month is the mean of the twelve months around it. What a
calendar month usually is above or below the trend is its seasonal factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import month_ordinal
from pricewell.plans import levels

HALF_YEAR = 6


def seasonal_adjustment(df: DataFrame, keys: list[str], date_col: str, value: str) -> DataFrame:
    """``df`` with ``seasonal_factor`` and ``adjusted_index``, given one row per series and month.

    A trend needs all thirteen months around it; its two ends count half. The
    raw factor of a calendar month is the median of value over trend. Factors
    are divided by their mean; both columns are NULL where a calendar month has none.
    """
    calendar = month_ordinal(F.col(date_col))
    # Dealt out by series once; all windows below then need no more than a sort.
    rows = df.repartition(*keys)
    series = Window.partitionBy(*keys)
    months = series.orderBy(calendar)
    inner = months.rangeBetween(1 - HALF_YEAR, HALF_YEAR - 1)
    ends = [F.first(value).over(months.rangeBetween(k, k)) for k in (-HALF_YEAR, HALF_YEAR)]
    trend = F.when(
        F.count(value).over(inner) == 2 * HALF_YEAR - 1, (F.sum(value).over(inner) + ends[0] / 2 + ends[1] / 2) / (2 * HALF_YEAR)
    )
    same_month = Window.partitionBy(*keys, "_month")
    raw = (
        rows.withColumn("_ratio", F.col(value) / trend)
        .withColumn("_month", F.month(date_col))
        .withColumn("_raw", F.median("_ratio").over(same_month))
        .withColumn("_once", F.when(F.row_number().over(same_month.orderBy(date_col)) == 1, F.col("_raw")))
    )
    factor = F.when(F.count("_once").over(series) == 12, F.col("_raw") / (F.sum("_once").over(series) / 12))
    return (
        raw.withColumn("seasonal_factor", factor)
        .withColumn("adjusted_index", F.col(value) / F.col("seasonal_factor"))
        .drop("_ratio", "_month", "_raw", "_once")
    )


def cpi_seasonal_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """National and area levels beside their seasonal factors and adjusted levels."""
    # Of several readings in one month the earliest counts, under its own date.
    dated = F.min(F.struct("date_key", "cpi_index")).alias("reading")
    monthly = levels.all_levels(spark, root).groupBy(*levels.SERIES, month_ordinal(F.col("date_key")).alias("_m")).agg(dated)
    rows = monthly.select(F.col("reading.date_key").alias("month_date"), *levels.SERIES, F.col("reading.cpi_index").alias("cpi_index"))
    return seasonal_adjustment(rows, levels.SERIES, "month_date", "cpi_index")


CPI_SEASONAL_ADJUSTMENT_SQL = f"""
WITH levels AS (
  SELECT state_name, division_code, year(date_key) * 12 + month(date_key) AS m, min(date_key) AS month_date,
         arg_min(cpi_index, date_key) AS cpi_index FROM ({levels.ALL_LEVELS_SQL}) GROUP BY ALL),
trends AS (
  SELECT *, sum(cpi_index) OVER inner_months AS s, count(*) OVER inner_months AS n,
         sum(cpi_index) OVER before_ AS a, sum(cpi_index) OVER after_ AS b FROM levels
  WINDOW inner_months AS (PARTITION BY state_name, division_code ORDER BY m RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING),
         before_ AS (PARTITION BY state_name, division_code ORDER BY m RANGE BETWEEN 6 PRECEDING AND 6 PRECEDING),
         after_ AS (PARTITION BY state_name, division_code ORDER BY m RANGE BETWEEN 6 FOLLOWING AND 6 FOLLOWING)),
raw AS (
  SELECT state_name, division_code, month(month_date) AS c, median(cpi_index / ((s + a / 2 + b / 2) / 12)) AS f
  FROM trends WHERE n = 11 AND a IS NOT NULL AND b IS NOT NULL GROUP BY ALL),
means AS (SELECT state_name, division_code, avg(f) AS mean FROM raw GROUP BY ALL HAVING count(*) = 12)
SELECT l.month_date, l.state_name, l.division_code, l.cpi_index, f / mean AS seasonal_factor, l.cpi_index / (f / mean) AS adjusted_index
FROM levels l
LEFT JOIN means ON means.state_name IS NOT DISTINCT FROM l.state_name AND means.division_code = l.division_code
LEFT JOIN raw ON raw.state_name IS NOT DISTINCT FROM l.state_name AND raw.division_code = l.division_code
     AND raw.c = month(l.month_date) AND mean IS NOT NULL
"""
