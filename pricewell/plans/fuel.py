"""Fuel price findings: exact-level counts, yearly ranges, peaks, plateaus,
and a reconciliation of the feed's weekly change rows with the clean levels.

The fuel fact is one series with one row per observation date, so windows
over it are bounded by the number of weeks in the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import round_half_away, strict_date
from pricewell.operators.timeseries import value_runs
from pricewell.plans import clean, star
from pricewell.sources import feeds

FUELS = {"ron95": "ron95_rm", "ron97": "ron97_rm", "diesel": "diesel_rm"}
CHANGE_TOLERANCE = 0.005


def _check_fuel(fuel: str) -> str:
    if fuel not in clean.FUEL_COLUMNS:
        raise ValueError(f"unknown fuel column {fuel!r}; choose from {clean.FUEL_COLUMNS}")
    return fuel


def modal_price(fact_fuel: DataFrame, fuel: str) -> DataFrame:
    """One row: the price observed most often (ties: the lowest price)."""
    counts = fact_fuel.where(F.col(fuel).isNotNull()).groupBy(F.col(fuel).alias("level")).count()
    best = counts.agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("level"))).alias("_b"))
    return best.select(F.col("_b.level").alias("level"))


def price_level_count_df(fact_fuel: DataFrame, fuel: str, level: float | None = None) -> DataFrame:
    """Observations at an exact price over the whole history; NULLs never count.

    Without ``level`` the most frequent price is counted, the signature of an
    administered fixed price.
    """
    _check_fuel(fuel)
    if level is None:
        target = modal_price(fact_fuel, fuel).select("level").scalar()
    else:
        target = F.lit(float(level))
    counted = fact_fuel.agg(F.count(F.when(F.col(fuel) == target, F.lit(1))).cast("long").alias("n"))
    return counted.select(F.lit(fuel).alias("fuel"), target.cast("double").alias("level"), "n")


def yearly_price_range_df(fact_fuel: DataFrame, fuel: str) -> DataFrame:
    _check_fuel(fuel)
    present = fact_fuel.where(F.col(fuel).isNotNull())
    return present.groupBy(F.year("date_key").cast("long").alias("year")).agg(
        F.min(fuel).alias("lo"), F.max(fuel).alias("hi")
    )


def price_peak_df(fact_fuel: DataFrame, fuel: str) -> DataFrame:
    _check_fuel(fuel)
    present = fact_fuel.where(F.col(fuel).isNotNull())
    top = present.orderBy(F.col(fuel).desc(), F.col("date_key").asc()).limit(1)
    return top.select(F.lit(fuel).alias("fuel"), F.col(fuel).alias("peak"), "date_key")


def price_plateau_runs_df(fact_fuel: DataFrame, fuel: str, min_length: int = 4) -> DataFrame:
    _check_fuel(fuel)
    runs = value_runs(fact_fuel, [], "date_key", fuel, min_length)
    return runs.select(
        F.lit(fuel).alias("fuel"), F.col(fuel).alias("price"), "start_date", "end_date", "n_obs"
    )


def level_steps(clean_fuel: DataFrame) -> DataFrame:
    """Per clean date and fuel: the price, the previous clean date's price and the change.

    The change is rounded half away from zero to 2 decimals and is NULL when
    either price is missing or there is no earlier clean date.
    """
    w = Window.orderBy("price_date")
    rows = clean_fuel.select(
        F.col("price_date").alias("date"),
        *[F.struct(F.col(col).alias("price"), F.lag(col).over(w).alias("previous")).alias(name) for name, col in FUELS.items()],
    )
    long = rows.unpivot("date", list(FUELS), "fuel", "_p")
    return long.select(
        "date",
        "fuel",
        F.col("_p.price").alias("price"),
        F.col("_p.previous").alias("previous_price"),
        round_half_away(F.col("_p.price") - F.col("_p.previous"), 2).alias("change"),
    )


def fuel_weekly_changes_df(clean_fuel: DataFrame) -> DataFrame:
    return level_steps(clean_fuel)


def fuel_change_reconciliation_df(raw_fuel: DataFrame, clean_fuel: DataFrame) -> DataFrame:
    """Delivered weekly changes that disagree with consecutive clean levels."""
    changes = raw_fuel.where(
        (F.col("series_type") == F.lit("change_weekly")) & F.col("date").isNotNull()
    ).select(strict_date(F.col("date")).alias("date"), *[F.col(k).alias(k) for k in FUELS])
    delivered = (
        changes.unpivot("date", list(FUELS), "fuel", "delivered_change")
        .where(F.col("delivered_change").isNotNull())
        .distinct()
    )
    level = level_steps(clean_fuel).select("date", "fuel", F.col("change").alias("level_change"))
    joined = delivered.join(level, ["date", "fuel"], "left")
    disagree = F.col("level_change").isNull() | (
        F.abs(F.col("level_change") - F.col("delivered_change")) > F.lit(CHANGE_TOLERANCE)
    )
    return joined.where(disagree).select("date", "fuel", "delivered_change", "level_change")


def price_level_count(spark: SparkSession, root: str) -> DataFrame:
    """Weeks RON95 stood at its most frequent (administered) price."""
    return price_level_count_df(star.fact_fuel_price(spark, root), "ron95_rm")


def yearly_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest RON95 price per calendar year."""
    return yearly_price_range_df(star.fact_fuel_price(spark, root), "ron95_rm")


def price_peak(spark: SparkSession, root: str) -> DataFrame:
    """Highest diesel price and the first date it was reached."""
    return price_peak_df(star.fact_fuel_price(spark, root), "diesel_rm")


def price_plateau_runs(spark: SparkSession, root: str) -> DataFrame:
    """RON95 runs of at least four unchanged consecutive observations."""
    return price_plateau_runs_df(star.fact_fuel_price(spark, root), "ron95_rm")


def fuel_weekly_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per clean observation date and fuel: price, previous price and the change between them."""
    return fuel_weekly_changes_df(clean.clean_fuel_price(spark, root))


def fuel_change_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Delivered weekly changes that disagree with the clean level differences."""
    raw = feeds.fuel_price(spark, root)
    return fuel_change_reconciliation_df(raw, clean.clean_fuel_price_df(raw))


# --- Oracle SQL ------------------------------------------------------------------

PRICE_LEVEL_COUNT_SQL = f"""
WITH f AS ({star.FACT_FUEL_PRICE_SQL}),
     m AS (SELECT ron95_rm AS level FROM f WHERE ron95_rm IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, level ASC LIMIT 1)
SELECT 'ron95_rm' AS fuel, m.level, (SELECT count(*) FROM f WHERE ron95_rm = m.level) AS n FROM m
"""

YEARLY_PRICE_RANGE_SQL = f"""
SELECT CAST(year(date_key) AS BIGINT) AS year, min(ron95_rm) AS lo, max(ron95_rm) AS hi
FROM ({star.FACT_FUEL_PRICE_SQL}) WHERE ron95_rm IS NOT NULL GROUP BY 1
"""

PRICE_PEAK_SQL = f"""
SELECT 'diesel_rm' AS fuel, diesel_rm AS peak, date_key FROM ({star.FACT_FUEL_PRICE_SQL})
WHERE diesel_rm IS NOT NULL ORDER BY diesel_rm DESC, date_key ASC LIMIT 1
"""

PRICE_PLATEAU_RUNS_SQL = f"""
WITH p AS (SELECT date_key, ron95_rm FROM ({star.FACT_FUEL_PRICE_SQL}) WHERE ron95_rm IS NOT NULL),
     c AS (SELECT *, CASE WHEN lag(ron95_rm) OVER (ORDER BY date_key) = ron95_rm THEN 0 ELSE 1 END AS brk FROM p),
     r AS (SELECT *, sum(brk) OVER (ORDER BY date_key ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT 'ron95_rm' AS fuel, min(ron95_rm) AS price, min(date_key) AS start_date, max(date_key) AS end_date,
       count(*) AS n_obs
FROM r GROUP BY run HAVING count(*) >= 4
"""

FUEL_WEEKLY_CHANGES_SQL = f"""
WITH c AS ({clean.CLEAN_FUEL_PRICE_SQL}),
     s AS (SELECT price_date AS date, ron95_rm, ron97_rm, diesel_rm,
                  lag(ron95_rm) OVER (ORDER BY price_date) AS p95,
                  lag(ron97_rm) OVER (ORDER BY price_date) AS p97,
                  lag(diesel_rm) OVER (ORDER BY price_date) AS pd FROM c)
SELECT date, 'ron95' AS fuel, ron95_rm AS price, p95 AS previous_price, round((ron95_rm - p95) * 100) / 100 AS change FROM s
UNION ALL SELECT date, 'ron97', ron97_rm, p97, round((ron97_rm - p97) * 100) / 100 FROM s
UNION ALL SELECT date, 'diesel', diesel_rm, pd, round((diesel_rm - pd) * 100) / 100 FROM s
"""

FUEL_CHANGE_RECONCILIATION_SQL = f"""
WITH ch AS (SELECT DISTINCT * FROM (
        SELECT CAST(date AS DATE) AS date, 'ron95' AS fuel, ron95 AS delivered_change FROM fuel_price_feed
          WHERE series_type = 'change_weekly' AND date IS NOT NULL
        UNION ALL SELECT CAST(date AS DATE), 'ron97', ron97 FROM fuel_price_feed
          WHERE series_type = 'change_weekly' AND date IS NOT NULL
        UNION ALL SELECT CAST(date AS DATE), 'diesel', diesel FROM fuel_price_feed
          WHERE series_type = 'change_weekly' AND date IS NOT NULL) WHERE delivered_change IS NOT NULL),
     c AS ({clean.CLEAN_FUEL_PRICE_SQL}),
     s AS (SELECT price_date AS date,
             round((ron95_rm - lag(ron95_rm) OVER (ORDER BY price_date)) * 100) / 100 AS ron95,
             round((ron97_rm - lag(ron97_rm) OVER (ORDER BY price_date)) * 100) / 100 AS ron97,
             round((diesel_rm - lag(diesel_rm) OVER (ORDER BY price_date)) * 100) / 100 AS diesel FROM c),
     l AS (SELECT date, 'ron95' AS fuel, ron95 AS level_change FROM s
           UNION ALL SELECT date, 'ron97', ron97 FROM s UNION ALL SELECT date, 'diesel', diesel FROM s)
SELECT ch.date, ch.fuel, ch.delivered_change, l.level_change
FROM ch LEFT JOIN l ON l.date = ch.date AND l.fuel = ch.fuel
WHERE l.level_change IS NULL OR abs(l.level_change - ch.delivered_change) > {CHANGE_TOLERANCE}
"""
