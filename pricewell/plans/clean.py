"""Clean layer: typed, filtered, one row per natural key.

* ``clean_fuel_price``   level rows of the fuel feed, one per date
* ``clean_cpi_national`` plausible national index levels, one per month and division
* ``clean_cpi_state``    plausible area index levels with trimmed names, one per key

Dates are parsed strictly whatever the session's ANSI setting, so a malformed
non-NULL date fails the job instead of vanishing. Duplicates resolve deterministically: the smallest
index level wins for CPI, the smallest (RON95, RON97, diesel) with NULLs last
wins for fuel, so results never depend on row order or batching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions.columns import strict_date, strip_space_separators
from pricewell.operators.cleaning import (
    drop_most_single_rows,
    keep_first_per_key,
    keep_min_per_key,
    keep_min_side_by_side,
    keep_record_type,
    require_present,
)
from pricewell.plans.divisions import DIVISION_CODES
from pricewell.sources import feeds

INDEX_LOW = 10.0
INDEX_HIGH = 500.0
FUEL_COLUMNS = ("ron95_rm", "ron97_rm", "diesel_rm")


def _in_index_range(col: str = "index"):
    return F.col(col).between(F.lit(INDEX_LOW), F.lit(INDEX_HIGH))


def typed_fuel_price(raw: DataFrame, *others: str) -> DataFrame:
    """Filtered and typed fuel level rows before deduplication, after the columns ``others``."""
    kept = keep_record_type(require_present(raw, ["date"]), "series_type", "level")
    return kept.select(
        *others,
        strict_date(F.col("date")).alias("price_date"),
        F.col("ron95").cast("double").alias("ron95_rm"),
        F.col("ron97").cast("double").alias("ron97_rm"),
        F.col("diesel").cast("double").alias("diesel_rm"),
    )


def clean_fuel_price_df(raw: DataFrame) -> DataFrame:
    return keep_first_per_key(typed_fuel_price(raw), ["price_date"], list(FUEL_COLUMNS))


def typed_cpi_national(raw: DataFrame, *others: str) -> DataFrame:
    """Filtered and typed national rows before deduplication, after the columns ``others``."""
    kept = require_present(raw, ["date", "index"]).where(_in_index_range())
    return kept.select(
        *others,
        strict_date(F.col("date")).alias("month_date"),
        F.col("division").cast("string").alias("division_code"),
        F.col("index").cast("double").alias("cpi_index"),
    )


def clean_cpi_national_df(raw: DataFrame) -> DataFrame:
    return keep_min_per_key(typed_cpi_national(raw), ["month_date", "division_code"], "cpi_index")


def typed_cpi_state(raw: DataFrame, *others: str) -> DataFrame:
    """Filtered and typed area rows before deduplication (names trimmed), after the columns ``others``."""
    kept = require_present(raw, ["date", "state", "index"]).where(_in_index_range())
    return kept.select(
        *others,
        strict_date(F.col("date")).alias("month_date"),
        strip_space_separators(F.col("state").cast("string")).alias("state_name"),
        F.col("division").cast("string").alias("division_code"),
        F.col("index").cast("double").alias("cpi_index"),
    )


def clean_cpi_state_df(raw: DataFrame) -> DataFrame:
    return keep_min_per_key(
        typed_cpi_state(raw), ["month_date", "state_name", "division_code"], "cpi_index"
    )


def least_cpi_state(typed: DataFrame, deal_by: Sequence[str] = ()) -> DataFrame:
    """The smallest level of each area key, sorted by month within files; for jobs that need most divisions.

    All divisions of an area's month travel in one row; ``deal_by`` names the
    keys to deal these rows out by, if later steps need them so. A filter on divisions
    works better on ``clean_cpi_state_df``, where it reaches the feed's scan.
    """
    keys = ["month_date", "state_name"]
    return keep_min_side_by_side(
        typed, keys, "division_code", DIVISION_CODES, "cpi_index", sort_by=["month_date"], deal_by=deal_by
    )


def clean_fuel_price(spark: SparkSession, root: str) -> DataFrame:
    """Fuel level rows, typed, one row per date."""
    return clean_fuel_price_df(feeds.fuel_price(spark, root))


def clean_cpi_national(spark: SparkSession, root: str) -> DataFrame:
    """National CPI, plausible levels only, one row per month and division."""
    return clean_cpi_national_df(feeds.cpi_national(spark, root))


def clean_cpi_state(spark: SparkSession, root: str) -> DataFrame:
    """Area CPI with trimmed names, plausible levels only, one row per key."""
    return clean_cpi_state_df(feeds.cpi_state(spark, root))


def state_revision_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Area keys whose plausible rows carry two or more distinct levels.

    These are the revisions cleaning resolves silently by keeping the smallest
    level. Most keys have a single row and go first. Two aggregation levels
    (key and level, then key) keep every step partially aggregated, so re-sent
    rows collapse before any shuffle.
    """
    keys = ["month_date", "state_name", "division_code"]
    repeated = drop_most_single_rows(typed_cpi_state(feeds.cpi_state(spark, root)), keys[:2], keys[2], DIVISION_CODES)
    per_value = repeated.groupBy(*keys, "cpi_index").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_values"),
        F.min("cpi_index").alias("min_index"),
        F.max("cpi_index").alias("max_index"),
    )
    return per_key.where(F.col("n_values") >= 2)


# Oracle SQL over the raw feed tables (DuckDB dialect).
CLEAN_FUEL_PRICE_SQL = """
SELECT price_date, ron95_rm, ron97_rm, diesel_rm FROM (
  SELECT CAST(date AS DATE) AS price_date, ron95 AS ron95_rm, ron97 AS ron97_rm, diesel AS diesel_rm,
         row_number() OVER (PARTITION BY CAST(date AS DATE)
                            ORDER BY ron95 ASC NULLS LAST, ron97 ASC NULLS LAST, diesel ASC NULLS LAST) AS rn
  FROM fuel_price_feed
  WHERE date IS NOT NULL AND (series_type IS NULL OR series_type = 'level')
) WHERE rn = 1
"""

CLEAN_CPI_NATIONAL_SQL = """
SELECT CAST(date AS DATE) AS month_date, division AS division_code, min("index") AS cpi_index
FROM cpi_national_feed
WHERE date IS NOT NULL AND "index" IS NOT NULL AND "index" BETWEEN 10 AND 500
GROUP BY 1, 2
"""

TYPED_CPI_STATE_SQL = r"""
SELECT CAST(date AS DATE) AS month_date,
       regexp_replace(state, '^\p{Zs}+|\p{Zs}+\z', '', 'g') AS state_name,
       division AS division_code, "index" AS cpi_index
FROM cpi_state_feed
WHERE date IS NOT NULL AND state IS NOT NULL AND "index" IS NOT NULL AND "index" BETWEEN 10 AND 500
"""

CLEAN_CPI_STATE_SQL = f"""
SELECT month_date, state_name, division_code, min(cpi_index) AS cpi_index
FROM ({TYPED_CPI_STATE_SQL}) GROUP BY 1, 2, 3
"""

STATE_REVISION_CONFLICTS_SQL = f"""
SELECT month_date, state_name, division_code, count(*) AS n_rows,
       count(DISTINCT cpi_index) AS n_values, min(cpi_index) AS min_index, max(cpi_index) AS max_index
FROM ({TYPED_CPI_STATE_SQL}) GROUP BY 1, 2, 3 HAVING count(DISTINCT cpi_index) >= 2
"""
