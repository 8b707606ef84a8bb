"""The index levels that analyses of single series start from.

They are the facts of known divisions with area names instead of surrogate
keys: numbering the areas and looking the names up again would change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.plans import clean, star
from pricewell.sources import feeds

SERIES = ["state_name", "division_code"]


def area_levels(spark: SparkSession, root: str, division: str | None = None, whole_areas: bool = False) -> DataFrame:
    """date_key, state_name, division_code and cpi_index of every area, of one ``division`` or all known ones.

    With ``whole_areas``, all divisions come with each area in one task, so
    that steps on single series need no shuffle of their own.
    """
    if division is None:
        typed = clean.typed_cpi_state(feeds.cpi_state(spark, root))
        known = clean.least_cpi_state(typed.where(star.known_division()), ["state_name"] if whole_areas else [])
    else:
        known = clean.clean_cpi_state(spark, root).where(F.col("division_code") == division)
    return known.withColumnRenamed("month_date", "date_key")


def national_levels(spark: SparkSession, root: str) -> DataFrame:
    """The national levels with the columns of ``area_levels``; ``state_name`` is NULL."""
    facts = star.fact_cpi_national(spark, root)
    return facts.select("date_key", F.lit(None).cast("string").alias("state_name"), "division_code", "cpi_index")


def all_levels(spark: SparkSession, root: str, division: str | None = None) -> DataFrame:
    """National and area levels together, of one ``division`` or all known ones."""
    national = national_levels(spark, root)
    if division is not None:
        national = national.where(F.col("division_code") == division)
    return area_levels(spark, root, division).unionByName(national)


# DuckDB SQL over the raw feeds.
AREA_LEVELS_SQL = f"""
SELECT month_date AS date_key, state_name, division_code, cpi_index
FROM ({clean.CLEAN_CPI_STATE_SQL}) JOIN ({star.DIM_DIVISION_SQL}) USING (division_code)
"""

ALL_LEVELS_SQL = f"""
{AREA_LEVELS_SQL}
UNION ALL SELECT date_key, NULL, division_code, cpi_index FROM ({star.FACT_CPI_NATIONAL_SQL})
"""
