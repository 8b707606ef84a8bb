"""One name per area: spellings that differ only in case or white space become one series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.plans import clean
from pricewell.sources import feeds
from pricewell.sources.storage import output_dir, source_tag, write_table

#: White space of every kind: tabs, line breaks and no-break spaces too.
_WHITE_SPACE = r"(?U)\s+"


def folded_name(name: Column) -> Column:
    """What all spellings of one area have in common: lower case, and single spaces only between words."""
    return F.lower(F.btrim(F.regexp_replace(name, _WHITE_SPACE, " ")))


def spellings_df(names: DataFrame) -> DataFrame:
    """state_name, area_name and n_rows for every spelling in ``names``, a row for each of its rows.

    The area's name is its most frequent spelling; ties go to the first in
    code-point order.
    """
    counted = names.groupBy("state_name").agg(F.count(F.lit(1)).alias("n_rows"))
    folded = counted.withColumn("_area", folded_name(F.col("state_name")))
    usual = F.min(F.struct((-F.col("n_rows")).alias("_less"), "state_name"))
    chosen = folded.groupBy("_area").agg(usual.alias("_usual")).select("_area", F.col("_usual.state_name").alias("area_name"))
    return folded.join(chosen, "_area").select("state_name", "area_name", "n_rows")


def conform_areas(clean_state: DataFrame, spellings: DataFrame) -> DataFrame:
    """The clean area table under the names of ``spellings``; the smallest level of each key stays."""
    named = clean_state.join(spellings.select("state_name", "area_name"), "state_name")
    return named.groupBy("month_date", F.col("area_name").alias("state_name"), "division_code").agg(
        F.min("cpi_index").alias("cpi_index"), F.count(F.lit(1)).alias("n_spellings")
    )


def spellings_path(spark: SparkSession, root: str) -> str:
    """Where the names chosen for the areas below ``root`` are stored."""
    return output_dir(spark, "area_spellings", source_tag(root))


def conformed_state_cpi(spark: SparkSession, root: str) -> DataFrame:
    """Area CPI with one name per area; the names chosen are stored as a table of their own."""
    cleaned, path = clean.least_cpi_state(clean.typed_cpi_state(feeds.cpi_state(spark, root))), spellings_path(spark, root)
    write_table(spellings_df(cleaned), path)
    return conform_areas(cleaned, spark.read.parquet(path))


CONFORMED_STATE_CPI_SQL = f"""
WITH cleaned AS ({clean.CLEAN_CPI_STATE_SQL}),
names AS (
  SELECT state_name, count(*) AS n,
         lower(trim(regexp_replace(state_name, '[\\s\\x0b\\x85\\p{{Z}}]+', ' ', 'g'))) AS area FROM cleaned GROUP BY state_name),
chosen AS (SELECT area, first(state_name ORDER BY n DESC, state_name) AS area_name FROM names GROUP BY area)
SELECT month_date, area_name AS state_name, division_code, min(cpi_index) AS cpi_index, count(*) AS n_spellings
FROM cleaned JOIN names USING (state_name) JOIN chosen USING (area) GROUP BY ALL
"""
