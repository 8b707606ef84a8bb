"""Star schema: date, division and area dimensions; national, area and fuel facts.

Facts keep only rows of known divisions. The division dimension is a fixed
list of fourteen codes, so membership is a literal ``IN`` predicate that
Catalyst pushes through the deduplicating aggregate into the Parquet scan.
Area surrogate keys are dense and follow the code-point order of the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.operators.ranking import global_row_number
from pricewell.plans import clean
from pricewell.plans.divisions import DIVISION_CODES, DIVISIONS
from pricewell.sources import feeds

ALL_ITEMS = "overall"

DIM_DIVISION_SCHEMA = T.StructType(
    [
        T.StructField("division_code", T.StringType(), False),
        T.StructField("division_name", T.StringType(), False),
    ]
)


def known_division(col: str = "division_code"):
    return F.col(col).isin(DIVISION_CODES)


def dim_division_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DIVISIONS, DIM_DIVISION_SCHEMA)


def dim_date_df(fuel: DataFrame, national: DataFrame, state: DataFrame) -> DataFrame:
    """Distinct observed dates with calendar attributes; not a continuous calendar."""
    dates = (
        national.select(F.col("month_date").alias("date_key"))
        .distinct()
        .union(state.select(F.col("month_date").alias("date_key")).distinct())
        .union(fuel.select(F.col("price_date").alias("date_key")).distinct())
        .distinct()
    )
    return dates.select(
        "date_key",
        F.year("date_key").cast("long").alias("year"),
        F.month("date_key").cast("long").alias("month"),
        F.date_format("date_key", "MMM yyyy").alias("month_label"),
        F.concat(F.lit("Q"), F.quarter("date_key").cast("string")).alias("quarter"),
    )


def dim_state_df(state_names: DataFrame) -> DataFrame:
    """Dense keys 1..n over distinct area names in code-point order."""
    names = state_names.select("state_name").distinct()
    numbered = global_row_number(names, [F.col("state_name").asc()], "state_key")
    return numbered.select("state_key", "state_name")


def fact_cpi_national_df(clean_national: DataFrame) -> DataFrame:
    return clean_national.where(known_division()).select(
        F.col("month_date").alias("date_key"), "division_code", "cpi_index"
    )


def fact_cpi_state_df(clean_state: DataFrame, dim_state: DataFrame) -> DataFrame:
    known = clean_state.where(known_division())
    # dim_state grows with the number of areas, so no broadcast is forced:
    # adaptive execution broadcasts it when its measured size is small and
    # otherwise keeps a shuffle join, splitting a skewed area if needed.
    joined = known.join(dim_state, "state_name", "inner")
    return joined.select(
        F.col("month_date").alias("date_key"), "state_key", "division_code", "cpi_index"
    )


def fact_fuel_price_df(clean_fuel: DataFrame) -> DataFrame:
    return clean_fuel.select(F.col("price_date").alias("date_key"), *clean.FUEL_COLUMNS)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Every date seen in the clean tables, with year, month, label and quarter.

    Deduplication keeps every key's date, so the rows before it tell the same dates.
    """
    return dim_date_df(
        clean.typed_fuel_price(feeds.fuel_price(spark, root)),
        clean.typed_cpi_national(feeds.cpi_national(spark, root)),
        clean.typed_cpi_state(feeds.cpi_state(spark, root)),
    )


def dim_division(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen division codes and names (fixed; ``root`` is not read)."""
    return dim_division_df(spark)


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clean area names numbered densely in name order."""
    typed = clean.typed_cpi_state(feeds.cpi_state(spark, root))
    # The date is looked at too, so that an invalid one fails here as in the clean table.
    return dim_state_df(typed.where(F.col("month_date").isNotNull()))


def fact_cpi_national(spark: SparkSession, root: str) -> DataFrame:
    """Clean national rows of known divisions."""
    return fact_cpi_national_df(clean.clean_cpi_national(spark, root))


def fact_cpi_state(spark: SparkSession, root: str) -> DataFrame:
    """Clean area rows of known divisions, names replaced by surrogate keys."""
    raw = feeds.cpi_state(spark, root)
    return fact_cpi_state_df(clean.clean_cpi_state_df(raw), dim_state_df(clean.typed_cpi_state(raw)))


def fact_fuel_price(spark: SparkSession, root: str) -> DataFrame:
    """Clean fuel rows keyed by date."""
    return fact_fuel_price_df(clean.clean_fuel_price(spark, root))


def _division_values_sql() -> str:
    rows = ", ".join(f"('{code}', '{name}')" for code, name in DIVISIONS)
    return f"SELECT * FROM (VALUES {rows}) AS t(division_code, division_name)"


DIM_DIVISION_SQL = _division_values_sql()

DIM_DATE_SQL = f"""
SELECT d AS date_key, CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month,
       strftime(d, '%b %Y') AS month_label, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter
FROM (SELECT month_date AS d FROM ({clean.CLEAN_CPI_NATIONAL_SQL})
      UNION SELECT month_date FROM ({clean.CLEAN_CPI_STATE_SQL})
      UNION SELECT price_date FROM ({clean.CLEAN_FUEL_PRICE_SQL}))
"""

DIM_STATE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY state_name) AS BIGINT) AS state_key, state_name
FROM (SELECT DISTINCT state_name FROM ({clean.CLEAN_CPI_STATE_SQL}))
"""

FACT_CPI_NATIONAL_SQL = f"""
SELECT c.month_date AS date_key, c.division_code, c.cpi_index
FROM ({clean.CLEAN_CPI_NATIONAL_SQL}) c JOIN ({DIM_DIVISION_SQL}) d USING (division_code)
"""

FACT_CPI_STATE_SQL = f"""
SELECT c.month_date AS date_key, s.state_key, c.division_code, c.cpi_index
FROM ({clean.CLEAN_CPI_STATE_SQL}) c
JOIN ({DIM_STATE_SQL}) s USING (state_name)
JOIN ({DIM_DIVISION_SQL}) d USING (division_code)
"""

FACT_FUEL_PRICE_SQL = f"""
SELECT price_date AS date_key, ron95_rm, ron97_rm, diesel_rm FROM ({clean.CLEAN_FUEL_PRICE_SQL})
"""
