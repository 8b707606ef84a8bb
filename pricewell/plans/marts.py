"""Analysis marts: year-over-year growth, monthly fuel means, transport vs fuel.

Growth is computed per series with a window partitioned by the series key.
Series filters (all-items only, transport only) and joins come before the lag,
date filters after it, because filter placement around a lag changes the
answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import round_half_away
from pricewell.operators.timeseries import calendar_lag_growth, monthly_mean, row_lag_growth
from pricewell.plans import clean, star

TRANSPORT = "07"


def cpi_yoy_national_df(fact_national: DataFrame, dim_division: DataFrame) -> DataFrame:
    # dim_division is a fixed fourteen-row table: a broadcast with a proven bound.
    named = fact_national.join(F.broadcast(dim_division), "division_code", "inner")
    grown = row_lag_growth(named, ["division_code"], "date_key", "cpi_index")
    return grown.select(
        F.col("date_key").alias("month_date"), "division_code", "division_name", "cpi_index", "yoy_pct"
    )


def cpi_mom_national_df(fact_national: DataFrame, dim_division: DataFrame) -> DataFrame:
    named = fact_national.join(F.broadcast(dim_division), "division_code", "inner")
    grown = row_lag_growth(named, ["division_code"], "date_key", "cpi_index", out="mom_pct", periods=1)
    return grown.select(
        F.col("date_key").alias("month_date"), "division_code", "division_name", "cpi_index", "mom_pct"
    )


def division_momentum_flags_df(mom_national: DataFrame, rises: int = 3) -> DataFrame:
    """Division months whose month-over-month growth rose ``rises`` times in a row.

    Rows count as in the growth marts (a missing month is simply skipped). The
    window is partitioned by division, one row per month.
    """
    w = Window.partitionBy("division_code").orderBy("month_date")
    back = [F.lag("mom_pct", i).over(w) for i in range(rises + 1)]
    rising = F.lit(True)
    for newer, older in zip(back[:-1], back[1:]):
        rising = rising & (newer > older)
    flagged = mom_national.select(
        "month_date",
        "division_code",
        "division_name",
        "mom_pct",
        round_half_away(back[0] - back[-1], 2).alias("rise_pct_points"),
        F.coalesce(rising, F.lit(False)).alias("_rising"),
    )
    return flagged.where(F.col("_rising")).drop("_rising")


def state_all_items(clean_state: DataFrame) -> DataFrame:
    """All-items area rows. Equal to the area fact joined back to its names,
    since every clean name has a key; reading the clean table skips that join."""
    return clean_state.where(F.col("division_code") == F.lit(star.ALL_ITEMS))


def newest_state_month(raw_state: DataFrame, division: str | None = star.ALL_ITEMS):
    """Scalar: the newest month among plausible area rows (of one division, or all known ones).

    Deduplication keeps every key's month, so this equals the newest month of
    the clean table and of every growth mart built from it, without the
    shuffle of deduplicating first: a partial max per task and one final max.
    """
    typed = clean.typed_cpi_state(raw_state)
    rows = typed.where(F.col("division_code") == F.lit(division)) if division else typed.where(star.known_division())
    return rows.select(F.max("month_date")).scalar()


def cpi_yoy_state_df(clean_state: DataFrame) -> DataFrame:
    grown = row_lag_growth(state_all_items(clean_state), ["state_name"], "month_date", "cpi_index")
    return grown.select("month_date", "state_name", "cpi_index", "yoy_pct")


def cpi_yoy_state_divisions_df(clean_state: DataFrame) -> DataFrame:
    known = clean_state.where(star.known_division())
    grown = row_lag_growth(known, ["state_name", "division_code"], "month_date", "cpi_index")
    return grown.select("month_date", "state_name", "division_code", "cpi_index", "yoy_pct")


def cpi_yoy_calendar_df(fact_national: DataFrame) -> DataFrame:
    grown = calendar_lag_growth(fact_national, ["division_code"], "date_key", "cpi_index")
    return grown.select(F.col("date_key").alias("month_date"), "division_code", "cpi_index", "yoy_pct")


def cpi_yoy_state_calendar_df(clean_state: DataFrame) -> DataFrame:
    grown = calendar_lag_growth(state_all_items(clean_state), ["state_name"], "month_date", "cpi_index")
    return grown.select("month_date", "state_name", "cpi_index", "yoy_pct")


def cpi_yoy_state_divisions_calendar_df(clean_state: DataFrame) -> DataFrame:
    known = clean_state.where(star.known_division())
    grown = calendar_lag_growth(known, ["state_name", "division_code"], "month_date", "cpi_index")
    return grown.select("month_date", "state_name", "division_code", "cpi_index", "yoy_pct")


def fuel_monthly_df(fact_fuel: DataFrame) -> DataFrame:
    return monthly_mean(fact_fuel, "date_key", list(clean.FUEL_COLUMNS))


def transport_vs_fuel_df(yoy_national: DataFrame, fuel_monthly: DataFrame) -> DataFrame:
    transport = yoy_national.where(F.col("division_code") == F.lit(TRANSPORT)).select(
        "month_date", F.col("yoy_pct").alias("transport_cpi_yoy_pct")
    )
    joined = transport.join(fuel_monthly, "month_date", "inner")
    # One row per month: the unpartitioned lag is bounded by the calendar span.
    grown = row_lag_growth(joined, [], "month_date", "ron97_rm", out="ron97_yoy_pct")
    return grown.select("month_date", "transport_cpi_yoy_pct", "ron95_rm", "ron97_rm", "ron97_yoy_pct")


def cpi_yoy_national(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth of every national division series, with names."""
    return cpi_yoy_national_df(star.fact_cpi_national(spark, root), star.dim_division_df(spark))


def cpi_mom_national(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month growth of every national division series (previous row as base)."""
    return cpi_mom_national_df(star.fact_cpi_national(spark, root), star.dim_division_df(spark))


def division_momentum_flags(spark: SparkSession, root: str) -> DataFrame:
    """Division months after three consecutive rises of month-over-month growth."""
    return division_momentum_flags_df(cpi_mom_national(spark, root))


def cpi_yoy_state(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year all-items growth of every area."""
    return cpi_yoy_state_df(clean.clean_cpi_state(spark, root))


def cpi_yoy_state_divisions(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth of every area and known division series."""
    return cpi_yoy_state_divisions_df(clean.clean_cpi_state(spark, root))


def cpi_yoy_calendar(spark: SparkSession, root: str) -> DataFrame:
    """National growth against the same calendar month a year earlier."""
    return cpi_yoy_calendar_df(star.fact_cpi_national(spark, root))


def cpi_yoy_state_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Area all-items growth against the same calendar month a year earlier."""
    return cpi_yoy_state_calendar_df(clean.clean_cpi_state(spark, root))


def cpi_yoy_state_divisions_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Growth of every area and known division series against the same calendar month a year earlier."""
    return cpi_yoy_state_divisions_calendar_df(clean.clean_cpi_state(spark, root))


def fuel_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly exact mean of each fuel price, rounded to 3 decimals."""
    return fuel_monthly_df(star.fact_fuel_price(spark, root))


def transport_vs_fuel(spark: SparkSession, root: str) -> DataFrame:
    """Transport growth beside monthly prices and RON97 year-over-year growth."""
    return transport_vs_fuel_df(cpi_yoy_national(spark, root), fuel_monthly(spark, root))


def growth_sql(value: str, base: str) -> str:
    """Oracle form of the rounded percent change."""
    return f"round((100.0 * ({value} / NULLIF({base}, 0) - 1)) * 100) / 100"


def exact_mean_sql(col: str) -> str:
    """Oracle form of the exact 3-decimal mean of 2-decimal prices."""
    units = f"CAST(round({col} * 100) AS BIGINT)"
    return (
        f"CASE WHEN count({col}) > 0 THEN sign(sum({units})) * "
        f"floor((2 * abs(sum({units})) * 10 + count({col})) / (2 * count({col}))) / 1000 END"
    )


CPI_YOY_NATIONAL_SQL = f"""
SELECT f.date_key AS month_date, f.division_code, d.division_name, f.cpi_index,
       {growth_sql('f.cpi_index', 'lag(f.cpi_index, 12) OVER (PARTITION BY f.division_code ORDER BY f.date_key)')} AS yoy_pct
FROM ({star.FACT_CPI_NATIONAL_SQL}) f JOIN ({star.DIM_DIVISION_SQL}) d USING (division_code)
"""

CPI_MOM_NATIONAL_SQL = f"""
SELECT f.date_key AS month_date, f.division_code, d.division_name, f.cpi_index,
       {growth_sql('f.cpi_index', 'lag(f.cpi_index, 1) OVER (PARTITION BY f.division_code ORDER BY f.date_key)')} AS mom_pct
FROM ({star.FACT_CPI_NATIONAL_SQL}) f JOIN ({star.DIM_DIVISION_SQL}) d USING (division_code)
"""

DIVISION_MOMENTUM_FLAGS_SQL = f"""
WITH m AS (SELECT *, lag(mom_pct, 1) OVER w AS m1, lag(mom_pct, 2) OVER w AS m2, lag(mom_pct, 3) OVER w AS m3
           FROM ({CPI_MOM_NATIONAL_SQL}) WINDOW w AS (PARTITION BY division_code ORDER BY month_date))
SELECT month_date, division_code, division_name, mom_pct, round((mom_pct - m3) * 100) / 100 AS rise_pct_points
FROM m WHERE mom_pct > m1 AND m1 > m2 AND m2 > m3
"""

_STATE_OVERALL_SQL = f"""
SELECT month_date, state_name, cpi_index FROM ({clean.CLEAN_CPI_STATE_SQL}) WHERE division_code = 'overall'
"""

CPI_YOY_STATE_SQL = f"""
SELECT month_date, state_name, cpi_index,
       {growth_sql('cpi_index', 'lag(cpi_index, 12) OVER (PARTITION BY state_name ORDER BY month_date)')} AS yoy_pct
FROM ({_STATE_OVERALL_SQL})
"""

CPI_YOY_STATE_DIVISIONS_SQL = f"""
SELECT f.date_key AS month_date, s.state_name, f.division_code, f.cpi_index,
       {growth_sql('f.cpi_index', 'lag(f.cpi_index, 12) OVER (PARTITION BY s.state_name, f.division_code ORDER BY f.date_key)')} AS yoy_pct
FROM ({star.FACT_CPI_STATE_SQL}) f JOIN ({star.DIM_STATE_SQL}) s USING (state_key)
"""

CPI_YOY_CALENDAR_SQL = f"""
SELECT f.date_key AS month_date, f.division_code, f.cpi_index,
       {growth_sql('f.cpi_index', 'b.cpi_index')} AS yoy_pct
FROM ({star.FACT_CPI_NATIONAL_SQL}) f
LEFT JOIN ({star.FACT_CPI_NATIONAL_SQL}) b
  ON b.division_code = f.division_code
 AND year(b.date_key) * 12 + month(b.date_key) = year(f.date_key) * 12 + month(f.date_key) - 12
"""

CPI_YOY_STATE_CALENDAR_SQL = f"""
SELECT f.month_date, f.state_name, f.cpi_index, {growth_sql('f.cpi_index', 'b.cpi_index')} AS yoy_pct
FROM ({_STATE_OVERALL_SQL}) f
LEFT JOIN ({_STATE_OVERALL_SQL}) b
  ON b.state_name = f.state_name
 AND year(b.month_date) * 12 + month(b.month_date) = year(f.month_date) * 12 + month(f.month_date) - 12
"""

_STATE_KNOWN_SQL = f"""
SELECT month_date, state_name, division_code, cpi_index FROM ({clean.CLEAN_CPI_STATE_SQL})
WHERE division_code IN ({", ".join("'" + c + "'" for c in star.DIVISION_CODES)})
"""

CPI_YOY_STATE_DIVISIONS_CALENDAR_SQL = f"""
SELECT f.month_date, f.state_name, f.division_code, f.cpi_index, {growth_sql('f.cpi_index', 'b.cpi_index')} AS yoy_pct
FROM ({_STATE_KNOWN_SQL}) f
LEFT JOIN ({_STATE_KNOWN_SQL}) b
  ON b.state_name = f.state_name AND b.division_code = f.division_code
 AND year(b.month_date) * 12 + month(b.month_date) = year(f.month_date) * 12 + month(f.month_date) - 12
"""

FUEL_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', date_key) AS DATE) AS month_date,
       {exact_mean_sql('ron95_rm')} AS ron95_rm,
       {exact_mean_sql('ron97_rm')} AS ron97_rm,
       {exact_mean_sql('diesel_rm')} AS diesel_rm
FROM ({star.FACT_FUEL_PRICE_SQL}) GROUP BY 1
"""

TRANSPORT_VS_FUEL_SQL = f"""
SELECT t.month_date, t.yoy_pct AS transport_cpi_yoy_pct, fm.ron95_rm, fm.ron97_rm,
       {growth_sql('fm.ron97_rm', 'lag(fm.ron97_rm, 12) OVER (ORDER BY t.month_date)')} AS ron97_yoy_pct
FROM ({CPI_YOY_NATIONAL_SQL}) t JOIN ({FUEL_MONTHLY_SQL}) fm USING (month_date)
WHERE t.division_code = '07'
"""
