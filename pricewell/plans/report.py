"""Report and dashboard queries over the growth marts and the fuel fact.

"Latest" has several meanings and each is its own query: the table-wide
newest month (taken before any other filter), the newest non-NULL headline
reading, and the newest fuel row with or without a RON97 price. The newest
month is a scalar subquery, so it is one small aggregate and never a join of
the fact with itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.functions.columns import exact_mean_rounded, pair_count, pearson_r
from pricewell.functions.formatting import price_label, signed_pct_label
from pricewell.operators.ranking import global_row_number
from pricewell.operators.timeseries import latest_row, rows_at_latest
from pricewell.plans import clean, marts, star
from pricewell.sources import feeds

HEADLINE_START = "2015-01-01"
KPI_CODES = ("overall", "01", "07")
EXPLORER_DIVISIONS = ("Overall CPI", "Food & Beverages", "Transport")
EXPLORER_START_YEAR = 2018


# --- DataFrame forms -------------------------------------------------------


def headline_series_df(yoy_national: DataFrame, start: str = HEADLINE_START) -> DataFrame:
    return yoy_national.where(
        (F.col("division_code") == F.lit(star.ALL_ITEMS))
        & (F.col("month_date") >= F.lit(start).cast("date"))
        & F.col("yoy_pct").isNotNull()
    ).select("month_date", "yoy_pct")


def headline_moving_average_df(yoy_national: DataFrame, window_rows: int = 3) -> DataFrame:
    """Headline growth with its trailing mean over the last ``window_rows`` readings.

    One series, one row per month: the window runs over the calendar span,
    not over the data volume. The mean is exact (2-decimal growth summed in
    hundredths) and rounded half away from zero to 3 decimals; NULL until
    ``window_rows`` readings exist.
    """
    series = yoy_national.where(
        (F.col("division_code") == F.lit(star.ALL_ITEMS)) & F.col("yoy_pct").isNotNull()
    ).select("month_date", "yoy_pct")
    w = Window.partitionBy().orderBy("month_date").rowsBetween(-(window_rows - 1), Window.currentRow)
    mean = exact_mean_rounded(F.col("yoy_pct"), 2, 3, window=w)
    filled = F.count(F.lit(1)).over(w)
    return series.select("month_date", "yoy_pct", F.when(filled == window_rows, mean).alias("avg_3m_yoy_pct"))


def headline_latest_df(yoy_national: DataFrame, start: str = HEADLINE_START) -> DataFrame:
    return latest_row(headline_series_df(yoy_national, start), "month_date")


def division_latest_ranking_df(yoy_national: DataFrame) -> DataFrame:
    latest = rows_at_latest(yoy_national, "month_date")
    headline = headline_latest_df(yoy_national).select(F.max("yoy_pct")).scalar()
    ranked = latest.where(
        (F.col("division_code") != F.lit(star.ALL_ITEMS)) & F.col("yoy_pct").isNotNull()
    )
    return ranked.select("division_name", "yoy_pct", (F.col("yoy_pct") > headline).alias("above_headline"))


def state_latest_df(yoy_state: DataFrame, newest=None) -> DataFrame:
    latest = rows_at_latest(yoy_state, "month_date", newest).where(F.col("yoy_pct").isNotNull())
    return latest.select("state_name", "yoy_pct")


def state_latest_ranking_df(yoy_state: DataFrame, newest=None) -> DataFrame:
    ranked = global_row_number(
        state_latest_df(yoy_state, newest),
        [F.col("yoy_pct").asc(), F.col("state_name").asc()],
        "rank_asc",
    )
    return ranked.select("state_name", "yoy_pct", "rank_asc")


def transport_fuel_pairs_df(tvf: DataFrame) -> DataFrame:
    return tvf.where(
        F.col("transport_cpi_yoy_pct").isNotNull() & F.col("ron97_yoy_pct").isNotNull()
    ).select("month_date", "transport_cpi_yoy_pct", "ron97_yoy_pct")


def transport_fuel_correlation_df(tvf: DataFrame) -> DataFrame:
    pairs = transport_fuel_pairs_df(tvf)
    x, y = F.col("transport_cpi_yoy_pct"), F.col("ron97_yoy_pct")
    return pairs.agg(pearson_r(x, y).alias("r"), pair_count(x, y).cast("long").alias("n"))


def _extreme(df: DataFrame, indicator: str, label: str, largest: bool) -> DataFrame:
    """The row with the largest (ties: last name) or smallest (ties: first name) value."""
    pick = F.max if largest else F.min
    best = df.agg(pick(F.struct(F.col("yoy_pct"), F.col(label))).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select(
        F.lit(indicator).alias("indicator"),
        F.col(f"_b.{label}").alias("label"),
        F.col("_b.yoy_pct").alias("yoy_pct"),
    )


def state_extremes_df(state_latest: DataFrame) -> DataFrame:
    return _extreme(state_latest, "highest_state", "state_name", True).unionByName(
        _extreme(state_latest, "lowest_state", "state_name", False)
    )


def latest_extremes_df(division_latest: DataFrame, state_latest: DataFrame) -> DataFrame:
    return (
        _extreme(division_latest, "hottest_division", "division_name", True)
        .unionByName(_extreme(division_latest, "coolest_division", "division_name", False))
        .unionByName(state_extremes_df(state_latest))
    )


def fuel_latest_non_null_df(fact_fuel: DataFrame) -> DataFrame:
    return latest_row(fact_fuel.where(F.col("ron97_rm").isNotNull()), "date_key")


def fuel_latest_row_df(fact_fuel: DataFrame) -> DataFrame:
    return latest_row(fact_fuel, "date_key")


def findings_summary_df(
    headline: DataFrame, extremes: DataFrame, fuel_latest: DataFrame, correlation: DataFrame
) -> DataFrame:
    value = T.DoubleType()
    parts = [
        headline.select(
            F.lit("latest_month").alias("indicator"),
            F.date_format("month_date", "MMMM yyyy").alias("label"),
            F.lit(None).cast(value).alias("value"),
        ),
        headline.select(
            F.lit("headline").alias("indicator"),
            F.lit("Overall CPI").alias("label"),
            F.col("yoy_pct").cast(value).alias("value"),
        ),
        extremes.select("indicator", "label", F.col("yoy_pct").cast(value).alias("value")),
        fuel_latest.select(
            F.lit("ron97_price").alias("indicator"),
            F.date_format("date_key", "dd MMM yyyy").alias("label"),
            F.col("ron97_rm").cast(value).alias("value"),
        ),
        correlation.select(
            F.lit("transport_fuel_r").alias("indicator"),
            F.lit(None).cast("string").alias("label"),
            F.col("r").cast(value).alias("value"),
        ),
        correlation.select(
            F.lit("transport_fuel_n").alias("indicator"),
            F.lit(None).cast("string").alias("label"),
            F.col("n").cast(value).alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_division_snapshot_df(yoy_national: DataFrame) -> DataFrame:
    return rows_at_latest(yoy_national, "month_date").select(
        "division_code", "division_name", "yoy_pct", "month_date"
    )


def kpi_values_df(
    spark: SparkSession, snapshot: DataFrame, fuel_latest: DataFrame, codes: Sequence[str] = KPI_CODES
) -> DataFrame:
    wanted = spark.createDataFrame([(c,) for c in codes], "kpi string")
    # The snapshot holds at most one row per division of one month.
    found = snapshot.select(F.col("division_code").alias("kpi"), F.col("yoy_pct").alias("value"))
    cpi = wanted.join(F.broadcast(found), "kpi", "left")
    ron97 = spark.createDataFrame([("ron97",)], "kpi string").join(
        fuel_latest.select(F.lit("ron97").alias("kpi"), F.col("ron97_rm").alias("value")), "kpi", "left"
    )
    both = cpi.unionByName(ron97)
    return both.select("kpi", "value", F.col("value").isNotNull().alias("available"))


def kpi_labels_df(kpis: DataFrame) -> DataFrame:
    """Display text for each headline number: a signed percentage, or a price for RON97."""
    label = F.when(F.col("kpi") == F.lit("ron97"), price_label(F.col("value"))).otherwise(
        signed_pct_label(F.col("value"))
    )
    return kpis.select("kpi", label.alias("label"))


def division_list_df(yoy_national: DataFrame) -> DataFrame:
    return yoy_national.select("division_code", "division_name").distinct()


def division_explorer_df(
    yoy_national: DataFrame,
    names: Sequence[str] = EXPLORER_DIVISIONS,
    start_year: int = EXPLORER_START_YEAR,
) -> DataFrame:
    start = F.make_date(F.lit(start_year), F.lit(1), F.lit(1))
    return yoy_national.where(
        F.col("division_name").isin(list(names))
        & (F.col("month_date") >= start)
        & F.col("yoy_pct").isNotNull()
    ).select("month_date", "division_name", "yoy_pct")


def fuel_prices_long_df(fact_fuel: DataFrame) -> DataFrame:
    labelled = fact_fuel.select(
        "date_key",
        F.col("ron95_rm").alias("RON95"),
        F.col("ron97_rm").alias("RON97"),
        F.col("diesel_rm").alias("Diesel"),
    )
    long = labelled.unpivot("date_key", ["RON95", "RON97", "Diesel"], "fuel", "rm")
    return long.where(F.col("rm").isNotNull())


# --- Queries over the raw feeds ------------------------------------------------


def headline_series(spark: SparkSession, root: str) -> DataFrame:
    """All-items growth since 2015, NULL growth left out."""
    return headline_series_df(marts.cpi_yoy_national(spark, root))


def headline_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Headline growth with its three-month trailing mean."""
    return headline_moving_average_df(marts.cpi_yoy_national(spark, root))


def headline_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest non-NULL all-items growth reading."""
    return headline_latest_df(marts.cpi_yoy_national(spark, root))


def division_latest_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Divisions in the newest month, flagged when above headline growth."""
    return division_latest_ranking_df(marts.cpi_yoy_national(spark, root))


def state_latest_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Areas in the newest month of the area mart, ranked by growth ascending."""
    raw = feeds.cpi_state(spark, root)
    yoy = marts.cpi_yoy_state_df(clean.clean_cpi_state_df(raw))
    return state_latest_ranking_df(yoy, marts.newest_state_month(raw))


def transport_fuel_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Months with both transport growth and RON97 price growth."""
    return transport_fuel_pairs_df(marts.transport_vs_fuel(spark, root))


def transport_fuel_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r and pair count of transport growth against RON97 growth."""
    return transport_fuel_correlation_df(marts.transport_vs_fuel(spark, root))


def latest_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Hottest and coolest division, highest and lowest area, newest month."""
    raw = feeds.cpi_state(spark, root)
    yoy = marts.cpi_yoy_state_df(clean.clean_cpi_state_df(raw))
    return latest_extremes_df(
        division_latest_ranking(spark, root), state_latest_df(yoy, marts.newest_state_month(raw))
    )


def fuel_latest_non_null(spark: SparkSession, root: str) -> DataFrame:
    """The newest fuel row that has a RON97 price."""
    return fuel_latest_non_null_df(star.fact_fuel_price(spark, root))


def fuel_latest_row(spark: SparkSession, root: str) -> DataFrame:
    """The newest fuel row as it stands."""
    return fuel_latest_row_df(star.fact_fuel_price(spark, root))


def findings_summary(spark: SparkSession, root: str) -> DataFrame:
    """The report's key findings as (indicator, label, value) rows."""
    yoy = marts.cpi_yoy_national(spark, root)
    return findings_summary_df(
        headline_latest_df(yoy),
        latest_extremes(spark, root),
        fuel_latest_non_null(spark, root),
        transport_fuel_correlation(spark, root),
    )


def latest_division_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every division's row in the newest month, all-items and NULL growth included."""
    return latest_division_snapshot_df(marts.cpi_yoy_national(spark, root))


def kpi_values(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's headline numbers: all-items, food, transport, RON97."""
    return kpi_values_df(
        spark, latest_division_snapshot(spark, root), fuel_latest_row(spark, root)
    )


def kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's headline numbers as display labels (``+2.9%``, ``RM 3.47``, ``n/a``)."""
    return kpi_labels_df(kpi_values(spark, root))


def division_list(spark: SparkSession, root: str) -> DataFrame:
    """Division code and name pairs present in the national growth mart."""
    return division_list_df(marts.cpi_yoy_national(spark, root))


def division_explorer(
    spark: SparkSession, root: str, names: Sequence[str] = EXPLORER_DIVISIONS, start_year: int = EXPLORER_START_YEAR
) -> DataFrame:
    """Growth of chosen divisions from a chosen year on."""
    return division_explorer_df(marts.cpi_yoy_national(spark, root), names, start_year)


def fuel_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The full weekly history of the three pump prices."""
    return star.fact_fuel_price(spark, root)


def fuel_prices_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per date and fuel with a price."""
    return fuel_prices_long_df(star.fact_fuel_price(spark, root))


# --- Oracle SQL ------------------------------------------------------------------

HEADLINE_SERIES_SQL = f"""
SELECT month_date, yoy_pct FROM ({marts.CPI_YOY_NATIONAL_SQL})
WHERE division_code = 'overall' AND month_date >= DATE '{HEADLINE_START}' AND yoy_pct IS NOT NULL
"""

HEADLINE_MOVING_AVERAGE_SQL = f"""
WITH h AS (SELECT month_date, yoy_pct FROM ({marts.CPI_YOY_NATIONAL_SQL})
           WHERE division_code = 'overall' AND yoy_pct IS NOT NULL),
     w AS (SELECT month_date, yoy_pct,
                  sum(CAST(round(yoy_pct * 100) AS BIGINT)) OVER (ORDER BY month_date ROWS 2 PRECEDING) AS s,
                  count(*) OVER (ORDER BY month_date ROWS 2 PRECEDING) AS n FROM h)
SELECT month_date, yoy_pct,
       CASE WHEN n = 3 THEN sign(s) * floor((2 * abs(s) * 10 + n) / (2 * n)) / 1000 END AS avg_3m_yoy_pct
FROM w
"""

HEADLINE_LATEST_SQL = f"SELECT * FROM ({HEADLINE_SERIES_SQL}) ORDER BY month_date DESC LIMIT 1"

DIVISION_LATEST_RANKING_SQL = f"""
WITH y AS ({marts.CPI_YOY_NATIONAL_SQL}), h AS ({HEADLINE_LATEST_SQL})
SELECT division_name, yoy_pct, yoy_pct > (SELECT max(yoy_pct) FROM h) AS above_headline
FROM y WHERE month_date = (SELECT max(month_date) FROM y)
  AND division_code != 'overall' AND yoy_pct IS NOT NULL
"""

STATE_LATEST_RANKING_SQL = f"""
WITH y AS ({marts.CPI_YOY_STATE_SQL})
SELECT state_name, yoy_pct, CAST(row_number() OVER (ORDER BY yoy_pct, state_name) AS BIGINT) AS rank_asc
FROM y WHERE month_date = (SELECT max(month_date) FROM y) AND yoy_pct IS NOT NULL
"""

TRANSPORT_FUEL_PAIRS_SQL = f"""
SELECT month_date, transport_cpi_yoy_pct, ron97_yoy_pct FROM ({marts.TRANSPORT_VS_FUEL_SQL})
WHERE transport_cpi_yoy_pct IS NOT NULL AND ron97_yoy_pct IS NOT NULL
"""


def pearson_sql(x: str, y: str) -> str:
    """Oracle form of the guarded, rounded Pearson correlation (pairs pre-filtered)."""
    return (
        f"CASE WHEN count(*) >= 2 AND min({x}) <> max({x}) AND min({y}) <> max({y}) "
        f"THEN round(covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) * 1000000) / 1000000 END"
    )


TRANSPORT_FUEL_CORRELATION_SQL = f"""
SELECT {pearson_sql('transport_cpi_yoy_pct', 'ron97_yoy_pct')} AS r, count(*) AS n
FROM ({TRANSPORT_FUEL_PAIRS_SQL})
"""

LATEST_EXTREMES_SQL = f"""
WITH d AS ({DIVISION_LATEST_RANKING_SQL}), s AS ({STATE_LATEST_RANKING_SQL})
SELECT * FROM (SELECT 'hottest_division' AS indicator, division_name AS label, yoy_pct FROM d
               ORDER BY yoy_pct DESC, division_name DESC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'coolest_division', division_name, yoy_pct FROM d
               ORDER BY yoy_pct ASC, division_name ASC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'highest_state', state_name, yoy_pct FROM s
               ORDER BY yoy_pct DESC, state_name DESC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'lowest_state', state_name, yoy_pct FROM s
               ORDER BY yoy_pct ASC, state_name ASC LIMIT 1)
"""

FUEL_LATEST_NON_NULL_SQL = f"""
SELECT * FROM ({star.FACT_FUEL_PRICE_SQL}) WHERE ron97_rm IS NOT NULL ORDER BY date_key DESC LIMIT 1
"""

FUEL_LATEST_ROW_SQL = f"SELECT * FROM ({star.FACT_FUEL_PRICE_SQL}) ORDER BY date_key DESC LIMIT 1"

FINDINGS_SUMMARY_SQL = f"""
WITH h AS ({HEADLINE_LATEST_SQL}), e AS ({LATEST_EXTREMES_SQL}),
     f AS ({FUEL_LATEST_NON_NULL_SQL}), c AS ({TRANSPORT_FUEL_CORRELATION_SQL})
SELECT 'latest_month' AS indicator, strftime(month_date, '%B %Y') AS label, CAST(NULL AS DOUBLE) AS value FROM h
UNION ALL SELECT 'headline', 'Overall CPI', yoy_pct FROM h
UNION ALL SELECT indicator, label, yoy_pct FROM e
UNION ALL SELECT 'ron97_price', strftime(date_key, '%d %b %Y'), ron97_rm FROM f
UNION ALL SELECT 'transport_fuel_r', NULL, r FROM c
UNION ALL SELECT 'transport_fuel_n', NULL, CAST(n AS DOUBLE) FROM c
"""

LATEST_DIVISION_SNAPSHOT_SQL = f"""
WITH y AS ({marts.CPI_YOY_NATIONAL_SQL})
SELECT division_code, division_name, yoy_pct, month_date FROM y
WHERE month_date = (SELECT max(month_date) FROM y)
"""

KPI_VALUES_SQL = f"""
WITH s AS ({LATEST_DIVISION_SNAPSHOT_SQL}), f AS ({FUEL_LATEST_ROW_SQL}),
     k AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in KPI_CODES)}) AS t(kpi)),
     v AS (SELECT k.kpi, s.yoy_pct AS value FROM k LEFT JOIN s ON s.division_code = k.kpi
           UNION ALL SELECT 'ron97', (SELECT max(ron97_rm) FROM f))
SELECT kpi, value, value IS NOT NULL AS available FROM v
"""

KPI_LABELS_SQL = f"""
SELECT kpi, CASE WHEN value IS NULL THEN 'n/a'
                 WHEN kpi = 'ron97' THEN printf('RM %.2f', round(value * 100) / 100 + 0.0)
                 ELSE printf('%+.1f%%', round(value * 10) / 10 + 0.0) END AS label
FROM ({KPI_VALUES_SQL})
"""

DIVISION_LIST_SQL = f"SELECT DISTINCT division_code, division_name FROM ({marts.CPI_YOY_NATIONAL_SQL})"

DIVISION_EXPLORER_SQL = f"""
SELECT month_date, division_name, yoy_pct FROM ({marts.CPI_YOY_NATIONAL_SQL})
WHERE division_name IN ({", ".join("'" + n + "'" for n in EXPLORER_DIVISIONS)})
  AND month_date >= make_date({EXPLORER_START_YEAR}, 1, 1) AND yoy_pct IS NOT NULL
"""

FUEL_PRICE_HISTORY_SQL = star.FACT_FUEL_PRICE_SQL

FUEL_PRICES_LONG_SQL = f"""
SELECT date_key, fuel, rm FROM (
  SELECT date_key, 'RON95' AS fuel, ron95_rm AS rm FROM ({star.FACT_FUEL_PRICE_SQL})
  UNION ALL SELECT date_key, 'RON97', ron97_rm FROM ({star.FACT_FUEL_PRICE_SQL})
  UNION ALL SELECT date_key, 'Diesel', diesel_rm FROM ({star.FACT_FUEL_PRICE_SQL})
) WHERE rm IS NOT NULL
"""
