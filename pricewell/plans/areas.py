"""Area analytics: spreads, quantiles, correlation and gaps against the
national headline, top areas per division, coverage of the newest month and
series gaps.

Everything aggregates per month or per area with partial aggregation before
the shuffle. The national headline side is one row per month, bounded by the
calendar span, so it is the only side ever broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions.columns import exact_mean_rounded, month_ordinal, pair_count, pearson_r, round_half_away
from pricewell.operators.ranking import global_row_number, top_k_per_group
from pricewell.operators.timeseries import rows_at_latest, series_breaks
from pricewell.plans import clean, marts, report, star
from pricewell.sources import feeds

QUANTILE_ACCURACY = 10000  # relative rank error of at most 1 / 10000
EXPLORER_START_YEAR = 2018
TOP_STATES = 5


def national_headline(yoy_national: DataFrame) -> DataFrame:
    """All-items national growth per month, NULL growth left out (one row per month)."""
    return yoy_national.where(
        (F.col("division_code") == F.lit(star.ALL_ITEMS)) & F.col("yoy_pct").isNotNull()
    ).select("month_date", F.col("yoy_pct").alias("national_yoy_pct"))


def state_explorer_df(
    yoy_state: DataFrame,
    names: Sequence[str] | DataFrame,
    start_year: int = EXPLORER_START_YEAR,
) -> DataFrame:
    start = F.make_date(F.lit(start_year), F.lit(1), F.lit(1))
    rows = yoy_state.where((F.col("month_date") >= start) & F.col("yoy_pct").isNotNull())
    if isinstance(names, DataFrame):
        rows = rows.join(names.select("state_name").distinct(), "state_name", "left_semi")
    else:
        rows = rows.where(F.col("state_name").isin(list(names)))
    return rows.select("month_date", "state_name", "yoy_pct")


def state_rank_history_df(yoy_state: DataFrame) -> DataFrame:
    """Every area's rank by all-items growth in every month (1 = lowest, ties by name).

    Months are ranked with distributed per-group numbering, so a month holding
    very many areas is still spread over many tasks.
    """
    rows = yoy_state.where(F.col("yoy_pct").isNotNull()).select("month_date", "state_name", "yoy_pct")
    ranked = global_row_number(
        rows, [F.col("yoy_pct").asc(), F.col("state_name").asc()], "rank_asc", group=["month_date"]
    )
    # One row per month: the largest rank is the month's number of ranked areas.
    sizes = ranked.groupBy("month_date").agg(F.max("rank_asc").alias("n_states"))
    return ranked.join(F.broadcast(sizes), "month_date").select(
        "month_date", "state_name", "yoy_pct", "rank_asc", "n_states"
    )


def state_inflation_spread_df(yoy_state: DataFrame) -> DataFrame:
    rows = yoy_state.where(F.col("yoy_pct").isNotNull())
    per_month = rows.groupBy("month_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_states"),
        F.max("yoy_pct").alias("max_yoy_pct"),
        F.min("yoy_pct").alias("min_yoy_pct"),
        # Largest growth, ties to the smallest name: minimum of (-growth, name).
        F.min(F.struct((-F.col("yoy_pct")).alias("g"), F.col("state_name"))).alias("_hi"),
        F.min(F.struct(F.col("yoy_pct").alias("g"), F.col("state_name"))).alias("_lo"),
    )
    return per_month.select(
        "month_date",
        "n_states",
        "max_yoy_pct",
        "min_yoy_pct",
        round_half_away(F.col("max_yoy_pct") - F.col("min_yoy_pct"), 2).alias("spread_pct"),
        F.col("_hi.state_name").alias("highest_state"),
        F.col("_lo.state_name").alias("lowest_state"),
    )


def state_growth_dispersion_df(yoy_divisions: DataFrame) -> DataFrame:
    """Per month and division: how far area growth rates spread around their mean."""
    rows = yoy_divisions.where(F.col("yoy_pct").isNotNull())
    per_cell = rows.groupBy("month_date", "division_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_states"),
        exact_mean_rounded(F.col("yoy_pct"), 2, 3).alias("mean_yoy_pct"),
        F.stddev_samp("yoy_pct").alias("_sd"),
    )
    return per_cell.select(
        "month_date",
        "division_code",
        "n_states",
        "mean_yoy_pct",
        F.when(F.col("n_states") >= 2, round_half_away(F.col("_sd"), 4)).alias("stddev_yoy_pct"),
    )


def state_yoy_quantiles_approx_df(yoy_state: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = yoy_state.where(F.col("yoy_pct").isNotNull())
    q = F.percentile_approx("yoy_pct", [0.25, 0.5, 0.75], accuracy)
    per_month = rows.groupBy("month_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_states"), q.alias("_q")
    )
    return per_month.select(
        "month_date",
        "n_states",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def state_national_correlation_df(yoy_state: DataFrame, yoy_national: DataFrame) -> DataFrame:
    headline = national_headline(yoy_national)
    paired = yoy_state.join(F.broadcast(headline), "month_date", "left")
    x, y = F.col("yoy_pct"), F.col("national_yoy_pct")
    return paired.groupBy("state_name").agg(pearson_r(x, y).alias("r"), pair_count(x, y).cast("long").alias("n"))


def state_division_national_correlation_df(yoy_divisions: DataFrame, yoy_national: DataFrame) -> DataFrame:
    # One row per month and division on the national side: a bounded broadcast.
    national = yoy_national.select("month_date", "division_code", F.col("yoy_pct").alias("national_yoy_pct"))
    paired = yoy_divisions.join(F.broadcast(national), ["month_date", "division_code"], "left")
    x, y = F.col("yoy_pct"), F.col("national_yoy_pct")
    return paired.groupBy("state_name", "division_code").agg(
        pearson_r(x, y).alias("r"), pair_count(x, y).cast("long").alias("n")
    )


def state_vs_national_gap_df(yoy_state: DataFrame, yoy_national: DataFrame) -> DataFrame:
    rows = yoy_state.where(F.col("yoy_pct").isNotNull())
    paired = rows.join(F.broadcast(national_headline(yoy_national)), "month_date", "inner")
    return paired.select(
        "month_date",
        "state_name",
        F.col("yoy_pct").alias("state_yoy_pct"),
        "national_yoy_pct",
        round_half_away(F.col("yoy_pct") - F.col("national_yoy_pct"), 2).alias("gap_pct"),
    )


def division_fuel_correlation_df(yoy_national: DataFrame, tvf: DataFrame) -> DataFrame:
    # One row per month on the fuel side: a bounded broadcast.
    fuel = tvf.select("month_date", "ron97_yoy_pct")
    paired = yoy_national.join(F.broadcast(fuel), "month_date", "left")
    x, y = F.col("yoy_pct"), F.col("ron97_yoy_pct")
    return paired.groupBy("division_code").agg(pearson_r(x, y).alias("r"), pair_count(x, y).cast("long").alias("n"))


def division_top_states_df(yoy_divisions: DataFrame, k: int = TOP_STATES, newest=None) -> DataFrame:
    latest = rows_at_latest(yoy_divisions, "month_date", newest).where(F.col("yoy_pct").isNotNull())
    top = top_k_per_group(
        latest, ["division_code"], [F.col("yoy_pct").desc(), F.col("state_name").asc()], k
    )
    return top.select("division_code", "rank", "state_name", "yoy_pct")


def latest_month_coverage_df(clean_state: DataFrame, newest=None) -> DataFrame:
    overall = marts.state_all_items(clean_state)
    if newest is None:
        newest = overall.select(F.max("month_date")).scalar()
    per_area = overall.groupBy("state_name").agg(
        F.max("month_date").alias("last_month"), F.count(F.lit(1)).cast("long").alias("n_months")
    )
    behind = month_ordinal(newest) - month_ordinal(F.col("last_month"))
    return per_area.select("state_name", "last_month", behind.cast("long").alias("months_behind"), "n_months")


def series_gap_report_df(fact_national: DataFrame, clean_state: DataFrame) -> DataFrame:
    national = series_breaks(fact_national, ["division_code"], "date_key").select(
        F.lit("national").alias("source"), F.lit(None).cast("string").alias("state_name"), "*"
    )
    areas = series_breaks(
        clean_state.where(star.known_division()), ["state_name", "division_code"], "month_date"
    ).select(F.lit("state").alias("source"), "*")
    cols = ["source", "state_name", "division_code", "first_month", "last_month", "n_rows", "n_breaks", "n_missing_months"]
    both = national.select(*cols).unionByName(areas.select(*cols))
    return both.where(F.col("n_breaks") > 0)


# --- Queries over the raw feeds ------------------------------------------------


def state_explorer(
    spark: SparkSession, root: str, names: Sequence[str] | None = None, start_year: int = EXPLORER_START_YEAR
) -> DataFrame:
    """Growth of chosen areas from a chosen year on; without names, of the newest month's highest and lowest."""
    raw = feeds.cpi_state(spark, root)
    yoy = marts.cpi_yoy_state_df(clean.clean_cpi_state_df(raw))
    if names:
        return state_explorer_df(yoy, names, start_year)
    extremes = report.state_extremes_df(report.state_latest_df(yoy, marts.newest_state_month(raw)))
    return state_explorer_df(yoy, extremes.select(F.col("label").alias("state_name")), start_year)


def state_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Per month and area: its rank by all-items growth and the number of areas ranked."""
    return state_rank_history_df(marts.cpi_yoy_state(spark, root))


def state_inflation_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per month: number of areas, highest and lowest growth and their spread."""
    return state_inflation_spread_df(marts.cpi_yoy_state(spark, root))


def state_growth_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Per month and division: number of areas, mean and standard deviation of their growth."""
    return state_growth_dispersion_df(marts.cpi_yoy_state_divisions(spark, root))


def state_yoy_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per month: approximate quartiles and median of area growth."""
    return state_yoy_quantiles_approx_df(marts.cpi_yoy_state(spark, root))


def state_national_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per area: correlation of its all-items growth with the national headline."""
    return state_national_correlation_df(marts.cpi_yoy_state(spark, root), marts.cpi_yoy_national(spark, root))


def state_division_national_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per area and division: correlation of its growth with national growth of the division."""
    return state_division_national_correlation_df(
        marts.cpi_yoy_state_divisions(spark, root), marts.cpi_yoy_national(spark, root)
    )


def state_vs_national_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per area and month: area growth minus national headline growth."""
    return state_vs_national_gap_df(marts.cpi_yoy_state(spark, root), marts.cpi_yoy_national(spark, root))


def division_fuel_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per division: correlation of its growth with RON97 price growth."""
    return division_fuel_correlation_df(marts.cpi_yoy_national(spark, root), marts.transport_vs_fuel(spark, root))


def division_top_states(spark: SparkSession, root: str) -> DataFrame:
    """Per division: the five areas with the highest growth in the newest month."""
    raw = feeds.cpi_state(spark, root)
    yoy = marts.cpi_yoy_state_divisions_df(clean.clean_cpi_state_df(raw))
    return division_top_states_df(yoy, newest=marts.newest_state_month(raw, division=None))


def latest_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per area: last all-items month and how far it lags the newest month."""
    raw = feeds.cpi_state(spark, root)
    return latest_month_coverage_df(clean.clean_cpi_state_df(raw), marts.newest_state_month(raw))


def series_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """National and area series whose months skip, with breaks and missing months."""
    return series_gap_report_df(star.fact_cpi_national(spark, root), clean.clean_cpi_state(spark, root))


# --- Oracle SQL ------------------------------------------------------------------

_HEADLINE_SQL = f"""
SELECT month_date, yoy_pct AS national_yoy_pct FROM ({marts.CPI_YOY_NATIONAL_SQL})
WHERE division_code = 'overall' AND yoy_pct IS NOT NULL
"""

STATE_EXPLORER_SQL = f"""
WITH e AS ({report.LATEST_EXTREMES_SQL})
SELECT month_date, state_name, yoy_pct FROM ({marts.CPI_YOY_STATE_SQL})
WHERE state_name IN (SELECT label FROM e WHERE indicator IN ('highest_state', 'lowest_state'))
  AND month_date >= make_date({EXPLORER_START_YEAR}, 1, 1) AND yoy_pct IS NOT NULL
"""

STATE_RANK_HISTORY_SQL = f"""
SELECT month_date, state_name, yoy_pct,
       CAST(row_number() OVER (PARTITION BY month_date ORDER BY yoy_pct, state_name) AS BIGINT) AS rank_asc,
       count(*) OVER (PARTITION BY month_date) AS n_states
FROM ({marts.CPI_YOY_STATE_SQL}) WHERE yoy_pct IS NOT NULL
"""

STATE_INFLATION_SPREAD_SQL = f"""
SELECT month_date, count(*) AS n_states, max(yoy_pct) AS max_yoy_pct, min(yoy_pct) AS min_yoy_pct,
       round((max(yoy_pct) - min(yoy_pct)) * 100) / 100 AS spread_pct,
       min(state_name) FILTER (WHERE yoy_pct = mx) AS highest_state,
       min(state_name) FILTER (WHERE yoy_pct = mn) AS lowest_state
FROM (SELECT *, max(yoy_pct) OVER (PARTITION BY month_date) AS mx, min(yoy_pct) OVER (PARTITION BY month_date) AS mn
      FROM ({marts.CPI_YOY_STATE_SQL}) WHERE yoy_pct IS NOT NULL)
GROUP BY month_date
"""

_MEAN3 = "CAST(round(yoy_pct * 100) AS BIGINT)"

STATE_GROWTH_DISPERSION_SQL = f"""
SELECT month_date, division_code, count(*) AS n_states,
       sign(sum({_MEAN3})) * floor((2 * abs(sum({_MEAN3})) * 10 + count(*)) / (2 * count(*))) / 1000 AS mean_yoy_pct,
       CASE WHEN count(*) >= 2 THEN round(stddev_samp(yoy_pct) * 10000) / 10000 END AS stddev_yoy_pct
FROM ({marts.CPI_YOY_STATE_DIVISIONS_SQL}) WHERE yoy_pct IS NOT NULL
GROUP BY month_date, division_code
"""

STATE_NATIONAL_CORRELATION_SQL = f"""
WITH p AS (SELECT s.state_name, s.yoy_pct AS x, h.national_yoy_pct AS y
           FROM ({marts.CPI_YOY_STATE_SQL}) s LEFT JOIN ({_HEADLINE_SQL}) h USING (month_date))
SELECT state_name,
       CASE WHEN count(x + y) >= 2
             AND min(CASE WHEN y IS NOT NULL THEN x END) <> max(CASE WHEN y IS NOT NULL THEN x END)
             AND min(CASE WHEN x IS NOT NULL THEN y END) <> max(CASE WHEN x IS NOT NULL THEN y END)
            THEN round(covar_samp(x, y) / (stddev_samp(CASE WHEN y IS NOT NULL THEN x END)
                 * stddev_samp(CASE WHEN x IS NOT NULL THEN y END)) * 1000000) / 1000000 END AS r,
       count(x + y) AS n
FROM p GROUP BY state_name
"""

STATE_DIVISION_NATIONAL_CORRELATION_SQL = f"""
WITH p AS (SELECT s.state_name, s.division_code, CASE WHEN h.yoy_pct IS NOT NULL THEN s.yoy_pct END AS x,
                  CASE WHEN s.yoy_pct IS NOT NULL THEN h.yoy_pct END AS y
           FROM ({marts.CPI_YOY_STATE_DIVISIONS_SQL}) s
           LEFT JOIN ({marts.CPI_YOY_NATIONAL_SQL}) h USING (month_date, division_code))
SELECT state_name, division_code,
       CASE WHEN count(x) >= 2 AND min(x) <> max(x) AND min(y) <> max(y)
            THEN round(covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) * 1000000) / 1000000 END AS r,
       count(x) AS n
FROM p GROUP BY ALL
"""

STATE_VS_NATIONAL_GAP_SQL = f"""
SELECT s.month_date, s.state_name, s.yoy_pct AS state_yoy_pct, h.national_yoy_pct,
       round((s.yoy_pct - h.national_yoy_pct) * 100) / 100 AS gap_pct
FROM ({marts.CPI_YOY_STATE_SQL}) s JOIN ({_HEADLINE_SQL}) h USING (month_date)
WHERE s.yoy_pct IS NOT NULL
"""

DIVISION_FUEL_CORRELATION_SQL = f"""
WITH p AS (SELECT y.division_code, y.yoy_pct AS x, t.ron97_yoy_pct AS y
           FROM ({marts.CPI_YOY_NATIONAL_SQL}) y
           LEFT JOIN (SELECT month_date, ron97_yoy_pct FROM ({marts.TRANSPORT_VS_FUEL_SQL})) t USING (month_date))
SELECT division_code,
       CASE WHEN count(x + y) >= 2
             AND min(CASE WHEN y IS NOT NULL THEN x END) <> max(CASE WHEN y IS NOT NULL THEN x END)
             AND min(CASE WHEN x IS NOT NULL THEN y END) <> max(CASE WHEN x IS NOT NULL THEN y END)
            THEN round(covar_samp(x, y) / (stddev_samp(CASE WHEN y IS NOT NULL THEN x END)
                 * stddev_samp(CASE WHEN x IS NOT NULL THEN y END)) * 1000000) / 1000000 END AS r,
       count(x + y) AS n
FROM p GROUP BY division_code
"""

DIVISION_TOP_STATES_SQL = f"""
WITH y AS ({marts.CPI_YOY_STATE_DIVISIONS_SQL}),
     l AS (SELECT * FROM y WHERE month_date = (SELECT max(month_date) FROM y) AND yoy_pct IS NOT NULL),
     r AS (SELECT division_code, CAST(row_number() OVER (PARTITION BY division_code
                  ORDER BY yoy_pct DESC, state_name ASC) AS BIGINT) AS rank, state_name, yoy_pct FROM l)
SELECT * FROM r WHERE rank <= {TOP_STATES}
"""

LATEST_MONTH_COVERAGE_SQL = f"""
WITH o AS (SELECT * FROM ({clean.CLEAN_CPI_STATE_SQL}) WHERE division_code = 'overall'),
     n AS (SELECT max(month_date) AS newest FROM o)
SELECT state_name, max(month_date) AS last_month,
       CAST((SELECT year(newest) * 12 + month(newest) FROM n)
            - (year(max(month_date)) * 12 + month(max(month_date))) AS BIGINT) AS months_behind,
       count(*) AS n_months
FROM o GROUP BY state_name
"""

SERIES_GAP_REPORT_SQL = f"""
WITH s AS (
  SELECT 'national' AS source, CAST(NULL AS VARCHAR) AS state_name, division_code, date_key AS d
  FROM ({star.FACT_CPI_NATIONAL_SQL})
  UNION ALL
  SELECT 'state', state_name, division_code, month_date
  FROM ({clean.CLEAN_CPI_STATE_SQL}) WHERE division_code IN ({", ".join("'" + c + "'" for c in star.DIVISION_CODES)})),
     g AS (SELECT *, (year(d) * 12 + month(d))
                  - lag(year(d) * 12 + month(d)) OVER (PARTITION BY source, state_name, division_code ORDER BY d) AS step
           FROM s)
SELECT source, state_name, division_code, min(d) AS first_month, max(d) AS last_month, count(*) AS n_rows,
       count(*) FILTER (WHERE step > 1) AS n_breaks,
       CAST(coalesce(sum(step - 1) FILTER (WHERE step > 1), 0) AS BIGINT) AS n_missing_months
FROM g GROUP BY source, state_name, division_code HAVING count(*) FILTER (WHERE step > 1) > 0
"""
