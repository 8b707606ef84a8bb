"""Data-quality checks on the warehouse, each reporting rows of
(check_name, target, observed, passed).

Checks never raise: a failing case is a row with ``passed = false``, so the
suite always reports every case. Row-level checks are single aggregates
(``count`` of a condition), so each costs one scan of its table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators.cleaning import count_side_by_side
from pricewell.operators.timeseries import series_breaks
from pricewell.plans import star
from pricewell.plans.warehouse import Warehouse, build_warehouse, raw_feeds, warehouse_path

MIN_ROWS = {
    "clean.fuel_price": 400,
    "clean.cpi_national": 5000,
    "clean.cpi_state": 30000,
    "marts.fact_cpi_state": 30000,
    "marts.cpi_yoy_national": 5000,
}
UNIQUE_KEYS = {
    "clean.fuel_price": ("price_date",),
    "clean.cpi_national": ("month_date", "division_code"),
    "clean.cpi_state": ("month_date", "state_name", "division_code"),
}
EXPECTED_STATES = 16
INDEX_BOUNDS = (10.0, 500.0)
PRICE_BOUNDS = (1.0, 8.0)
GROWTH_BOUND = 40.0
FRESHNESS_CUTOFF = "2026-01-01"


def _result(observed_df: DataFrame, check: str, target: str, passed: Column) -> DataFrame:
    """Shape a one-row frame holding ``observed`` into a check row."""
    return observed_df.select(
        F.lit(check).alias("check_name"),
        F.lit(target).alias("target"),
        F.col("observed").cast("long").alias("observed"),
        passed.alias("passed"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_where(df: DataFrame, cond: Column) -> DataFrame:
    """One row: the number of rows where ``cond`` is true (NULL counts as false)."""
    return df.agg(F.count(F.when(cond, F.lit(1))).alias("observed"))


def check_min_rows(w: Warehouse, minimums: Mapping[str, int] = MIN_ROWS) -> DataFrame:
    return _union(
        [
            _result(w[t].agg(F.count(F.lit(1)).alias("observed")), "min_rows", t, F.col("observed") >= F.lit(m))
            for t, m in minimums.items()
        ]
    )


def check_exact_cardinality(w: Warehouse, expected: int = EXPECTED_STATES) -> DataFrame:
    counted = w["marts.dim_state"].agg(F.count(F.lit(1)).alias("observed"))
    return _result(counted, "exact_cardinality", "marts.dim_state", F.col("observed") == F.lit(expected))


def check_unmapped_codes(w: Warehouse) -> DataFrame:
    unmapped = ~F.coalesce(star.known_division(), F.lit(False))
    return _result(
        count_where(w["clean.cpi_national"], unmapped), "unmapped_codes", "clean.cpi_national", F.col("observed") == 0
    )


def check_unique_keys(w: Warehouse, keys: Mapping[str, tuple[str, ...]] = UNIQUE_KEYS) -> DataFrame:
    parts = []
    for t, cols in keys.items():
        if cols[-1] == "division_code":
            per_key = count_side_by_side(w[t], cols[:-1], cols[-1], star.DIVISION_CODES, "_n")
        else:
            per_key = w[t].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            _result(count_where(per_key, F.col("_n") > 1), "unique_keys", t, F.col("observed") == 0)
        )
    return _union(parts)


def check_index_range(w: Warehouse, bounds: tuple[float, float] = INDEX_BOUNDS) -> DataFrame:
    outside = ~F.col("cpi_index").between(F.lit(bounds[0]), F.lit(bounds[1]))
    return _result(
        count_where(w["marts.fact_cpi_national"], outside), "index_range", "marts.fact_cpi_national", F.col("observed") == 0
    )


def check_price_range(w: Warehouse, bounds: tuple[float, float] = PRICE_BOUNDS) -> DataFrame:
    lo, hi = F.lit(bounds[0]), F.lit(bounds[1])
    outside = ~F.col("ron97_rm").between(lo, hi) | ~F.col("diesel_rm").between(lo, hi)
    return _result(
        count_where(w["marts.fact_fuel_price"], outside), "price_range", "marts.fact_fuel_price", F.col("observed") == 0
    )


def check_growth_bound(w: Warehouse, bound: float = GROWTH_BOUND) -> DataFrame:
    too_big = F.abs(F.col("yoy_pct")) > F.lit(bound)
    return _result(
        count_where(w["marts.cpi_yoy_national"], too_big), "growth_bound", "marts.cpi_yoy_national", F.col("observed") == 0
    )


def check_referential_integrity(w: Warehouse) -> DataFrame:
    fact = w["marts.fact_cpi_state"]
    states = w["marts.dim_state"].select("state_key", F.lit(True).alias("_s"))
    divisions = w["marts.dim_division"].select("division_code", F.lit(True).alias("_d"))
    dates = w["marts.dim_date"].select("date_key", F.lit(True).alias("_t"))
    # Dimension keys are unique, so each left join keeps one row per fact row.
    # The division dimension is fourteen rows and the date dimension one row per
    # observed day of the calendar span: both bounded, so both are broadcast.
    # The area dimension grows with the data and is left to adaptive execution,
    # which broadcasts it only when measured small.
    joined = (
        fact.join(states, "state_key", "left")
        .join(F.broadcast(divisions), "division_code", "left")
        .join(F.broadcast(dates), "date_key", "left")
    )
    orphan = F.col("_s").isNull() | F.col("_d").isNull() | F.col("_t").isNull()
    return _result(
        count_where(joined, orphan), "referential_integrity", "marts.fact_cpi_state", F.col("observed") == 0
    )


def check_month_gaps(w: Warehouse) -> DataFrame:
    overall = w["marts.fact_cpi_national"].where(F.col("division_code") == F.lit(star.ALL_ITEMS))
    breaks = series_breaks(overall, [], "date_key", break_when="not_next")
    observed = breaks.agg(F.coalesce(F.sum("n_breaks"), F.lit(0)).alias("observed"))
    return _result(observed, "month_gaps", "marts.fact_cpi_national", F.col("observed") == 0)


def check_freshness(w: Warehouse, cutoff: str = FRESHNESS_CUTOFF) -> DataFrame:
    newest = w["marts.fact_cpi_national"].agg(F.max("date_key").alias("_max"))
    observed = newest.select(
        F.datediff(F.col("_max"), F.lit("1970-01-01").cast("date")).alias("observed"), "_max"
    )
    passed = F.coalesce(F.col("_max") >= F.lit(cutoff).cast("date"), F.lit(False))
    return _result(observed, "freshness", "marts.fact_cpi_national", passed)


def run_suite(w: Warehouse) -> DataFrame:
    """All sixteen cases together; failures are rows, never exceptions."""
    return _union(
        [
            check_min_rows(w),
            check_exact_cardinality(w),
            check_unmapped_codes(w),
            check_unique_keys(w),
            check_index_range(w),
            check_price_range(w),
            check_growth_bound(w),
            check_referential_integrity(w),
            check_month_gaps(w),
            check_freshness(w),
        ]
    )


# --- Queries over the raw feeds ------------------------------------------------


def dq_min_rows(spark: SparkSession, root: str) -> DataFrame:
    """Five key tables reach their minimum row counts."""
    return check_min_rows(Warehouse.from_feeds(spark, root))


def dq_exact_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """The area dimension holds exactly sixteen areas."""
    return check_exact_cardinality(Warehouse.from_feeds(spark, root))


def dq_unmapped_codes(spark: SparkSession, root: str) -> DataFrame:
    """Clean national rows whose division code is unknown or NULL."""
    return check_unmapped_codes(Warehouse.from_feeds(spark, root))


def dq_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys do not repeat in the three clean tables."""
    return check_unique_keys(Warehouse.from_feeds(spark, root))


def dq_index_range(spark: SparkSession, root: str) -> DataFrame:
    """National fact levels lie in the plausible range."""
    return check_index_range(Warehouse.from_feeds(spark, root))


def dq_price_range(spark: SparkSession, root: str) -> DataFrame:
    """RON97 and diesel prices lie in the plausible range per litre."""
    return check_price_range(Warehouse.from_feeds(spark, root))


def dq_growth_bound(spark: SparkSession, root: str) -> DataFrame:
    """No national growth value exceeds the bound in magnitude."""
    return check_growth_bound(Warehouse.from_feeds(spark, root))


def dq_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Every area fact row matches the area, division and date dimensions."""
    return check_referential_integrity(Warehouse.from_feeds(spark, root))


def dq_month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The national all-items series has no breaks between consecutive rows."""
    return check_month_gaps(Warehouse.from_feeds(spark, root))


def dq_freshness(spark: SparkSession, root: str) -> DataFrame:
    """The national fact reaches the freshness cutoff."""
    return check_freshness(Warehouse.from_feeds(spark, root))


def dq_suite(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then run every check on the stored tables."""
    built = build_warehouse(spark, raw_feeds(spark, root), warehouse_path(spark, root))
    return run_suite(built)


# --- Oracle SQL ------------------------------------------------------------------


def _check_sql(check: str, target: str, observed_sql: str, passed: str) -> str:
    return (
        f"SELECT '{check}' AS check_name, '{target}' AS target, CAST(observed AS BIGINT) AS observed, "
        f"{passed} AS passed FROM ({observed_sql})"
    )


def _sources():
    from pricewell.plans import clean, marts

    return {
        "clean.fuel_price": clean.CLEAN_FUEL_PRICE_SQL,
        "clean.cpi_national": clean.CLEAN_CPI_NATIONAL_SQL,
        "clean.cpi_state": clean.CLEAN_CPI_STATE_SQL,
        "marts.fact_cpi_state": star.FACT_CPI_STATE_SQL,
        "marts.fact_cpi_national": star.FACT_CPI_NATIONAL_SQL,
        "marts.fact_fuel_price": star.FACT_FUEL_PRICE_SQL,
        "marts.cpi_yoy_national": marts.CPI_YOY_NATIONAL_SQL,
        "marts.dim_state": star.DIM_STATE_SQL,
        "marts.dim_date": star.DIM_DATE_SQL,
    }


def _oracles() -> dict[str, str]:
    s = _sources()
    codes = ", ".join(f"'{c}'" for c in star.DIVISION_CODES)
    out = {
        "dq_min_rows": " UNION ALL ".join(
            _check_sql("min_rows", t, f"SELECT count(*) AS observed FROM ({s[t]})", f"observed >= {m}")
            for t, m in MIN_ROWS.items()
        ),
        "dq_exact_cardinality": _check_sql(
            "exact_cardinality", "marts.dim_state", f"SELECT count(*) AS observed FROM ({s['marts.dim_state']})",
            f"observed = {EXPECTED_STATES}",
        ),
        "dq_unmapped_codes": _check_sql(
            "unmapped_codes", "clean.cpi_national",
            f"SELECT count(*) FILTER (WHERE division_code IS NULL OR division_code NOT IN ({codes})) AS observed "
            f"FROM ({s['clean.cpi_national']})",
            "observed = 0",
        ),
        "dq_unique_keys": " UNION ALL ".join(
            _check_sql(
                "unique_keys", t,
                f"SELECT count(*) AS observed FROM (SELECT {', '.join(k)} FROM ({s[t]}) GROUP BY ALL HAVING count(*) > 1)",
                "observed = 0",
            )
            for t, k in UNIQUE_KEYS.items()
        ),
        "dq_index_range": _check_sql(
            "index_range", "marts.fact_cpi_national",
            f"SELECT count(*) FILTER (WHERE cpi_index NOT BETWEEN 10 AND 500) AS observed FROM ({s['marts.fact_cpi_national']})",
            "observed = 0",
        ),
        "dq_price_range": _check_sql(
            "price_range", "marts.fact_fuel_price",
            "SELECT count(*) FILTER (WHERE ron97_rm NOT BETWEEN 1 AND 8 OR diesel_rm NOT BETWEEN 1 AND 8) AS observed "
            f"FROM ({s['marts.fact_fuel_price']})",
            "observed = 0",
        ),
        "dq_growth_bound": _check_sql(
            "growth_bound", "marts.cpi_yoy_national",
            f"SELECT count(*) FILTER (WHERE abs(yoy_pct) > {GROWTH_BOUND}) AS observed FROM ({s['marts.cpi_yoy_national']})",
            "observed = 0",
        ),
        "dq_referential_integrity": _check_sql(
            "referential_integrity", "marts.fact_cpi_state",
            f"SELECT count(*) FILTER (WHERE s.state_key IS NULL OR d.division_code IS NULL OR t.date_key IS NULL) AS observed "
            f"FROM ({s['marts.fact_cpi_state']}) f LEFT JOIN ({s['marts.dim_state']}) s ON s.state_key = f.state_key "
            f"LEFT JOIN ({star.DIM_DIVISION_SQL}) d ON d.division_code = f.division_code "
            f"LEFT JOIN ({s['marts.dim_date']}) t ON t.date_key = f.date_key",
            "observed = 0",
        ),
        "dq_month_gaps": _check_sql(
            "month_gaps", "marts.fact_cpi_national",
            "SELECT count(*) FILTER (WHERE step <> 1) AS observed FROM (SELECT (year(date_key) * 12 + month(date_key)) "
            "- lag(year(date_key) * 12 + month(date_key)) OVER (ORDER BY date_key) AS step "
            f"FROM ({s['marts.fact_cpi_national']}) WHERE division_code = 'overall')",
            "observed = 0",
        ),
        "dq_freshness": _check_sql(
            "freshness", "marts.fact_cpi_national",
            f"SELECT max(date_key) - DATE '1970-01-01' AS observed, max(date_key) AS mx FROM ({s['marts.fact_cpi_national']})",
            f"coalesce(mx >= DATE '{FRESHNESS_CUTOFF}', false)",
        ),
    }
    out["dq_suite"] = " UNION ALL ".join(
        out[k]
        for k in (
            "dq_min_rows", "dq_exact_cardinality", "dq_unmapped_codes", "dq_unique_keys", "dq_index_range",
            "dq_price_range", "dq_growth_bound", "dq_referential_integrity", "dq_month_gaps", "dq_freshness",
        )
    )
    return out


CHECK_SQL = _oracles()
