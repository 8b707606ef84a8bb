"""Time-series operators: growth, resampling, gaps, runs and latest values.

Windows are always partitioned by the series key, so each task holds whole
series and a series is bounded by its number of periods, not by the data
volume. Where a caller passes no key (one series, e.g. one row per month),
the input is bounded by the calendar span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import (
    exact_mean_rounded,
    month_ordinal,
    pct_change,
    round_half_away,
)


def _series_window(keys: Sequence[str], order: Column | str):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


def row_lag_growth(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value: str,
    out: str = "yoy_pct",
    periods: int = 12,
    decimals: int = 2,
) -> DataFrame:
    """Growth against the value ``periods`` rows earlier in each series.

    Rows, not calendar months, are counted, so a missing period shifts the
    base. The first ``periods`` rows of each series get NULL.
    """
    base = F.lag(F.col(value), periods).over(_series_window(keys, date_col))
    return df.withColumn(out, round_half_away(pct_change(F.col(value), base), decimals))


def calendar_lag_growth(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value: str,
    out: str = "yoy_pct",
    months: int = 12,
    decimals: int = 2,
) -> DataFrame:
    """Growth against the same calendar month ``months`` earlier; NULL without such a row.

    A range frame on the month ordinal picks exactly the row ``months``
    earlier, so gaps never shift the base. Of several rows in that month the
    one with the earliest date is the base.
    """
    ordinal = month_ordinal(F.col(date_col))
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(ordinal)
    base = F.min(F.struct(date_col, value)).over(w.rangeBetween(-months, -months))[value]
    return df.withColumn(out, round_half_away(pct_change(F.col(value), base), decimals))


def monthly_mean(
    df: DataFrame,
    date_col: str,
    values: Sequence[str],
    out_date: str = "month_date",
    input_decimals: int = 2,
    output_decimals: int = 3,
) -> DataFrame:
    """Resample to calendar months with the exact mean of each value column.

    NULLs are ignored; a month with no row has no output row.
    """
    month = F.trunc(F.col(date_col), "month").alias(out_date)
    aggs = [exact_mean_rounded(F.col(v), input_decimals, output_decimals).alias(v) for v in values]
    return df.groupBy(month).agg(*aggs)


def series_breaks(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    break_when: str = "gap",
) -> DataFrame:
    """Per series: first and last date, rows, breaks and missing months.

    ``break_when="gap"`` counts consecutive pairs more than one month apart;
    ``"not_next"`` counts every pair whose month ordinals do not differ by
    exactly one (so two rows in one month also count).
    """
    ordinal = month_ordinal(F.col(date_col))
    prev = F.lag(ordinal).over(_series_window(keys, date_col))
    step = ordinal - prev
    is_break = (step > 1) if break_when == "gap" else (step != 1)
    with_step = df.select(*keys, F.col(date_col), step.alias("_step"), is_break.alias("_break"))
    return with_step.groupBy(*keys).agg(
        F.min(date_col).alias("first_month"),
        F.max(date_col).alias("last_month"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count(F.when(F.col("_break"), F.lit(1))).cast("long").alias("n_breaks"),
        F.coalesce(F.sum(F.when(F.col("_step") > 1, F.col("_step") - 1)), F.lit(0))
        .cast("long")
        .alias("n_missing_months"),
    )


def value_runs(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value: str,
    min_length: int = 1,
) -> DataFrame:
    """Maximal runs of consecutive non-NULL rows holding the same value.

    NULL rows are skipped, not treated as breaks. Classic gaps-and-islands: a
    running count of value changes labels each run.
    """
    present = df.where(F.col(value).isNotNull())
    w = _series_window(keys, date_col)
    changed = F.coalesce(F.lag(F.col(value)).over(w) != F.col(value), F.lit(True))
    labelled = present.withColumn("_new", changed.cast("int")).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = labelled.groupBy(*keys, "_run").agg(
        F.first(value).alias(value),
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
        F.count(F.lit(1)).cast("long").alias("n_obs"),
    )
    return runs.where(F.col("n_obs") >= F.lit(min_length)).drop("_run")


def rows_at_latest(df: DataFrame, date_col: str, newest: Column | None = None) -> DataFrame:
    """Rows whose ``date_col`` equals the table-wide maximum (a scalar subquery).

    ``newest`` may supply that maximum from a cheaper source holding the same
    dates, e.g. the filtered input rows before deduplication.
    """
    latest = newest if newest is not None else df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == latest)


def latest_row(df: DataFrame, date_col: str) -> DataFrame:
    """The single row with the largest ``date_col`` (a top-1, not a full sort)."""
    return df.orderBy(F.col(date_col).desc_nulls_last()).limit(1)


def rolling_median(
    df: DataFrame, keys: Sequence[str], date_col: str, value: str, out: str = "expected", reach: int = 2
) -> DataFrame:
    """Median of each reading and up to ``reach`` readings on either side of it in its series.

    Readings are counted, not dates, so gaps make no difference; NULL readings
    must be gone already. An even number gives the mean of the middle two.
    """
    w = _series_window(keys, date_col)
    around = F.array_sort(F.filter(F.array(*[F.lag(value, k).over(w) for k in range(-reach, reach + 1)]), F.isnotnull))
    n = F.size("_around")
    lower = F.get("_around", F.floor((n - 1) / 2).cast("int"))
    upper = F.get("_around", F.floor(n / 2).cast("int"))
    return df.withColumn("_around", around).withColumn(out, (lower + upper) / F.lit(2.0)).drop("_around")


def value_in_force(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], date_col: str, value: str, within: Sequence[str] = ()
) -> DataFrame:
    """``df`` with the ``value`` of ``changes`` that applies on each row's date: the newest one not after it.

    Both sides have ``keys`` and ``date_col``; NULL is a key of its own. The
    changes are laid between the rows of their series and carried forward, so
    no row meets more than one change. ``within`` names the keys to deal the
    rows out by, if later windows need them so.
    """
    wanted = [*df.columns, value]
    rows = df.withColumn("_is_row", F.lit(True)).unionByName(
        changes.select(*keys, date_col, value).withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    if within:
        rows = rows.repartition(*within)
    w = Window.partitionBy(*keys).orderBy(date_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rows.withColumn(value, F.last(value, ignorenulls=True).over(w))
    return carried.where("_is_row").select(*wanted)


def first_in_month(df: DataFrame, keys: Sequence[str], date_col: str, value: str, out_date: str = "month_date") -> DataFrame:
    """One reading per series and calendar month, the one at its earliest date, dated the first of the month."""
    earliest = F.min(F.struct(date_col, value))
    monthly = df.groupBy(*keys, F.trunc(date_col, "month").alias("_month")).agg(earliest.alias("_earliest"))
    return monthly.select(*keys, F.col("_month").alias(out_date), F.col(f"_earliest.{value}").alias(value))
