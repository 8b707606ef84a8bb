"""When each CPI series changed pace: its stretches of steady monthly growth."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.functions.columns import month_ordinal, pct_change
from pricewell.functions.segments import best_divisions
from pricewell.operators.timeseries import first_in_month
from pricewell.plans import levels
from pricewell.plans.outliers import usual_levels

MIN_MONTHS = 12
_SERIES_PER_MATRIX = 1024


def monthly_growth(monthly: DataFrame, keys: list[str], value: str, out: str = "growth") -> DataFrame:
    """Percent change against the calendar month before, where both have a value (one row per ``month_date``)."""
    before = Window.partitionBy(*keys).orderBy(month_ordinal(F.col("month_date"))).rangeBetween(-1, -1)
    changed = monthly.withColumn(out, pct_change(F.col(value), F.first(value).over(before)))
    return changed.where(F.col(out).isNotNull())


def steady_stretches(series: DataFrame, readings: str = "readings", shortest: int = MIN_MONTHS) -> DataFrame:
    """One row per stretch in place of ``readings``, a sorted array of (month, growth) with ``shortest`` at least."""
    others = [c for c in series.columns if c != readings]
    added = [("first_month", T.DateType()), ("last_month", T.DateType()), ("n_months", T.LongType()), ("mean_growth_pct", T.DoubleType())]
    schema = T.StructType([*series.select(*others).schema.fields, *[T.StructField(*field) for field in added]])

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _SERIES_PER_MATRIX):
                batch = whole.slice(at, _SERIES_PER_MATRIX)
                lists = batch.column(readings)
                sizes = lists.value_lengths().to_numpy()
                months, growth = lists.flatten().field("month"), lists.flatten().field("growth").to_numpy()
                values = np.zeros((len(sizes), sizes.max()))
                values[np.arange(values.shape[1]) < sizes[:, None]] = growth
                ends = best_divisions(values, sizes, shortest)
                row = np.repeat(np.arange(len(ends)), [len(e) for e in ends])
                stop = np.concatenate(ends) + (np.cumsum(sizes) - sizes)[row]
                start = np.append(0, stop[:-1])
                means = np.add.reduceat(growth, start) / (stop - start)
                columns = [months.take(pa.array(start)), months.take(pa.array(stop - 1)), pa.array(stop - start), pa.array(means)]
                same = [batch.column(c).take(pa.array(row)) for c in others]
                yield pa.RecordBatch.from_arrays([*same, *columns], names=schema.names)

    return series.mapInArrow(divide, schema)


def cpi_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of steady growth of every national and area series, without levels that stand far off."""
    monthly = first_in_month(usual_levels(levels.all_levels(spark, root)), levels.SERIES, "date_key", "cpi_index")
    growth = monthly_growth(monthly, levels.SERIES, "cpi_index")
    readings = F.array_sort(F.collect_list(F.struct(F.col("month_date").alias("month"), "growth"))).alias("readings")
    series = growth.groupBy(*levels.SERIES).agg(readings).where(F.size("readings") >= MIN_MONTHS)
    return steady_stretches(series)
