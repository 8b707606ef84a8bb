"""Twelve-month forecasts of every area and division series, with a backtest.

Spark brings each series together as one short array. The arrays of a batch
form a matrix, and the model is fitted to all of its series at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.functions.columns import month_ordinal
from pricewell.functions.smoothing import forecast
from pricewell.operators.timeseries import first_in_month
from pricewell.plans import clean, levels, star
from pricewell.sources import feeds

MONTHS = 12
MIN_READINGS = 24
_SERIES_PER_MATRIX = 4096


def _matrix(lists: pa.Array, first: int, last: int) -> np.ndarray:
    """Rows of (months back, value) pairs as a matrix of months ``first`` to ``last`` back; NaN where there is none."""
    pairs, row = lists.flatten(), lists.value_parent_indices().to_numpy()
    back, value = pairs.field("back").to_numpy(), pairs.field("value").to_numpy()
    out = np.full((len(lists), first - last + 1), np.nan)
    inside = (back <= first) & (back >= last)
    out[row[inside], first - back[inside]] = value[inside]
    return out


def forecast_series(series: DataFrame, readings: str = "readings") -> DataFrame:
    """``series`` with ``predicted`` and ``actual`` in place of ``readings``: arrays of 2 * MONTHS values.

    ``readings`` holds structs of ``back``, months before the newest, and
    ``value``, at least one of which is MONTHS or more back. The first MONTHS
    predictions end with the newest month and only know what came before them;
    the others follow it.
    """
    others = [c for c in series.columns if c != readings]
    numbers = T.ArrayType(T.DoubleType())
    schema = series.select(*others).schema.add("predicted", numbers).add("actual", numbers)

    def lists(values: np.ndarray) -> pa.Array:
        flat = pa.array(values.ravel(), from_pandas=True)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _SERIES_PER_MATRIX):
                batch = whole.slice(at, _SERIES_PER_MATRIX)
                column = batch.column(readings)
                known = _matrix(column, int(column.flatten().field("back").to_numpy().max()), 0)
                predicted = np.hstack([forecast(known[:, :-MONTHS], MONTHS), forecast(known, MONTHS)])
                actual = np.hstack([known[:, -MONTHS:], np.full((len(known), MONTHS), np.nan)])
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], lists(predicted), lists(actual)], names=schema.names)

    return series.mapInArrow(fit, schema)


def state_cpi_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for the last twelve months, beside what happened, and for the next twelve.

    Series with fewer than 24 months before the backtest have none.
    """
    monthly = first_in_month(levels.area_levels(spark, root, whole_areas=True), levels.SERIES, "date_key", "cpi_index")
    # Cleaning keeps every month, so the newest one is found without it.
    typed = clean.typed_cpi_state(feeds.cpi_state(spark, root)).where(star.known_division())
    newest = typed.select(F.max(F.trunc("month_date", "month"))).scalar()
    back = (month_ordinal(newest) - month_ordinal(F.col("month_date"))).cast("int")
    readings = (
        monthly.select(*levels.SERIES, F.struct(back.alias("back"), F.col("cpi_index").alias("value")).alias("reading"))
        .groupBy(*levels.SERIES)
        .agg(F.collect_list("reading").alias("readings"), F.count_if(F.col("reading.back") >= MONTHS).alias("_known"))
        .where(F.col("_known") >= MIN_READINGS)
        .drop("_known")
    )
    rows = forecast_series(readings).select(*levels.SERIES, F.posexplode(F.arrays_zip("predicted", "actual")).alias("_at", "_month"))
    return rows.select(
        *levels.SERIES,
        F.add_months(newest, F.col("_at") - (MONTHS - 1)).alias("month_date"),
        "_month.predicted",
        "_month.actual",
    )
