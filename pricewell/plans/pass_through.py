"""How much of a fuel price change reaches transport prices, and how fast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators.timeseries import first_in_month
from pricewell.plans import levels, marts
from pricewell.plans.breaks import monthly_growth
from pricewell.plans.outliers import usual_levels

TRANSPORT = "07"
#: Price changes of the same month and of so many months before it.
LAGS = 3
MIN_MONTHS = 24


def fit_line(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float | None] | None:
    """Least-squares coefficients of ``y`` on the columns of ``x`` beside a constant, and the share explained.

    None where no single fit is the best one. The share is None if ``y`` never changes.
    """
    x, y = x - x.mean(0), y - y.mean()
    effects, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    if rank < x.shape[1]:
        return None
    varies = np.ptp(y) > 0
    return effects, 1 - ((y - x @ effects) ** 2).sum() / (y**2).sum() if varies else None


def fit_areas(areas: DataFrame) -> DataFrame:
    """Per row (state_name, months): the fit of each area's changes.

    ``months`` is an array of arrays: the transport change, and the price
    changes from the same month back.
    """
    names = [*[f"effect_{k}" for k in range(LAGS + 1)], "total_effect", "r_squared"]
    schema = ", ".join(["state_name string", "n_months long", *[f"{n} double" for n in names]])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, months in zip(batch.column("state_name").to_pylist(), batch.column("months").to_pylist()):
                table = np.array(months, float).reshape(-1, LAGS + 2)
                found = fit_line(table[:, 1:], table[:, 0]) if len(table) >= MIN_MONTHS else None
                fitted = [None] * len(names) if found is None else [*found[0].tolist(), float(found[0].sum()), found[1]]
                rows.append((name, len(table), *fitted))
            kinds = [pa.string(), pa.int64(), *[pa.float64()] * len(names)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(columns, names=["state_name", "n_months", *names])

    return areas.mapInArrow(fit, schema)


def fuel_pass_through(spark: SparkSession, root: str) -> DataFrame:
    """Effect of RON97 price changes on transport prices over four months, for the nation and every area."""
    transport = usual_levels(levels.all_levels(spark, root, TRANSPORT))
    monthly = first_in_month(transport, ["state_name"], "date_key", "cpi_index")
    changes = monthly_growth(monthly, ["state_name"], "cpi_index")
    prices = marts.fuel_monthly(spark, root).where("ron97_rm is not null").select("month_date", "ron97_rm")
    # One row per month: the windows over it and its broadcast stay small whatever the areas are.
    price_changes = monthly_growth(prices.withColumn("_all", F.lit(1)), ["_all"], "ron97_rm", "price_change")
    lagged = None
    for lag in range(LAGS + 1):
        moved = price_changes.select(F.add_months("month_date", lag).alias("month_date"), F.col("price_change").alias(f"price_{lag}"))
        lagged = moved if lagged is None else lagged.join(moved, "month_date")
    row = F.array("growth", *[f"price_{lag}" for lag in range(LAGS + 1)])
    paired = changes.join(F.broadcast(lagged), "month_date").select("state_name", row.alias("month"))
    # Areas without a month that takes part have a row too.
    areas = monthly.select("state_name", F.lit(None).cast("array<double>").alias("month")).distinct()
    return fit_areas(paired.unionByName(areas).groupBy("state_name").agg(F.collect_list("month").alias("months")))
