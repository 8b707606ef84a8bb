"""The four BI extracts: national growth, area growth, fuel prices and
transport versus fuel, each written as CSV and read back as written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.plans import marts, star
from pricewell.plans.warehouse import Warehouse
from pricewell.sources.csv_sink import read_csv, write_csv
from pricewell.sources.storage import output_dir, source_tag


@dataclass(frozen=True)
class Extract:
    file_name: str
    headers: tuple[str, ...]
    read_schema: T.StructType  # column names returned after reading back
    order: tuple[str, ...]
    single_file: bool  # True when the table is bounded by the calendar span
    source: Callable[[Warehouse], DataFrame]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _national(w: Warehouse) -> DataFrame:
    return w["marts.cpi_yoy_national"].where(F.col("yoy_pct").isNotNull()).select(
        "month_date", "division_code", "division_name", "cpi_index", "yoy_pct"
    )


def _state(w: Warehouse) -> DataFrame:
    return w["marts.cpi_yoy_state"].where(F.col("yoy_pct").isNotNull()).select(
        "month_date", "state_name", "cpi_index", "yoy_pct"
    )


def _fuel(w: Warehouse) -> DataFrame:
    return w["marts.fact_fuel_price"].select("date_key", "ron95_rm", "ron97_rm", "diesel_rm")


def _transport(w: Warehouse) -> DataFrame:
    return w["marts.transport_vs_fuel"].where(
        F.col("transport_cpi_yoy_pct").isNotNull() & F.col("ron97_yoy_pct").isNotNull()
    ).select("month_date", "transport_cpi_yoy_pct", "ron97_rm", "ron97_yoy_pct")


D, S, X = T.DateType(), T.StringType(), T.DoubleType()

EXTRACTS = {
    "cpi_national.csv": Extract(
        "cpi_national.csv",
        ("Month", "DivisionCode", "Division", "CPI Index", "YoY %"),
        _schema(("month", D), ("division_code", S), ("division_name", S), ("cpi_index", X), ("yoy_pct", X)),
        ("month_date", "division_code"),
        True,
        _national,
    ),
    "cpi_state.csv": Extract(
        "cpi_state.csv",
        ("Month", "State", "CPI Index", "YoY %"),
        _schema(("month", D), ("state_name", S), ("cpi_index", X), ("yoy_pct", X)),
        ("month_date", "state_name"),
        False,
        _state,
    ),
    "fuel_prices.csv": Extract(
        "fuel_prices.csv",
        ("Date", "RON95", "RON97", "Diesel"),
        _schema(("Date", D), ("RON95", X), ("RON97", X), ("Diesel", X)),
        ("date_key",),
        True,
        _fuel,
    ),
    "transport_vs_fuel.csv": Extract(
        "transport_vs_fuel.csv",
        ("Month", "Transport CPI YoY %", "RON97 RM", "RON97 YoY %"),
        _schema(("month", D), ("transport_cpi_yoy_pct", X), ("ron97_rm", X), ("ron97_yoy_pct", X)),
        ("month_date",),
        True,
        _transport,
    ),
}


def extracts_dir(spark: SparkSession, root: str) -> str:
    """Where the extracts of the feeds under ``root`` are stored."""
    return output_dir(spark, "extracts", source_tag(root))


def write_extract(spark: SparkSession, w: Warehouse, name: str, folder: str) -> int:
    spec = EXTRACTS[name]
    return write_csv(spec.source(w), f"{folder}/{name}", spec.headers, spec.order, spec.single_file)


def read_extract(spark: SparkSession, name: str, folder: str) -> DataFrame:
    return read_csv(spark, f"{folder}/{name}", EXTRACTS[name].headers, EXTRACTS[name].read_schema)


def export_all(spark: SparkSession, w: Warehouse, folder: str, concurrent_writes: int = 4) -> DataFrame:
    """Write all four extracts, replacing earlier ones; one row per extract with rows written.

    The extracts are independent, so they are written as concurrent Spark jobs.
    """
    with ThreadPoolExecutor(max_workers=concurrent_writes) as pool:
        futures = {name: pool.submit(write_extract, spark, w, name, folder) for name in EXTRACTS}
        counts = [(name, future.result()) for name, future in futures.items()]
    return spark.createDataFrame(counts, "extract string, n_rows bigint")


def _export_one(spark: SparkSession, root: str, name: str) -> DataFrame:
    folder = extracts_dir(spark, root)
    write_extract(spark, Warehouse.from_feeds(spark, root), name, folder)
    return read_extract(spark, name, folder)


def export_cpi_national(spark: SparkSession, root: str) -> DataFrame:
    """National growth extract (months with growth), as read back from the CSV."""
    return _export_one(spark, root, "cpi_national.csv")


def export_cpi_state(spark: SparkSession, root: str) -> DataFrame:
    """Area growth extract (months with growth), as read back from the CSV."""
    return _export_one(spark, root, "cpi_state.csv")


def export_fuel_prices(spark: SparkSession, root: str) -> DataFrame:
    """Full fuel price history extract, as read back from the CSV."""
    return _export_one(spark, root, "fuel_prices.csv")


def export_transport_vs_fuel(spark: SparkSession, root: str) -> DataFrame:
    """Transport growth versus RON97 extract, as read back from the CSV."""
    return _export_one(spark, root, "transport_vs_fuel.csv")


def export_extracts(spark: SparkSession, root: str) -> DataFrame:
    """All four extracts from the warehouse; rows written per extract."""
    return export_all(spark, Warehouse.from_feeds(spark, root), extracts_dir(spark, root))


# --- Oracle SQL ------------------------------------------------------------------

EXPORT_CPI_NATIONAL_SQL = f"""
SELECT month_date AS month, division_code, division_name, cpi_index, yoy_pct
FROM ({marts.CPI_YOY_NATIONAL_SQL}) WHERE yoy_pct IS NOT NULL
"""

EXPORT_CPI_STATE_SQL = f"""
SELECT month_date AS month, state_name, cpi_index, yoy_pct FROM ({marts.CPI_YOY_STATE_SQL}) WHERE yoy_pct IS NOT NULL
"""

EXPORT_FUEL_PRICES_SQL = f"""
SELECT date_key AS "Date", ron95_rm AS RON95, ron97_rm AS RON97, diesel_rm AS Diesel FROM ({star.FACT_FUEL_PRICE_SQL})
"""

EXPORT_TRANSPORT_VS_FUEL_SQL = f"""
SELECT month_date AS month, transport_cpi_yoy_pct, ron97_rm, ron97_yoy_pct FROM ({marts.TRANSPORT_VS_FUEL_SQL})
WHERE transport_cpi_yoy_pct IS NOT NULL AND ron97_yoy_pct IS NOT NULL
"""

EXPORT_EXTRACTS_SQL = f"""
SELECT 'cpi_national.csv' AS extract, count(*) AS n_rows FROM ({EXPORT_CPI_NATIONAL_SQL})
UNION ALL SELECT 'cpi_state.csv', count(*) FROM ({EXPORT_CPI_STATE_SQL})
UNION ALL SELECT 'fuel_prices.csv', count(*) FROM ({EXPORT_FUEL_PRICES_SQL})
UNION ALL SELECT 'transport_vs_fuel.csv', count(*) FROM ({EXPORT_TRANSPORT_VS_FUEL_SQL})
"""
