"""Readers for the raw feeds, one Parquet table per feed under a root folder.

Feeds keep their delivered names and raw types: dates stay ISO text until the
clean layer casts them, so a malformed date fails the job there rather than
silently turning into NULL here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CPI_NATIONAL = "cpi_national_feed"
CPI_STATE = "cpi_state_feed"
FUEL_PRICE = "fuel_price_feed"
DELIVERIES = "feed_deliveries"
NATIONAL_WEIGHTS = "national_weights_feed"
STATE_WEIGHTS = "state_weights_feed"

FEED_TABLES = (CPI_NATIONAL, CPI_STATE, FUEL_PRICE, DELIVERIES, NATIONAL_WEIGHTS, STATE_WEIGHTS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def cpi_national(spark: SparkSession, root: str) -> DataFrame:
    """National CPI by division: date, division, index."""
    return read_table(spark, root, CPI_NATIONAL)


def cpi_state(spark: SparkSession, root: str) -> DataFrame:
    """CPI by area and division: date, state, division, index."""
    return read_table(spark, root, CPI_STATE)


def fuel_price(spark: SparkSession, root: str) -> DataFrame:
    """Weekly fuel prices: date, series_type, ron95, ron97, diesel."""
    return read_table(spark, root, FUEL_PRICE)


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """API fetch log: delivery_id, dataset_id, fetched_at, status_code, payload."""
    return read_table(spark, root, DELIVERIES)


def national_weights(spark: SparkSession, root: str) -> DataFrame:
    """National basket weights: date, division, weight."""
    return read_table(spark, root, NATIONAL_WEIGHTS)


def state_weights(spark: SparkSession, root: str) -> DataFrame:
    """Basket weights by area: date, state, division, weight."""
    return read_table(spark, root, STATE_WEIGHTS)
