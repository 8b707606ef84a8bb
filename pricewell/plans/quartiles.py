"""The usual range of delivered area levels, kept up to date batch by batch.

A batch leaves one small quantile sketch per month and division. Sketches of
any batches merge into that of all their readings, so earlier batches are
never read again, and a reading is within a known error of the exact one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricewell.plans.clean import typed_cpi_state

KEYS = ["month_date", "division_code"]
#: Size of a sketch; at 1,000, ranks are off by less than 0.4% in 99 of 100 cases.
SKETCH_SIZE = 1000
#: Sketches a task may hold at once, of at most about 25 KB each.
SKETCHES_IN_MEMORY = 8192
_FALLBACK = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
_SCHEMA = "month_date date, division_code string, n_readings long, sketch binary, batch_id string"


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], _SCHEMA)


@contextmanager
def _sketches_in_memory(spark: SparkSession) -> Iterator[None]:
    """Let tasks hold the sketches of all months and divisions while a batch is added.

    By default, a task that meets more than 128 groups sorts all its readings,
    and spills them where they don't fit in memory.
    """
    before = spark.conf.get(_FALLBACK, None)
    spark.conf.set(_FALLBACK, str(SKETCHES_IN_MEMORY))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FALLBACK)
        else:
            spark.conf.set(_FALLBACK, before)


def add_batch(spark: SparkSession, path: str, batch_id: str, raw_batch: DataFrame) -> None:
    """Add the plausible readings of a batch to the sketches at ``path``, unless a batch of that id is there.

    A write that stops halfway leaves no visible files, so it can be repeated.
    """
    if _stored(spark, path).where(F.col("batch_id") == batch_id).head(1):
        return
    sketches = typed_cpi_state(raw_batch).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_readings"), F.kll_sketch_agg_double("cpi_index", SKETCH_SIZE).alias("sketch")
    )
    with _sketches_in_memory(raw_batch.sparkSession):
        sketches.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(path)


def level_quartiles(spark: SparkSession, path: str) -> DataFrame:
    """Readings and their approximate quartiles per month and division, over all batches at ``path``."""
    merged = _stored(spark, path).groupBy(*KEYS).agg(
        F.sum("n_readings").alias("n_readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return merged.select(
        *KEYS, "n_readings", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(p) for p, q in quartiles.items()]
    )
