"""Incremental upkeep of the clean area table by natural-key merge.

A batch of raw area rows is cleaned exactly as the full clean job, then
appended to the stored table; reading keeps the smallest level per key. ``min``
is commutative, associative and idempotent, so any split of the feed into
batches, in any order, merged any number of times, ends at the same table as
cleaning the whole feed at once.

A merge never rewrites or removes a stored file. One that stops halfway leaves
earlier batches as they were, and running it again completes it. Its cost
depends on the batch alone, and its work is spread by key, even where a batch
holds a single month. ``compact`` writes the table anew once many batches
have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from pricewell.plans.clean import least_cpi_state, typed_cpi_state
from pricewell.sources.storage import write_table

CLEAN_STATE_SCHEMA = "month_date date, state_name string, division_code string, cpi_index double"


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean table over all batches merged so far (empty if there were none)."""
    try:
        stored = spark.read.schema(CLEAN_STATE_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], CLEAN_STATE_SCHEMA)
    return least_cpi_state(stored)


def merge_batch(path: str, raw_batch: DataFrame) -> None:
    """Merge one batch of raw area rows into the clean table at ``path``."""
    # Sorted files let a filter on months skip most row groups.
    least_cpi_state(typed_cpi_state(raw_batch)).write.mode("append").parquet(path)


def merge_batches(spark: SparkSession, path: str, batches: list[DataFrame]) -> DataFrame:
    """Merge ``batches`` in order and return the stored table."""
    for batch in batches:
        merge_batch(path, batch)
    return read_clean_table(spark, path)


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Write the table at ``path`` to ``target`` with one row per key; later merges go there."""
    if path.rstrip("/") == target.rstrip("/"):
        raise ValueError("the compacted table needs a folder of its own")
    write_table(read_clean_table(spark, path), target)
