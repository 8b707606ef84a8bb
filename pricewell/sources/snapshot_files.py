"""Snapshot files: one JSON array of flat records per file, optionally gzipped.

Each file is read whole (``wholetext``), validated with the same rules as a
fetched payload, and exploded into one row per record. Fields are typed as
the feed declares them: text fields keep the JSON string exactly (so a code
such as ``01`` keeps its leading zero), numeric fields take JSON numbers or
decimal text. A file that is not a non-empty array of objects fails the job
with its path and reason, so a damaged snapshot is never read as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.sources.deliveries import KNOWN_DATASETS, split_records, type_records, validate_deliveries

FEED_COLUMNS = {
    "cpi_headline": ("date", "division", "index"),
    "cpi_state": ("date", "state", "division", "index"),
    "fuelprice": ("date", "series_type", "ron95", "ron97", "diesel"),
}


def read_snapshot_files(spark: SparkSession, path: str, dataset_id: str) -> DataFrame:
    """Raw feed rows of every snapshot file under ``path`` for one dataset.

    Columns: the feed's own columns, then ``source_file`` and ``record_no``.
    """
    if dataset_id not in KNOWN_DATASETS:
        raise ValueError(f"unknown dataset {dataset_id!r}; choose from {list(KNOWN_DATASETS)}")
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("payload"), F.input_file_name().alias("source_file")
    )
    checked = validate_deliveries(files.withColumn("dataset_id", F.lit(dataset_id)))
    failure = F.raise_error(F.concat(F.lit("bad snapshot file "), F.col("source_file"), F.lit(": "), F.col("reason")))
    guarded = checked.withColumn("payload", F.when(F.col("accepted"), F.col("payload")).otherwise(failure.cast("string")))
    typed = type_records(split_records(guarded.select("dataset_id", "source_file", "payload")))
    return typed.select(*FEED_COLUMNS[dataset_id], "source_file", "record_no")
