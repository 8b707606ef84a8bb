"""Continuous cleaning of the area CPI feed with Structured Streaming.

New feed files are read as a stream; every micro-batch is merged into the
stored clean table by natural key (``plans.incremental.merge_batch``). Rows
may arrive in any order and arbitrarily late: the merge keeps the smallest
plausible level per key, so the table always equals cleaning everything that
has arrived. The stream's checkpoint records which files are done, and a
replayed micro-batch changes nothing, so a restart resumes without loss or
repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricewell.plans.incremental import merge_batch, read_clean_table
from pricewell.sources import feeds
from pricewell.sources.storage import output_dir, source_tag

CPI_STATE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("index", T.DoubleType()),
    ]
)


def run_state_clean_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_glob: str = f"{feeds.CPI_STATE}*.parquet",
    files_per_batch: int = 1000,
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """Merge arriving feed files into the clean table.

    By default every file available now is processed and the call returns;
    run it again (or on a schedule) to pick up later files. With
    ``processing_time`` the stream keeps running and its handle is returned.
    """
    stream = (
        spark.readStream.schema(CPI_STATE_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        # The pattern matches single files and folders of part files alike.
        .parquet(f"{source_dir}/{file_glob}")
    )

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(table_path, batch)

    writer = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        # Keep running: a micro-batch every ``processing_time`` (e.g. "5 minutes").
        return writer.trigger(processingTime=processing_time).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def streaming_state_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean area table maintained by the stream over the feed folder ``root``."""
    base = output_dir(spark, "state_stream", source_tag(root))
    table = f"{base}/table"
    run_state_clean_stream(spark, root, table, f"{base}/checkpoint")
    return read_clean_table(spark, table)
