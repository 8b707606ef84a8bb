"""Continuous snapshot landing with Structured Streaming.

Delivery log files are read as a stream. Each micro-batch lands its accepted
payloads in the append-only snapshot store and appends one verdict per new
delivery id to a verdict log. Both writes skip delivery ids already present,
so repeats, replays and restarts change nothing, and arrival order does not
matter: the current snapshot per dataset is always derived from the whole
verdict log (newest accepted fetch, ties to the larger id), so a late
delivery never replaces a newer accepted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from pricewell.plans.snapshots import VERDICT_COLUMNS, current_snapshots_df, land_snapshots
from pricewell.sources import feeds
from pricewell.sources.storage import output_dir, source_tag

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)
VERDICT_SCHEMA = (
    "delivery_id bigint, dataset_id string, fetched_at timestamp, accepted boolean, reason string, n_records bigint"
)


def read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path).select(*VERDICT_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], VERDICT_SCHEMA)


def land_batch(spark: SparkSession, batch: DataFrame, store: str, verdict_log: str) -> None:
    """Land one batch of deliveries and log verdicts of ids not seen before."""
    verdicts = land_snapshots(spark, batch, store)
    fresh = verdicts.join(read_verdicts(spark, verdict_log).select("delivery_id"), "delivery_id", "left_anti")
    fresh.write.mode("append").parquet(verdict_log)


def run_landing_stream(
    spark: SparkSession,
    source_dir: str,
    store: str,
    verdict_log: str,
    checkpoint: str,
    file_glob: str = f"{feeds.DELIVERIES}*.parquet",
    files_per_batch: int = 1000,
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """Land arriving delivery files.

    By default every file available now is processed and the call returns;
    with ``processing_time`` the stream keeps running and its handle is returned.
    """
    stream = (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        # The pattern matches single files and folders of part files alike.
        .parquet(f"{source_dir}/{file_glob}")
    )

    def land(batch: DataFrame, epoch_id: int) -> None:
        land_batch(batch.sparkSession, batch, store, verdict_log)

    writer = (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        # Keep running: a micro-batch every ``processing_time`` (e.g. "5 minutes").
        return writer.trigger(processingTime=processing_time).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def current_snapshots(spark: SparkSession, verdict_log: str) -> DataFrame:
    """Per known dataset with an accepted delivery so far: its current snapshot."""
    current = current_snapshots_df(spark, read_verdicts(spark, verdict_log), require=False)
    return current.where(F.col("delivery_id").isNotNull())


def streaming_snapshot_landing(spark: SparkSession, root: str) -> DataFrame:
    """Current snapshots after landing every delivery file under ``root`` as a stream."""
    base = output_dir(spark, "stream_landing", source_tag(root))
    verdicts = f"{base}/verdicts"
    run_landing_stream(spark, root, f"{base}/snapshots", verdicts, f"{base}/checkpoint")
    return current_snapshots(spark, verdicts)
