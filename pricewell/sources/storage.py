"""Shared storage: the cluster's checkpoint folder and layered warehouse tables.

Jobs that must cut lineage or persist results write under the folder the
cluster names in ``spark.checkpoint.dir`` (or the one set on the
SparkContext). That folder is shared by all executors, unlike a machine-local
temporary directory, so a lost executor can never take a result with it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared folder when only the setting names it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows even if part of the
    lineage is recomputed after an executor loss (e.g. ids assigned from
    partition positions).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs below the shared folder."""
    return "/".join([shared_dir(spark), "pricewell", *parts])


def source_tag(root: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def compact_file_count(spark: SparkSession, *folders: str, file_bytes: int = 128 << 20) -> int:
    """How many files of about ``file_bytes`` the data stored in ``folders`` fills."""
    # Only the files' lengths are looked at, not their contents.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(folders))
    return max(1, -(-(files.agg({"length": "sum"}).first()[0] or 0) // file_bytes))


def write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = ()
) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    ``sort_by`` sorts rows within each task (no shuffle) so that Parquet's
    per-row-group min/max statistics let later filters on those columns skip
    row groups.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
