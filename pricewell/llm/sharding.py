"""Weighted rendezvous hashing of records into shards.

Every (record key, shard) pair gets a hashed score, and the record goes to the
shard with the highest one. A key's scores for the old shards do not depend on
the number of shards, so a new shard only takes rows into itself, and a
removed one only gives its own rows away.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.columns import read_table
from pricewell.operators.ranking import global_row_number


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of ``key`` among ``weights`` (shard number to positive weight).

    A shard's share of the keys is its share of the total weight. Equal keys
    share a shard; a null key is a key like any other.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must name at least one shard, each with a positive weight")
    scores = []
    for shard, weight in sorted(weights.items()):
        # The top 53 bits as a number strictly between 0 and 1.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(int(shard))), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((F.log(unit) / F.lit(float(weight))).alias("score"), F.lit(int(shard)).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return best["shard"]


def assign_shards(df: DataFrame, key: str, weights: Mapping[int, float], name: str = "shard") -> DataFrame:
    """``df`` with each row's shard in column ``name`` (replaced if it exists)."""
    return df.withColumn(name, rendezvous_shard(F.col(key), weights))


def write_shards(df: DataFrame, path: str, key: str, weights: Mapping[int, float]) -> None:
    """Write ``df`` as Parquet with one folder ``shard=N`` per shard; existing data makes it fail."""
    assign_shards(df, key, weights).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Place all documents in ``shards`` equal shards, with the plan for one more.

    Per document: ``size`` (UTF-8 bytes plus one; a null text has none),
    ``text_crc32``, its ``shard``, its ``slot`` there (gapless from 0, by
    document id) and ``grown_shard``, its shard once another one is added.
    Repeated rows each get a slot. No shard is numbered in a single task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + F.lit(1)).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), dict.fromkeys(range(shards), 1.0)).alias("shard"),
        rendezvous_shard(F.col("doc_id"), dict.fromkeys(range(shards + 1), 1.0)).alias("grown_shard"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("doc_id", "size", "text_crc32")]
    numbered = global_row_number(placed, order, "slot", group=["shard"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") - F.lit(1)).alias("slot"), "grown_shard"
    )
