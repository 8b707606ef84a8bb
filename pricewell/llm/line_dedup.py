"""Removal of lines that several documents share.

Lines are exploded, normalised and hashed; each hash gets its first and last
document in one partially aggregated pass. Only hashes of several documents
are joined back, and each document is rebuilt from the positions it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.columns import apart, ascii_lower, id_or_least, read_table, strip_space, text_or_empty, without_lines


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """``docs`` with shared lines left only in the smallest document id that holds them.

    Lines are compared without white space at their ends and with A-Z in lower
    case; those of fewer than ``min_chars`` characters always stay. A null or
    empty text is one empty line and comes back as an empty text. Rows with
    the same id count as one document; a null id counts as the smallest.
    Adds ``n_lines`` (before) and ``n_dropped``; other columns pass through.
    """
    return apart(docs, ("n_lines", "n_dropped"), lambda own, name: _dedup(own, name[id_col], name[text_col], min_chars))


def _dedup(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    lines = F.split(text_or_empty(text_col), "\n", -1)
    source = docs.select(
        id_or_least(id_col).alias("_doc"), F.xxhash64(text_col).alias("_text"), F.posexplode(lines).alias("_at", "_line")
    ).withColumn("_line", strip_space(F.col("_line")))
    keyed = source.where(F.length("_line") >= min_chars).select(
        "_doc", "_text", "_at", F.xxhash64(ascii_lower(F.col("_line"))).alias("_key")
    )
    shared = (
        keyed.groupBy("_key")
        .agg(F.min("_doc").alias("_first"), F.max("_doc").alias("_last"))
        .where("_first < _last")
        # As another expression the key is dealt out anew for the join, which
        # lets adaptive execution split the partition of a very common line.
        .select(F.bitwise_not("_key").alias("_shared"), "_first")
    )
    drops = (
        keyed.join(shared, (F.bitwise_not("_key") == F.col("_shared")) & (F.col("_doc") > F.col("_first")))
        .groupBy("_doc", "_text")
        .agg(F.collect_set("_at").alias("_drops"))
        .select(F.col("_doc").alias("_d"), F.col("_text").alias("_t"), "_drops")
    )
    joined = docs.join(
        drops, (id_or_least(id_col) == F.col("_d")) & (F.xxhash64(text_col) == F.col("_t")), "left"
    )
    text = text_or_empty(text_col)
    count = (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long") + F.lit(1)
    return joined.withColumns(
        {
            "n_lines": count,
            "n_dropped": F.coalesce(F.size("_drops"), F.lit(0)).cast("long"),
            text_col: without_lines(text, F.col("_drops")),
        }
    ).drop("_d", "_t", "_drops")


def dedup_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many went as shared ones, and the SHA-256 of the text that stays."""
    cleaned = dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
