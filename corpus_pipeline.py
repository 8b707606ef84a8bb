"""A training corpus from raw documents: filter, deduplicate at three levels, and pack.

Each stage takes (spark, docs, root) and returns the documents it keeps; the
last one returns where each token piece goes. ``run`` stores every stage's
result before the next one starts, so a lost executor costs one stage at most.

* quality_rules: repetitive and boilerplate documents go, and boilerplate lines of the others
* line_dedup: lines that an earlier document has go
* near_duplicates: one document of each group of similar ones stays
* passage_dedup: passages of twenty words that also start earlier go
* best_fit_packing: the rest fills sequences of 2048 tokens
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.columns import read_table
from pricewell.llm.line_dedup import dedup_lines
from pricewell.llm.near_dups import drop_near_duplicates
from pricewell.llm.packing import pack_texts
from pricewell.llm.passages import dedup_passages
from pricewell.llm.quality import drop_poor_documents
from pricewell.sources.storage import output_dir


def _documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and the character count of the new text."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _documents(drop_poor_documents(docs), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _documents(dedup_lines(docs), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _documents(dedup_passages(docs), docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack_texts(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("passage_dedup", passage_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each result lies in a new shared folder."""
    docs = read_table(spark, root, "documents")
    folder = output_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
