"""Packing of tokenised documents into fixed-size training sequences.

Bulk-synchronous best fit: pieces and gaps are range-sorted by size, and equal
sizes form runs, of which there are at most ``capacity`` whatever the input.
A sweep matches each run of pieces, longest first, with its successor, the
smallest gaps that hold it; ranks within the runs settle which piece gets
which gap; the gaps shrink and the sweep goes on. Only runs and their counts
reach the planning step. Pieces are ranked and placed by Spark.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.columns import read_table
from pricewell.llm.tokens import word_encoder
from pricewell.llm.words import small_batches
from pricewell.operators.ranking import global_row_number
from pricewell.sources.storage import freeze

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): piece, start, length and CRC-32 of the ids.

    A document is its ids and one end id; a null text has only the end. Longer
    ones are cut every ``capacity`` tokens.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in small_batches(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            row, piece, length, digest = [], [], [], []
            for i in range(batch.num_rows):
                own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for k, at in enumerate(range(0, len(own), capacity)):
                    part = own[at : at + capacity]
                    row.append(i)
                    piece.append(k)
                    length.append(len(part))
                    digest.append(zlib.crc32(part.tobytes()))
            pieces = np.array(piece, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row, pa.int64())),
                    pa.array(pieces),
                    pa.array(pieces.astype(np.int64) * capacity),
                    pa.array(length, pa.int64()),
                    pa.array(digest, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, last rank, first sequence, offset).

    ``counts`` holds the number of pieces of each length from 1 to
    ``capacity``. Pieces with ranks from first to last, counted from 0 within
    their length, go to as many sequences in a row, each at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, sequences)
    free = 0  # one bit for each size of gap there is
    placed, opened = [], 0

    def add(gap: int, first: int, count: int) -> None:
        nonlocal free
        if gap and count:
            gaps.setdefault(gap, []).append((first, count))
            free |= 1 << gap

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = free >> length
            if not fitting:
                break
            gap = length + (fitting & -fitting).bit_length() - 1
            first, count = gaps[gap].pop()
            taken = min(left, count)
            placed.append((length, rank, rank + taken - 1, first, capacity - gap))
            rank, left = rank + taken, left - taken
            if taken < count:
                gaps[gap].append((first + taken, count - taken))
            if not gaps[gap]:
                free ^= 1 << gap
            add(gap - length, first, taken)
        # The rest fills new sequences, as many to each as it holds.
        each = capacity // length
        for layers, sequences in ((each, left // each), (left % each, 1)):
            for layer in range(layers if sequences else 0):
                placed.append((length, rank, rank + sequences - 1, opened, layer * length))
                rank += sequences
            if layers and sequences:
                add(capacity - layers * length, opened, sequences)
                opened += sequences
    return placed


def pack(pieces: DataFrame, order: list[Column], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences are filled from 0 without gaps.

    ``length`` must lie between 1 and ``capacity``. ``order`` ranks pieces of
    one length and should tell different rows apart.
    """
    spark = pieces.sparkSession
    pieces = freeze(pieces.drop("sequence_id", "offset"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = spark.createDataFrame(
        plan_best_fit(counts, capacity), "_length long, _from long, _to long, _sequence long, offset long"
    )
    ranked = global_row_number(pieces, order, "_rank", group=["length"]).withColumn("_rank", F.col("_rank") - F.lit(1))
    return (
        ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_from"), F.col("_to")))
        .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
        .drop("_rank", "_length", "_from", "_to", "_sequence")
    )


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Place every piece of ``docs`` (doc_id, text) in a sequence; see ``cut_documents`` and ``pack``."""
    pieces = cut_documents(docs, vocabulary or default_vocabulary())
    packed = pack(pieces, [F.col(c).asc_nulls_first() for c in ("doc_id", "start", "ids_crc32")])
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    return pack_texts(read_table(spark, root, "documents"))
