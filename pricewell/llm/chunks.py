"""Documents in chunks, and packed exchange of hashed values between chunks.

Operators that must know where else a word or a passage occurs would shuffle
one row per word. Here the documents are dealt into chunks of bounded size; a
chunk sends its different values, sorted and packed, to buckets that own a
share of all values, and gets back what the bucket found out about them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.columns import id_or_least

CHUNK_BYTES = 8 << 20
#: Name of the added chunk column; not to be used by inputs.
CHUNK = "_chunk"


def in_chunks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``docs`` with a chunk number that rises with the id, and the number of chunks.

    Chunks hold about equally many rows and, on average, ``CHUNK_BYTES`` of
    text at most. Rows of one id share a chunk. Only the chunks' borders, one
    number each, come to the driver.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col)).alias("bytes")).first()["bytes"] or 0
    chunks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // CHUNK_BYTES))
    key = id_or_least(id_col).cast("double")
    steps = [k / chunks for k in range(1, chunks)]
    borders = docs.select(key.alias("key")).agg(F.percentile_approx("key", steps, 20 * chunks).alias("b")).first()["b"]
    splits = [-float("inf"), *sorted(set(borders or [])), float("inf")]
    if len(splits) < 3:
        return docs.withColumn(CHUNK, F.lit(0)), chunks
    keyed = docs.withColumn("_key", key)
    dealt = Bucketizer(splits=splits, inputCol="_key", outputCol=CHUNK).transform(keyed)
    return dealt.withColumn(CHUNK, F.col(CHUNK).cast("int")).drop("_key"), chunks


def distinct(ordered: np.ndarray) -> np.ndarray:
    """The different values of a sorted array."""
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def repeated(ordered: np.ndarray) -> np.ndarray:
    """The different values that a sorted array holds at least twice."""
    return distinct(ordered[1:][ordered[1:] == ordered[:-1]])


def is_member(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is in the sorted array ``members``; both are hashes."""
    if not len(members) or not len(values):
        return np.zeros(len(values), dtype=bool)
    # A table of low bits settles most values that are not members.
    mask = values.dtype.type((1 << max(10, int(8 * len(members)).bit_length())) - 1)
    table = np.zeros(int(mask) + 1, dtype=bool)
    table[members & mask] = True
    found = table[values & mask]
    likely = np.flatnonzero(found)
    place = np.minimum(np.searchsorted(members, values[likely]), len(members) - 1)
    found[likely] = members[place] == values[likely]
    return found


def dump(ordered: np.ndarray) -> bytes:
    """A sorted array as bytes that compress well: differences, their high bytes together."""
    gaps = np.diff(ordered, prepend=ordered.dtype.type(0))
    return gaps.view(np.uint8).reshape(len(gaps), gaps.itemsize).T.tobytes()


def load(data: bytes, kind: type) -> np.ndarray:
    """The inverse of ``dump``."""
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted 64-bit hashes ``keys`` cut into the ranges that each bucket owns."""
    width = (1 << 64) // buckets + 1
    cuts = np.searchsorted(keys, np.array([b * width for b in range(1, buckets)], dtype=np.uint64))
    for bucket, part in enumerate(np.split(keys, cuts)):
        if len(part):
            yield bucket, part
