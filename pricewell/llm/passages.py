"""Removal of passages that an earlier document already has.

Fixed-block anchors: every document is cut into blocks of ten words, and the
blocks' hashes form the index. Every rolling ten-word window probes it. A
passage of twenty words always covers a whole block of each of its other
occurrences, so only windows around hits can repeat. These are extended to
twenty words and compared with all others; overlapping repeats make up the
longest exact ones, and their words are cut out.

Documents travel once, in chunks ordered by id. Probes and answers travel as
packed hashes, one per chunk and value, so a passage in very many documents
costs no more than one per chunk, and no pairs of documents are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.llm.chunks import CHUNK, by_bucket, distinct, dump, in_chunks, is_member, load, repeated
from pricewell.llm.columns import apart, read_table, text_or_empty
from pricewell.llm.words import inside_texts, rolling, text_buffers, word_hashes, word_spans

WINDOW_WORDS = 20
BLOCK_WORDS = 10
_LOW = np.uint64(0xFFFFFFFF)


def _windows(table: pa.Table, text_col: str, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every ``n``-word window, which of them lie within one text, and the texts' word positions."""
    hashes, bounds = word_hashes(table.column(text_col))
    return rolling(hashes, n), inside_texts(bounds, n), bounds


def _rows(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _short(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each hash: enough for a filter, as later steps compare whole hashes."""
    return np.sort((hashes & _LOW).astype(np.uint32))


def _cover(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Marks ``length`` places from each start on."""
    change = np.zeros(total + length + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:total] > 0


def dedup_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` without the words of passages that also start earlier.

    A word goes if any ``window`` consecutive words around it also occur at a
    smaller id, or earlier in the same document. Windows are judged on the
    input. The white space before a cut stays. Adds ``n_words`` (before) and
    ``n_removed``. A null text has no words and becomes empty; a null id
    counts as the smallest; repeated rows do not count as earlier than each
    other. Other columns pass through.
    """
    return apart(docs, ("n_words", "n_removed"), lambda own, name: _dedup(own, name[id_col], name[text_col], window))


def _dedup(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    block = window // 2
    docs = docs.withColumn(text_col, text_or_empty(text_col))
    chunked, buckets = in_chunks(docs, id_col, text_col)
    out_schema = T.StructType(
        [f for f in chunked.schema.fields if f.name != CHUNK]
        + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        windows, valid, bounds = _windows(table, text_col, block)
        within = np.arange(len(windows)) - np.repeat(bounds[:-1], np.diff(bounds))[: len(windows)]
        probes = np.sort(windows[valid])
        blocks = dict(by_bucket(np.sort(windows[valid & (within % block == 0)]), buckets))
        rows = []
        for bucket, part in by_bucket(probes, buckets):
            short = _short(part)
            index = blocks.get(bucket, np.empty(0, np.uint64))
            rows.append((key[0].as_py(), bucket, dump(distinct(short)), dump(repeated(short)), dump(distinct(_short(index)))))
        return _rows(rows, ["chunk", "bucket", "probes", "repeats", "blocks"], [pa.int32(), pa.int32(), *[pa.binary()] * 3])

    def hit(key: tuple, table: pa.Table) -> pa.Table:
        chunks = table.column("chunk").to_pylist()
        probes = [load(x, np.uint32) for x in table.column("probes").to_pylist()]
        repeats = [load(x, np.uint32) for x in table.column("repeats").to_pylist()]
        index = distinct(np.sort(np.concatenate([load(x, np.uint32) for x in table.column("blocks").to_pylist()])))
        shared = distinct(np.sort(np.concatenate([repeated(np.sort(np.concatenate(probes))), *repeats])))
        hits = shared[is_member(shared, index)]
        found = [(c, key[0].as_py(), dump(p[is_member(p, hits)])) for c, p in zip(chunks, probes)]
        return _rows([x for x in found if x[2]], ["chunk", "bucket", "hits"], [pa.int32(), pa.int32(), pa.binary()])

    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _rows([], ["chunk", "bucket", "windows"], [pa.int32(), pa.int32(), pa.binary()])
        hashes, bounds = word_hashes(table.column(text_col))
        small, width = rolling(hashes, block), np.uint64((1 << 64) // buckets + 1)
        # An answer holds for its own bucket, so the bucket's number goes above the 32 bits.
        asked = (small // width) << np.uint64(32) | (small & _LOW)
        known = [
            np.uint64(bucket << 32) | load(short, np.uint32).astype(np.uint64)
            for bucket, short in zip(answers.column("bucket").to_pylist(), answers.column("hits").to_pylist())
        ]
        anchors = np.flatnonzero(is_member(asked, np.sort(np.concatenate(known))))
        # A window starts at most ``window - block`` words before a block it covers.
        near = _cover(np.maximum(anchors - (window - block), 0), window - block + 1, len(hashes))
        large = rolling(hashes, window)
        chosen = distinct(np.sort(large[near[: len(large)] & inside_texts(bounds, window)]))
        rows = [(key[0].as_py(), bucket, part.tobytes()) for bucket, part in by_bucket(chosen, buckets)]
        return _rows(rows, ["chunk", "bucket", "windows"], [pa.int32(), pa.int32(), pa.binary()])

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        parts = [np.frombuffer(x, np.uint64) for x in table.column("windows").to_pylist()]
        values, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.argsort(values, kind="stable")  # equal windows stay in the order of their chunks
        later = order[1:][values[order[1:]] == values[order[:-1]]]
        later = later[np.argsort(owner[later], kind="stable")]
        cuts = np.searchsorted(owner[later], np.arange(1, len(parts)))
        found = zip(table.column("chunk").to_pylist(), np.split(values[later], cuts))
        return _rows([(c, v.tobytes()) for c, v in found if len(v)], ["chunk", "earlier"], [pa.int32(), pa.binary()])

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        names = out_schema.names
        if not table.num_rows:
            return pa.table([pa.array([], table.schema.field(n).type if n in table.column_names else pa.int64()) for n in names], names=names)
        table = table.take(np.argsort(table.column(id_col).fill_null(-(1 << 63)).to_numpy(), kind="stable"))
        windows, valid, bounds = _windows(table, text_col, window)
        earlier = np.sort(np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in answers.column("earlier").to_pylist()]]))
        again = is_member(windows, earlier) & valid
        # What repeats inside this chunk: all but the first place, and what shares that place's id and position.
        inner = np.flatnonzero(is_member(windows, repeated(np.sort(windows[valid]))) & valid & ~again)
        if len(inner):
            doc = np.repeat(np.arange(table.num_rows), np.diff(bounds))[inner]
            ids, at = table.column(id_col).fill_null(-(1 << 63)).to_numpy()[doc], inner - bounds[doc]
            order = np.lexsort((at, ids, windows[inner]))
            new = np.append(True, np.diff(windows[inner][order]) != 0)
            first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            again[inner[order[(ids[order] != ids[first]) | (at[order] != at[first])]]] = True
        removed = _cover(np.flatnonzero(again), window, int(bounds[-1]))
        count = np.add.reduceat(np.append(removed, False).astype(np.int64), bounds[:-1]) * (np.diff(bounds) > 0)
        texts = table.column(text_col).to_pylist()
        data, offsets = text_buffers(table.column(text_col))
        for i in np.flatnonzero(count).tolist():
            starts, _, _ = word_spans(data, offsets[i : i + 2])
            gone = np.diff(np.concatenate([[0], removed[bounds[i] : bounds[i + 1]].astype(np.int8), [0]]))
            edge = np.append(starts, offsets[i + 1])
            kept, at = [], int(offsets[i])
            for a, b in zip(edge[np.flatnonzero(gone == 1)].tolist(), edge[np.flatnonzero(gone == -1)].tolist()):
                kept.append(data[at:a].tobytes())
                at = b
            texts[i] = b"".join([*kept, data[at : int(offsets[i + 1])].tobytes()]).decode()
        new = {text_col: pa.array(texts, pa.string()), "n_words": pa.array(np.diff(bounds)), "n_removed": pa.array(count)}
        return pa.table([new[n] if n in new else table.column(n) for n in names], names=names)

    by_chunk = chunked.groupBy(CHUNK)
    probes = by_chunk.applyInArrow(probe, "chunk int, bucket int, probes binary, repeats binary, blocks binary")
    hits = probes.groupBy("bucket").applyInArrow(hit, "chunk int, bucket int, hits binary")
    extended = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(extend, "chunk int, bucket int, windows binary")
    earlier = extended.groupBy("bucket").applyInArrow(settle, "chunk int, earlier binary")
    return by_chunk.cogroup(earlier.groupBy("chunk")).applyInArrow(cut, out_schema)


def dedup_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many went with repeated passages, and the SHA-256 of those that stay."""
    cleaned = dedup_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.btrim("text", F.lit(" \t\n\x0b\f\r")), r"[ \t-\r]+", " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
