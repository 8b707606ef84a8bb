"""Words of whole texts as 64-bit hashes, computed in numpy over Arrow buffers.

A word is a run of bytes other than the ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). Operators that look at word
sequences (shingles, repeated passages, word counts) work on these hashes
instead of Python strings, so a task handles tens of millions of words per
second and its memory stays a small multiple of one slice of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text in one batch, and text hashed at once, which needs many times its size in memory.
_BATCH_BYTES, _SLICE_BYTES = 1 << 20, 1 << 18
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(_SLICE_BYTES, 1 << int(n).bit_length())
        up, down = np.full(size, _BASE), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        _powers[:] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[0], _powers[1]


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets between them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word in ``data[offsets[0]:offsets[-1]]``, and each text's first word."""
    low, high = int(offsets[0]), int(offsets[-1])
    inside = np.zeros(high - low + 2, dtype=bool)
    np.logical_not(_SPACE[data[low:high]], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A text's end also ends its last word, whatever the next text starts with.
    edge = offsets[1:-1] - low
    edge = edge[(edge > 0) & (edge < high - low)]
    begins[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    starts = np.flatnonzero(begins)
    return starts + low, np.flatnonzero(ends) + 1 + low, np.searchsorted(starts, offsets - low)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
    if not len(starts):
        return np.empty(0, np.uint64)
    low, high = int(starts[0]), int(ends[-1])
    up, down = _power_tables(high - low)
    sums = np.zeros(high - low + 1, dtype=np.uint64)
    # In place: every copy would take eight times the memory of the text.
    np.take(_BYTE_VALUE, data[low:high], out=sums[1:], mode="clip")
    sums[1:] *= up[: high - low]
    np.cumsum(sums, out=sums)
    return mix((sums[ends - low] - sums[starts - low]) * down[starts - low] + (ends - starts).astype(np.uint64))


def slices(offsets: np.ndarray, size: int = _SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def small_batches(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of text, so that working memory stays small."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(text_col))
        for first, last in slices(offsets, _BATCH_BYTES):
            yield batch.slice(first, last - first)


def word_hashes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, in order, and the n + 1 positions between texts."""
    data, offsets = text_buffers(column)
    hashes, bounds, done = [], [np.zeros(1, np.int64)], 0
    for a, b in slices(offsets):
        starts, ends, first = word_spans(data, offsets[a : b + 1])
        hashes.append(hash_spans(data, starts, ends))
        bounds.append(first[1:] + done)
        done += len(starts)
    return np.concatenate(hashes or [np.empty(0, np.uint64)]), np.concatenate(bounds)


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; runs that cross texts are included."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total *= _BASE
        total += hashes[k : k + count]
    return mix(total)


def inside_texts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Marks the runs of ``rolling`` that lie within one text."""
    total = int(bounds[-1])
    valid = np.ones(max(0, total - n + 1), dtype=bool)
    for k in range(1, n):
        at = bounds[1:-1] - k
        valid[at[(at >= 0) & (at < len(valid))]] = False
    return valid
