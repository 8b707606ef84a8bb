"""Validation and parsing of fetched API payloads.

Payloads are read with a strict JSON decoder that keeps every number as the
text it was sent as. Spark's own JSON functions accept text behind the first
value, refuse repeated names in an object, limit a body's size and reformat
numbers, so none of them can tell a good delivery from a damaged one. A body
that is cut off, an HTML page or anything else that is not one JSON value is
``not_json``. The verdict is decided by the body alone, never by the HTTP
status code.

Arrays are read item by item, so a task holds one body and one record of it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KNOWN_DATASETS = ("cpi_state", "cpi_headline", "fuelprice")

# Fields of each dataset's records. A field a dataset does not have reads as NULL.
TEXT_FIELDS = {
    "date": KNOWN_DATASETS,
    "state": ("cpi_state",),
    "division": ("cpi_state", "cpi_headline"),
    "series_type": ("fuelprice",),
}
NUMBER_FIELDS = {
    "index": ("cpi_state", "cpi_headline"),
    "ron95": ("fuelprice",),
    "ron97": ("fuelprice",),
    "diesel": ("fuelprice",),
}
# A text value holding a plain decimal number, e.g. "101.5" or "-3".
_DECIMAL_TEXT = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", re.ASCII)
_SPACE = re.compile(r"[ \t\n\r]*")
_HALF_CHARACTER = re.compile("[\ud800-\udfff]")
_RECORDS_PER_BATCH = 10_000


class NumberText(str):
    """A JSON number as it was written."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_int=NumberText, parse_float=NumberText, parse_constant=_refuse)


def read_value(text: str) -> object:
    """The value of one JSON text, numbers as ``NumberText``."""
    return _DECODER.decode(text)


def array_items(body: str) -> Iterator[tuple[str, object]]:
    """Text and value of each item of a JSON array; ValueError where ``body`` is not one."""

    def next_mark(at: int) -> tuple[str, int]:
        at = _SPACE.match(body, at).end()
        return body[at : at + 1], at + 1

    mark, at = next_mark(0)
    if mark != "[":
        raise ValueError("not an array")
    mark, after = next_mark(at)
    if mark == "]":
        at = after
    while mark != "]":
        start = _SPACE.match(body, at).end()
        value, end = _DECODER.raw_decode(body, start)
        yield body[start:end], value
        mark, at = next_mark(end)
        if mark not in ("]", ","):
            raise ValueError("an item must be followed by a comma or the end of the array")
    if next_mark(at)[0]:
        raise ValueError("text after the array")


def judge_body(body: str) -> tuple[str | None, int | None]:
    """Why ``body`` is refused (None if it is not) and the number of its records.

    A body nested more deeply than the decoder can follow, some thousand
    levels, is ``not_json``.
    """
    try:
        if not body[_SPACE.match(body).end() :].startswith("["):
            read_value(body)
            return "not_array", None
        count, objects = 0, True
        for _, value in array_items(body):
            count, objects = count + 1, objects and isinstance(value, dict)
    except (ValueError, RecursionError):
        return "not_json", None
    if not count:
        return "empty_array", None
    return (None, count) if objects else ("not_object", None)


@F.arrow_udf(T.StructType().add("reason", "string").add("n_records", "long"))
def _judge(bodies: pa.Array) -> pa.Array:
    verdicts = [judge_body(body.as_py()) if body.is_valid else (None, None) for body in bodies]
    return pa.StructArray.from_arrays(
        [pa.array([v[0] for v in verdicts], pa.string()), pa.array([v[1] for v in verdicts], pa.int64())],
        names=["reason", "n_records"],
    )


def validate_deliveries(df: DataFrame, payload: str = "payload", dataset: str = "dataset_id") -> DataFrame:
    """Add ``accepted``, ``reason`` and ``n_records`` to each delivery row.

    ``reason`` is the first that applies of unknown_dataset, no_body, not_json,
    not_array, empty_array and not_object; NULL when accepted.
    """
    known = F.coalesce(F.col(dataset).isin(*KNOWN_DATASETS), F.lit(False))
    judged = df.withColumn("_verdict", _judge(F.when(known, F.col(payload))))
    reason: Column = (
        F.when(~known, F.lit("unknown_dataset"))
        .when(F.col(payload).isNull(), F.lit("no_body"))
        .otherwise(F.col("_verdict.reason"))
    )
    return (
        judged.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("n_records", F.col("_verdict.n_records"))
        .drop("_verdict")
    )


def _replace_columns(df: DataFrame, dropped: str, added: T.StructType) -> T.StructType:
    return T.StructType([*df.drop(dropped).schema.fields, *added.fields])


def split_records(df: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per record of accepted bodies: ``payload`` gives way to ``record_no`` and ``record``.

    ``record_no`` counts from 1; ``record`` is the record's JSON text as delivered.
    """
    schema = _replace_columns(df, payload, T.StructType().add("record_no", "long").add("record", "string"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.drop_columns([payload])
            for row, body in enumerate(batch.column(payload)):
                texts, first = [], 1
                for text, _ in array_items(body.as_py()) if body.is_valid else ():
                    texts.append(text)
                    if len(texts) == _RECORDS_PER_BATCH:
                        yield numbered(others, row, first, texts)
                        texts, first = [], first + len(texts)
                yield numbered(others, row, first, texts)

    def numbered(others: pa.RecordBatch, row: int, first: int, texts: list[str]) -> pa.RecordBatch:
        same = others.take(pa.array([row] * len(texts), pa.int64()))
        numbers = pa.array(range(first, first + len(texts)), pa.int64())
        return pa.RecordBatch.from_arrays([*same.columns, numbers, pa.array(texts, pa.string())], names=schema.names)

    return df.mapInArrow(split, schema)


def field_text(value: object) -> str | None:
    """A text field: strings and numbers as delivered, true and false by name, else None."""
    if isinstance(value, bool):
        return "true" if value else "false"
    # Half of an escaped character pair has no place in stored text.
    return _HALF_CHARACTER.sub("�", str(value)) if isinstance(value, str) else None


def field_number(value: object) -> float | None:
    """A numeric field: a number, or the number a string of plain decimals holds, else None."""
    number = isinstance(value, NumberText) or isinstance(value, str) and _DECIMAL_TEXT.fullmatch(value)
    return float(value) if number else None


def type_records(df: DataFrame, record: str = "record", dataset: str = "dataset_id") -> DataFrame:
    """``record`` gives way to the typed feed columns; NULL where the dataset lacks the field."""
    fields = T.StructType()
    for name in TEXT_FIELDS:
        fields.add(name, "string")
    for name in NUMBER_FIELDS:
        fields.add(name, "double")
    schema = _replace_columns(df, record, fields)
    readers = [(name, owners, field_text, pa.string()) for name, owners in TEXT_FIELDS.items()]
    readers += [(name, owners, field_number, pa.float64()) for name, owners in NUMBER_FIELDS.items()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [read_value(text) for text in batch.column(record).to_pylist()]
            sources = batch.column(dataset).to_pylist()
            columns = [
                pa.array([as_type(v.get(name)) if s in owners else None for v, s in zip(values, sources)], kind)
                for name, owners, as_type, kind in readers
            ]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([record]).columns, *columns], names=schema.names)

    return df.mapInArrow(read, schema)
