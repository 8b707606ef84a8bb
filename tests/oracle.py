"""Compare a Spark DataFrame with DuckDB SQL over the same feed tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

from pricewell.sources.feeds import FEED_TABLES


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, str)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _same(a: tuple, b: tuple) -> bool:
    """Equal values; numbers that lie on both sides of a rounding border are equal too."""
    return all(x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.5e-9 for x, y in zip(a, b))


def assert_same_rows(spark_df, root: str, sql: str) -> int:
    """Both sides must hold the same multiset of rows, column for column."""
    expected = duckdb_rows(root, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _rows(got, got.columns), _rows(expected, expected.columns)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not mismatches, mismatches[:5]
    return len(a)
