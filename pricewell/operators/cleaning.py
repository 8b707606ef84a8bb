"""Filtering, typing and deduplication.

Deduplication is expressed as an aggregate (``min`` per key) rather than a
``row_number`` window: the aggregate combines map-side before the shuffle, so a
key that is re-sent thousands of times costs one row per map task, and a hot
source cannot pile its rows into one reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that mark repeated keys, 8 MB in all.
_REPEAT_BITS = 1 << 26


def require_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_record_type(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows of one record type; a missing type counts as that type.

    Comparison is exact, so another case or surrounding spaces do not match.
    """
    return df.where(F.col(column).isNull() | (F.col(column) == F.lit(value)))


def keep_min_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per key holding the smallest ``value``; NULL key parts form their own key.

    Exact repeats collapse to one row, and the result does not depend on row
    order or on how the input is split into partitions or batches.
    """
    return df.groupBy(*keys).agg(F.min(value).alias(value))


def _side_by_side(
    df: DataFrame,
    keys: Sequence[str],
    part: str,
    usual: Sequence[str],
    name: str,
    aggregate: Callable[[Column], Column],
    sort_by: Sequence[str] = (),
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """``aggregate`` over the rows of each ``keys`` and ``part`` as column ``name``; it gets the condition they meet.

    Until the end, rows that differ only in ``part`` are one row with a column
    for each ``usual`` part, so long keys are held and shuffled once for all of
    them. A part that is not among them, or NULL, has a row of its own. While
    the rows are few, they can be dealt to tasks by some of ``keys``, which
    later steps on these keys then need not do, and sorted within each task.
    """
    is_usual = F.coalesce(F.col(part).isin(*usual), F.lit(False))
    grouped = df.groupBy(*keys, is_usual.alias("_usual"), F.when(~is_usual, F.col(part)).alias("_part")).agg(
        *[aggregate(F.col(part) == F.lit(p)).alias(f"_v{i}") for i, p in enumerate(usual)],
        aggregate(~is_usual).alias("_v"),
    )
    if deal_by:
        # A fixed number of tasks: merged by size, packed rows would be too many once they are apart.
        n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        grouped = grouped.repartition(n_tasks, *deal_by)
    if sort_by:
        grouped = grouped.sortWithinPartitions(*sort_by)
    values = [F.struct(F.lit(p).alias(part), F.col(f"_v{i}").alias(name)) for i, p in enumerate(usual)]
    values.append(F.struct(F.col("_part").alias(part), F.col("_v").alias(name)))
    return grouped.select(*keys, F.inline(F.array(*values)))


def keep_min_side_by_side(
    df: DataFrame,
    keys: Sequence[str],
    part: str,
    usual: Sequence[str],
    value: str,
    sort_by: Sequence[str] = (),
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """``keep_min_per_key`` over ``keys`` and ``part``, for a ``value`` that is never NULL.

    All ``usual`` parts of a key travel in one row. Rows can be dealt to tasks
    and sorted within them by some of ``keys`` while they are few.
    """
    least = _side_by_side(df, keys, part, usual, value, lambda of_part: F.min(F.when(of_part, F.col(value))), sort_by, deal_by)
    return least.where(F.col(value).isNotNull())


def count_side_by_side(df: DataFrame, keys: Sequence[str], part: str, usual: Sequence[str], name: str = "n_rows") -> DataFrame:
    """The number of rows of each ``keys`` and ``part``; all ``usual`` parts of a key travel in one row."""
    return _side_by_side(df, keys, part, usual, name, F.count_if).where(F.col(name) > 0)


def drop_most_single_rows(df: DataFrame, keys: Sequence[str], part: str, usual: Sequence[str]) -> DataFrame:
    """All rows whose ``keys`` and ``part`` some other row shares, and a few of those that are alone.

    For jobs on repeated keys, where most keys have one row: such rows go while
    the input is read, not after a shuffle. Every repeated key sets one bit in
    a table of fixed size, and a row stays if the bit of its key is set. The
    more keys repeat, the more single rows stay too, so callers still have to
    tell them apart.
    """
    bit = F.pmod(F.xxhash64(*keys, part), F.lit(_REPEAT_BITS))
    word, place = F.shiftright(bit, 6).cast("int"), bit.bitwiseAND(F.lit(63)).cast("int")
    repeated = count_side_by_side(df, keys, part, usual, "_n").where(F.col("_n") > 1)
    bits = repeated.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("_bits"))
    none = df.sparkSession.range(_REPEAT_BITS // 64).select(F.col("id").cast("int").alias("_word"), F.lit(0).cast("long").alias("_bits"))
    words = bits.unionByName(none).groupBy("_word").agg(F.expr("bit_or(_bits)").alias("_bits"))
    table = words.select(F.sort_array(F.collect_list(F.struct("_word", "_bits")))["_bits"]).scalar()
    return df.where(F.getbit(F.get(table, word), place) == 1)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` columns ascending, NULLs last.

    Implemented as ``min`` of a struct whose fields are (is-null flag, value)
    pairs, which sorts NULLs after values and still aggregates partially
    before the shuffle.
    """
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    others = [c for c in df.columns if c not in keys and c not in order]
    fields.extend(F.col(c).alias(c) for c in others)
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *others]])
