"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
_LEAST = -(1 << 63)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may copy a column's expression to wherever it is used, also
    into a lambda that runs for every array element. A lambda's own variable
    is never copied, so a large array bound here stays linear.
    """
    return F.transform(F.array(value), body)[0]


def apart(docs: DataFrame, added: Sequence[str], work: Callable[[DataFrame, dict[str, str]], DataFrame]) -> DataFrame:
    """``work`` done on ``docs`` under names of its own for their columns, so that none can clash.

    ``work`` gets the renamed rows and the new name of each column, and adds the
    columns ``added``. These replace columns of the same names; all others pass through.
    """
    own = {name: f"given_{i}" for i, name in enumerate(docs.columns)}
    done = work(docs.toDF(*own.values()), own)
    return done.select(*[F.col(o).alias(name) for name, o in own.items() if name not in added], *added)


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without its lines at ``places``, an array that counts from 0; unchanged where that is null."""

    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - F.lit(1)), places)
        return F.array_join(F.transform(left, lambda at: lines[at]), "\n")

    return F.when(places.isNull(), text).otherwise(let(F.split(text, "\n", -1), kept))


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def strip_space(text: Column) -> Column:
    """``text`` without white space at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def id_or_least(column: str) -> Column:
    """An integer id with null as the smallest value, so that rows without an id have a place."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_LEAST))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    ``lower`` does this for texts without capitals outside ASCII and is much
    faster than ``translate``, which serves the others.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(
        text.rlike(r"[\P{ASCII}&&[\p{IsUppercase}\p{Lt}]]"), F.translate(text, capitals, capitals.lower())
    ).otherwise(F.lower(text))
