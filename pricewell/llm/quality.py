"""Quality rules for documents: repetition within a text and boilerplate across texts.

A line that many different texts of one host hold is boilerplate. It does not
count towards a document, and a document with too little else is rejected. The
documents that are kept lose it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.columns import apart, ascii_lower, id_or_least, let, read_table, strip_space, text_or_empty, without_lines

#: A line is boilerplate if more than so many different texts of its host hold it.
MAX_TEXTS_PER_LINE = 20
#: A document is rejected if less than this share of its characters is left.
MIN_SHARE_LEFT = 0.3
MIN_WORDS = 50
MAX_PERCENT_REPEATED = 50
_SPACES = r"[ \t-\r]+"


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACES), lambda word: word != F.lit(""))


def repeated_words(words: Column, n: int = 3) -> Column:
    """Words that lie in a window of ``n`` words which the array ``words`` holds at least twice.

    Each window becomes one integer: its hash above, its position in the low
    bits. Equal windows are then neighbours in the sorted array.
    """

    def covered(ordered: Column, bits: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.call_function("shiftrightunsigned", a, bits) == F.call_function("shiftrightunsigned", b, bits)

        twice = F.filter(
            ordered,
            lambda value, at: ((at > 0) & same(value, F.get(ordered, at - F.lit(1))))
            | ((at < F.size(ordered) - F.lit(1)) & same(value, F.get(ordered, at + F.lit(1)))),
        )
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - F.lit(1)
        places = F.transform(
            twice, lambda value: F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: value.bitwiseAND(mask) + k)
        )
        return F.size(F.array_distinct(F.flatten(places)))

    def count(words: Column) -> Column:
        bits = F.ceil(F.log2(F.size(words) + F.lit(1))).cast("int")
        packed = F.transform(
            F.sequence(F.lit(0), F.size(words) - F.lit(n)),
            lambda at: F.call_function(
                "shiftleft", F.xxhash64(*[F.get(words, at + F.lit(k)) for k in range(n)]), bits
            ).bitwiseOR(at.cast("long")),
        )
        return let(bits, lambda b: let(F.sort_array(packed), lambda ordered: covered(ordered, b)))

    return let(words, lambda w: F.when(F.size(w) > n, count(w)).otherwise(F.lit(0)))


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a non-null text.

    An empty text has zeros. ``n_dup_lines`` are lines with a word that equal
    an earlier line; the others are described in ``rate_documents``.
    """
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(
        split_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def boilerplate_lines(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """(_doc, _text, _boiler, _places): characters in boilerplate lines and where these stand, if there are any.

    Of each line, the smallest document id of the host keeps it as its own, so
    one of a group of near copies always survives. Exact copies count as one.
    """
    lines = docs.select(
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("_host"),
        id_or_least(id_col).alias("_doc"),
        F.xxhash64(text_col).alias("_text"),
        F.posexplode(F.split(text_or_empty(text_col), "\n", -1)).alias("_at", "_line"),
    ).withColumn("_line", strip_space(F.col("_line")))
    keyed = lines.where(F.col("_line") != "").select(
        F.xxhash64("_host", ascii_lower(F.col("_line"))).alias("_key"),
        "_doc", "_text", "_at", F.length("_line").alias("_chars"),
    )
    frequent = (
        keyed.groupBy("_key", "_text")
        .agg(F.min("_doc").alias("_first"))
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_texts"), F.min("_first").alias("_first"))
        .where(F.col("_texts") > MAX_TEXTS_PER_LINE)
        .select(F.bitwise_not("_key").alias("_frequent"), "_first")
    )
    return (
        keyed.join(frequent, (F.bitwise_not("_key") == F.col("_frequent")) & (F.col("_doc") > F.col("_first")))
        .groupBy("_doc", "_text")
        .agg(F.collect_set(F.struct("_at", "_chars")).alias("_lines"))
        .select("_doc", "_text", F.col("_lines._at").alias("_places"), F.aggregate("_lines._chars", F.lit(0), lambda a, b: a + b).alias("_boiler"))
    )


def _failed(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (
        F.lit(100) * stats["n_repeat_words"] > F.lit(MAX_PERCENT_REPEATED) * stats["n_words"]
    )


_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _judge(docs: DataFrame, id_col: str, text_col: str, host_col: str, carried: Sequence[str]) -> DataFrame:
    """The columns ``carried``, the statistics, ``base_failed``, ``kept`` and ``_places`` of boilerplate lines.

    Only they are moved about; texts are not, unless they are carried.
    """
    stats, chars = F.col("_stats"), F.col("_chars")
    rated = docs.select(
        *carried,
        id_or_least(id_col).alias("_doc"),
        F.xxhash64(text_col).alias("_text"),
        F.length(text_or_empty(text_col)).alias("_chars"),
        text_statistics(text_or_empty(text_col)).alias("_stats"),
    ).join(boilerplate_lines(docs, id_col, text_col, host_col), ["_doc", "_text"], "left")
    left = chars - F.coalesce("_boiler", F.lit(0))
    return rated.select(
        *carried,
        *[stats[name].alias(name) for name in _STATISTICS],
        _failed(stats).alias("base_failed"),
        (~_failed(stats) & (left >= F.lit(MIN_SHARE_LEFT) * chars)).alias("kept"),
        "_places",
    )


def rate_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """``docs`` with its statistics, ``base_failed`` and ``kept``, which replace columns of the same names.

    ``base_failed``: fewer than 50 words, or more than half of them within
    three-word windows that the text repeats. ``kept``: not failed, and at
    least ``MIN_SHARE_LEFT`` of the characters lie outside boilerplate lines.
    A null text has no words. A null host is a host of its own.
    """
    return apart(
        docs,
        (*_STATISTICS, "base_failed", "kept"),
        lambda own, name: _judge(own, name[id_col], name[text_col], name[host_col], own.columns),
    )


def rate_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return _judge(docs, "doc_id", "text", "source", ["doc_id"]).drop("_places")


def drop_poor_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """The rows of ``docs`` that ``rate_documents`` keeps, without the boilerplate lines in their texts.

    Each such line stays in the document of the smallest id that has it. All else is unchanged.
    """

    def work(own: DataFrame, name: dict[str, str]) -> DataFrame:
        text = name[text_col]
        kept = _judge(own, name[id_col], text, name[host_col], own.columns).where("kept")
        return kept.withColumn(text, without_lines(F.col(text), F.col("_places")))

    return apart(docs, (), work)
