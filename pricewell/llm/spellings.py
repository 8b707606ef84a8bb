"""Spelling variants: words of a corpus that differ in one letter, grouped under the usual form.

Comparing all words with each other is out of the question, and so is listing
every word that one edit can make: with some ninety letters there are hundreds
of them for each. Here letters are hashed to a few symbols first. One edit of a
word is at most one edit of its reduced form, and a reduced form has few
neighbours. Those that some word reduces to are joined, and the words behind
them are compared letter by letter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.columns import ascii_lower, text_or_empty
from pricewell.sources.storage import freeze

#: Letters that words are made of: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is a variant of a near one that occurs at least so many times as often.
TIMES_AS_OFTEN = 5
#: Words that share a reduced form of the shortest length, about.
WORDS_PER_FORM = 150


def letter_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each run of letters in the texts, as ``word`` with A-Z in lower case, beside the other columns.

    A null text has none.
    """
    runs = F.regexp_extract_all(ascii_lower(text_or_empty(text_col)), F.lit(f"([{LETTERS}]+)"))
    return docs.select(*[c for c in docs.columns if c not in (text_col, "word")], F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, word_col: str = "word") -> DataFrame:
    """(word, n): the words of at least six letters that occur at least five times. A null is no word."""
    long_enough = words.where(F.length(word_col) >= MIN_LETTERS)
    return long_enough.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def _symbols(n_words: int) -> str:
    """So many symbols that the shortest words do not crowd into few reduced forms.

    Their number grows with the sixth root of the vocabulary, and the
    neighbours of a word in proportion to it.
    """
    count = max(4, math.ceil((n_words / WORDS_PER_FORM) ** (1 / MIN_LETTERS)))
    return "".join(chr(ord("A") + i) for i in range(count))


def reduce_letters(word: Column, symbols: str) -> Column:
    """``word`` with every letter replaced by the symbol that it hashes to."""
    letters = [chr(c) for c in (*range(0x61, 0x7B), *range(0xC0, 0x100))]
    hashed = "".join(symbols[ord(letter) * 2654435761 % (1 << 32) * len(symbols) >> 32] for letter in letters)
    return F.translate(word, "".join(letters), hashed)


def one_edit_neighbours(form: Column, symbols: str) -> Column:
    """All texts that ``form`` becomes by at most one deleted, replaced or inserted symbol."""

    def at(place: Column) -> Column:
        head, tail = F.substring(form, F.lit(1), place), F.substring(form, place + F.lit(2), F.length(form))
        rest = F.substring(form, place + F.lit(1), F.length(form))
        replaced = [F.concat(head, F.lit(s), tail) for s in symbols]
        return F.array(F.concat(head, tail), *replaced, *[F.concat(head, F.lit(s), rest) for s in symbols])

    places = F.transform(F.sequence(F.lit(0), F.length(form) - F.lit(1)), at)
    return F.array_distinct(F.concat(F.flatten(places), F.array(*[F.concat(form, F.lit(s)) for s in symbols])))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` (word, n) that are one letter apart, in both directions."""
    symbols = _symbols(words.count())
    reduced = words.withColumn("_form", F.xxhash64(reduce_letters(F.col("word"), symbols)))
    forms = words.select(reduce_letters(F.col("word"), symbols).alias("form")).distinct()
    around = forms.select(
        F.xxhash64("form").alias("_form"), F.explode(one_edit_neighbours(F.col("form"), symbols)).alias("near_form")
    ).withColumn("_near_form", F.xxhash64("near_form")).drop("near_form")
    # Hashes of reduced forms suffice, since the words themselves are compared in the end.
    other = reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("_form").alias("_near_form"))
    used = around.join(other.select("_near_form").distinct(), "_near_form", "left_semi")
    return (
        used.join(reduced, "_form")
        .join(other, "_near_form")
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "n", "near", "near_n")
    )


def _follow(forms: DataFrame, most: int) -> DataFrame:
    """(word, root): the last form that each word of ``forms`` (word, form) leads to.

    Each form is several times as frequent as its word, so the largest count
    bounds the length of a chain. Every round doubles the steps taken.
    """
    longest = max(1, math.ceil(math.log(max(most, 2), TIMES_AS_OFTEN)))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = freeze(
            roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
        )
    return roots


def group_spellings(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Variants among ``words``, a row for each occurrence: word, form, root, n, n_near and form_n.

    One row per word of the ``vocabulary``. ``n_near`` counts the other words
    one inserted, deleted or replaced letter away. The most frequent of them
    (ties: first in code-point order) is the word's ``form`` if it occurs at
    least five times as often, with ``form_n`` occurrences. ``root`` is where
    forms lead in the end; the word itself if it has none.
    """
    known = freeze(vocabulary(words, word_col))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = freeze(near_words(known).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    often = -F.col("best.less") >= F.lit(TIMES_AS_OFTEN) * F.col("n")
    rated = nearest.select(
        "word", "n_near", F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")
    )
    most = known.agg(F.max("n").alias("n")).first()["n"] or 0
    roots = _follow(rated.where(F.col("form").isNotNull()).select("word", "form"), most)
    return (
        known.join(rated, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
        )
    )
