"""How document filters interact: what each one removes, in every order they could run in.

Every document is reduced to the set of filters it fails. A part of the corpus
then has at most 2^f such sets, and its result is computed from their counts.
Each set is folded over all orders at once: one struct for each step of each
order says what happens there to the documents of the set. The structs of all
sets are added element by element.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.columns import id_or_least, let, read_table, text_or_empty
from pricewell.llm.quality import split_words
from pricewell.sources.storage import freeze

MIN_WORDS = 200
MIN_PERCENT_DISTINCT = 50
MAX_PERCENT_CAPITALS = 2
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one non-null text, by letter; true where the text fails.

    A: fewer than 200 words. B: less than half of the words are different ones.
    C: more than 2% of the characters are A-Z. D: it holds one of ``#$%&*|``.
    """

    def few_or_repeated(words: Column) -> Column:
        return F.struct(
            (F.size(words) < MIN_WORDS).alias("A"),
            (F.lit(100) * F.size(F.array_distinct(words)) < F.lit(MIN_PERCENT_DISTINCT) * F.size(words)).alias("B"),
        )

    words = let(split_words(text), few_or_repeated)
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {
        "A": words["A"],
        "B": words["B"],
        "C": F.lit(100) * capitals > F.lit(MAX_PERCENT_CAPITALS) * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _is_copy(rows: DataFrame) -> DataFrame:
    """``rows`` (_id, _content, ...) with ``_copy``: whether a smaller id has the same content."""
    first = rows.groupBy("_content").agg(F.min("_id").alias("_id")).withColumn("_first", F.lit(True))
    # Matching on both columns keeps a content that very many documents share out of one task.
    return rows.join(first, ["_id", "_content"], "left").withColumn("_copy", F.col("_first").isNull()).drop("_first")


def document_failures(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """One row per document: ``part``, the filters A to E that it fails, ``good`` and ``toxic``.

    E fails a document whose text a smaller id also has, anywhere in the table;
    repeated rows of one id are no copies of each other. A null text is empty,
    a null part is an empty string, and a null id counts as the smallest and has
    no labels. Of several label rows of one document, any that says so counts.
    """
    text = text_or_empty(text_col)
    failures = text_failures(text)
    # Small rows; stored, since the texts are read and judged only once.
    rows = freeze(
        docs.select(
            id_or_least(id_col).alias("_id"),
            F.sha2(text.cast("binary"), 256).alias("_content"),
            F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
            *[failed.alias(letter) for letter, failed in failures.items()],
        )
    )
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return (
        _is_copy(rows)
        .join(marks, "_id", "left")
        .select("part", *failures, F.col("_copy").alias("E"), *[F.coalesce(m, F.lit(False)).alias(m) for m in ("good", "toxic")])
    )


def audit_filters(failures: DataFrame, filters: str = "ABCDE", part_col: str = "part") -> DataFrame:
    """The effect of every step of every order of ``filters`` on each part.

    ``failures`` has a boolean column for each letter of ``filters``, and
    ``good`` and ``toxic``. One row per part, ``filter_order`` and ``step``,
    with the number of documents that are

    * kept: left after this step
    * removed: taken out here
    * redundant: failing this filter, but removed earlier
    * unique_fails: failing this filter and no other
    * good_lost, toxic_lost: removed here, and labelled so
    * shapley: removed by this filter, at any step, summed over all orders
    """
    orders = ["".join(order) for order in permutations(filters)]
    n, every = len(filters), (1 << len(filters)) - 1
    bit = {letter: 1 << i for i, letter in enumerate(filters)}
    # Each step of each order as one number: its filter's bit, and above it those of the filters before.
    numbers = [bit[o[k]] | sum(bit[x] for x in o[:k]) << n for o in orders for k in range(n)]
    steps = F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<int>")

    def effect(cell: Column, step: Column) -> Mapping[str, Column]:
        own = step.bitwiseAND(F.lit(every))
        fails = cell["mask"].bitwiseAND(own) != 0
        gone = cell["mask"].bitwiseAND(F.shiftright(step, n)) != 0
        here = fails & ~gone
        none = F.lit(0).cast("long")
        return {
            "kept": F.when(~fails & ~gone, cell["n"]).otherwise(none),
            "removed": F.when(here, cell["n"]).otherwise(none),
            "redundant": F.when(fails & gone, cell["n"]).otherwise(none),
            "unique_fails": F.when(cell["mask"] == own, cell["n"]).otherwise(none),
            "good_lost": F.when(here, cell["good"]).otherwise(none),
            "toxic_lost": F.when(here, cell["toxic"]).otherwise(none),
        }

    def fold(total: Column, cell: Column) -> Column:
        """Add what happens to one set of documents at every step."""
        effects = F.transform(steps, lambda step: F.struct(*[v.alias(k) for k, v in effect(cell, step).items()]))
        return F.zip_with(total, effects, lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in _COUNTS]))

    def over_all_orders(total: Column) -> Column:
        """Per filter, the documents it removes in all orders together."""
        return F.transform(
            F.lit(list(bit.values())),
            lambda own: F.aggregate(
                F.zip_with(steps, total, lambda s, t: F.when(s.bitwiseAND(F.lit(every)) == own, t["removed"])),
                F.lit(0).cast("long"),
                lambda a, b: a + F.coalesce(b, F.lit(0)),
            ),
        )

    mask = sum((F.when(F.col(letter), F.lit(b)).otherwise(F.lit(0)) for letter, b in bit.items()), F.lit(0))
    cells = failures.groupBy(F.col(part_col).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    zero = F.struct(*[F.lit(0).cast("long").alias(c) for c in _COUNTS])
    total = F.aggregate("cells", F.array_repeat(zero, n * len(orders)), fold)
    result = let(total, lambda t: F.struct(t.alias("total"), over_all_orders(t).alias("all")))
    rows = (
        cells.groupBy("part")
        .agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
        .select("part", F.explode(F.array(result)).alias("result"))
        .select("part", "result.all", F.posexplode("result.total").alias("at", "effect"))
    )
    order = F.get(F.split(F.lit(",".join(orders)), ","), F.floor(F.col("at") / n).cast("int"))
    step = F.col("at") % n + 1
    return rows.select(
        "part",
        order.alias("filter_order"),
        step.cast("int").alias("step"),
        *[F.col(f"effect.{c}").alias(c) for c in _COUNTS],
        F.get("all", F.instr(F.lit(filters), F.substring(order, step, F.lit(1))) - 1).alias("shapley"),
    )


def audit_document_filters(spark: SparkSession, root: str) -> DataFrame:
    """All orders of the five document filters, for each source."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return audit_filters(document_failures(docs, read_table(spark, root, "labels")))
