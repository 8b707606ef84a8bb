"""Audit of the clean layer: which raw rows it drops and why, and how often
the feeds repeat themselves.

Every raw row is either the one kept for its key or dropped with the first
reason that applies. Dropped rows are written unchanged to a quarantine table
per feed, partitioned by reason.

Duplicates are found on variants, not rows: identical raw rows collapse into
(row, copies) variants by an aggregate that combines before the shuffle, so a
key re-sent millions of times arrives as a handful of distinct versions. The
kept version of each key is the first by (winning value, raw fields), and
every other copy is written back out. Copies are expanded in chunks spread
over all tasks, so a heavily repeated row never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import strict_date, strip_space_separators
from pricewell.operators.cleaning import drop_most_single_rows
from pricewell.plans import clean
from pricewell.plans.divisions import DIVISION_CODES
from pricewell.sources import feeds
from pricewell.sources.storage import output_dir, source_tag, write_table

EXPAND_CHUNK = 100_000  # rows produced per task-sized chunk when expanding copies


@dataclass(frozen=True)
class FeedRules:
    """How a feed is filtered and keyed by the clean layer."""

    feed: str
    reasons: Sequence[tuple[str, Column]]  # (reason, condition) in order of precedence
    keys: Sequence[tuple[str, Column]]  # (name, cleaned key expression)
    winner: Sequence[Column]  # smallest wins; must order the values as the clean layer does


def _rules() -> list[FeedRules]:
    in_range = F.col("index").between(F.lit(clean.INDEX_LOW), F.lit(clean.INDEX_HIGH))
    fuel_null_last = []
    for c in ("ron95", "ron97", "diesel"):
        fuel_null_last += [F.col(c).isNull(), F.col(c)]
    return [
        FeedRules(
            "fuelprice",
            [
                ("not_level", F.col("series_type").isNotNull() & (F.col("series_type") != F.lit("level"))),
                ("null_date", F.col("date").isNull()),
            ],
            [("k_date", strict_date(F.col("date")))],
            fuel_null_last,
        ),
        FeedRules(
            "cpi_headline",
            [
                ("null_date", F.col("date").isNull()),
                ("null_index", F.col("index").isNull()),
                ("index_out_of_range", ~F.coalesce(in_range, F.lit(False))),
            ],
            [("k_date", strict_date(F.col("date"))), ("k_division", F.col("division"))],
            [F.col("index")],
        ),
        FeedRules(
            "cpi_state",
            [
                ("null_date", F.col("date").isNull()),
                ("null_state", F.col("state").isNull()),
                ("null_index", F.col("index").isNull()),
                ("index_out_of_range", ~F.coalesce(in_range, F.lit(False))),
            ],
            [
                ("k_date", strict_date(F.col("date"))),
                ("k_state", strip_space_separators(F.col("state"))),
                ("k_division", F.col("division")),
            ],
            [F.col("index")],
        ),
    ]


def _reason(rules: FeedRules) -> Column:
    expr = None
    for name, cond in reversed(list(rules.reasons)):
        expr = F.when(cond, F.lit(name)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def _maybe_repeated(keyed: DataFrame, rules: FeedRules) -> DataFrame:
    """``keyed`` without most rows that share their key with no other; the small feeds stay whole."""
    if rules.feed != "cpi_state":
        return keyed
    *keys, division = [k for k, _ in rules.keys]
    return drop_most_single_rows(keyed, keys, division, DIVISION_CODES)


def expand_copies(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over tasks."""
    n_chunks = F.ceil(F.col(count_col) / F.lit(chunk)).cast("int")
    chunks = df.where(F.col(count_col) > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), n_chunks - F.lit(1)))
    )
    size = F.least(F.lit(chunk), F.col(count_col) - F.col("_chunk") * F.lit(chunk)).cast("int")
    spread = chunks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size))).drop(
        "_chunk", "_copy", count_col
    )


def dropped_rows(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Every raw row the clean layer drops, unchanged, with feed and reason."""
    cols = raw.columns
    tagged = raw.withColumn("reason", _reason(rules))
    filtered = tagged.where(F.col("reason").isNotNull())

    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    key_names = [k for k, _ in rules.keys]
    # A row that is alone with its key is the one kept.
    repeated = _maybe_repeated(passing.select("*", *[expr.alias(k) for k, expr in rules.keys]), rules)
    variants = repeated.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    variants = variants.select(*cols, "_copies", *[expr.alias(k) for k, expr in rules.keys])
    # Copies are already collapsed, so each key holds only its distinct raw versions.
    order = [*[w.asc_nulls_first() for w in rules.winner], *[F.col(c).asc_nulls_first() for c in cols]]
    first = F.row_number().over(Window.partitionBy(*key_names).orderBy(*order)) == 1
    surplus = variants.select(
        *cols, (F.col("_copies") - F.when(first, F.lit(1)).otherwise(F.lit(0))).alias("_n")
    )
    duplicates = expand_copies(surplus, "_n").withColumn("reason", F.lit("duplicate_key"))
    out = filtered.unionByName(duplicates)
    return out.select(F.lit(rules.feed).alias("feed"), *cols, "reason")


def quarantine_path(spark: SparkSession, root: str) -> str:
    """Where the dropped rows of the feeds under ``root`` are stored."""
    return output_dir(spark, "quarantine", source_tag(root))


def _raw_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "fuelprice": feeds.fuel_price(spark, root),
        "cpi_headline": feeds.cpi_national(spark, root),
        "cpi_state": feeds.cpi_state(spark, root),
    }


def write_quarantine(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the dropped rows of each feed under ``path/<feed>`` and count them by reason."""
    raw = _raw_feeds(spark, root)
    counts = []
    for rules in _rules():
        target = f"{path}/{rules.feed}"
        dropped = dropped_rows(raw[rules.feed], rules)
        write_table(dropped, target, partition_by=("reason",))
        # A feed without dropped rows leaves no file to read a schema from.
        stored = spark.read.schema(dropped.schema).parquet(target)
        counts.append(stored.groupBy("feed", "reason").agg(F.count(F.lit(1)).cast("long").alias("n_rows")))
    return reduce(DataFrame.unionByName, counts)


def clean_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Dropped raw rows by feed and reason; the rows themselves go to the quarantine table."""
    return write_quarantine(spark, root, quarantine_path(spark, root))


def raw_repeat_profile(df: DataFrame, rules: FeedRules) -> DataFrame:
    """One row: rows, exact repeats and repeated natural keys of one feed.

    Rows that are alone with their natural key are only counted. The others
    collapse into (row, copies) variants where they are identical, variants
    roll up per natural key, and one last aggregate reads the counts of repeats
    off that small table.
    """
    cols = df.columns
    has_key = F.col("date").isNotNull()
    if rules.feed == "fuelprice":
        has_key = has_key & (F.col("series_type").isNull() | (F.col("series_type") == F.lit("level")))
    if rules.feed == "cpi_state":
        has_key = has_key & F.col("state").isNotNull()
    key_names = [k for k, _ in rules.keys]
    keys = [F.when(has_key, expr).alias(k) for k, expr in rules.keys]
    variants = _maybe_repeated(df.select("*", *keys), rules).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (
        variants.select(has_key.alias("_has_key"), *keys, "_copies")
        .groupBy("_has_key", *key_names)
        .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).alias("_variants"),
        F.count(F.when(F.col("_has_key") & (F.col("_rows") > 1), F.lit(1))).alias("_repeated"),
    )
    return totals.select(
        F.lit(rules.feed).alias("feed"),
        df.select(F.count(F.lit(1))).scalar().alias("n_rows"),
        (F.col("_rows") - F.col("_variants")).cast("long").alias("n_exact_repeats"),
        F.col("_repeated").cast("long").alias("n_repeated_keys"),
    )


def dq_raw_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows, exact repeats and natural keys delivered more than once."""
    raw = _raw_feeds(spark, root)
    return reduce(DataFrame.unionByName, [raw_repeat_profile(raw[r.feed], r) for r in _rules()])


# --- Oracle SQL ------------------------------------------------------------------

_STATE_TRIM = r"regexp_replace(state, '^\p{Zs}+|\p{Zs}+\z', '', 'g')"

_REASONS_SQL = {
    "fuelprice": (
        "fuel_price_feed",
        "CASE WHEN series_type IS NOT NULL AND series_type <> 'level' THEN 'not_level' "
        "WHEN date IS NULL THEN 'null_date' END",
        "CAST(date AS DATE)",
        clean.CLEAN_FUEL_PRICE_SQL,
    ),
    "cpi_headline": (
        "cpi_national_feed",
        "CASE WHEN date IS NULL THEN 'null_date' WHEN \"index\" IS NULL THEN 'null_index' "
        "WHEN NOT coalesce(\"index\" BETWEEN 10 AND 500, false) THEN 'index_out_of_range' END",
        "CAST(date AS DATE), division",
        clean.CLEAN_CPI_NATIONAL_SQL,
    ),
    "cpi_state": (
        "cpi_state_feed",
        "CASE WHEN date IS NULL THEN 'null_date' WHEN state IS NULL THEN 'null_state' "
        "WHEN \"index\" IS NULL THEN 'null_index' "
        "WHEN NOT coalesce(\"index\" BETWEEN 10 AND 500, false) THEN 'index_out_of_range' END",
        f"CAST(date AS DATE), {_STATE_TRIM}, division",
        clean.CLEAN_CPI_STATE_SQL,
    ),
}

CLEAN_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, reason, count(*) AS n_rows FROM (SELECT {reason} AS reason FROM {table}) "
    f"WHERE reason IS NOT NULL GROUP BY reason "
    f"UNION ALL SELECT '{feed}', 'duplicate_key', n FROM (SELECT "
    f"(SELECT count(*) FROM {table} WHERE ({reason}) IS NULL) - (SELECT count(*) FROM ({clean_sql})) AS n) WHERE n > 0"
    for feed, (table, reason, _, clean_sql) in _REASONS_SQL.items()
)

_KEY_FILTER_SQL = {
    "fuelprice": "date IS NOT NULL AND (series_type IS NULL OR series_type = 'level')",
    "cpi_headline": "date IS NOT NULL",
    "cpi_state": "date IS NOT NULL AND state IS NOT NULL",
}

DQ_RAW_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, (SELECT count(*) FROM {table}) AS n_rows, "
    f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_exact_repeats, "
    f"(SELECT count(*) FROM (SELECT {keys} FROM {table} WHERE {_KEY_FILTER_SQL[feed]} "
    f"GROUP BY ALL HAVING count(*) > 1)) AS n_repeated_keys"
    for feed, (table, _, keys, _) in _REASONS_SQL.items()
)
