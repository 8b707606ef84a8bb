"""What every new snapshot changed, and when each figure was the published one.

Each snapshot is cleaned by itself. Its figures are then sent to two places:
to the snapshot as what is new, and to the one after it as what was there
before. Both meet by key, so any number of snapshots is compared in one
shuffle, and a figure that all of them hold does not crowd into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import date_or_null
from pricewell.operators.cleaning import keep_first_per_key, keep_min_per_key
from pricewell.operators.ranking import global_row_number
from pricewell.plans import clean
from pricewell.plans.snapshots import one_copy_each, raw_rows_df, snapshot_records_df, verdicts_df
from pricewell.sources import feeds
from pricewell.sources.deliveries import KNOWN_DATASETS
from pricewell.sources.storage import freeze, output_dir, source_tag, write_table

KEYS = ["dataset_id", "state_name", "division_code", "date_key"]
VALUES = ["cpi_index", *clean.FUEL_COLUMNS]
#: Names of the fuels whose prices are figures of their own.
_FUELS = {"ron95_rm": "ron95", "ron97_rm": "ron97", "diesel_rm": "diesel"}


def numbered_snapshots(verdicts: DataFrame, one_per_fetch_time: bool = False) -> DataFrame:
    """Accepted deliveries with ``version``, 1, 2, 3, ... per dataset in order of fetching (ties: smaller id first).

    With ``one_per_fetch_time`` only the largest id of those fetched at one time counts.
    """
    accepted = verdicts.where(F.col("accepted")).select("dataset_id", "delivery_id", "fetched_at")
    if one_per_fetch_time:
        accepted = accepted.groupBy("dataset_id", "fetched_at").agg(F.max("delivery_id").alias("delivery_id"))
    order = [F.col("fetched_at").asc(), F.col("delivery_id").asc()]
    return global_row_number(accepted, order, "version", group=["dataset_id"])


def snapshot_figures(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The clean rows of every snapshot: ``version``, KEYS and VALUES, NULL where a dataset has no such column.

    Records without a valid date are left out. Each dataset is cleaned as its feed is.
    """
    log = one_copy_each(deliveries, snapshots)

    def cleaned(dataset: str) -> DataFrame:
        # Chosen before parsing, so that each payload is parsed once.
        own = raw_rows_df(snapshot_records_df(log.where(F.col("dataset_id") == dataset)))
        dated = own.where(date_or_null(F.col("date")).isNotNull())
        if dataset == "fuelprice":
            typed = clean.typed_fuel_price(dated, "delivery_id").withColumnRenamed("price_date", "date_key")
            return keep_first_per_key(typed, ["delivery_id", "date_key"], list(clean.FUEL_COLUMNS))
        make = clean.typed_cpi_state if dataset == "cpi_state" else clean.typed_cpi_national
        typed = make(dated, "delivery_id").withColumnRenamed("month_date", "date_key")
        return keep_min_per_key(typed, [c for c in typed.columns if c != "cpi_index"], "cpi_index")

    parts = [cleaned(dataset) for dataset in KNOWN_DATASETS]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.join(snapshots.select("delivery_id", "dataset_id", "version"), "delivery_id").select("version", *KEYS, *VALUES)


def compare_versions(figures: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key of a version or of the one before it, with ``old`` and ``new``: structs of ``values``, or NULL.

    The newest version is also followed by one that holds nothing.
    """
    row = F.struct(*values)
    nothing = F.lit(None)
    sent = figures.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("version").alias("to"), nothing.alias("old"), row.alias("new")),
                F.struct((F.col("version") + 1).alias("to"), row.alias("old"), nothing.alias("new")),
            )
        ),
    )
    return sent.groupBy(*keys, F.col("to").alias("version")).agg(F.max("old").alias("old"), F.max("new").alias("new"))


def snapshot_revisions_df(snapshots: DataFrame, compared: DataFrame) -> DataFrame:
    """One row per snapshot with the keys it added, removed, revised and left unchanged."""
    old, new = F.col("old"), F.col("new")
    both = old.isNotNull() & new.isNotNull()
    counts = compared.groupBy("dataset_id", "version").agg(
        F.count_if(old.isNull()).alias("n_added"),
        F.count_if(new.isNull()).alias("n_removed"),
        F.count_if(both & (old != new)).alias("n_revised"),
        F.count_if(both & (old == new)).alias("n_unchanged"),
    )
    names = ["n_added", "n_removed", "n_revised", "n_unchanged"]
    before = snapshots.select("dataset_id", F.col("delivery_id").alias("previous_delivery_id"), (F.col("version") + 1).alias("version"))
    return (
        snapshots.join(before, ["dataset_id", "version"], "left")
        .join(counts, ["dataset_id", "version"], "left")
        .select("dataset_id", "delivery_id", "fetched_at", "previous_delivery_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])
    )


def revisions_path(spark: SparkSession, root: str) -> str:
    """Where the revised figures of the delivery log below ``root`` are stored."""
    return output_dir(spark, "revisions", source_tag(root))


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Count what each snapshot changed, and store every revised figure with its old and new values."""
    log = feeds.deliveries(spark, root)
    snapshots = numbered_snapshots(verdicts_df(log))
    compared = freeze(compare_versions(snapshot_figures(log, snapshots), KEYS, VALUES))
    revised = compared.where(F.col("old") != F.col("new")).join(snapshots, ["dataset_id", "version"])
    pairs = [F.col(f"{side}.{value}").alias(f"{side}_{value}") for value in VALUES for side in ("old", "new")]
    write_table(revised.select("delivery_id", "fetched_at", *KEYS, *pairs), revisions_path(spark, root))
    return snapshot_revisions_df(snapshots, compared)


def single_figures(figures: DataFrame) -> DataFrame:
    """One row per value: the three prices of a date are figures of their own."""

    def figure(series: Column, value: str) -> Column:
        return F.struct(series.alias("series"), F.col(value).alias("value"))

    prices = F.array(*[figure(F.lit(name), column) for column, name in _FUELS.items()])
    index = F.array(figure(F.col("division_code"), "cpi_index"))
    each = F.inline(F.when(F.col("dataset_id") == "fuelprice", prices).otherwise(index))
    return figures.select("version", "dataset_id", "state_name", "date_key", each)


def validity_periods(compared: DataFrame, snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``value``, ``valid_from`` and ``valid_to`` for every run of versions with the same value.

    Only versions that change a figure are looked at. Where one run ends and
    the next begins, a change is both.
    """
    changed = compared.where(~F.col("old").eqNullSafe(F.col("new")))
    dated = changed.join(snapshots.select("dataset_id", "version", "fetched_at"), ["dataset_id", "version"])
    following = F.lead("fetched_at").over(Window.partitionBy(*keys).orderBy("version"))
    runs = dated.withColumn("valid_to", following).where(F.col("new").isNotNull())
    return runs.select(*keys, F.col("new.value").alias("value"), F.col("fetched_at").alias("valid_from"), "valid_to")


def figures_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every published figure with the time from which, and until which, it was current."""
    log = feeds.deliveries(spark, root)
    snapshots = numbered_snapshots(verdicts_df(log), one_per_fetch_time=True)
    keys = ["dataset_id", "state_name", "series", "date_key"]
    compared = compare_versions(single_figures(snapshot_figures(log, snapshots)), keys, ["value"])
    return validity_periods(compared, snapshots, keys)
