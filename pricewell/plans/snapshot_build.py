"""The warehouse built from landed snapshots instead of ready-made feed tables.

Deliveries are judged and landed first. Each raw table then holds the records
of its dataset's newest accepted delivery, so a failed refresh, an older
delivery or a repeated one changes no table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.plans.snapshots import current_snapshots_df, land_snapshots, read_snapshot_records, snapshot_store
from pricewell.plans.warehouse import build_warehouse, inventory
from pricewell.sources import feeds
from pricewell.sources.deliveries import type_records
from pricewell.sources.snapshot_files import FEED_COLUMNS
from pricewell.sources.storage import output_dir, source_tag


def build_from_deliveries(spark: SparkSession, deliveries: DataFrame, store: str, path: str) -> DataFrame:
    """Land ``deliveries`` in ``store``, build the warehouse at ``path`` and list its tables.

    Fails before any table is replaced if a dataset has no accepted delivery.
    ``delivery_id`` names the snapshot of a raw table and is NULL elsewhere.
    """
    verdicts = land_snapshots(spark, deliveries, store)
    # One row per dataset, of which there are three.
    chosen = {r["dataset_id"]: r["delivery_id"] for r in current_snapshots_df(spark, verdicts).collect()}

    def snapshot(dataset: str) -> Callable[[], DataFrame]:
        def read() -> DataFrame:
            landed = read_snapshot_records(spark, store)
            own = landed.where((F.col("dataset_id") == dataset) & (F.col("delivery_id") == chosen[dataset]))
            return type_records(own.select("dataset_id", "record")).select(*FEED_COLUMNS[dataset])

        return read

    built = build_warehouse(spark, {dataset: snapshot(dataset) for dataset in chosen}, path)
    ids = F.create_map(*[F.lit(x) for pair in chosen.items() for x in pair])
    source = F.when(F.col("layer") == "raw", F.try_element_at(ids, F.col("table_name")))
    return inventory(spark, built).withColumn("delivery_id", source.cast("long"))


def snapshot_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Land the delivery log below ``root`` and rebuild the warehouse from the current snapshots."""
    path = output_dir(spark, "snapshot_warehouse", source_tag(root))
    return build_from_deliveries(spark, feeds.deliveries(spark, root), snapshot_store(spark, root), path)
