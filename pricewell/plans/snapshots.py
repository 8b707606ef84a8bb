"""Snapshot landing, last-good snapshot selection and raw record scans.

Every fetch of a dataset is validated on its body. Accepted payloads are landed
as immutable snapshot versions: their records are appended to a store
partitioned by dataset, one version per delivery id, and a delivery already
in the store is never written again, so reruns after a stop land nothing
twice and earlier versions are never touched. A build reads, per dataset,
the newest accepted delivery; a failed refresh therefore keeps the last good
snapshot.

Copies of a delivery (the same delivery id logged twice) are identical, so
verdicts are deduplicated on their small columns only and payload text is
never shuffled just to drop a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricewell.sources import feeds
from pricewell.sources.deliveries import KNOWN_DATASETS, split_records, type_records, validate_deliveries
from pricewell.sources.storage import freeze, output_dir, source_tag

VERDICT_COLUMNS = ("delivery_id", "dataset_id", "fetched_at", "accepted", "reason", "n_records")


def verdicts_df(deliveries: DataFrame) -> DataFrame:
    """One verdict per distinct delivery id."""
    checked = validate_deliveries(deliveries.select("delivery_id", "dataset_id", "fetched_at", "payload")).drop("payload")
    # Copies are identical rows, so min() of each column is the copy's value.
    per_delivery = checked.groupBy("delivery_id").agg(
        *[F.min(c).alias(c) for c in VERDICT_COLUMNS if c != "delivery_id"]
    )
    return per_delivery.select(*VERDICT_COLUMNS)


def current_snapshots_df(
    spark: SparkSession, verdicts: DataFrame, datasets=KNOWN_DATASETS, require: bool = True
) -> DataFrame:
    """Per dataset: the accepted delivery with the latest fetch (ties: larger id).

    ``rejected_after`` counts rejected deliveries of the dataset fetched
    strictly later: the refreshes that fell back. With ``require`` a dataset
    without any accepted delivery fails the job when the result is computed.
    """
    known = verdicts.where(F.col("dataset_id").isin(*datasets))
    best = (
        known.where(F.col("accepted"))
        .groupBy("dataset_id")
        .agg(F.max(F.struct("fetched_at", "delivery_id", "n_records")).alias("_b"))
        .select("dataset_id", "_b.delivery_id", "_b.fetched_at", "_b.n_records")
    )
    # At most one row per known dataset: a broadcast with a proven bound.
    chosen_at = F.broadcast(best.select("dataset_id", F.col("fetched_at").alias("_chosen_at")))
    after = (
        known.where(~F.col("accepted"))
        .join(chosen_at, "dataset_id")
        .where(F.col("fetched_at") > F.col("_chosen_at"))
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("rejected_after"))
    )
    wanted = spark.createDataFrame([(d,) for d in datasets], "dataset_id string")
    out = wanted.join(F.broadcast(best), "dataset_id", "left").join(F.broadcast(after), "dataset_id", "left")
    delivery = F.col("delivery_id")
    if require:
        missing = F.raise_error(F.concat(F.lit("no accepted delivery for dataset "), F.col("dataset_id")))
        delivery = F.coalesce(delivery, missing.cast("long"))
    return out.select(
        "dataset_id",
        delivery.alias("delivery_id"),
        "fetched_at",
        "n_records",
        F.coalesce(F.col("rejected_after"), F.lit(0)).cast("long").alias("rejected_after"),
    )


def snapshot_records_df(deliveries: DataFrame) -> DataFrame:
    """One row per array element: dataset_id, delivery_id, fetched_at, record_no, record (JSON text)."""
    return split_records(deliveries.select("dataset_id", "delivery_id", "fetched_at", "payload"))


def raw_rows_df(records: DataFrame) -> DataFrame:
    """Records as raw feed rows under the declared schema, text kept as delivered."""
    return type_records(records.select("dataset_id", "delivery_id", "record_no", "record"))


def one_copy_each(deliveries: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``deliveries`` whose id is in ``wanted``, repeated rows once.

    Copies are counted on the ids alone, so only payloads that were logged
    more than once are shuffled.
    """
    copies = deliveries.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_copies"))
    found = deliveries.join(copies.join(wanted.select("delivery_id"), "delivery_id", "left_semi"), "delivery_id")
    once = found.where(F.col("_copies") == 1)
    repeated = found.where(F.col("_copies") > 1).dropDuplicates(["delivery_id"])
    return once.unionByName(repeated).drop("_copies")


def snapshot_store(spark: SparkSession, root: str) -> str:
    """The snapshot store for the delivery log under ``root``."""
    return output_dir(spark, "snapshots", source_tag(root))


def landed_ids(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.parquet(store).select("delivery_id").distinct()
    except AnalysisException:
        return spark.createDataFrame([], "delivery_id bigint")


def land_snapshots(spark: SparkSession, deliveries: DataFrame, store: str) -> DataFrame:
    """Append each accepted delivery not yet in ``store`` as a snapshot version; returns all verdicts.

    The store is append-only: existing versions are never rewritten. A write
    that stopped before committing left no visible files, so a rerun lands
    exactly the deliveries still missing.
    """
    verdicts = freeze(verdicts_df(deliveries))
    fresh = verdicts.where(F.col("accepted")).join(landed_ids(spark, store), "delivery_id", "left_anti")
    records = snapshot_records_df(one_copy_each(deliveries, fresh))
    records.write.mode("append").partitionBy("dataset_id").parquet(store)
    return verdicts


def read_snapshot_records(spark: SparkSession, store: str) -> DataFrame:
    """Landed records, one row each, as the JSON text that was delivered."""
    return spark.read.parquet(store)


# --- Queries over the delivery log -----------------------------------------------


def snapshot_landing(spark: SparkSession, root: str) -> DataFrame:
    """Validate every delivery and land the accepted ones; returns one verdict per delivery."""
    return land_snapshots(spark, feeds.deliveries(spark, root), snapshot_store(spark, root))


def snapshot_fallback(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """The snapshot each known dataset's build uses; fails if one has none."""
    if dataset is not None and dataset not in KNOWN_DATASETS:
        raise ValueError(f"unknown dataset {dataset!r}; choose from {list(KNOWN_DATASETS)}")
    datasets = KNOWN_DATASETS if dataset is None else (dataset,)
    verdicts = verdicts_df(feeds.deliveries(spark, root).where(F.col("dataset_id").isin(*datasets)))
    return current_snapshots_df(spark, verdicts, datasets)


def raw_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Records of each dataset's current snapshot as raw rows."""
    log = feeds.deliveries(spark, root)
    chosen = freeze(current_snapshots_df(spark, verdicts_df(log)))
    return raw_rows_df(snapshot_records_df(one_copy_each(log, chosen)))


# --- Oracle SQL ------------------------------------------------------------------

_KNOWN = ", ".join(f"'{d}'" for d in KNOWN_DATASETS)

SNAPSHOT_LANDING_SQL = f"""
WITH d AS (SELECT DISTINCT delivery_id, dataset_id, fetched_at, payload FROM feed_deliveries),
j AS (SELECT delivery_id, dataset_id, fetched_at,
        CASE WHEN dataset_id NOT IN ({_KNOWN}) THEN 'unknown_dataset'
             WHEN payload IS NULL THEN 'no_body'
             WHEN NOT json_valid(payload) THEN 'not_json'
             WHEN json_type(payload) <> 'ARRAY' THEN 'not_array'
             WHEN json_array_length(payload) = 0 THEN 'empty_array'
             WHEN NOT list_bool_and(list_transform(json_extract(payload, '$[*]'), lambda e: json_type(e) = 'OBJECT'))
                  THEN 'not_object' END AS reason,
        payload FROM d)
SELECT delivery_id, dataset_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN CAST(json_array_length(payload) AS BIGINT) END AS n_records
FROM j
"""

SNAPSHOT_FALLBACK_SQL = f"""
WITH v AS ({SNAPSHOT_LANDING_SQL}),
k AS (SELECT * FROM v WHERE dataset_id IN ({_KNOWN})),
b AS (SELECT dataset_id, arg_max(delivery_id, (fetched_at, delivery_id)) AS delivery_id,
             max(fetched_at) AS fetched_at,
             arg_max(n_records, (fetched_at, delivery_id)) AS n_records
      FROM k WHERE accepted GROUP BY dataset_id)
SELECT b.dataset_id, b.delivery_id, b.fetched_at, b.n_records,
       (SELECT count(*) FROM k WHERE k.dataset_id = b.dataset_id AND NOT k.accepted AND k.fetched_at > b.fetched_at)
         AS rejected_after
FROM b
"""

RAW_JSON_SCAN_SQL = f"""
WITH c AS ({SNAPSHOT_FALLBACK_SQL}),
p AS (SELECT DISTINCT f.dataset_id, f.delivery_id, f.payload FROM feed_deliveries f
      JOIN c ON c.delivery_id = f.delivery_id AND c.dataset_id = f.dataset_id),
r AS (SELECT dataset_id, delivery_id, CAST(generate_subscripts(json_extract(payload, '$[*]'), 1) AS BIGINT) AS record_no,
             unnest(json_extract(payload, '$[*]')) AS rec FROM p)
SELECT dataset_id, delivery_id, record_no,
       json_extract_string(rec, '$.date') AS date,
       CASE WHEN dataset_id = 'cpi_state' THEN json_extract_string(rec, '$.state') END AS state,
       CASE WHEN dataset_id IN ('cpi_state', 'cpi_headline') THEN json_extract_string(rec, '$.division') END AS division,
       CASE WHEN dataset_id = 'fuelprice' THEN json_extract_string(rec, '$.series_type') END AS series_type,
       CASE WHEN dataset_id IN ('cpi_state', 'cpi_headline') THEN TRY_CAST(json_extract_string(rec, '$.index') AS DOUBLE) END AS "index",
       CASE WHEN dataset_id = 'fuelprice' THEN TRY_CAST(json_extract_string(rec, '$.ron95') AS DOUBLE) END AS ron95,
       CASE WHEN dataset_id = 'fuelprice' THEN TRY_CAST(json_extract_string(rec, '$.ron97') AS DOUBLE) END AS ron97,
       CASE WHEN dataset_id = 'fuelprice' THEN TRY_CAST(json_extract_string(rec, '$.diesel') AS DOUBLE) END AS diesel
FROM r
"""
