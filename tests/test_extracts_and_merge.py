"""CSV round trips, the incremental merge laws and the streaming jobs."""

from __future__ import annotations

import datetime
import glob
import os

from pyspark.sql import functions as F

from pricewell.plans import clean, incremental, snapshots
from pricewell.sources import feeds
from pricewell.sources.csv_sink import read_csv, write_csv
from pricewell.streaming import landing, state_clean


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made up for the test: names with commas, quotes, tabs, edge spaces and non-ASCII letters.
    rows = [
        (datetime.date(2024, 1, 1), "Housing, Water", 1.5),
        (datetime.date(2024, 1, 1), 'Say "hi"', None),
        (datetime.date(2024, 2, 1), "Tab\tend\t", 2.0),
        (datetime.date(2024, 2, 1), "  spaced ", -0.25),
        (datetime.date(2024, 3, 1), "Ünïcödé", 1e-7),
        (datetime.date(2024, 3, 1), None, 3.0),
        (datetime.date(2024, 3, 1), "", 4.0),
    ]
    df = spark.createDataFrame(rows, "month date, name string, value double")
    path = f"{scratch}/csv-round-trip"
    n = write_csv(df, path, ("Month", "Name", "Value %"), ("month", "name"), single_file=True)
    assert n == len(rows)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        text = fh.read()
    assert text.splitlines()[0] == "Month,Name,Value %"
    assert '"Housing, Water"' in text and '"Say ""hi"""' in text
    back = read_csv(spark, path, ("Month", "Name", "Value %"), df.schema)
    assert same_rows(back, df)


def test_single_file_extract_is_in_order(spark, scratch):
    rows = [(datetime.date(2024, 1 + i % 12, 1), f"area {i % 7}", float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "month date, name string, value double").repartition(6)
    path = f"{scratch}/csv-ordered"
    write_csv(df, path, ("Month", "Name", "Value"), ("month", "name", "value"), single_file=True)
    (part,) = glob.glob(os.path.join(path, "*.csv"))
    with open(part, encoding="utf-8") as fh:
        lines = fh.read().splitlines()[1:]
    keys = [(line.split(",")[0], line.split(",")[1], float(line.split(",")[2])) for line in lines]
    assert keys == sorted(keys) and len(keys) == 300


def test_part_files_share_one_header(spark, scratch):
    df = spark.range(1000).select(F.col("id").cast("string").alias("name"), "id").repartition(5)
    path = f"{scratch}/csv-parts"
    # Small results would otherwise end up in one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert write_csv(df, path, ("Name", "Number"), ("id",)) == 1000
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(os.path.join(path, "*.csv")))
    lines = [line for name in files for line in open(name, encoding="utf-8").read().splitlines()]
    assert len(files) > 1 and lines == ["Name,Number", *[f"{i},{i}" for i in range(1000)]]


def test_stopped_merge_loses_nothing(spark, odd_root, scratch):
    raw = feeds.cpi_state(spark, odd_root)
    first, second = raw.randomSplit([1.0, 1.0], seed=7)
    table = f"{scratch}/merge-stopped"
    incremental.merge_batch(table, first)
    # What a merge that stopped while its files were moved in leaves: part of its rows.
    incremental.merge_batch(table, second.sample(0.5, seed=1))
    assert incremental.read_clean_table(spark, table).count() >= clean.clean_cpi_state_df(first).count()
    incremental.merge_batch(table, second)
    full = clean.clean_cpi_state_df(raw)
    assert same_rows(incremental.read_clean_table(spark, table), full)
    incremental.compact(spark, table, f"{table}-2")
    assert same_rows(spark.read.parquet(f"{table}-2"), full)


def test_merge_any_split_and_order_equals_full_clean(spark, odd_root, scratch):
    raw = feeds.cpi_state(spark, odd_root)
    batches = raw.randomSplit([1.0, 1.0, 3.0], seed=42)
    table = f"{scratch}/merge-law"
    merged = incremental.merge_batches(spark, table, [batches[2], batches[0], batches[1], batches[0]])
    assert same_rows(merged, clean.clean_cpi_state_df(raw))


def _drop_files(df, folder: str, prefix: str, n: int, seed: int) -> None:
    for i, part in enumerate(df.randomSplit([1.0] * n, seed=seed)):
        tmp = f"{folder}/_tmp_{prefix}_{i}"
        part.coalesce(1).write.parquet(tmp)
        (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(f"{tmp}/{name}", f"{folder}/{prefix}_{i}.parquet")


def test_streams_resume_and_match_batch_results(spark, small_root, scratch):
    src = f"{scratch}/stream-src"
    os.makedirs(src)
    raw = feeds.cpi_state(spark, small_root)
    log = feeds.deliveries(spark, small_root)
    first, second = raw.randomSplit([1.0, 1.0], seed=9)
    _drop_files(first, src, "cpi_state_feed_a", 2, 1)
    table, ckpt = f"{scratch}/stream-table", f"{scratch}/stream-ckpt"
    state_clean.run_state_clean_stream(spark, src, table, ckpt)
    _drop_files(second, src, "cpi_state_feed_b", 2, 2)  # arrives after a stop
    state_clean.run_state_clean_stream(spark, src, table, ckpt)
    assert same_rows(incremental.read_clean_table(spark, table), clean.clean_cpi_state_df(raw))

    _drop_files(log, src, "feed_deliveries", 3, 3)
    base = f"{scratch}/landing"
    landing.run_landing_stream(spark, src, f"{base}/store", f"{base}/verdicts", f"{base}/ckpt")
    landing.run_landing_stream(spark, src, f"{base}/store", f"{base}/verdicts", f"{base}/ckpt")
    expected = snapshots.current_snapshots_df(spark, snapshots.verdicts_df(log), require=False)
    assert same_rows(landing.current_snapshots(spark, f"{base}/verdicts"), expected.where(F.col("delivery_id").isNotNull()))
    stored = spark.read.parquet(f"{base}/store")
    assert stored.groupBy("delivery_id", "record_no").count().where("count > 1").count() == 0
