"""Jobs on feeds stored as folders of part files, on single feeds, and on invalid dates."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from pricewell.functions.columns import strict_date
from pricewell.plans import clean, extracts, quality, star
from pricewell.streaming import landing, state_clean


@pytest.mark.parametrize("text", ["2024-01-05 garbage", "2024-01-05Tx", "2024-1-5", "2024", "2024-99-01", "2024-01-05\n"])
def test_other_date_texts_fail(spark, text):
    rows = spark.createDataFrame([(text,)], "date string")
    with pytest.raises(Exception, match="invalid date"):
        rows.select(strict_date(F.col("date"))).collect()


def test_an_invalid_date_fails_the_area_keys(spark, tmp_path):
    """The rows are made up for the test."""
    rows = [("2024-01-01", "A", "01", 100.0), ("2024-99-01", "B", "01", 100.0)]
    spark.createDataFrame(rows, "date string, state string, division string, index double").write.parquet(
        f"{tmp_path}/cpi_state_feed.parquet"
    )
    with pytest.raises(Exception, match="invalid date"):
        star.dim_state(spark, str(tmp_path)).collect()


def test_fuel_jobs_need_only_the_fuel_feed(spark, small_root, tmp_path):
    shutil.copy(f"{small_root}/fuel_price_feed.parquet", tmp_path)
    assert quality.dq_price_range(spark, str(tmp_path)).count() >= 1
    assert extracts.export_fuel_prices(spark, str(tmp_path)).count() > 400


def test_streams_read_folders_and_later_files(spark, small_root, tmp_path):
    feed = spark.read.parquet(f"{small_root}/cpi_state_feed.parquet").repartition(4)
    log = spark.read.parquet(f"{small_root}/feed_deliveries.parquet").repartition(3)
    early, late = feed.where("division < '05'"), feed.where("division >= '05' or division is null")
    early.write.parquet(f"{tmp_path}/cpi_state_feed.parquet")
    log.write.parquet(f"{tmp_path}/feed_deliveries.parquet")
    root = str(tmp_path)
    assert state_clean.streaming_state_clean(spark, root).count() == clean.clean_cpi_state(spark, root).count() > 0
    late.write.mode("append").parquet(f"{root}/cpi_state_feed.parquet")
    streamed = state_clean.streaming_state_clean(spark, root)
    cleaned = clean.clean_cpi_state(spark, root).select(*streamed.columns)
    assert streamed.exceptAll(cleaned).isEmpty() and cleaned.exceptAll(streamed).isEmpty()
    assert landing.streaming_snapshot_landing(spark, root).count() == 3
