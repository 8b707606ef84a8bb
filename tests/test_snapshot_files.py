"""Reading JSON-array snapshot files (plain or gzipped) as raw feed rows."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from pricewell.sources.snapshot_files import read_snapshot_files


def test_gzipped_array_reads_as_raw_rows(spark, scratch):
    folder = os.path.join(scratch, "snapshot-files")
    os.makedirs(folder, exist_ok=True)
    # Made up for the test: a small national CPI snapshot with odd values.
    records = [
        {"date": "2024-01-01", "division": "01", "index": 101.5},
        {"date": "2024-01-01", "division": 7, "index": "99.5"},
        {"date": None, "division": "overall", "index": "n/a", "extra": True},
    ]
    with gzip.open(os.path.join(folder, "cpi_headline.json.gz"), "wt", encoding="utf-8") as fh:
        json.dump(records, fh)
    rows = {r.record_no: r for r in read_snapshot_files(spark, folder, "cpi_headline").collect()}
    assert rows[1].division == "01" and rows[1]["index"] == 101.5
    assert rows[2].division == "7" and rows[2]["index"] == 99.5
    assert rows[3].date is None and rows[3]["index"] is None
    assert list(read_snapshot_files(spark, folder, "cpi_headline").columns) == [
        "date", "division", "index", "source_file", "record_no"
    ]


def test_damaged_file_fails_with_its_reason(spark, scratch):
    folder = os.path.join(scratch, "snapshot-files-bad")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "fuelprice.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"date": "2024-01-04", "ron95": 2.05')  # made up: a body cut off mid-record
    with pytest.raises(Exception, match="not_json"):
        read_snapshot_files(spark, folder, "fuelprice").collect()
