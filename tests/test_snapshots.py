"""Delivery validation, snapshot landing, fallback and raw scans on made-up deliveries."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from pricewell.plans import snapshots
from pricewell.plans.snapshot_build import build_from_deliveries
from pricewell.sources.deliveries import judge_body, validate_deliveries

SCHEMA = "delivery_id bigint, dataset_id string, fetched_at timestamp, status_code int, payload string"
T0 = datetime.datetime(2025, 1, 1)


def at(hours):
    return T0 + datetime.timedelta(hours=hours)


# Made up for the test: API bodies of every kind a fetch can return.
GOOD_STATE = json.dumps([
    {"date": "2024-01-01", "state": " A\u00a0", "division": "overall", "index": 101.5, "extra": 1},
    {"date": "2024-02-01", "state": "B", "division": 7, "index": "102.25"},
    {"date": None, "state": "C", "index": "n/a"},
])
BODIES = {
    1: ("cpi_state", GOOD_STATE, None, 3),
    2: ("cpi_state", "[]", "empty_array", None),
    3: ("cpi_state", "null", "not_array", None),
    4: ("cpi_state", '{"error": "rate limit exceeded"}', "not_array", None),
    5: ("cpi_state", '[{"date": "2024-01-01", "state": "A"', "not_json", None),
    6: ("cpi_state", "<html><body>502</body></html>", "not_json", None),
    7: ("cpi_state", None, "no_body", None),
    8: ("cpi_state", "[1, 2]", "not_object", None),
    9: ("cpi_core", GOOD_STATE, "unknown_dataset", None),
    10: ("fuelprice", '[{"date": "2024-01-04", "series_type": "level", "ron95": 2.05, "state": "X"}]', None, 1),
    11: ("cpi_headline", '[{"date": "2024-01-01", "division": "01", "index": 99.9}]', None, 1),
    12: ("cpi_state", '[{"a": 1}] trailing', "not_json", None),
}
# Made up for the test: bodies that lenient JSON readers misjudge.
STRICT_BODIES = {
    '[{"a":1}][{"b":2}]': ("not_json", None),
    '[{"a":1}] oops]': ("not_json", None),
    "502 Bad Gateway": ("not_json", None),
    '{"a":1} {"b":2}': ("not_json", None),
    '[{"a":1,}]': ("not_json", None),
    '[{"a":1},]': ("not_json", None),
    '[{"a":NaN}]': ("not_json", None),
    "[{'a':1}]": ("not_json", None),
    '[{"a":01}]': ("not_json", None),
    "": ("not_json", None),
    "[": ("not_json", None),
    "7": ("not_array", None),
    " [ ] ": ("empty_array", None),
    '[{"a":1}, null]': ("not_object", None),
    '[{"a":1,"a":2}]': (None, 1),
    '\n[ {"a":1} ,\t{} ]\n': (None, 2),
    '[{"a":' + "[" * 1200 + "]" * 1200 + "}]": (None, 1),
}


@pytest.fixture()
def log(spark):
    rows = [(i, ds, at(i), 200, body) for i, (ds, body, _, _) in BODIES.items()]
    rows.append((1, "cpi_state", at(1), 200, GOOD_STATE))  # a logged copy
    return spark.createDataFrame(rows, SCHEMA)


def test_validation_reasons(spark, log):
    got = {r.delivery_id: (r.reason, r.n_records) for r in snapshots.verdicts_df(log).collect()}
    assert got == {i: (reason, n) for i, (_, _, reason, n) in BODIES.items()}


@pytest.mark.parametrize("body", STRICT_BODIES)
def test_only_whole_standard_json_is_accepted(body):
    assert judge_body(body) == STRICT_BODIES[body]


def test_number_text_stays_as_delivered(spark):
    digits = "12345678901234567890123456789012345678901234567890"
    texts = ["1.50", "7.0", "1e2", digits, "-0"]
    # Made up for the test: numbers where text is expected, and half of a character pair.
    body = "[" + ",".join(f'{{"division": {t}, "index": {t}}}' for t in texts) + ', {"division": "\\ud800x"}]'
    df = spark.createDataFrame([(1, "cpi_headline", T0, 200, body)], SCHEMA)
    rows = snapshots.raw_rows_df(snapshots.snapshot_records_df(df)).orderBy("record_no").collect()
    assert [r.division for r in rows] == [*texts, "\ufffdx"]
    assert [r["index"] for r in rows] == [*map(float, texts), None]


def test_status_code_is_ignored(spark):
    df = spark.createDataFrame([(1, "fuelprice", T0, 502, '[{"date": "2024-01-04"}]')], SCHEMA)
    assert validate_deliveries(df).collect()[0].accepted is True


def test_fallback_keeps_last_good_snapshot(spark, log):
    current = {r.dataset_id: r for r in snapshots.current_snapshots_df(spark, snapshots.verdicts_df(log)).collect()}
    state = current["cpi_state"]
    # Delivery 1 is the only good one; deliveries 2-8 and 12 came later and were rejected.
    assert (state.delivery_id, state.n_records, state.rejected_after) == (1, 3, 8)
    assert current["fuelprice"].delivery_id == 10 and current["fuelprice"].rejected_after == 0


def test_fallback_fails_without_any_accepted_delivery(spark, log):
    only_bad = log.where(F.col("delivery_id") != 11)
    with pytest.raises(Exception, match="cpi_headline"):
        snapshots.current_snapshots_df(spark, snapshots.verdicts_df(only_bad)).collect()


def test_unknown_dataset_parameter_fails(spark, small_root):
    with pytest.raises(ValueError):
        snapshots.snapshot_fallback(spark, small_root, dataset="cpi_core")


def test_raw_rows_keep_text_and_parse_numbers(spark, log):
    picked = log.where(F.col("delivery_id").isin(1, 10)).dropDuplicates(["delivery_id"])
    got = {(r.dataset_id, r.record_no): r for r in snapshots.raw_rows_df(snapshots.snapshot_records_df(picked)).collect()}
    first = got[("cpi_state", 1)]
    assert first.state == " A\u00a0" and first["index"] == 101.5 and first.series_type is None
    second = got[("cpi_state", 2)]
    assert second.division == "7" and second["index"] == 102.25  # number as text, text as number
    third = got[("cpi_state", 3)]
    assert third.date is None and third["index"] is None and third.division is None
    fuel = got[("fuelprice", 1)]
    assert fuel.state is None and fuel.ron95 == 2.05 and fuel["index"] is None  # fields a dataset lacks are NULL


def test_bad_delivery_leaves_the_build_unchanged(spark, log, scratch):
    store, path = f"{scratch}/build-store", f"{scratch}/build"
    before = build_from_deliveries(spark, log, store, path).collect()
    sources = {r.table_name: (r.delivery_id, r.n_rows) for r in before if r.layer == "raw"}
    assert sources == {"cpi_state": (1, 3), "fuelprice": (10, 1), "cpi_headline": (11, 1)}
    assert len(before) == 16 and all(r.delivery_id is None for r in before if r.layer != "raw")
    # Made up for the test: a refresh that fetched an error page.
    later = spark.createDataFrame([(99, "cpi_state", at(99), 502, "Bad Gateway")], SCHEMA)
    assert build_from_deliveries(spark, log.unionByName(later), store, path).collect() == before


def test_landing_is_append_only_and_idempotent(spark, log, scratch):
    store = f"{scratch}/snapshot-store-test"
    snapshots.land_snapshots(spark, log, store)
    first = spark.read.parquet(store)
    assert sorted(r.delivery_id for r in first.select("delivery_id").distinct().collect()) == [1, 10, 11]
    assert first.count() == 5
    snapshots.land_snapshots(spark, log, store)
    assert spark.read.parquet(store).count() == 5
    records = snapshots.read_snapshot_records(spark, store)
    assert records.where("delivery_id = 1").count() == 3
