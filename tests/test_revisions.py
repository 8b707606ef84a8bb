"""Snapshot comparison and validity periods against a walk through made-up deliveries in plain Python."""

from __future__ import annotations

import datetime
import json
import random

import pytest

from pricewell.plans import revisions

SCHEMA = "delivery_id long, dataset_id string, fetched_at timestamp, status_code int, payload string"


@pytest.fixture(scope="module")
def snapshots() -> list[tuple[int, datetime.datetime, dict]]:
    """Twelve snapshots of one small dataset, two of them fetched at one time; levels change now and then."""
    numbers = random.Random(9)
    made = []
    for k in range(12):
        dates = [d for d in range(1, 9) if numbers.random() < 0.8]
        figures = {(d, division): numbers.choice([100.0, 100.0, 101.5]) for d in dates for division in ("01", None)}
        made.append((50 - k, datetime.datetime(2025, 1, 1 + k - (k == 7)), figures))
    return made


@pytest.fixture(scope="module")
def log(spark, snapshots):
    rows = []
    for delivery, fetched, figures in snapshots:
        records = [{"date": f"2020-{d:02}-01", "division": division, "index": v} for (d, division), v in figures.items()]
        records += [{"date": "2020-13-01", "division": "01", "index": 100}, {"date": "no date", "index": 100}, {"date": "2020-01-01", "index": 9999}]
        rows.append((delivery, "cpi_headline", fetched, 200, json.dumps(records)))
    prices = [{"date": "2020-01-02", "ron95": 2.05, "ron97": None}, {"date": "2020-01-02", "ron95": 1.9, "series_type": "change_weekly"}]
    rows += [(90, "fuelprice", rows[0][2], 200, json.dumps(prices)), (91, "fuelprice", rows[1][2], 200, json.dumps(prices[:1])), (92, "fuelprice", rows[2][2], 500, "[]")]
    return spark.createDataFrame([*rows, rows[3], rows[3]], SCHEMA).repartition(4)


def _numbered(log, **options):
    return revisions.numbered_snapshots(revisions.verdicts_df(log), **options)


def test_what_each_snapshot_changed(log, snapshots):
    numbered = _numbered(log)
    compared = revisions.compare_versions(revisions.snapshot_figures(log, numbered), revisions.KEYS, revisions.VALUES)
    found = {r["delivery_id"]: tuple(r)[3:] for r in revisions.snapshot_revisions_df(numbered, compared).collect()}
    expected, before, previous = {}, {}, None
    for delivery, _, figures in sorted(snapshots, key=lambda s: (s[1], s[0])):
        both = figures.keys() & before.keys()
        revised = sum(figures[k] != before[k] for k in both)
        expected[delivery] = (previous, len(figures.keys() - both), len(before.keys() - both), revised, len(both) - revised)
        before, previous = figures, delivery
    # The date's prices are the same twice, a missing one included.
    assert found == expected | {90: (None, 1, 0, 0, 0), 91: (90, 0, 0, 0, 1)}


def test_figures_at_any_time_are_those_of_the_snapshot_then(log, snapshots):
    numbered = _numbered(log, one_per_fetch_time=True)
    keys = ["dataset_id", "state_name", "series", "date_key"]
    figures = revisions.single_figures(revisions.snapshot_figures(log, numbered))
    periods = revisions.validity_periods(revisions.compare_versions(figures, keys, ["value"]), numbered, keys).collect()
    for _, fetched, _ in snapshots:
        current = max(s for s in snapshots if s[1] == fetched)[2]
        then = [p for p in periods if p["valid_from"] <= fetched and (p["valid_to"] is None or p["valid_to"] > fetched)]
        assert {(p["date_key"].month, p["series"]): p["value"] for p in then if p["dataset_id"] == "cpi_headline"} == current
    fuel = {p["series"]: (p["value"], p["valid_to"]) for p in periods if p["dataset_id"] == "fuelprice"}
    assert fuel == {"ron95": (2.05, None), "ron97": (None, None), "diesel": (None, None)}
