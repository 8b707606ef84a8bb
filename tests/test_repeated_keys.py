"""Jobs on the area feed shuffle its long names once for all divisions, and only repeated keys by themselves."""

from __future__ import annotations

from pricewell.operators.cleaning import count_side_by_side, drop_most_single_rows
from pricewell.plans import audit, clean, forecast, incremental, quality
from pricewell.plans.warehouse import Warehouse
from pricewell.sources import feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_rows_go_and_repeated_keys_stay_whole(spark):
    # Made up for the test: 2,000 areas with one row, and three keys with two rows each.
    single = [(f"area {i}", "01" if i % 2 else None, float(i)) for i in range(2000)]
    repeated = [("b", "01", 1.0), ("b", "01", 2.0), ("b", None, 1.0), ("b", None, 1.0), (None, "x", 3.0), (None, "x", None)]
    df = spark.createDataFrame(single + repeated, "state string, division string, level double")
    kept = drop_most_single_rows(df, ["state"], "division", ["01", "02"]).collect()
    assert sorted(map(str, repeated)) == sorted(str(tuple(r)) for r in kept if not (r.state or "").startswith("area"))
    assert len(kept) < 100
    counts = {(r.state, r.division): r.n_rows for r in count_side_by_side(df, ["state"], "division", ["01", "02"]).collect()}
    assert len(counts) == 2003 and counts["b", "01"] == counts["b", None] == counts[None, "x"] == 2 and counts["area 1", "01"] == 1


def test_unique_keys_are_counted_with_divisions_side_by_side(spark, small_root):
    stored = Warehouse({"clean.cpi_state": clean.clean_cpi_state(spark, small_root).localCheckpoint()})
    keys = {"clean.cpi_state": quality.UNIQUE_KEYS["clean.cpi_state"]}
    checked = quality.check_unique_keys(stored, keys)
    assert "division_code" not in "".join(line for line in plan(checked).splitlines() if "Exchange hashpartitioning" in line)
    assert checked.first().observed == 0
    twice = Warehouse({"clean.cpi_state": stored["clean.cpi_state"].unionAll(stored["clean.cpi_state"].where("division_code = '01'"))})
    assert quality.check_unique_keys(twice, keys).first().observed == stored["clean.cpi_state"].where("division_code = '01'").count()


def test_revisions_are_looked_for_among_repeated_keys(spark, small_root):
    assert "getbit" in plan(clean.state_revision_conflicts(spark, small_root))


def test_quarantine_looks_for_duplicates_among_repeated_keys(spark, small_root):
    rules = {r.feed: r for r in audit._rules()}["cpi_state"]
    assert "getbit" in plan(audit.dropped_rows(audit._raw_feeds(spark, small_root)["cpi_state"], rules))


def test_repeats_are_profiled_among_repeated_keys(spark):
    rules = {r.feed: r for r in audit._rules()}["cpi_state"]
    # Made up for the test: one repeated row, one key with two spellings, one row alone and rows without a key.
    rows = [("2024-01-01", "A", "01", 1.0)] * 2 + [("2024-01-01", " B", "01", 1.0), ("2024-01-01", "B", "01", 1.0)]
    rows += [("2024-01-01", "C", "01", None), (None, "A", "01", 1.0), (None, "A", "01", 1.0), ("not a date", None, "01", 1.0)]
    profile = audit.raw_repeat_profile(spark.createDataFrame(rows, "date string, state string, division string, index double"), rules)
    assert "getbit" in plan(profile)
    assert tuple(profile.first()) == ("cpi_state", 8, 2, 2)


def test_forecast_shuffles_areas_not_series(spark, small_root):
    exchanges = [line for line in plan(forecast.state_cpi_forecast(spark, small_root)).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("division_code" in line for line in exchanges)


def test_merged_batches_are_read_with_divisions_side_by_side(spark, small_root, scratch):
    table = f"{scratch}/side-by-side"
    raw = feeds.cpi_state(spark, small_root)
    incremental.merge_batch(table, raw)
    merged = incremental.read_clean_table(spark, table)
    assert "division_code" not in "".join(line for line in plan(merged).splitlines() if "Exchange hashpartitioning" in line)
    assert merged.exceptAll(clean.clean_cpi_state_df(raw)).isEmpty() and merged.count() == clean.clean_cpi_state_df(raw).count()
