"""A refreshed warehouse equals a rebuilt one, and a stopped build is not taken for a whole one."""

from __future__ import annotations

import glob

import pytest

from pricewell.plans import warehouse


def _build(spark, raw, path):
    return warehouse.build_warehouse(spark, {name: lambda df=df: df for name, df in raw.items()}, path)


def test_inventory_after_a_stopped_build(spark, odd_root, small_root, scratch):
    expected = {tuple(r) for r in warehouse.warehouse_build(spark, odd_root).collect()}
    raw = warehouse.raw_feeds(spark, small_root)

    def fail():
        raise RuntimeError("made up for the test: the feed can't be read")

    with pytest.raises(RuntimeError):
        warehouse.build_warehouse(spark, raw | {"cpi_state": fail}, f"{scratch}/stopped")
    assert {tuple(r) for r in warehouse.warehouse_inventory(spark, odd_root).collect()} == expected
    # Another warehouse's marts beside this one's raw tables are no whole warehouse either.
    other = warehouse.build_warehouse(spark, raw, f"{scratch}/other")
    assert other["marts.dim_state"].count() > 0
    for name in warehouse.LAYERS["raw"]:
        warehouse.register_table(spark, "raw", name, f"{warehouse.warehouse_path(spark, odd_root)}/raw/{name}")
    assert {tuple(r) for r in warehouse.warehouse_inventory(spark, odd_root).collect()} == expected
