"""Each query equals its DuckDB SQL over the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from pricewell.plans import (
    areas, audit, clean, conformed, contributions, extracts, fuel, marts, outliers, quality, report, seasonal, snapshots, star, warehouse,
)
from tests.oracle import assert_same_rows


def _pairs():
    modules = [clean, star, marts, report, fuel, areas, audit, snapshots, extracts, outliers, contributions, seasonal, conformed]
    out = {}
    for module in modules:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                fn = getattr(module, name, None)
                if callable(fn) and fn.__code__.co_argcount >= 2:
                    out[name] = (fn, getattr(module, attr))
    for name, sql in quality.CHECK_SQL.items():
        out[name] = (getattr(quality, name), sql)
    out["warehouse_build"] = (warehouse.warehouse_build, warehouse.WAREHOUSE_INVENTORY_SQL)
    return out


PAIRS = _pairs()


def test_every_model_has_an_oracle():
    for name in ["clean_cpi_state", "cpi_yoy_national", "transport_vs_fuel", "dq_suite", "raw_json_scan"]:
        assert name in PAIRS


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_oracle_on_odd_tables(spark, odd_root, name):
    fn, sql = PAIRS[name]
    assert_same_rows(fn(spark, odd_root), odd_root, sql)
