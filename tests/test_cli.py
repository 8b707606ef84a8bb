"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os

import pytest

from pricewell.__main__ import main
from pricewell.jobs import JOBS


def test_list_names_every_job(capsys):
    main(["list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_run_writes_the_result(spark, small_root, scratch):
    out = os.path.join(scratch, "cli-headline")
    main(["run", "headline_latest", small_root, "--out", out])
    back = spark.read.parquet(out).collect()
    assert len(back) == 1 and back[0].yoy_pct is not None


def test_explorers_take_names_and_a_start_year(spark, small_root, scratch):
    out = os.path.join(scratch, "cli-explorer")
    main(["run", "division_explorer", small_root, "--name", "Health", "--start-year", "2024", "--out", out])
    rows = spark.read.parquet(out).select("division_name", "month_date").collect()
    assert {r.division_name for r in rows} == {"Health"} and min(r.month_date for r in rows).year == 2024
    with pytest.raises(SystemExit):
        main(["run", "headline_latest", small_root, "--start-year", "2024"])


def test_build_then_refresh_with_one_feed(spark, small_root, scratch):
    path, new, out = (os.path.join(scratch, name) for name in ("cli-warehouse", "cli-release", "cli-changes"))
    # Made up for the test: a month that the feed doesn't reach.
    row = spark.createDataFrame([("2031-01-01", "overall", 140.0)], "date string, division string, index double")
    row.write.parquet(f"{new}/cpi_national_feed.parquet")
    main(["build", small_root, path, "--out", f"{out}-tables"])
    assert spark.read.parquet(f"{out}-tables").count() == 16
    main(["refresh", new, path, "--release", "2031-01", "--out", out])
    added = {r.table_name for r in spark.read.parquet(out).where("n_added = 1").collect()}
    assert added == {"cpi_national", "dim_date", "fact_cpi_national", "cpi_yoy_national"}
    assert spark.read.parquet(out).where("n_removed + n_changed > 0").count() == 0
