"""Run a job over a folder of feed tables from the command line.

    python -m pricewell list
    python -m pricewell run cpi_yoy_national /data/feeds --show 20
    python -m pricewell run warehouse_build /data/feeds --checkpoint-dir hdfs:///shared/pricewell
    python -m pricewell run state_inflation_spread /data/feeds --out /data/out/spread --format parquet
    python -m pricewell run division_explorer /data/feeds --name Health --name Transport --start-year 2020

Build a warehouse in a folder of its own, and add a release to it, a folder with any of the feeds:

    python -m pricewell build /data/feeds /data/warehouse
    python -m pricewell refresh /data/release-08 /data/warehouse --release 2026-08 --previous 2026-07
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pricewell.jobs import JOBS
from pricewell.plans.refresh import compare_releases, read_release, refresh_warehouse
from pricewell.plans.warehouse import build_warehouse, inventory, raw_feeds
from pricewell.session import get_session


def published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw rows below ``root`` by raw table, for those feeds that are there."""
    rows = {}
    for name, read in raw_feeds(spark, root).items():
        try:
            rows[name] = read()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    if not rows:
        raise FileNotFoundError(f"no feed below {root}")
    return rows


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricewell")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("root", help="folder holding the feed tables")
    common.add_argument("--master", default=None)
    common.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and outputs")
    common.add_argument("--out", default=None, help="write the result here instead of showing it")
    common.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    common.add_argument("--show", type=int, default=20)
    job = argparse.ArgumentParser(add_help=False)
    job.add_argument("job", choices=sorted(JOBS))
    run = sub.add_parser("run", parents=[job, common], help="run one job")
    build = sub.add_parser("build", parents=[common], help="build a warehouse from the feeds")
    refresh = sub.add_parser("refresh", parents=[common], help="add newly published rows to a warehouse")
    for command in (build, refresh):
        command.add_argument("warehouse", help="folder of the warehouse")
    refresh.add_argument("--release", required=True, help="name of the release")
    refresh.add_argument("--previous", default=None, help="release to start from, if not the first build")
    run.add_argument("--name", action="append", dest="names", help="division or area to include; may be repeated")
    run.add_argument("--start-year", type=int, help="first year to include")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return

    chosen = {}
    if args.command == "run":
        chosen = {k: v for k in ("names", "start_year") if (v := getattr(args, k)) is not None}
        if not chosen.keys() <= inspect.signature(JOBS[args.job]).parameters.keys():
            parser.error(f"{args.job} takes neither names nor a start year")

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = get_session(master=args.master, conf=conf)
    if args.command == "run":
        result = JOBS[args.job](spark, args.root, **chosen)
    elif args.command == "build":
        result = inventory(spark, build_warehouse(spark, raw_feeds(spark, args.root), args.warehouse))
    else:
        refreshed = refresh_warehouse(spark, args.warehouse, published(spark, args.root), args.release, args.previous)
        result = compare_releases(read_release(spark, args.warehouse, args.previous), refreshed)
    if args.out:
        result.write.mode("overwrite").format(args.format).option("header", "true").save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
