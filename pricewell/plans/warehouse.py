"""The sixteen-table warehouse: raw, clean and marts layers.

``Warehouse.from_feeds`` composes each table from the raw feeds when it is first used.
``build_warehouse`` writes the layers one after another, each layer reading
the stored previous layer, so every write is also a lineage cut: a lost
executor costs at most one layer's recomputation, and later joins see real
file sizes when the planner decides what to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.plans import clean, marts, star
from pricewell.sources import feeds
from pricewell.sources.storage import output_dir, source_tag, write_table

# Date column of each stored table, sorted within files for row-group skipping.
# ``clean.cpi_state`` comes sorted from ``clean.least_cpi_state``, and ``marts.fact_cpi_state``
# keeps its order: a task may read tens of millions of these well-packed rows, too many to sort.
SORT_KEYS = {
    "clean.fuel_price": ("price_date",),
    "clean.cpi_national": ("month_date",),
    "marts.fact_cpi_national": ("date_key",),
    "marts.fact_fuel_price": ("date_key",),
    "marts.cpi_yoy_national": ("month_date",),
    "marts.cpi_yoy_state": ("month_date",),
    "marts.fuel_monthly": ("month_date",),
    "marts.transport_vs_fuel": ("month_date",),
}

# What identifies a row of each table made from the raw layer.
ROW_KEYS = {
    "clean.fuel_price": ("price_date",),
    "clean.cpi_national": ("month_date", "division_code"),
    "clean.cpi_state": ("month_date", "state_name", "division_code"),
    "marts.dim_date": ("date_key",),
    "marts.dim_division": ("division_code",),
    "marts.dim_state": ("state_name",),
    "marts.fact_cpi_national": ("date_key", "division_code"),
    "marts.fact_cpi_state": ("date_key", "state_key", "division_code"),
    "marts.fact_fuel_price": ("date_key",),
    "marts.cpi_yoy_national": ("month_date", "division_code"),
    "marts.cpi_yoy_state": ("month_date", "state_name"),
    "marts.fuel_monthly": ("month_date",),
    "marts.transport_vs_fuel": ("month_date",),
}

LAYERS = {
    "raw": ("fuelprice", "cpi_headline", "cpi_state"),
    "clean": ("fuel_price", "cpi_national", "cpi_state"),
    "marts": (
        "dim_date",
        "dim_division",
        "dim_state",
        "fact_cpi_national",
        "fact_cpi_state",
        "fact_fuel_price",
        "cpi_yoy_national",
        "cpi_yoy_state",
        "fuel_monthly",
        "transport_vs_fuel",
    ),
}


class LazyTables(dict):
    """Tables by name, each made when it is first asked for."""

    def __init__(self, makers: dict[str, Callable[[], DataFrame]]):
        super().__init__()
        self.makers = makers

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.makers[name]()
        return self[name]


@dataclass
class Warehouse:
    """The warehouse tables by layer-qualified name (``clean.cpi_state``)."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @classmethod
    def from_feeds(cls, spark: SparkSession, root: str) -> Warehouse:
        """Tables composed from the feeds on first use, so a job opens only the feeds it needs."""
        t = LazyTables(
            {
                "raw.fuelprice": lambda: feeds.fuel_price(spark, root),
                "raw.cpi_headline": lambda: feeds.cpi_national(spark, root),
                "raw.cpi_state": lambda: feeds.cpi_state(spark, root),
                "clean.fuel_price": lambda: clean.clean_fuel_price_df(t["raw.fuelprice"]),
                "clean.cpi_national": lambda: clean.clean_cpi_national_df(t["raw.cpi_headline"]),
                "clean.cpi_state": lambda: clean.clean_cpi_state_df(t["raw.cpi_state"]),
            }
        )
        t.makers |= {f"marts.{name}": make for wave in mart_waves(spark, t) for name, make in wave.items()}
        # These two list values that deduplication keeps, so they need not wait for it.
        t.makers |= {
            "marts.dim_date": lambda: star.dim_date(spark, root),
            "marts.dim_state": lambda: star.dim_state(spark, root),
        }
        return cls(t)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Warehouse:
        return cls(
            {
                f"{layer}.{name}": read_stored(spark, f"{path}/{layer}/{name}")
                for layer, names in LAYERS.items()
                for name in names
            }
        )


def mart_waves(spark: SparkSession, t: dict[str, DataFrame]) -> list[dict[str, Callable[[], DataFrame]]]:
    """The marts in dependency order: every table of a wave needs only earlier waves."""
    return [
        {
            "dim_division": lambda: star.dim_division_df(spark),
            "dim_date": lambda: star.dim_date_df(t["clean.fuel_price"], t["clean.cpi_national"], t["clean.cpi_state"]),
            "dim_state": lambda: star.dim_state_df(t["clean.cpi_state"]),
            "fact_cpi_national": lambda: star.fact_cpi_national_df(t["clean.cpi_national"]),
            "fact_fuel_price": lambda: star.fact_fuel_price_df(t["clean.fuel_price"]),
            "cpi_yoy_state": lambda: marts.cpi_yoy_state_df(t["clean.cpi_state"]),
        },
        {
            "fact_cpi_state": lambda: star.fact_cpi_state_df(t["clean.cpi_state"], t["marts.dim_state"]),
            "cpi_yoy_national": lambda: marts.cpi_yoy_national_df(t["marts.fact_cpi_national"], t["marts.dim_division"]),
            "fuel_monthly": lambda: marts.fuel_monthly_df(t["marts.fact_fuel_price"]),
        },
        {"transport_vs_fuel": lambda: marts.transport_vs_fuel_df(t["marts.cpi_yoy_national"], t["marts.fuel_monthly"])},
    ]


def raw_feeds(spark: SparkSession, root: str) -> dict[str, Callable[[], DataFrame]]:
    """The raw tables as the feeds below ``root``."""
    return {
        "fuelprice": lambda: feeds.fuel_price(spark, root),
        "cpi_headline": lambda: feeds.cpi_national(spark, root),
        "cpi_state": lambda: feeds.cpi_state(spark, root),
    }


def build_warehouse(
    spark: SparkSession, raw: dict[str, Callable[[], DataFrame]], path: str, concurrent_writes: int = 4
) -> Warehouse:
    """Write all sixteen tables under ``path/<layer>/<table>``, replacing any earlier build.

    ``raw`` makes the three tables of the raw layer by name; the others follow from them.

    Each layer reads the stored tables of the one before. Every table is written
    with ``overwrite``, so a rerun after a stop rewrites every table from the
    feeds and ends with the same contents. The catalog names no table of the
    layers until it is written, so a stopped build can't pass for a whole one.
    """
    for layer, names in LAYERS.items():
        if spark.catalog.databaseExists(layer):
            for name in names:
                spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")

    t: dict[str, DataFrame] = {}

    def run_wave(layer: str, wave: dict[str, Callable[[], DataFrame]]) -> None:
        stored = store_tables(spark, path, layer, wave, concurrent_writes)
        for name in stored:
            register_table(spark, layer, name, f"{path}/{layer}/{name}")
        t.update({f"{layer}.{name}": df for name, df in stored.items()})

    run_wave("raw", raw)
    run_wave(
        "clean",
        {
            "fuel_price": lambda: clean.clean_fuel_price_df(t["raw.fuelprice"]),
            "cpi_national": lambda: clean.clean_cpi_national_df(t["raw.cpi_headline"]),
            "cpi_state": lambda: clean.least_cpi_state(clean.typed_cpi_state(t["raw.cpi_state"])),
        },
    )
    for wave in mart_waves(spark, t):
        run_wave("marts", wave)
    return Warehouse(t)


def read_stored(spark: SparkSession, target: str) -> DataFrame:
    """A stored table with the folders that later releases added to it."""
    return spark.read.option("recursiveFileLookup", "true").parquet(target)


def store_tables(
    spark: SparkSession, path: str, layer: str, wave: dict[str, Callable[[], DataFrame]], concurrent_writes: int = 4
) -> dict[str, DataFrame]:
    """Write tables that don't need each other as concurrent Spark jobs; return them as stored."""

    def store(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        target = f"{path}/{layer}/{name}"
        write_table(make(), target, sort_by=SORT_KEYS.get(f"{layer}.{name}", ()))
        return read_stored(spark, target)

    with ThreadPoolExecutor(max_workers=concurrent_writes) as pool:
        futures = {name: pool.submit(store, name, make) for name, make in wave.items()}
        return {name: future.result() for name, future in futures.items()}


def register_table(spark: SparkSession, layer: str, name: str, target: str) -> None:
    """Point the catalog's ``layer.name`` at the stored table (an external table).

    An existing entry is re-pointed, so the catalog always names the latest
    build; dropping an external table's entry leaves its files alone.
    """
    # The database itself lives beside the job outputs, never in the working directory.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{output_dir(spark, 'catalog', layer + '.db')}'")
    qualified = f"{layer}.{name}"
    if spark.catalog.tableExists(qualified):
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(qualified, path=target, source="parquet", recursiveFileLookup="true")


def catalog_warehouse(spark: SparkSession) -> Warehouse | None:
    """The tables found in the catalog's raw, clean and marts databases, if any."""
    found: dict[str, DataFrame] = {}
    for layer in LAYERS:
        if not spark.catalog.databaseExists(layer):
            continue
        for table in spark.catalog.listTables(dbName=layer):
            found[f"{layer}.{table.name}"] = spark.table(f"{layer}.{table.name}")
    return Warehouse(found) if found else None


def inventory(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """One row per table: layer, table_name, n_rows, n_cols.

    The counts are one aggregate per stored table; only these sixteen
    numbers reach the driver.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(qualified.split(".", 1)[0]).alias("layer"),
            F.lit(qualified.split(".", 1)[1]).alias("table_name"),
            F.col("n_rows").cast("long").alias("n_rows"),
            F.lit(len(df.columns)).cast("long").alias("n_cols"),
        )
        for qualified, df in sorted(warehouse.tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_path(spark: SparkSession, root: str) -> str:
    """Where the warehouse built from the feeds under ``root`` is stored."""
    return output_dir(spark, "warehouse", source_tag(root))


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the warehouse from the feeds and list what was written."""
    built = build_warehouse(spark, raw_feeds(spark, root), warehouse_path(spark, root))
    return inventory(spark, built)


def _built_from(spark: SparkSession, found: Warehouse, root: str) -> bool:
    """Whether every table in the catalog is stored where the build for ``root`` puts it."""

    def location(table: str) -> str:
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
        return described["data_type"] if described else ""

    expected = [(layer, name) for layer, names in LAYERS.items() for name in names]
    return all(
        f"{layer}.{name}" in found.tables
        and location(f"{layer}.{name}").endswith(f"/warehouse/{source_tag(root)}/{layer}/{name}")
        for layer, name in expected
    )


def warehouse_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List the tables found in the raw, clean and marts databases.

    When the session's catalog does not hold the whole warehouse of these feeds,
    because none was built, a build stopped or another followed, it is built first.
    """
    found = catalog_warehouse(spark)
    if found is None or not _built_from(spark, found, root):
        build_warehouse(spark, raw_feeds(spark, root), warehouse_path(spark, root))
        found = catalog_warehouse(spark)
    return inventory(spark, found)


def _inventory_sql() -> str:
    from pricewell.plans import clean as c
    from pricewell.plans import marts as m
    from pricewell.plans import star as s

    sources = {
        ("raw", "fuelprice"): ("fuel_price_feed", None),
        ("raw", "cpi_headline"): ("cpi_national_feed", None),
        ("raw", "cpi_state"): ("cpi_state_feed", None),
        ("clean", "fuel_price"): (f"({c.CLEAN_FUEL_PRICE_SQL})", 4),
        ("clean", "cpi_national"): (f"({c.CLEAN_CPI_NATIONAL_SQL})", 3),
        ("clean", "cpi_state"): (f"({c.CLEAN_CPI_STATE_SQL})", 4),
        ("marts", "dim_date"): (f"({s.DIM_DATE_SQL})", 5),
        ("marts", "dim_division"): (f"({s.DIM_DIVISION_SQL})", 2),
        ("marts", "dim_state"): (f"({s.DIM_STATE_SQL})", 2),
        ("marts", "fact_cpi_national"): (f"({s.FACT_CPI_NATIONAL_SQL})", 3),
        ("marts", "fact_cpi_state"): (f"({s.FACT_CPI_STATE_SQL})", 4),
        ("marts", "fact_fuel_price"): (f"({s.FACT_FUEL_PRICE_SQL})", 4),
        ("marts", "cpi_yoy_national"): (f"({m.CPI_YOY_NATIONAL_SQL})", 5),
        ("marts", "cpi_yoy_state"): (f"({m.CPI_YOY_STATE_SQL})", 4),
        ("marts", "fuel_monthly"): (f"({m.FUEL_MONTHLY_SQL})", 4),
        ("marts", "transport_vs_fuel"): (f"({m.TRANSPORT_VS_FUEL_SQL})", 5),
    }
    parts = []
    for (layer, name), (source, n_cols) in sources.items():
        cols = (
            str(n_cols)
            if n_cols is not None
            else f"(SELECT count(*) FROM duckdb_columns() WHERE table_name = '{source}')"
        )
        parts.append(
            f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS n_rows, "
            f"CAST({cols} AS BIGINT) AS n_cols FROM {source}"
        )
    return " UNION ALL ".join(parts)


WAREHOUSE_INVENTORY_SQL = _inventory_sql()
