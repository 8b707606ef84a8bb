"""Global and per-group numbering, and per-group top-k, without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task, and one partitioned by a group moves each whole group into one task.
``global_row_number`` instead range-partitions the rows on the ordering,
numbers them inside each partition, and adds offsets computed from one count
per (partition, group): the only global step works on that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.sources.storage import freeze

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in ``order`` (restarting in each ``group``).

    ``order`` must be a total order within a group. Rows are range-partitioned
    on (group, order) and sorted, so a large group spreads over several
    partitions instead of landing in one task. Each row's position inside its
    partition is read from ``monotonically_increasing_id``; one small table of
    (partition, group) counts and first positions gives every group's offset
    in each partition. The partitioned rows are checkpointed first, so a
    recomputation after an executor loss cannot renumber them.
    """
    keys = [F.col(g).asc_nulls_first() for g in group]
    full_order = [*keys, *order]
    # Without an explicit count, adaptive execution sizes the ranges from the
    # data and merges small neighbouring ones, which keeps their order.
    ranged = (
        (df.repartitionByRange(num_partitions, *full_order) if num_partitions else df.repartitionByRange(*full_order))
        .sortWithinPartitions(*full_order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ranged = freeze(ranged)
    ranged = ranged.withColumn("_pid", F.shiftright("_rid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    cells = ranged.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    # One row per (partition, group) pair: bounded by partitions x groups, so
    # its window and its broadcast stay small whatever the row count.
    w = Window.orderBy("_pid") if not group else Window.partitionBy(*group).orderBy("_pid")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(g).alias(f"_o_{g}") for g in group],
        "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
    )
    # NULL is a group of its own, so group columns are matched null-safely.
    on = F.col("_pid") == F.col("_o_pid")
    for g in group:
        on = on & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    numbered = ranged.join(F.broadcast(offsets), on).withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long")
    )
    return numbered.drop("_rid", "_pid", "_pos", "_offset", "_first", "_o_pid", *[f"_o_{g}" for g in group])


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark plans ``row_number() <= k`` as a group limit that also runs before
    the shuffle, so at most ``k`` rows per group leave each map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(rank_name) <= F.lit(k))
