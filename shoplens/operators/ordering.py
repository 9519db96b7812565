"""Global orderings without a single-task sort: dense ids, exact ranks and top-k.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned by the ordering key and persisted: the persisted data is one
fixed RDD whose range partitioner (its boundaries) is computed once, so every
later use, and any recomputation of lost blocks, sees the same partitions.
Each partition is numbered on its own and shifted by the sizes of the
partitions before it.  The offsets table
has one row per partition (and group), so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark import StorageLevel


_LOCAL_BITS = 33  # monotonically_increasing_id() keeps the row index in the low 33 bits


def _by_range(df: DataFrame, n_parts: int | None, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys``; without a count, adaptive execution sizes the
    partitions by data (merging only neighbouring ranges, so order is kept)."""
    return df.repartitionByRange(n_parts, *keys) if n_parts else df.repartitionByRange(*keys)


def _pinned(df: DataFrame) -> DataFrame:
    """Persist ``df`` so all its uses share one computation of its partitions."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def with_dense_ids(df: DataFrame, order_by: Sequence[str], id_col: str,
                   partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in ascending order of ``order_by`` (a total order on ``df``).

    Strings compare by code point, as Spark compares UTF-8 bytes.
    """
    ranged = _pinned(_by_range(df, partitions, order_by).sortWithinPartitions(*order_by))
    mono = F.monotonically_increasing_id()
    local = ranged.withColumn("_mono", mono)
    local = (local.withColumn("_pid", F.shiftright(F.col("_mono"), _LOCAL_BITS))
             .withColumn("_local", F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    numbered = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    numbered = numbered.withColumn(id_col, (F.col("_offset") + F.col("_local") + 1).cast("long"))
    return numbered.drop("_mono", "_pid", "_local", "_offset")


def values_at_positions(df: DataFrame, value_col: str, group_cols: Sequence[str],
                        levels: dict[str, float], partitions: int | None = None) -> DataFrame:
    """Exact order statistics per group.

    For each group with ``m`` values of ``value_col`` (nulls left out) and each
    ``name -> p`` in ``levels``, picks the value at 0-based position
    ``min(floor(p * m), m - 1)`` of the ascending order.  Returns one row per
    group with ``m`` as ``_m``, the sum of the values as ``_sum`` and one column per level.

    Work is done on per-value counts, so repeated values shrink before any
    shuffle, and no group is ever gathered into one task: a hot group spreads
    over as many range partitions as its distinct values need.
    """
    groups = list(group_cols)
    counts = (df.where(F.col(value_col).isNotNull()).groupBy(*groups, value_col)
              .agg(F.count(F.lit(1)).alias("_w")))
    ranged = _pinned(_by_range(counts, partitions, [*groups, value_col])
                     .withColumn("_pid", F.spark_partition_id()))
    slices = ranged.groupBy("_pid", *groups).agg(F.sum("_w").alias("_slice"),
                                                  F.sum(F.col(value_col) * F.col("_w")).alias("_slice_sum"))
    order_parts = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    slices = (slices.withColumn("_offset", F.coalesce(
        F.sum("_slice").over(order_parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumns({total: F.sum(part).over(order_parts.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)) for total, part in (("_m", "_slice"), ("_sum", "_slice_sum"))}))

    # Target positions, each tagged with the partition slice that holds it.
    targets = None
    for name, p in levels.items():
        pos = F.least(F.floor(F.lit(float(p)) * F.col("_m")).cast("long"), F.col("_m") - 1)
        t = slices.select("_pid", *groups, "_offset", "_slice", "_m",
                          F.lit(name).alias("_level"), pos.alias("_pos"))
        targets = t if targets is None else targets.unionByName(t)
    targets = targets.where((F.col("_pos") >= F.col("_offset"))
                            & (F.col("_pos") < F.col("_offset") + F.col("_slice")))

    running = Window.partitionBy("_pid", *groups).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_end", F.sum("_w").over(running))
    local = local.withColumn("_start", F.col("_end") - F.col("_w"))
    # Without groups there is one target row per level and partition at most;
    # with groups the planner's runtime size check (AQE) decides.
    tgt = F.broadcast(targets) if not groups else targets
    hit = local.join(tgt, ["_pid", *groups]).where(
        (F.col("_pos") - F.col("_offset") >= F.col("_start"))
        & (F.col("_pos") - F.col("_offset") < F.col("_end")))
    picked = hit.groupBy(*groups, "_m").pivot("_level", list(levels)).agg(F.first(value_col))
    totals = slices.select(*groups, "_m", "_sum").distinct()
    return totals.join(picked, [*groups, "_m"], "left")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in the given total order; plans as a per-task top-k and a merge."""
    return df.orderBy(*order).limit(k)
