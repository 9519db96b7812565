"""Hash sharding of datasets: routing, distribution, placement, resharding and balance.

A shard is a column (and a folder) of one dataset.  Routing is
``1 + (unsigned seed-0 xxHash64(key) mod n)``, so a key's shard depends only on
the key and ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.hashing import checksum_sum, row_hash, shard_of


def assign_shard(df: DataFrame, key: str, n: int, col: str = "shard") -> DataFrame:
    return df.withColumn(col, shard_of(F.col(key), n))


def shard_distribution(df: DataFrame, key: str, shard_col: str = "shard") -> DataFrame:
    """Rows and distinct keys per shard."""
    return df.groupBy(shard_col).agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                     F.countDistinct(key).cast("long").alias("users"))


def with_share(per_shard: DataFrame, rows_col: str = "rows", places: int = 4) -> DataFrame:
    """Add each shard's share of all rows, rounded half-up.

    The window runs over the already aggregated rows, one per shard.
    """
    total = F.sum(rows_col).over(Window.partitionBy())
    return per_shard.withColumn("share", F.round(F.col(rows_col) / total, places).cast("double"))


def key_placement(df: DataFrame, key: str, shard_col: str = "shard") -> DataFrame:
    """Per key: number of shards holding its rows, those shards ascending, and its rows.

    Rows are first combined per (key, shard), so a hot key carries at most one
    row per shard into the final grouping.
    """
    per_pair = df.groupBy(key, shard_col).agg(F.count(F.lit(1)).alias("_rows"))
    return per_pair.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("shard_count"),
        F.sort_array(F.collect_list(F.col(shard_col).cast("int"))).alias("shards"),
        F.sum("_rows").cast("long").alias("rows"))


def reshard_plan(df: DataFrame, key: str, old_n: int, new_n: int) -> DataFrame:
    """Rows and distinct keys per (old shard, new shard) pair, and whether that pair moves."""
    routed = df.select(F.col(key), shard_of(F.col(key), old_n).alias("old_shard"),
                       shard_of(F.col(key), new_n).alias("new_shard"))
    return (routed.groupBy("old_shard", "new_shard")
            .agg(F.countDistinct(key).cast("long").alias("users"),
                 F.count(F.lit(1)).cast("long").alias("rows"))
            .withColumn("moves", F.col("old_shard") != F.col("new_shard")))


def rebalance(stored: DataFrame, key: str, new_n: int, shard_col: str = "shard") -> DataFrame:
    """Next state of a sharded table after growing to ``new_n`` shards.

    Rows whose shard stays are kept as they are; every row whose shard changes
    is relabelled with its new shard (copied there and dropped at the source).
    """
    target = shard_of(F.col(key), new_n)
    stays = stored.where(F.col(shard_col) == target)
    moved = stored.where(F.col(shard_col) != target).withColumn(shard_col, target)
    return stays.unionByName(moved)


def placement_check(stored: DataFrame, key: str, n: int, shard_col: str = "shard") -> DataFrame:
    """Per stored shard: rows, distinct keys and rows whose stored shard differs from their computed one."""
    misplaced = F.when(F.col(shard_col) != shard_of(F.col(key), n), 1)
    return stored.groupBy(shard_col).agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                         F.countDistinct(key).cast("long").alias("users"),
                                         F.count(misplaced).cast("long").alias("misplaced"))


def table_fingerprint(df: DataFrame, cols: list[str]) -> DataFrame:
    """Row count and order-independent checksum of ``cols``."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  checksum_sum(row_hash(*[F.col(c) for c in cols])).alias("checksum"))


def spread_randomly(df: DataFrame, n: int, seed: int = 17, col: str = "shard") -> DataFrame:
    """Send every row to one of ``n`` shards chosen at random, ignoring its values."""
    return df.withColumn(col, (F.floor(F.rand(seed) * F.lit(n)) + 1).cast("int"))
