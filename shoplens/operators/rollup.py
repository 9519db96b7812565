"""Incremental monthly sales rollup, its reconciliation, compaction and retention.

The rollup is a folder of additive partial rows.  Each arriving block of sales
lines is aggregated on its own and written to ``partials/block=<id>``; writing
a block again replaces that folder, so a replayed block never counts twice.  A
large load is one such block whose parts are aggregated each on its own.
Reading sums the partials per key.  Compaction folds partials into one row per
key under a new root and records which blocks it absorbed, so blocks appended
afterwards still add exactly once.
"""

from __future__ import annotations

from datetime import date as _date
from datetime import timedelta as _timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.timefn import month_start

ROLLUP_KEYS = ["month", "category", "region"]

PARTIAL_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("total_qty", T.LongType()),
    T.StructField("total_sales", T.DecimalType(18, 2)),
])


def partial_rollup(lines: DataFrame) -> DataFrame:
    """Partial rows of one block: quantity and sales per month, category and region."""
    return (lines.groupBy(month_start(F.col("order_date")).alias("month"), "category", "region")
            .agg(F.sum("quantity").cast("long").alias("total_qty"),
                 F.sum("line_total").cast("decimal(18,2)").alias("total_sales")))


def _is_absorbed(spark: SparkSession, rollup_root: str, block_id: str | int) -> bool:
    """Whether a compaction has folded the block into its base rows."""
    if not _path_exists(spark, f"{rollup_root}/absorbed"):
        return False
    return not spark.read.parquet(f"{rollup_root}/absorbed").where(F.col("block") == str(block_id)).isEmpty()


def append_block(lines: DataFrame, rollup_root: str, block_id: str | int) -> bool:
    """Aggregate one block alone and store its partial rows.

    Writing a block again replaces its folder, and a block already absorbed by a
    compaction is skipped, so a replayed block never counts twice.  Returns
    whether the block was written.
    """
    if _is_absorbed(lines.sparkSession, rollup_root, block_id):
        return False
    (partial_rollup(lines).coalesce(1).write.mode("overwrite")
     .parquet(f"{rollup_root}/partials/block={block_id}"))
    return True


def append_load(lines: DataFrame, part_col: str, rollup_root: str, block_id: str | int) -> bool:
    """Like :func:`append_block` for a large load: each value of ``part_col`` is aggregated on its own.

    The parts are a column of the partial rows, not folders, so the number of
    files follows the size of the rollup and not the number of parts.
    """
    if _is_absorbed(lines.sparkSession, rollup_root, block_id):
        return False
    partials = (lines.groupBy(F.col(part_col).alias("part"),
                              month_start(F.col("order_date")).alias("month"), "category", "region")
                .agg(F.sum("quantity").cast("long").alias("total_qty"),
                     F.sum("line_total").cast("decimal(18,2)").alias("total_sales")))
    partials.write.mode("overwrite").parquet(f"{rollup_root}/partials/block={block_id}")
    return True


def _partials(spark: SparkSession, rollup_root: str) -> DataFrame:
    schema = T.StructType(PARTIAL_SCHEMA.fields + [T.StructField("block", T.StringType())])
    return spark.read.schema(schema).option("basePath", f"{rollup_root}/partials").parquet(
        f"{rollup_root}/partials")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def stored_rows(spark: SparkSession, rollup_root: str) -> DataFrame:
    """Every stored row of the rollup: compacted base rows plus partials not yet absorbed."""
    parts = []
    if _path_exists(spark, f"{rollup_root}/partials"):
        partials = _partials(spark, rollup_root)
        if _path_exists(spark, f"{rollup_root}/absorbed"):
            absorbed = spark.read.parquet(f"{rollup_root}/absorbed")
            # The absorbed-block list grows with every compaction, so its join
            # strategy is left to the optimiser's runtime size check.
            partials = partials.join(absorbed, "block", "left_anti")
        parts.append(partials.drop("block"))
    if _path_exists(spark, f"{rollup_root}/base"):
        parts.append(spark.read.schema(PARTIAL_SCHEMA).parquet(f"{rollup_root}/base"))
    if not parts:
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_rollup(spark: SparkSession, rollup_root: str) -> DataFrame:
    """The rollup as read: partial rows summed per key."""
    return (stored_rows(spark, rollup_root).groupBy(*ROLLUP_KEYS)
            .agg(F.sum("total_qty").cast("long").alias("total_qty"),
                 F.sum("total_sales").cast("decimal(18,2)").alias("total_sales")))


def compact_rollup(spark: SparkSession, rollup_root: str, out_root: str, files: int = 1) -> None:
    """Collapse the rollup at ``rollup_root`` into one row per key, written as few files at ``out_root``.

    ``out_root/base`` holds the collapsed rows and ``out_root/absorbed`` every
    block id folded into them.  Blocks appended to ``out_root`` later add to the
    base; a replay of an absorbed block is skipped by :func:`append_block`.
    The source rollup is left as it was, so a failed compaction loses nothing.
    """
    collapsed = read_rollup(spark, rollup_root)
    (collapsed.repartition(files).sortWithinPartitions(*ROLLUP_KEYS)
     .write.mode("overwrite").parquet(f"{out_root}/base"))
    blocks = []
    if _path_exists(spark, f"{rollup_root}/partials"):
        blocks.append(_partials(spark, rollup_root).select("block").distinct())
    if _path_exists(spark, f"{rollup_root}/absorbed"):
        blocks.append(spark.read.parquet(f"{rollup_root}/absorbed").select("block"))
    absorbed = (blocks[0] if len(blocks) == 1 else blocks[0].unionByName(blocks[1])) if blocks else \
        spark.createDataFrame([], "block string")
    absorbed.distinct().coalesce(1).write.mode("overwrite").parquet(f"{out_root}/absorbed")


def reconcile(raw_totals: DataFrame, rollup: DataFrame) -> DataFrame:
    """Key-by-key comparison of raw aggregates and rollup totals; ``match`` is null-safe."""
    raw = raw_totals.select(*ROLLUP_KEYS, F.col("total_qty").alias("raw_qty"),
                            F.col("total_sales").cast("decimal(22,2)").alias("raw_sales"))
    rolled = rollup.select(*ROLLUP_KEYS, F.col("total_qty").alias("rollup_qty"),
                           F.col("total_sales").cast("decimal(22,2)").alias("rollup_sales"))
    joined = raw.join(rolled, ROLLUP_KEYS, "full_outer")
    match = (F.col("raw_qty").eqNullSafe(F.col("rollup_qty"))
             & F.col("raw_sales").eqNullSafe(F.col("rollup_sales")))
    return joined.withColumn("match", match)


def _cutoff(days: int, as_of: str):
    """The last expired date: ``as_of - days`` (a row exactly ``days`` old expires)."""
    return _date.fromisoformat(as_of) - _timedelta(days=days)


def expired(df: DataFrame, date_col: str, days: int, as_of: str):
    """Condition for rows past retention: ``date + days <= as_of``.

    Written as a comparison with a literal date so it reaches the Parquet scan
    as a pushed filter (and prunes month partitions when a month column is
    filtered alongside).
    """
    return F.col(date_col) <= F.lit(_cutoff(days, as_of))


def apply_retention(df: DataFrame, date_col: str, days: int, as_of: str) -> DataFrame:
    """Rows still within retention as of ``as_of``: ``date + days > as_of``."""
    return df.where(F.col(date_col) > F.lit(_cutoff(days, as_of)))
