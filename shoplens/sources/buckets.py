"""Parquet tables partitioned by a hash of an id, so that a change rewrites only the buckets it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import work_path

#: Rows in a bucket, about, and the fewest buckets of a table.
BUCKET_ROWS, LEAST_BUCKETS = 20_000, 64


def buckets_for(rows: int) -> int:
    return max(LEAST_BUCKETS, -(-rows // BUCKET_ROWS))


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def touched_buckets(ids: DataFrame, buckets: int) -> list[int]:
    """Buckets that hold any of the ids: at most all buckets of the table."""
    return [r.bucket for r in ids.select(bucket_of(buckets).alias("bucket")).distinct().collect()]


def write_buckets(rows: DataFrame, path: str, buckets: int, touched: list[int] | None = None) -> None:
    """Write ``rows`` as the whole content of the ``touched`` buckets at ``path``, or of all; other buckets stay.

    The rows may come from the same table: they are stored elsewhere first.  A
    bucket that is left without rows gets one without an id, which replaces what it
    held and is never read.  Repeating an interrupted write mends it.
    """
    spark = rows.sparkSession
    if touched is not None:
        rows.write.parquet(staged := work_path(spark, "changed-buckets"))
        rows = spark.read.schema(rows.schema).parquet(staged)
    emptied = spark.createDataFrame([(b,) for b in touched or ()], "bucket int")
    laid_out = rows.withColumn("bucket", bucket_of(buckets)).unionByName(emptied, allowMissingColumns=True)
    order = ["bucket", *rows.columns[:2]]
    (laid_out.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if touched is None else "dynamic").partitionBy("bucket").parquet(path))


def read_buckets(spark: SparkSession, path: str, schema: T.StructType | str, touched: list[int] | None = None) -> DataFrame:
    """Rows of the table, or of the given buckets only; a table written without rows has no bucket."""
    columns = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with_bucket = T.StructType([*columns.fields, T.StructField("bucket", T.IntegerType())])
    table = spark.read.schema(with_bucket).parquet(path).where("id is not null")
    return (table if touched is None else table.where(F.col("bucket").isin(touched))).drop("bucket")
