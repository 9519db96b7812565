"""Storage reports read from Parquet file footers.

Files are listed as a table and their footers opened on executors, one task
per group of files.  Nothing reads data pages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from datetime import date
from functools import reduce
from urllib.parse import quote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.formatting import readable_size

# The footer reader runs on Python workers; ship it by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOOTER_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("file_bytes", T.LongType()),
    T.StructField("file_rows", T.LongType()),
    T.StructField("column", T.StringType()),
    T.StructField("compressed", T.LongType()),
    T.StructField("uncompressed", T.LongType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
])


def _arrow_uri(path: str) -> str:
    """A path as Spark names it, written as Arrow's file systems expect it."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return "file://" + quote("/" + (rest if colon else path).lstrip("/"), safe="/:=")
    return ("s3" if scheme in ("s3a", "s3n") else scheme) + ":" + quote(rest, safe="/:=@")


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        rows = []
        for table, uri in zip(batch["table"], batch["file"]):
            fs, path = pafs.FileSystem.from_uri(_arrow_uri(uri))
            size = fs.get_file_info(path).size
            with fs.open_input_file(path) as handle:
                meta = pq.ParquetFile(handle).metadata
            per_column: dict[str, list[int]] = {}
            dates: dict[str, list[date]] = {}
            for g in range(meta.num_row_groups):
                group = meta.row_group(g)
                for c in range(group.num_columns):
                    chunk = group.column(c)
                    top = chunk.path_in_schema.split(".")[0]
                    acc = per_column.setdefault(top, [0, 0])
                    acc[0] += chunk.total_compressed_size
                    acc[1] += chunk.total_uncompressed_size
                    stats = chunk.statistics
                    if stats is not None and stats.has_min_max and type(stats.min) is date:
                        dates.setdefault(top, []).extend((stats.min, stats.max))
            if not per_column:
                rows.append((table, uri, size, meta.num_rows, *[None] * 5))
            for column, (comp, uncomp) in per_column.items():
                seen = dates.get(column, [None])
                rows.append((table, uri, size, meta.num_rows, column, comp, uncomp, min(seen), max(seen)))
        yield pd.DataFrame(rows, columns=[f.name for f in FOOTER_SCHEMA.fields])


def footer_stats(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Per table, file and top-level column: file size, rows, column chunk sizes and the range of its dates."""
    listed = [spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
              .select(F.lit(name).alias("table"), F.col("path").alias("file")) for name, path in tables.items()]
    files = reduce(DataFrame.unionAll, listed)
    return files.repartition("table", "file").mapInPandas(_read_footers, FOOTER_SCHEMA)


def column_compression_report(spark: SparkSession, path: str) -> DataFrame:
    """Compressed and uncompressed bytes per column over all files and row groups, with ratio."""
    stats = footer_stats(spark, {"t": path}).where(F.col("column").isNotNull())
    per_col = stats.groupBy("column").agg(F.sum("compressed").cast("long").alias("compressed"),
                                          F.sum("uncompressed").cast("long").alias("uncompressed"))
    ratio = F.when(F.col("compressed") == 0, F.lit(None)).otherwise(
        F.round(F.col("uncompressed") / F.col("compressed"), 2))
    return per_col.select("column", "compressed", "uncompressed", ratio.cast("double").alias("ratio"),
                          readable_size(F.col("compressed")).alias("readable_compressed"),
                          readable_size(F.col("uncompressed")).alias("readable_uncompressed"))


def table_size_report(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Bytes on disk and rows per table, largest first, ties by table name."""
    files = footer_stats(spark, tables).select("table", "file", "file_bytes", "file_rows").distinct()
    per_table = files.groupBy("table").agg(F.sum("file_rows").cast("long").alias("rows"),
                                           F.sum("file_bytes").cast("long").alias("bytes"))
    return (per_table.select("table", "rows", "bytes", readable_size(F.col("bytes")).alias("readable"))
            .orderBy(F.col("bytes").desc(), F.col("table").asc()))


def partition_ranges(spark: SparkSession, path: str, partition_col: str, date_col: str) -> DataFrame:
    """Rows and first and last date of every partition, from the files' own statistics."""
    files = footer_stats(spark, {"t": path}).where(F.col("column") == date_col)
    value = F.regexp_extract("file", f"/{partition_col}=([^/]+)/", 1)
    return files.groupBy(value.alias(partition_col)).agg(
        F.sum("file_rows").cast("long").alias("rows"), F.min("first_date").alias("min_date"), F.max("last_date").alias("max_date"))
