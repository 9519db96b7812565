"""File-stream ingest jobs.

Every job reads files with a declared schema, keeps its progress in a
checkpoint folder and runs with ``availableNow``: it processes what has
arrived and stops, and a rerun resumes where the checkpoint left off.

Two sink styles keep replays harmless:

* the Parquet file sink, whose commit log lists exactly the files of finished
  micro-batches, so readers never see a batch twice;
* ``foreachBatch`` writing each micro-batch into its own ``batch=<id>``
  partition with dynamic overwrite, for layouts the file sink cannot produce
  (rows sorted within files).  A replayed batch rewrites its own partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


FILES_PER_BATCH = 1000


def check_stored_columns(spark: SparkSession, source: str, schema: T.StructType) -> None:
    """Raise ``ValueError`` when the Parquet files under ``source`` hold other columns or types than declared.

    Footers are read by Spark tasks.  A folder without rows passes.
    """
    if spark.read.schema(schema).parquet(source).isEmpty():
        return
    stored = spark.read.option("mergeSchema", True).parquet(source).schema
    want, have = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (schema, stored))
    if want != have:
        raise ValueError(f"{source}: stored columns {have} differ from declared {want}")


def file_stream(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream the files of folder ``source`` (or one file, or a glob) under a declared schema.

    ``files_per_batch`` bounds each micro-batch, so a backlog is taken in
    several batches rather than one; pass 1 where each arriving file is a batch.
    Parquet files with other columns fail the start instead of arriving as nulls.
    """
    if fmt == "parquet":
        check_stored_columns(spark, source, schema)
    if _is_file(spark, source):
        # The file source watches folders or glob patterns; a one-character
        # class turns a single file name into a pattern matching just that file.
        source = f"{source[:-1]}[{source[-1]}]"
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def run_to_sink(stream: DataFrame, out: str, checkpoint: str, partition_cols: Sequence[str] = (),
                fmt: str = "parquet") -> list[dict]:
    """Write a stream with the exactly-once file sink; returns the progress of each micro-batch."""
    writer = (stream.writeStream.format(fmt).option("checkpointLocation", checkpoint)
              .option("path", out).trigger(availableNow=True))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> list[dict]:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch; returns the batch progress."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]


def sorted_batch_writer(out: str, partition_col: str, sort_cols: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler writing ``out/<partition_col>=../batch=<id>`` sorted within files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        keys = [partition_col, *sort_cols]
        laid_out = (batch.withColumn("batch", F.lit(int(batch_id)))
                    .repartitionByRange(*keys).sortWithinPartitions(*keys))
        (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy(partition_col, "batch").parquet(out))
    return handle


def batch_counts(stored: DataFrame, file_col: str) -> DataFrame:
    """Stored rows per arrived file, where each file is a batch."""
    return stored.groupBy(file_col).agg(F.count(F.lit(1)).cast("long").alias("rows"))
