"""Stream jobs over arriving files: sales rollup, catalogue changes and saved-query alerts.

Each job keeps no state in memory between micro-batches.  What a batch
produces replaces what the same batch wrote before; whatever the next batch needs
(the catalogue state) is read back from storage, so a restart resumes from the
checkpoint and the stored tables alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.operators import rollup
from shoplens.operators import search as fts
from shoplens.sources.buckets import buckets_for, read_buckets, touched_buckets, write_buckets
from shoplens.streaming.ingest import FILES_PER_BATCH, file_stream, run_batches

DOC_COLUMNS = schemas.DOCUMENT_COLUMNS


# ------------------------------------------------------------------ sales rollup

def stream_rollup(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Roll up sales lines arriving as files; each micro-batch's partials replace its own folder.

    No watermark is used: a late line adds a partial row to its old month.
    Returns the rollup as read (partials summed per key).
    """
    stream = file_stream(spark, source, schemas.ORDERS_FLAT)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rollup.append_block(batch, f"{root}/rollup", f"stream-{batch_id}")

    run_batches(stream, handle, f"{root}/checkpoint")
    return rollup.read_rollup(spark, f"{root}/rollup")


# ------------------------------------------------------------------ catalogue state

STATE_EXTRA = [T.StructField("_last_change", T.LongType()), T.StructField("_deleted", T.BooleanType())]
STATE_SCHEMA = T.StructType(schemas.CATALOG_PRODUCTS.fields + STATE_EXTRA)


def initial_state(docs: DataFrame) -> DataFrame:
    return docs.select(*DOC_COLUMNS, F.lit(None).cast("long").alias("_last_change"),
                       F.lit(False).alias("_deleted"))


def apply_to_state(state: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of changes to the catalogue state; a change counts only if newer than the id's last.

    The state remembers each id's last applied change_id and keeps deleted ids
    as tombstones, so a replayed or late older change can neither resurrect
    nor overwrite a newer one.  Returns ``(next_state, applied_ids)``.
    """
    latest = changes.groupBy("id").agg(F.max_by(
        F.struct(*[c for c in changes.columns if c != "id"]), F.col("change_id")).alias("_c"))
    latest = latest.select("id", *[F.col(f"_c.{c}").alias(f"_n_{c}") for c in changes.columns if c != "id"])
    joined = state.join(latest, "id", "full_outer")
    applies = F.col("_n_change_id").isNotNull() & (
        F.col("_last_change").isNull() | (F.col("_n_change_id") > F.col("_last_change")))
    deletes = F.col("_n_op") == "delete"
    cols = [F.col("id")]
    for c in DOC_COLUMNS[1:]:
        cols.append(F.when(applies & deletes, F.lit(None)).when(applies, F.col(f"_n_{c}"))
                    .otherwise(F.col(c)).cast(schemas.CATALOG_PRODUCTS[c].dataType).alias(c))
    cols.append(F.when(applies, F.col("_n_change_id")).otherwise(F.col("_last_change")).alias("_last_change"))
    cols.append(F.when(applies, deletes).otherwise(F.coalesce(F.col("_deleted"), F.lit(False))).alias("_deleted"))
    nxt = joined.select(*cols, applies.alias("_applied"))
    return nxt.drop("_applied"), nxt.where("_applied").select("id")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def stream_catalog(spark: SparkSession, docs: DataFrame, source: str, root: str,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Apply catalogue changes arriving as files, batch by batch, keeping the postings current.

    State and postings are Parquet tables in buckets of ids (see
    :mod:`shoplens.sources.buckets`); a batch rewrites only the buckets that hold an
    id it changes.  A few hundred changes touch most buckets, so a backlog of files is
    taken together, up to ``files_per_batch``, instead of rewriting the tables for each
    file; the highest change_id of an id decides either way.  A batch that is repeated
    after a stop finds its changes applied and writes the postings of its ids again, so
    both tables end up the same.
    Returns the final catalogue, one row per live id.
    """
    state_dir, postings_dir, layout = f"{root}/state", f"{root}/postings", f"{root}/layout"
    if not _path_exists(spark, f"{layout}/_SUCCESS"):
        n = buckets_for(docs.count())
        write_buckets(initial_state(docs), state_dir, n)
        write_buckets(fts.Corpus.of(docs).postings.select(*schemas.POSTINGS.fieldNames()), postings_dir, n)
        spark.createDataFrame([(n,)], "buckets int").write.mode("overwrite").parquet(layout)
    n = spark.read.parquet(layout).first().buckets

    def handle(batch: DataFrame, batch_id: int) -> None:
        chg = batch.select(*schemas.CATALOG_CHANGES.fieldNames())
        ids = chg.select("id").distinct()
        touched = touched_buckets(ids, n)
        nxt, _ = apply_to_state(read_buckets(spark, state_dir, STATE_SCHEMA, touched), chg)
        write_buckets(nxt, state_dir, n, touched)
        live = read_buckets(spark, state_dir, STATE_SCHEMA, touched).join(ids, "id", "left_semi").where(~F.col("_deleted"))
        fresh = fts.Corpus.of(live.select(*DOC_COLUMNS)).postings.select(*schemas.POSTINGS.fieldNames())
        kept = read_buckets(spark, postings_dir, schemas.POSTINGS, touched).join(ids, "id", "left_anti")
        write_buckets(kept.select(*fresh.columns).unionByName(fresh), postings_dir, n, touched)

    stream = file_stream(spark, source, schemas.CATALOG_CHANGES, files_per_batch=files_per_batch)
    run_batches(stream, handle, f"{root}/checkpoint")
    return read_buckets(spark, state_dir, STATE_SCHEMA).where(~F.col("_deleted")).select(*DOC_COLUMNS)


def current_postings(spark: SparkSession, root: str) -> DataFrame:
    return read_buckets(spark, f"{root}/postings", schemas.POSTINGS)


# ------------------------------------------------------------------ alerts

ALERT_SCHEMA = "change_id long, query_id long, id long, user_id long, channel string"


def stream_alerts(spark: SparkSession, saved: DataFrame, source: str, root: str,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Check every inserted or replaced document arriving as a change against the saved queries.

    Alerts of batch b go to ``alerts/batch=b`` and replace it on replay, so a
    restart neither loses nor repeats alerts.  Every batch reads all saved queries, so a
    backlog of files is taken together, up to ``files_per_batch``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = batch.where(F.col("op").isin("insert", "replace"))
        keyed = docs.select(F.col("change_id").alias("id"), "title", "description")
        postings = fts.Corpus.of(keyed).postings.select(F.col("id").alias("change_id"), "term", "field").join(
            docs.select("change_id", "id"), "change_id").persist(StorageLevel.MEMORY_AND_DISK)
        alerts = fts.saved_query_matches(postings, saved, ["change_id", "id"]).select(
            "change_id", "query_id", "id", "user_id", "channel")
        alerts.write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")
        postings.unpersist()

    stream = file_stream(spark, source, schemas.CATALOG_CHANGES, files_per_batch=files_per_batch)
    run_batches(stream, handle, f"{root}/checkpoint")
    if not _path_exists(spark, f"{root}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.parquet(f"{root}/alerts").select("change_id", "query_id", "id", "user_id", "channel")
