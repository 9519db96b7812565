"""Benchmark data jobs: generate rows by formula and add them to a copy of the shop's tables.

The source tables are never changed: each job writes the grown (or replaced)
table to a fresh folder, stores a small report beside it and returns the
generated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.functions.hashing import checksum_sum, row_hash
from shoplens.functions.timefn import year_month
from shoplens.operators import rollup
from shoplens.operators.ordering import with_dense_ids
from shoplens.session import work_path
from shoplens.sources import generate
from shoplens.sources.files import write_clustered
from shoplens.tables import read_output, read_table, with_fields

SALES_ROWS = 1_000_000
CLICK_ROWS = 2_000_000
EVENT_ROWS = 150_000
USER_ROWS = 100_000
METRIC_ROWS = 5_000_000
METRICS_AS_OF = "2026-07-01 00:00:00"
METRICS_SEED = 42
RETENTION_DAYS = 90
RETENTION_AS_OF = "2026-06-30"

GEN_USER_DICTIONARY_SQL = """
SELECT CAST(r + 1 AS BIGINT) AS user_id, 'user_' || CAST(r + 1 AS VARCHAR) AS name,
       ['new', 'regular', 'vip', 'at_risk'][r % 4 + 1] AS segment
FROM range(100000) t(r)
"""

GEN_CLICKSTREAM_SQL = """
SELECT CAST(TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_seconds(r) AS DATE) AS event_date,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_seconds(r) AS event_time,
       CAST(r % 100000 + 1 AS BIGINT) AS user_id, 'session_' || CAST(r // 20 AS VARCHAR) AS session_id,
       ['page_view', 'search', 'product_view', 'add_to_cart', 'checkout', 'logout'][r % 6 + 1] AS event_type,
       '/page/' || CAST(r % 1000 AS VARCHAR) AS page_url, CAST(50 + r % 5000 AS BIGINT) AS duration_ms
FROM range(2000000) t(r)
"""

GEN_EVENT_BATCHES_SQL = """
SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_seconds(r) AS event_time,
       ['page_view', 'add_to_cart', 'checkout', 'payment', 'logout'][r % 5 + 1] AS event_type,
       CAST(r % 25000 + 1 AS BIGINT) AS user_id,
       'batch=initial; event_id=' || CAST(r AS VARCHAR) || '; source=replica1' AS payload
FROM range(150000) t(r)
"""

GEN_SALES_FACT_SQL = """
SELECT CAST(DATE '2026-01-01' + CAST(r % 150 AS INTEGER) AS DATE) AS order_date,
       CAST(DATE '2026-01-01' + CAST(r % 150 AS INTEGER) AS TIMESTAMPTZ) + to_seconds(r * 37 % 86400) AS order_datetime,
       CAST(r // 3 + 1 AS BIGINT) AS order_id, CAST(r % 250 + 1 AS BIGINT) AS customer_id,
       'Customer ' || lpad(CAST(r % 250 + 1 AS VARCHAR), 3, '0') AS customer_name,
       'customer' || lpad(CAST(r % 250 + 1 AS VARCHAR), 3, '0') || '@shop.test' AS customer_email,
       'Region ' || CAST(r % 8 + 1 AS VARCHAR) AS region, CAST(r % 12 + 1 AS BIGINT) AS product_id,
       CAST(r % 4 + 1 AS BIGINT) AS quantity,
       ['new', 'paid', 'shipped', 'delivered', 'cancelled'][r % 5 + 1] AS order_status
FROM range(1000000) t(r)
"""


def _report(spark: SparkSession, rows: list[tuple[str, int]], path: str) -> None:
    spark.createDataFrame(rows, "item string, value long").coalesce(1).write.mode("overwrite").parquet(path)


def gen_sales_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A million formula sales lines appended to the fact, copied into the 90-day table, rolled up."""
    out = work_path(spark, "sales-generated")
    generated = generate.sales_fact(spark, SALES_ROWS)
    grown = read_table(spark, sf_dir, "orders_flat").unionByName(generated)
    write_clustered(grown.withColumn("ym", year_month(F.col("order_date"))), f"{out}/orders_flat", "ym",
                    ["category", "region", "order_date"])
    stored = read_output(spark, f"{out}/orders_flat", with_fields(schemas.ORDERS_FLAT, ("ym", T.IntegerType()))) \
        .select(*schemas.ORDERS_FLAT.fieldNames())
    kept = rollup.apply_retention(stored, "order_date", RETENTION_DAYS, RETENTION_AS_OF)
    kept.write.mode("overwrite").parquet(f"{out}/orders_ttl")
    rollup.append_block(stored, f"{out}/monthly_sales", "load")
    _report(spark, [("orders_flat_rows", stored.count()),
                    ("retention_rows", spark.read.parquet(f"{out}/orders_ttl").count()),
                    ("rollup_rows", rollup.read_rollup(spark, f"{out}/monthly_sales").count())], f"{out}/report")
    return generated.select("order_date", "order_datetime", "order_id", "customer_id", "customer_name",
                            "customer_email", "region", "product_id", "quantity", "order_status")


def gen_clickstream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two million formula clicks appended to the clickstream; the grown table is profiled."""
    out = work_path(spark, "clicks-generated")
    generated = generate.clickstream(spark, CLICK_ROWS, 0)
    read_table(spark, sf_dir, "clickstream").unionByName(generated).write.mode("overwrite").parquet(f"{out}/table")
    grown = spark.read.parquet(f"{out}/table")
    grown.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users"),
              F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")) \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    return generated


def gen_event_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A batch of formula events appended to the event log; reports label, rows and a content hash."""
    out = work_path(spark, "events-generated")
    generated = generate.event_batch(spark, EVENT_ROWS, 0, "initial", "replica1")
    read_table(spark, sf_dir, "event_log").unionByName(generated).write.mode("overwrite").parquet(f"{out}/table")
    grown = spark.read.parquet(f"{out}/table")
    cols = schemas.EVENT_LOG.fieldNames()
    grown.agg(F.count(F.lit(1)).alias("rows"), checksum_sum(row_hash(*[F.col(c) for c in cols])).alias("checksum")) \
        .withColumn("batch", F.lit("initial")).coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    return generated


def gen_user_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The user dictionary replaced by formula users in four segments."""
    out = work_path(spark, "users-generated")
    current = read_table(spark, sf_dir, "user_segments")
    generated = generate.user_dictionary(spark, USER_ROWS).select(
        *[F.col(f.name).cast(f.dataType) for f in current.schema.fields])
    generated.write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def gen_host_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five million repeatable telemetry samples appended to the host metrics."""
    out = work_path(spark, "metrics-generated")
    generated = generate.host_metrics(spark, METRIC_ROWS, METRICS_AS_OF, METRICS_SEED)
    read_table(spark, sf_dir, "host_metrics").unionByName(generated).write.mode("overwrite").parquet(f"{out}/table")
    return generated


def gen_packed_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A packed order export by formula, as large as the stored export."""
    n = read_table(spark, sf_dir, "orders_raw").count()
    return generate.packed_orders(spark, n)


def catalog_words(docs: DataFrame) -> dict[str, DataFrame]:
    """Word tables ``(idx, word)`` of a catalogue: categories, brands, tag colours and materials,
    product types and Russian words, each numbered 0..n-1 in code-point order."""

    def numbered(col) -> DataFrame:
        words = docs.select(col.alias("word")).where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()
        return with_dense_ids(words, ["word"], "_id").select((F.col("_id") - 1).alias("idx"), "word")

    russian = F.explode(F.regexp_extract_all("description", F.lit(r"[а-яё]{4,}"), 0))
    return {
        "category": numbered(F.col("category")),
        "brand": numbered(F.col("brand")),
        "color": numbered(F.get_json_object("tags", "$.color")),
        "material": numbered(F.get_json_object("tags", "$.material")),
        "term": numbered(F.lower(F.regexp_extract("title", r"^\S+ (.+) \S+$", 1))),
        "russian": with_dense_ids(docs.select(russian.alias("word")).distinct(), ["word"], "_id")
        .select((F.col("_id") - 1).alias("idx"), "word"),
    }


def gen_search_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue documents by formula from the word tables of the stored catalogue, as many as it holds."""
    docs = read_table(spark, sf_dir, "catalog_products")
    return generate.search_catalog(spark, docs.count(), catalog_words(docs))
