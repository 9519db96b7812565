"""Sales-fact jobs: load and validate the fact, report on it, keep its rollup and retention.

Each job takes the Spark session and the folder holding the shop's tables and
returns a DataFrame.  Jobs that store tables write them to a fresh folder from
:func:`shoplens.session.work_path` and return what they read back.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.functions.timefn import year_month
from shoplens.operators import rollup, sales, storage
from shoplens.session import work_path
from shoplens.sources.files import read_csv, write_clustered, write_csv
from shoplens.sources.prepared import built_once
from shoplens.streaming.jobs import stream_rollup
from shoplens.tables import read_output, read_table, read_table_strict, table_path, with_fields

RETENTION_DAYS = 90
RETENTION_AS_OF = "2026-06-30"
EMAIL_NEEDLE = "merrin"
FACT_WITH_MONTH = with_fields(schemas.ORDERS_FLAT, ("ym", T.IntegerType()))
STORED_FACT = with_fields(schemas.ORDERS_FLAT, ("load", T.StringType()), ("ym", T.IntegerType()))
SALES_LOAD = "sales"             # the load that holds the flat sales fact
CHANGE_RANGE = ("2026-04-15", "2026-06-14")

TOP_PRODUCTS_SQL = """
SELECT product_id, min(product_name) AS product_name,
       sum(quantity) AS total_quantity, sum(line_total) AS revenue
FROM orders_flat
GROUP BY product_id
ORDER BY revenue DESC, product_id
LIMIT 10
"""

MONTHLY_CATEGORY_SALES_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       sum(quantity) AS total_qty, sum(line_total) AS revenue
FROM orders_flat
GROUP BY 1, 2
"""

MONTHLY_REGION_SALES_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, region,
       sum(quantity) AS total_qty, sum(line_total) AS total_sales
FROM orders_flat
GROUP BY 1, 2, 3
"""

ORDER_VALUE_PERCENTILES_SQL = """
WITH v AS (SELECT order_id, sum(line_total) AS value FROM orders_flat GROUP BY order_id),
r AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS pos, count(*) OVER () AS n FROM v)
SELECT max(n) AS orders,
       max(CASE WHEN pos = least(floor(0.95 * n), n - 1) THEN value END) AS p95,
       max(CASE WHEN pos = least(floor(0.99 * n), n - 1) THEN value END) AS p99,
       (SELECT CAST(sum(value) AS DOUBLE) / count(*) FROM v) AS mean
FROM r
"""

CUSTOMER_EMAIL_SUMMARY_SQL = """
SELECT customer_id, min(customer_name) AS name, count(DISTINCT order_id) AS orders,
       sum(line_total) AS revenue
FROM orders_flat
WHERE instr(lower(customer_email), 'merrin') > 0
GROUP BY customer_id
"""

SALES_ROLLUP_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, region,
       sum(quantity) AS total_qty, sum(line_total) AS total_sales
FROM orders_flat
GROUP BY 1, 2, 3
"""

RECONCILE_SALES_ROLLUP_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, region,
       sum(quantity) AS raw_qty, sum(line_total) AS raw_sales,
       sum(quantity) AS rollup_qty, sum(line_total) AS rollup_sales, true AS match
FROM orders_flat
GROUP BY 1, 2, 3
"""

SALES_RETENTION_SQL = """
SELECT * FROM orders_flat WHERE order_date + INTERVAL 90 DAY > DATE '2026-06-30'
"""

PARTITION_EXPIRY_SQL = """
SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS ym, count(*) AS rows,
       min(order_date) AS min_date, max(order_date) AS max_date,
       CAST(min(order_date) + INTERVAL 90 DAY AS DATE) AS min_expiry,
       CAST(max(order_date) + INTERVAL 90 DAY AS DATE) AS max_expiry
FROM orders_flat
GROUP BY 1
"""

PRODUCT_SALES_CHANGE_SQL = """
WITH l AS (SELECT *, order_date >= DATE '2026-04-15' AS now FROM orders_flat
           WHERE order_date BETWEEN DATE '2026-02-13' AND DATE '2026-06-14')
SELECT product_id, min(product_name) AS product_name,
       coalesce(sum(quantity) FILTER (now), 0) AS quantity,
       coalesce(sum(quantity) FILTER (NOT now), 0) AS previous_quantity,
       coalesce(sum(line_total) FILTER (now), 0) AS revenue,
       coalesce(sum(line_total) FILTER (NOT now), 0) AS previous_revenue,
       coalesce(sum(line_total) FILTER (now), 0) - coalesce(sum(line_total) FILTER (NOT now), 0) AS revenue_change
FROM l GROUP BY product_id
"""

LOAD_SALES_FACT_SQL = """
SELECT *, CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS ym FROM orders_flat
"""

TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM orders_raw) AS orders_raw_rows,
       (SELECT count(*) FROM orders_flat) AS orders_flat_rows,
       (SELECT count(*) FROM clickstream) AS clickstream_rows,
       (SELECT count(*) FROM user_segments) AS user_segments_rows,
       (SELECT count(*) FROM event_log) AS event_log_rows,
       (SELECT count(*) FROM event_log_copy) AS event_log_copy_rows,
       (SELECT count(*) FROM host_metrics) AS host_metrics_rows,
       (SELECT count(*) FROM catalog_products) AS catalog_products_rows
"""


def _flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "orders_flat")


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten best products by revenue straight from the flat fact."""
    return sales.top_products_by_revenue(_flat(spark, sf_dir), 10)


def monthly_category_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantity and revenue per month and category."""
    return sales.monthly_category_sales(_flat(spark, sf_dir))


def monthly_region_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantity and revenue per month, category and region."""
    return sales.monthly_region_sales(_flat(spark, sf_dir))


def order_value_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact p95 and p99 of order value and its mean."""
    return sales.order_value_percentiles(_flat(spark, sf_dir))


def customer_email_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Name, distinct orders and revenue of customers whose email contains the needle."""
    return sales.customer_email_summary(_flat(spark, sf_dir), EMAIL_NEEDLE)


def write_fact_load(lines: DataFrame, root: str, load: str) -> None:
    """Store the lines of one load in the fact at ``root``, by month and sorted by category, region and date.

    Every load has a folder of its own: writing it again replaces these lines and
    leaves the files of all other loads as they are.
    """
    with_ym = lines.withColumn("ym", year_month(F.col("order_date")))
    write_clustered(with_ym, f"{root}/fact/load={load}", "ym", ["category", "region", "order_date"])


def read_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact at ``root``, all loads together, with the columns ``load`` and ``ym`` of its folders."""
    return spark.read.schema(STORED_FACT).parquet(f"{root}/fact")


def store_sales_fact(flat: DataFrame, out: str) -> DataFrame:
    """Store the fact partitioned by month (``ym``), sorted by category, region and date, zstd-compressed.

    Writes the lines worth a look to ``out/validation`` and the table to
    ``out/fact``; rerunning with the same ``out`` replaces both.  Returns the
    stored table as read back.
    """
    sales.suspicious_lines(flat).write.mode("overwrite").parquet(f"{out}/validation")
    write_fact_load(flat, out, SALES_LOAD)
    return read_sales_fact(flat.sparkSession, out).select(*schemas.ORDERS_FLAT.fieldNames(), "ym")


def load_sales_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole load job: strict read, validation report, clustered zstd Parquet; returns the stored rows."""
    flat = read_table_strict(spark, sf_dir, "orders_flat")
    return store_sales_fact(flat, work_path(spark, "sales-fact"))


def _stored_fact(spark: SparkSession, sf_dir: str) -> str:
    """Folder of the stored fact, which its first use of a session loads."""
    def store(out: str) -> str:
        store_sales_fact(read_table_strict(spark, sf_dir, "orders_flat"), out)
        return out
    return built_once(spark, "sales-fact", table_path(sf_dir, "orders_flat"), store)


def lines_between(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Stored lines from ``start`` to ``end``, both included; only the folders of these months are read."""
    month = lambda day: day.year * 100 + day.month
    return fact.where(F.col("ym").between(month(start), month(end)) & F.col("order_date").between(F.lit(start), F.lit(end)))


def product_sales_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales of every product in the last two months of spring against the equally long range before."""
    start, end = map(date.fromisoformat, CHANGE_RANGE)
    before = start - (end - start) - timedelta(days=1)
    fact = read_sales_fact(spark, _stored_fact(spark, sf_dir))
    return sales.sales_change(lines_between(fact, before, end), start, end)


def partition_expiry_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month partition of the stored fact: rows, date range and when those rows expire."""
    months = storage.partition_ranges(spark, f"{_stored_fact(spark, sf_dir)}/fact", "ym", "order_date")
    return (months.withColumn("ym", F.col("ym").cast("int"))
            .withColumn("min_expiry", F.date_add("min_date", RETENTION_DAYS))
            .withColumn("max_expiry", F.date_add("max_date", RETENTION_DAYS)))


def apply_sales_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines 90 days old or older as of the cut-off date; rewrite the table and report the counts."""
    flat = _flat(spark, sf_dir)
    out = work_path(spark, "sales-retention")
    gone = rollup.expired(flat, "order_date", RETENTION_DAYS, RETENTION_AS_OF)
    before = flat.agg(F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(gone, 1)).alias("expired")).withColumn("stage", F.lit("before"))
    kept = rollup.apply_retention(flat, "order_date", RETENTION_DAYS, RETENTION_AS_OF)
    write_clustered(kept.withColumn("ym", year_month(F.col("order_date"))), f"{out}/fact", "ym",
                    ["category", "region", "order_date"])
    stored = read_output(spark, f"{out}/fact", FACT_WITH_MONTH)
    gone_after = rollup.expired(stored, "order_date", RETENTION_DAYS, RETENTION_AS_OF)
    after = stored.agg(F.count(F.lit(1)).alias("rows"),
                       F.count(F.when(gone_after, 1)).alias("expired")).withColumn("stage", F.lit("after"))
    before.unionByName(after).coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    return stored.select(*schemas.ORDERS_FLAT.fieldNames())


def _maintained_rollup(spark: SparkSession, sf_dir: str) -> str:
    """Build the rollup from the fact, aggregating each input split on its own, and return its folder."""
    root = work_path(spark, "sales-rollup")
    roll_up_load(_flat(spark, sf_dir), root, SALES_LOAD)
    return root


def roll_up_load(lines: DataFrame, rollup_root: str, load: str) -> None:
    """Add the totals of lines just read from files to the rollup, each input split aggregated on its own."""
    split = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"))
    rollup.append_load(lines.withColumn("_split", split), "_split", rollup_root, load)


def append_to_fact(lines: DataFrame, root: str, load: str) -> DataFrame:
    """Add the lines of one load to the stored fact and its rollup at ``root``; returns the rollup as read.

    The lines are handed over as CSV with a header.  Only their own totals are
    worked out; the files of earlier loads are neither read for that nor written.
    Running it again with the same ``load`` puts the new lines in the place of the
    old ones.  Raises ``ValueError`` if fact and rollup disagree afterwards.
    """
    spark = lines.sparkSession
    write_csv(lines, f"{root}/handover/{load}")
    write_fact_load(read_csv(spark, f"{root}/handover/{load}", schemas.ORDERS_FLAT), root, load)
    fact = read_sales_fact(spark, root)
    roll_up_load(fact.where(F.col("load") == load), f"{root}/rollup", load)
    rolled = rollup.read_rollup(spark, f"{root}/rollup")
    if not rollup.reconcile(sales.monthly_region_sales(fact), rolled).where("not match").isEmpty():
        raise ValueError(f"the rollup at {root}/rollup disagrees with the fact after load {load!r}")
    return rolled


def maintain_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incremental rollup: partial rows per arriving block, summed on read."""
    return rollup.read_rollup(spark, _maintained_rollup(spark, sf_dir))


def reconcile_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key-by-key proof that the stored rollup equals aggregating the raw fact."""
    root = _maintained_rollup(spark, sf_dir)
    raw = sales.monthly_region_sales(_flat(spark, sf_dir))
    return rollup.reconcile(raw, rollup.read_rollup(spark, root))


def compact_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the maintained rollup into one row per key and read it back."""
    root = _maintained_rollup(spark, sf_dir)
    out = work_path(spark, "sales-rollup-compacted")
    rollup.compact_rollup(spark, root, out)
    return rollup.read_rollup(spark, out)


def column_compression_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-column compressed and uncompressed bytes of the stored sales fact."""
    return storage.column_compression_report(spark, table_path(sf_dir, "orders_flat"))


SIZE_REPORT_TABLES = ["orders_flat", "orders_raw", "clickstream", "event_log", "host_metrics",
                      "catalog_products"]


def table_size_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes on disk and rows of the stored tables, largest first."""
    return storage.table_size_report(spark, {t: table_path(sf_dir, t) for t in SIZE_REPORT_TABLES})


COUNTED_TABLES = ["orders_raw", "orders_flat", "clickstream", "user_segments", "event_log",
                  "event_log_copy", "host_metrics", "catalog_products"]


def table_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of the shop's tables in one row, as a load check."""
    out = None
    for name in COUNTED_TABLES:
        one = read_table(spark, sf_dir, name).agg(F.count(F.lit(1)).cast("long").alias(f"{name}_rows"))
        out = one if out is None else out.crossJoin(one)
    return out


def stream_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The monthly rollup maintained by a stream over arriving sales files."""
    return stream_rollup(spark, table_path(sf_dir, "orders_flat"), work_path(spark, "sales-rollup-stream"))


SALES_LINE_REVIEW_SQL = """
SELECT *, 'zero_quantity' AS reason FROM orders_flat WHERE quantity = 0
UNION ALL
SELECT *, 'total_mismatch' FROM orders_flat WHERE line_total <> price * quantity
UNION ALL
SELECT *, 'unknown_status' FROM orders_flat
WHERE order_status NOT IN ('new', 'paid', 'shipped', 'delivered', 'cancelled')
"""


def sales_line_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales lines worth a look, one row per line and reason: zero quantity, wrong total, unknown status."""
    return sales.suspicious_lines(_flat(spark, sf_dir))


def rollup_vs_raw_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows each route reads and returns for the monthly region report: the raw fact against the rollup.

    Pre-aggregation pays off by the ratio of rows read; both routes must
    return the same keys.
    """
    flat = _flat(spark, sf_dir)
    root = _maintained_rollup(spark, sf_dir)
    stored = rollup.stored_rows(spark, root)
    report = [("raw_fact", flat, sales.monthly_region_sales(flat)),
              ("rollup", stored, rollup.read_rollup(spark, root))]
    out = None
    for route, source, result in report:
        one = source.agg(F.count(F.lit(1)).cast("long").alias("rows_read")).crossJoin(
            result.agg(F.count(F.lit(1)).cast("long").alias("rows_returned"))).select(
            F.lit(route).alias("route"), "rows_read", "rows_returned")
        out = one if out is None else out.unionByName(one)
    return out


CUSTOMER_COHORTS_SQL = """
WITH l AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, line_total FROM orders_flat),
f AS (SELECT customer_id, min(month) AS cohort FROM l GROUP BY 1),
n AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort, month, count(DISTINCT customer_id) AS customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(line_total) AS revenue
FROM l JOIN f USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, month, cohort_size
"""


def customer_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers by the month of their first purchase, and how many return in each later month."""
    return sales.customer_cohorts(read_table(spark, sf_dir, "orders_flat"))
