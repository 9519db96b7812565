"""Order-export jobs: normalise the packed export, query and change the shop tables, denormalise.

Jobs on the third-normal-form shop read its six stored tables, which the first
of them builds from the packed export ``orders_raw`` with
:func:`shoplens.operators.normalize.shop_tables`.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.functions.timefn import month_start, utc_midnight, year_month
from shoplens.operators import changes, integrity, lookups
from shoplens.operators import normalize as nf
from shoplens.operators.accounts import linked_accounts
from shoplens.operators.ordering import top_k
from shoplens.plans import sales
from shoplens.session import work_path
from shoplens.sources.files import read_csv, write_clustered, write_csv
from shoplens.sources.prepared import built_once
from shoplens.tables import read_output, read_table, read_table_strict, table_path, with_fields

ORDER_ID_STEP = 50               # order_detail looks up the orders whose id is a multiple of this
ACTIVE_STATUSES = ["new", "paid", "shipped"]
CREATE_AS_OF = "2026-06-30"      # order date given to orders created from requests
STATUS_CHANGE = ("paid", "shipped", "2026-03-01")  # from, to, orders dated before this
SHOP_LOAD = "shop"               # the load of the sales fact that holds the shop's orders
NAME_NEEDLES = ["mira", "DOLV", "a m", "k", "z q"]
RENAME_EVERY = 7                 # products renamed with a ' v2' suffix in the rename job
SAME_NAME_EVERY = 11             # products "renamed" to their own name in the rename job
ATTRIBUTE_RULES = [              # first match on the product name (any case) wins; otherwise {}
    ("wireless", '{"wireless": true}'),
    ("laptop", '{"ram_gb": 16, "portable": true}'),
    ("monitor", '{"size_in": 27}'),
]
DEPENDENCIES = [("customer_email", "customer_phone"), ("customer_email", "customer_name"),
                ("product_name", "product_price")]

# The normal forms in SQL, shared by the statements below.
SHOP_SQL = """
WITH raw AS (SELECT DISTINCT * FROM orders_raw),
parsed AS (
  SELECT *, list_transform(string_split(product_names, ','), lambda x: trim(x)) AS n,
         list_transform(string_split(product_prices, ','), lambda x: trim(x)) AS p,
         list_transform(string_split(product_quantities, ','), lambda x: trim(x)) AS q
  FROM raw),
valid AS (
  SELECT * FROM parsed
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_name IS NOT NULL
    AND customer_email IS NOT NULL AND customer_phone IS NOT NULL AND delivery_address IS NOT NULL
    AND product_names IS NOT NULL AND product_prices IS NOT NULL AND product_quantities IS NOT NULL
    AND total_amount IS NOT NULL AND status IS NOT NULL
    AND len(n) = len(p) AND len(p) = len(q) AND len(n) >= 1
    AND NOT list_contains(n, '') AND NOT list_contains(p, '') AND NOT list_contains(q, '')
    AND list_bool_and(list_transform(p, lambda x: coalesce(TRY_CAST(x AS DECIMAL(38,18)) >= 0, false)))
    AND list_bool_and(list_transform(q, lambda x: coalesce(TRY_CAST(x AS INTEGER) > 0, false)))
    AND status IN ('new', 'paid', 'shipped', 'delivered', 'cancelled')),
lines AS (
  SELECT order_id, order_date, customer_name, customer_email, customer_phone, delivery_address,
         CAST(i AS INTEGER) AS line_no, n[i] AS product_name,
         TRY_CAST(p[i] AS DECIMAL(12,2)) AS product_price, TRY_CAST(q[i] AS INTEGER) AS quantity,
         CAST(TRY_CAST(p[i] AS DECIMAL(12,2)) * TRY_CAST(q[i] AS INTEGER) AS DECIMAL(12,2)) AS line_amount,
         total_amount AS order_total, status
  FROM valid, LATERAL (SELECT unnest(generate_series(1, len(n))) AS i)),
customers AS (
  SELECT row_number() OVER (ORDER BY customer_email) AS customer_id, min(customer_name) AS name,
         customer_email AS email, min(customer_phone) AS phone
  FROM valid GROUP BY customer_email),
products AS (
  SELECT row_number() OVER (ORDER BY product_name) AS product_id, product_name AS name,
         CASE WHEN contains(lower(product_name), 'laptop') OR contains(lower(product_name), 'ssd') THEN 1
              WHEN contains(lower(product_name), 'mouse') OR contains(lower(product_name), 'hub')
                OR contains(lower(product_name), 'desk mat') OR contains(lower(product_name), 'charger')
                OR contains(lower(product_name), 'cable') THEN 2
              WHEN contains(lower(product_name), 'keyboard') OR contains(lower(product_name), 'monitor')
                OR contains(lower(product_name), 'camera') OR contains(lower(product_name), 'headset')
                OR contains(lower(product_name), 'speaker') THEN 3
              WHEN contains(lower(product_name), 'smartphone') OR contains(lower(product_name), 'tablet') THEN 4
              ELSE 5 END AS category_id,
         min(product_price) AS price
  FROM lines GROUP BY product_name),
categories AS (
  SELECT * FROM (VALUES (1, 'Computers'), (2, 'Accessories'), (3, 'Peripherals'), (4, 'Mobile'),
                        (5, 'Network')) t(category_id, name)),
addresses AS (
  SELECT row_number() OVER (ORDER BY c.customer_id, v.delivery_address) AS address_id, c.customer_id,
         v.delivery_address AS address
  FROM (SELECT DISTINCT customer_email, delivery_address FROM valid) v
  JOIN customers c ON c.email = v.customer_email),
orders AS (
  SELECT v.order_id, c.customer_id, a.address_id, v.order_date, v.status, v.total_amount
  FROM valid v JOIN customers c ON c.email = v.customer_email
  JOIN addresses a ON a.customer_id = c.customer_id AND a.address = v.delivery_address),
items AS (
  SELECT l.order_id, pr.product_id, sum(l.quantity) AS quantity, min(l.product_price) AS price_at_order
  FROM lines l JOIN products pr ON pr.name = l.product_name GROUP BY 1, 2),
flat AS (
  SELECT o.order_date, CAST(o.order_date AS TIMESTAMPTZ) AS order_datetime, o.order_id, o.customer_id,
         c.name AS customer_name, c.email AS customer_email, split_part(a.address, ',', 1) AS region,
         i.product_id, pr.name AS product_name, cat.name AS category, i.quantity,
         i.price_at_order AS price, CAST(i.quantity * i.price_at_order AS DECIMAL(12,2)) AS line_total,
         o.status AS order_status
  FROM items i JOIN orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
  JOIN addresses a ON a.address_id = o.address_id JOIN products pr ON pr.product_id = i.product_id
  JOIN categories cat ON cat.category_id = pr.category_id)
"""

UNPACK_ORDER_LINES_SQL = SHOP_SQL + "SELECT * FROM lines"
NORMALIZE_ORDER_EXPORT_SQL = SHOP_SQL + "SELECT * FROM items"
EXTRACT_CUSTOMERS_SQL = SHOP_SQL + "SELECT * FROM customers"
EXTRACT_PRODUCTS_SQL = SHOP_SQL + "SELECT * FROM products"
CUSTOMER_ADDRESSES_SQL = SHOP_SQL + "SELECT * FROM addresses"
MERGE_ORDER_ITEMS_SQL = SHOP_SQL + """
SELECT order_id, product_name, sum(quantity) AS quantity, min(product_price) AS price_at_order,
       count(*) AS line_count
FROM lines GROUP BY 1, 2
"""
FIRST_ADDRESS_SQL = SHOP_SQL + """
SELECT customer_id, min(address_id) AS address_id, arg_min(address, address_id) AS address
FROM addresses GROUP BY 1
"""
TOP_PRODUCTS_NORMALIZED_SQL = SHOP_SQL + """
SELECT i.product_id, pr.name, sum(i.quantity) AS total_quantity,
       sum(i.quantity * i.price_at_order) AS revenue
FROM items i JOIN products pr USING (product_id)
GROUP BY 1, 2 ORDER BY revenue DESC, product_id LIMIT 10
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = SHOP_SQL + """,
held AS (SELECT DISTINCT order_id, product_id FROM items),
per AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
total AS (SELECT count(DISTINCT order_id) AS n_orders FROM held)
SELECT a.product_id AS product_a, b.product_id AS product_b, pa.name AS name_a, pb.name AS name_b,
       count(*) AS orders_together, na.n AS orders_a, nb.n AS orders_b,
       CAST(count(*) * max(n_orders) AS DOUBLE) / (na.n * nb.n) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN products pa ON pa.product_id = a.product_id JOIN products pb ON pb.product_id = b.product_id
JOIN per na ON na.product_id = a.product_id JOIN per nb ON nb.product_id = b.product_id
CROSS JOIN total
GROUP BY 1, 2, 3, 4, 6, 7
"""
MONTHLY_PRODUCT_SALES_SQL = SHOP_SQL + """
SELECT CAST(date_trunc('month', o.order_date) AS TIMESTAMPTZ) AS month, pr.name AS product_name,
       cat.name AS category_name, sum(i.quantity) AS total_qty,
       sum(i.quantity * i.price_at_order) AS total_revenue
FROM items i JOIN orders o USING (order_id) JOIN products pr USING (product_id)
JOIN categories cat ON cat.category_id = pr.category_id
GROUP BY 1, 2, 3
"""
LATEST_ACTIVE_ORDERS_SQL = SHOP_SQL + """
SELECT order_id, customer_id, order_date, status, total_amount FROM orders
WHERE status IN ('new', 'paid', 'shipped') ORDER BY order_date DESC, order_id DESC LIMIT 20
"""
ORDER_DETAIL_SQL = SHOP_SQL + """
SELECT o.order_id, c.email, o.order_date, o.status, pr.name AS product_name, i.quantity,
       i.price_at_order, i.quantity * i.price_at_order AS line_amount
FROM orders o JOIN items i USING (order_id) JOIN customers c USING (customer_id)
JOIN products pr USING (product_id)
WHERE o.order_id % 50 = 0
"""
CUSTOMER_BY_EMAIL_SQL = SHOP_SQL + """
SELECT c.email, c.customer_id, c.name, c.phone FROM customers c
WHERE c.email IN (SELECT customer_email FROM order_requests)
"""
CUSTOMER_NAME_SEARCH_SQL = SHOP_SQL + """
SELECT n.needle, c.customer_id, c.name
FROM customers c, (VALUES ('mira'), ('DOLV'), ('a m'), ('k'), ('z q')) n(needle)
WHERE contains(lower(c.name), lower(n.needle))
"""
FLATTEN_ORDERS_SQL = SHOP_SQL + "SELECT * FROM flat"
REFRESH_MONTHLY_SALES_VIEW_SQL = MONTHLY_PRODUCT_SALES_SQL
UPDATE_ORDER_STATUS_SQL = SHOP_SQL + """
SELECT order_id, customer_id, order_date, 'shipped' AS status, total_amount FROM orders
WHERE status = 'paid' AND order_date < DATE '2026-03-01'
"""
BACKFILL_NAME_SNAPSHOT_SQL = SHOP_SQL + """
SELECT i.order_id, i.product_id, i.quantity, i.price_at_order, pr.name AS product_name_snapshot
FROM items i LEFT JOIN products pr USING (product_id)
"""
PROPAGATE_PRODUCT_RENAMES_SQL = SHOP_SQL + """
SELECT i.order_id, i.product_id, pr.name AS old_name, pr.name || ' v2' AS new_name
FROM items i JOIN products pr USING (product_id) WHERE pr.product_id % 7 = 0
"""
ADD_PRODUCT_ATTRIBUTES_SQL = SHOP_SQL + """
SELECT product_id, name,
       CASE WHEN contains(lower(name), 'wireless') THEN '{"wireless": true}'
            WHEN contains(lower(name), 'laptop') THEN '{"ram_gb": 16, "portable": true}'
            WHEN contains(lower(name), 'monitor') THEN '{"size_in": 27}' ELSE '{}' END AS attributes
FROM products
"""
DELETE_ORDERS_CASCADE_SQL = SHOP_SQL + """
SELECT 'orders' AS "table", count(*) AS rows_before,
       count(*) FILTER (WHERE status = 'cancelled') AS rows_deleted,
       count(*) FILTER (WHERE status <> 'cancelled') AS rows_after FROM orders
UNION ALL
SELECT 'order_items', count(*), count(*) FILTER (WHERE o.status = 'cancelled'),
       count(*) FILTER (WHERE o.status <> 'cancelled')
FROM items i JOIN orders o USING (order_id)
"""
DEPENDENCY_ANOMALIES_SQL = SHOP_SQL + """
SELECT 'customer_email->customer_phone' AS dependency, customer_email AS key_value, count(*) AS rows,
       count(DISTINCT customer_phone) AS distinct_values FROM lines GROUP BY 2 HAVING count(DISTINCT customer_phone) > 1
UNION ALL
SELECT 'customer_email->customer_name', customer_email, count(*), count(DISTINCT customer_name)
FROM lines GROUP BY 2 HAVING count(DISTINCT customer_name) > 1
UNION ALL
SELECT 'product_name->product_price', product_name, count(*), count(DISTINCT product_price)
FROM lines GROUP BY 2 HAVING count(DISTINCT product_price) > 1
"""
REVENUE_CONSERVATION_SQL = SHOP_SQL + """
, r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(line_amount) AS v FROM lines GROUP BY 1),
nm AS (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(i.quantity * i.price_at_order) AS v
       FROM items i JOIN orders o USING (order_id) GROUP BY 1),
f AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(line_total) AS v FROM flat GROUP BY 1)
SELECT r.month, r.v AS raw_revenue, nm.v AS normal_revenue, f.v AS flat_revenue,
       coalesce(r.v = nm.v AND nm.v = f.v, false) AS agree
FROM r LEFT JOIN nm USING (month) LEFT JOIN f USING (month)
"""
PACK_ORDER_LINES_SQL = SHOP_SQL + """
SELECT order_id, min(order_date) AS order_date, min(customer_email) AS customer_email,
       string_agg(product_name, ', ' ORDER BY line_no) AS product_names,
       string_agg(CAST(product_price AS VARCHAR), ', ' ORDER BY line_no) AS product_prices,
       string_agg(CAST(quantity AS VARCHAR), ', ' ORDER BY line_no) AS product_quantities,
       sum(line_amount) AS total_amount, min(status) AS status
FROM lines GROUP BY order_id
"""
ORDER_EXPORT_CSV_ROUNDTRIP_SQL = "SELECT * FROM orders_raw"
CREATE_ORDERS_SQL = SHOP_SQL + """
, req AS (
  SELECT r.request_id, r.customer_email, r.product_name, r.quantity, c.customer_id, pr.product_id, pr.price
  FROM order_requests r LEFT JOIN customers c ON c.email = r.customer_email
  LEFT JOIN products pr ON pr.name = r.product_name),
ok AS (
  SELECT request_id FROM req GROUP BY request_id
  HAVING bool_and(customer_id IS NOT NULL AND product_id IS NOT NULL AND coalesce(quantity > 0, false))),
first_addr AS (SELECT customer_id, min(address_id) AS address_id FROM addresses GROUP BY 1)
SELECT q.request_id, any_value(q.customer_id) AS customer_id, any_value(f.address_id) AS address_id,
       DATE '2026-06-30' AS order_date, 'new' AS status, count(DISTINCT q.product_id) AS item_count,
       sum(q.quantity * q.price) AS total_amount
FROM req q JOIN ok USING (request_id) LEFT JOIN first_addr f ON f.customer_id = q.customer_id
GROUP BY q.request_id
"""


def _raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "orders_raw")


def _shop(spark: SparkSession, sf_dir: str) -> nf.ShopTables:
    """The shop tables, read from where the first use of the export stored them."""
    raw = _raw(spark, sf_dir)

    def store(out: str) -> nf.ShopTables:
        valid = store_checked_rows(raw, out)
        names = write_shop_tables(nf.shop_tables(valid), out)
        return nf.ShopTables(nf.unpack_lines(valid), **{name: spark.read.parquet(f"{out}/{name}") for name in names})
    return built_once(spark, "shop-tables", table_path(sf_dir, "orders_raw"), store)


def store_checked_rows(raw: DataFrame, out: str) -> DataFrame:
    """Check every export row once; store the invalid ones as ``quarantine`` and return the others, stored too."""
    checked = nf.validate_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
    checked.where(nf.is_quarantined()).write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.where(~nf.is_quarantined()).select(*raw.columns).distinct().write.mode("overwrite").parquet(f"{out}/valid_rows")
    checked.unpersist()
    return raw.sparkSession.read.schema(raw.schema).parquet(f"{out}/valid_rows")


def write_shop_tables(t: nf.ShopTables, out: str) -> list[str]:
    """Store the six tables under ``out``, replacing an earlier run's output there; returns their names.

    The writes are independent Spark jobs over the same persisted inputs, so
    they are submitted together and share the cluster instead of queueing.
    """
    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/{name}")

    tables = list(t.as_dict().items())
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, tables))
    t.lines.unpersist()
    return [name for name, _ in tables]


def normalize_order_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: strict read, quarantine of invalid rows, the six shop tables written; returns order_items."""
    raw = read_table_strict(spark, sf_dir, "orders_raw")
    out = work_path(spark, "shop-3nf")
    write_shop_tables(nf.shop_tables(store_checked_rows(raw, out)), out)
    return spark.read.parquet(f"{out}/order_items")


def unpack_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First normal form: one row per line of every valid export row."""
    return nf.unpack_lines(nf.valid_rows(_raw(spark, sf_dir)))


def order_export_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every (export row, broken rule) pair."""
    return nf.violations(_raw(spark, sf_dir))


def extract_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nf.extract_customers(nf.valid_rows(_raw(spark, sf_dir)))


def extract_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nf.extract_products(nf.unpack_lines(nf.valid_rows(_raw(spark, sf_dir))))


def customer_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _shop(spark, sf_dir).addresses


def merge_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second normal form items per (order, product name), repeated products merged."""
    return nf.merge_lines(nf.unpack_lines(nf.valid_rows(_raw(spark, sf_dir))))


def link_customer_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: the customer accounts of the order export that belong together by email or phone."""
    return linked_accounts(read_table(spark, sf_dir, "orders_raw"))


def dependency_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys of the 1NF lines holding several distinct values of a dependent column."""
    return nf.dependency_anomalies(nf.unpack_lines(nf.valid_rows(_raw(spark, sf_dir))), DEPENDENCIES)


def key_integrity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Primary, unique, foreign-key and row-rule violations of the six shop tables (empty when sound)."""
    t = _shop(spark, sf_dir)
    parts = [
        integrity.check_unique(t.customers, ["customer_id"], "customers", "pk"),
        integrity.check_unique(t.customers, ["email"], "customers", "unique_email"),
        integrity.check_unique(t.addresses, ["address_id"], "addresses", "pk"),
        integrity.check_unique(t.addresses, ["customer_id", "address"], "addresses", "unique_customer_address"),
        integrity.check_foreign_key(t.addresses, t.customers, {"customer_id": "customer_id"}, "addresses",
                                    "fk_customer"),
        integrity.check_unique(t.categories, ["category_id"], "categories", "pk"),
        integrity.check_unique(t.categories, ["name"], "categories", "unique_name"),
        integrity.check_unique(t.products, ["product_id"], "products", "pk"),
        integrity.check_unique(t.products, ["name"], "products", "unique_name"),
        integrity.check_foreign_key(t.products, t.categories, {"category_id": "category_id"}, "products",
                                    "fk_category"),
        integrity.check_unique(t.orders, ["order_id"], "orders", "pk"),
        integrity.check_foreign_key(t.orders, t.customers, {"customer_id": "customer_id"}, "orders", "fk_customer"),
        integrity.check_foreign_key(t.orders, t.addresses, {"address_id": "address_id"}, "orders", "fk_address"),
        integrity.check_unique(t.order_items, ["order_id", "product_id"], "order_items", "pk"),
        integrity.check_foreign_key(t.order_items, t.orders, {"order_id": "order_id"}, "order_items", "fk_order"),
        integrity.check_foreign_key(t.order_items, t.products, {"product_id": "product_id"}, "order_items",
                                    "fk_product"),
        integrity.check_rows(t.order_items, {"quantity_positive": F.col("quantity") <= 0,
                                             "price_not_negative": F.col("price_at_order") < 0},
                             ["order_id", "product_id"], "order_items"),
        integrity.check_rows(t.orders, {"status_known": ~F.col("status").isin(*nf.STATUSES),
                                        "total_not_negative": F.col("total_amount") < 0},
                             ["order_id"], "orders"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pack_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-pack 1NF lines into one export row per order."""
    return nf.pack_lines(nf.unpack_lines(nf.valid_rows(_raw(spark, sf_dir))))


def order_export_csv_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the export as UTF-8 CSV with a header and read it back under its declared schema."""
    out = work_path(spark, "orders-raw-csv")
    write_csv(_raw(spark, sf_dir), out)
    return read_csv(spark, out, schemas.ORDERS_RAW)


def create_orders_from_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Turn requested lines into new orders; all lines of a request are created or none.

    Writes the next orders and order_items tables (new rows with fresh ids
    appended) and a report of rejected requests with their reasons.
    """
    t = _shop(spark, sf_dir)
    requests = read_table(spark, sf_dir, "order_requests")
    out = work_path(spark, "created-orders")
    lines = (requests.join(t.customers.select("customer_id", F.col("email").alias("customer_email")),
                           "customer_email", "left")
             .join(t.products.select("product_id", F.col("name").alias("product_name"), "price"),
                   "product_name", "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("customer_id").isNull(), F.lit("unknown_customer")),
        F.when(F.col("product_id").isNull(), F.lit("unknown_product")),
        F.when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("bad_quantity"))))
    per_request = lines.withColumn("_why", reasons).groupBy("request_id").agg(
        F.array_distinct(F.flatten(F.collect_list("_why"))).alias("reasons"),
        (F.min("customer_id") < F.max("customer_id")).alias("_several")).select(
        "request_id", F.when(F.col("_several"), F.array_append("reasons", F.lit("several_customers")))
        .otherwise(F.col("reasons")).alias("reasons"))
    rejected = per_request.where(F.size("reasons") > 0)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    good = lines.join(rejected.select("request_id"), "request_id", "left_anti")
    new_items = good.groupBy("request_id", "customer_id", "product_id", "price").agg(
        F.sum("quantity").cast("long").alias("quantity"))
    first = lookups.first_address(t.addresses)
    headers = (new_items.groupBy("request_id", "customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("item_count"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(22,2)").alias("total_amount"))
        .join(first.select("customer_id", "address_id"), "customer_id", "left")
        .select("request_id", F.col("customer_id").cast("long"), F.col("address_id").cast("long"),
                F.to_date(F.lit(CREATE_AS_OF)).alias("order_date"), F.lit("new").alias("status"),
                "item_count", "total_amount"))
    numbered = changes.next_ids(headers, t.orders, ["request_id"], "order_id", "order_id")
    numbered.write.mode("overwrite").parquet(f"{out}/created")
    created = spark.read.parquet(f"{out}/created")
    next_orders = t.orders.unionByName(created.select(
        "order_id", "customer_id", "address_id", "order_date", "status",
        F.col("total_amount").cast("decimal(12,2)")))
    next_items = t.order_items.unionByName(
        new_items.join(created.select("request_id", "order_id"), "request_id")
        .select("order_id", F.col("product_id").cast("long"), "quantity",
                F.col("price").cast("decimal(12,2)").alias("price_at_order")))
    next_orders.write.mode("overwrite").parquet(f"{out}/orders")
    next_items.write.mode("overwrite").parquet(f"{out}/order_items")
    return created.select("request_id", "customer_id", "address_id", "order_date", "status",
                          "item_count", "total_amount")


def update_order_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paid orders dated before the cut-off become shipped; writes the next orders table, returns changed rows."""
    t = _shop(spark, sf_dir)
    src, dst, before = STATUS_CHANGE
    pred = (F.col("status") == src) & (F.col("order_date") < F.to_date(F.lit(before)))
    nxt, changed = changes.update_where(t.orders, pred, {"status": F.lit(dst)})
    out = work_path(spark, "orders-status")
    nxt.write.mode("overwrite").parquet(f"{out}/orders")
    return spark.read.parquet(f"{out}/orders").join(changed.select("order_id"), "order_id", "left_semi") \
        .select("order_id", "customer_id", "order_date", "status", "total_amount")


def _items_with_snapshot(t: nf.ShopTables) -> DataFrame:
    nxt, _ = changes.refresh_snapshot(t.order_items, t.products)
    return nxt


def backfill_name_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order items with a product-name snapshot filled from the products wherever it differs."""
    return _items_with_snapshot(_shop(spark, sf_dir)).select(
        "order_id", "product_id", "quantity", "price_at_order", "product_name_snapshot")


def propagate_product_renames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Push product renames into item snapshots, only where the name really changed."""
    t = _shop(spark, sf_dir)
    items = _items_with_snapshot(t)
    renamed_name = (F.when(F.col("product_id") % RENAME_EVERY == 0, F.concat(F.col("name"), F.lit(" v2")))
                    .when(F.col("product_id") % SAME_NAME_EVERY == 0, F.col("name"))
                    .otherwise(F.col("name")))
    new_products = t.products.withColumn("name", renamed_name)
    renamed = changes.renamed_products(t.products, new_products)
    touched = items.join(renamed.select("product_id", F.col("new_name").alias("name")), "product_id")
    nxt, changed = changes.refresh_snapshot(touched.drop("name"), renamed.select(
        "product_id", F.col("new_name").alias("name")))
    out = work_path(spark, "items-renamed")
    untouched = items.join(renamed.select("product_id"), "product_id", "left_anti")
    untouched.unionByName(nxt).write.mode("overwrite").parquet(f"{out}/order_items")
    return changed.select("order_id", "product_id", "old_name", "new_name")


def add_product_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products with a JSON attributes column filled by rule from the name."""
    products = _shop(spark, sf_dir).products
    lowered = F.lower(F.col("name"))
    attrs = F.lit("{}")
    for word, json_text in reversed(ATTRIBUTE_RULES):
        attrs = F.when(F.instr(lowered, word) > 0, F.lit(json_text)).otherwise(attrs)
    return products.select("product_id", "name", attrs.alias("attributes"))


def delete_orders_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete cancelled orders and their items; write the next tables and report the counts."""
    return delete_cancelled(_shop(spark, sf_dir), work_path(spark, "orders-deleted"))


def delete_cancelled(t: nf.ShopTables, out: str, others: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Write orders and order_items without cancelled orders under ``out``; returns the counts per table.

    Nothing is written, and ``RuntimeError`` raised, while a row of another table
    refers to an order to be deleted: ``others`` and the shop's own tables are
    checked where they hold an ``order_id``.
    """
    spark = t.orders.sparkSession
    referring = {name: (df, ["order_id"]) for name, df in (t.as_dict() | dict(others or {})).items()
                 if name not in ("orders", "order_items") and "order_id" in df.columns}
    nxt_orders, nxt_children, blocked = changes.delete_cascade(
        t.orders, {"order_items": (t.order_items, ["order_id"])}, F.col("status") == "cancelled",
        ["order_id"], blockers=referring)
    if blocked is not None and not blocked.isEmpty():
        raise RuntimeError(f"delete blocked by rows of {', '.join(referring)}")
    nxt_orders.write.mode("overwrite").parquet(f"{out}/orders")
    nxt_children["order_items"].write.mode("overwrite").parquet(f"{out}/order_items")
    counts = []
    for name, before in (("orders", t.orders), ("order_items", t.order_items)):
        after = spark.read.parquet(f"{out}/{name}")
        b = before.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after.agg(F.count(F.lit(1)).alias("rows_after"))
        counts.append(b.crossJoin(a).select(F.lit(name).alias("table"), "rows_before",
                                            (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
                                            "rows_after"))
    return counts[0].unionByName(counts[1]).select(
        "table", *[F.col(c).cast("long") for c in ("rows_before", "rows_deleted", "rows_after")])


def order_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detail lines of the orders whose id is a multiple of the lookup step."""
    t = _shop(spark, sf_dir)
    ids = t.orders.where(F.col("order_id") % ORDER_ID_STEP == 0).select("order_id")
    return lookups.order_detail(t, ids)


def latest_active_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.latest_orders(_shop(spark, sf_dir).orders, ACTIVE_STATUSES, 20)


def customer_by_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers looked up by the batch of emails in the order requests."""
    emails = read_table(spark, sf_dir, "order_requests").select(F.col("customer_email").alias("email"))
    return lookups.customers_by_email(_shop(spark, sf_dir).customers, emails)


def customer_name_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Case-insensitive substring search of customer names for a batch of needles, from stored pieces of the names."""
    def store(out: str) -> str:
        lookups.write_gram_index(lookups.gram_index(_shop(spark, sf_dir).customers, "customer_id", "name"), out)
        return out
    pieces = spark.read.parquet(built_once(spark, "name-pieces", table_path(sf_dir, "orders_raw"), store))
    return lookups.substring_search(pieces, NAME_NEEDLES)


def first_address_per_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.first_address(_shop(spark, sf_dir).addresses)


def top_products_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten best products by revenue from the normalised items, aggregated before the join."""
    t = _shop(spark, sf_dir)
    per_product = t.order_items.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("price_at_order")).cast("decimal(38,2)").alias("revenue"))
    named = per_product.join(t.products.select("product_id", "name"), "product_id")
    return top_k(named.select("product_id", "name", "total_quantity", "revenue"), 10,
                 F.col("revenue").desc(), F.col("product_id").asc())


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of products found in one order, and how much oftener than by chance (lift)."""
    t = _shop(spark, sf_dir)
    held = t.order_items.select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.countDistinct("order_id").alias("n_orders"))
    pairs = (held.withColumnRenamed("product_id", "product_a")
             .join(held.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        about = t.products.join(orders, "product_id").select(
            F.col("product_id").alias(f"product_{side}"), F.col("name").alias(f"name_{side}"), F.col("n").alias(f"orders_{side}"))
        pairs = pairs.join(about, f"product_{side}")
    lift = F.col("orders_together") * F.col("n_orders") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(total)).select("product_a", "product_b", "name_a", "name_b", "orders_together",
                                                      "orders_a", "orders_b", lift.cast("double").alias("lift"))


def monthly_product_sales_of(t: nf.ShopTables) -> DataFrame:
    """Quantity and revenue per month (a UTC timestamp), product and category name."""
    per = (t.order_items.join(t.orders.select("order_id", "order_date"), "order_id")
           .groupBy(month_start(F.col("order_date")).alias("_m"), "product_id")
           .agg(F.sum("quantity").alias("_q"),
                F.sum(F.col("quantity") * F.col("price_at_order")).alias("_r")))
    named = (per.join(t.products.select("product_id", F.col("name").alias("product_name"), "category_id"),
                      "product_id")
             .join(t.categories.select("category_id", F.col("name").alias("category_name")), "category_id"))
    return named.groupBy(utc_midnight(F.col("_m")).alias("month"), "product_name", "category_name").agg(
        F.sum("_q").cast("long").alias("total_qty"), F.sum("_r").cast("decimal(38,2)").alias("total_revenue"))


def monthly_product_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return monthly_product_sales_of(_shop(spark, sf_dir))


def refresh_monthly_sales_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialise monthly product sales as a snapshot and read from it.

    Each refresh writes a complete new version, then commits it by creating a
    marker; readers take the newest committed version, so they never see a
    partial snapshot and keep the previous one until the next commit.
    """
    root = work_path(spark, "monthly-sales-view")
    refresh_snapshot_table(monthly_product_sales_of(_shop(spark, sf_dir)), root, version=1)
    return read_snapshot_table(spark, root)


def refresh_snapshot_table(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/versions/v{version}")
    df.sparkSession.createDataFrame([(version,)], "version int").coalesce(1).write.mode("overwrite") \
        .parquet(f"{root}/commits/version={version}")


def read_snapshot_table(spark: SparkSession, root: str) -> DataFrame:
    latest = spark.read.parquet(f"{root}/commits").agg(F.max("version")).collect()[0][0]
    if latest is None:
        raise RuntimeError(f"no committed snapshot under {root}")
    return spark.read.parquet(f"{root}/versions/v{latest}")


def flatten_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Denormalise the six tables into the 14-column fact, stored partitioned by month."""
    flat = nf.flatten_orders(_shop(spark, sf_dir))
    out = work_path(spark, "flattened-orders")
    write_clustered(flat.withColumn("ym", year_month(F.col("order_date"))), out, "ym",
                    ["category", "region", "order_date"])
    stored = read_output(spark, out, with_fields(schemas.ORDERS_FLAT, ("ym", T.IntegerType())))
    return stored.select(*schemas.ORDERS_FLAT.fieldNames())


def append_shop_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move the normalised shop orders into the stored sales fact and its monthly rollup; returns the rollup."""
    root = work_path(spark, "sales-with-shop-orders")
    sales.store_sales_fact(read_table_strict(spark, sf_dir, "orders_flat"), root)
    sales.roll_up_load(sales.read_sales_fact(spark, root), f"{root}/rollup", sales.SALES_LOAD)
    return sales.append_to_fact(nf.flatten_orders(_shop(spark, sf_dir)), root, SHOP_LOAD)


def revenue_conservation_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month: revenue of the 1NF lines, the normalised items and the flat fact, and whether they agree."""
    t = _shop(spark, sf_dir)
    raw = t.lines.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.sum("line_amount").cast("decimal(38,2)").alias("raw_revenue"))
    normal = (t.order_items.join(t.orders.select("order_id", "order_date"), "order_id")
              .groupBy(month_start(F.col("order_date")).alias("month"))
              .agg(F.sum(F.col("quantity") * F.col("price_at_order")).cast("decimal(38,2)").alias("normal_revenue")))
    flat = nf.flatten_orders(t).groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.sum("line_total").cast("decimal(38,2)").alias("flat_revenue"))
    joined = raw.join(normal, "month", "left").join(flat, "month", "left")
    agree = F.coalesce((F.col("raw_revenue") == F.col("normal_revenue"))
                       & (F.col("normal_revenue") == F.col("flat_revenue")), F.lit(False))
    return joined.withColumn("agree", agree)


def export_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export rows left out of normalisation, one row per stored row, with the rules each breaks."""
    checked = nf.validate_rows(_raw(spark, sf_dir))
    bad = checked.where(nf.is_quarantined())
    return bad.select(*schemas.ORDERS_RAW.fieldNames(), F.array_sort("failed_rules").alias("failed_rules"))
