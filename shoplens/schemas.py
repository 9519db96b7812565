"""Declared schemas of the shop's input tables and of the tables the jobs write.

Nothing in the library infers a schema: readers pass these so a file with a
different layout fails loudly instead of loading as something else.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

ORDERS_RAW = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("customer_phone", T.StringType()),
    T.StructField("delivery_address", T.StringType()),
    T.StructField("product_names", T.StringType()),
    T.StructField("product_prices", T.StringType()),
    T.StructField("product_quantities", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("status", T.StringType()),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])

ORDERS_FLAT = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("order_datetime", T.TimestampType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", MONEY),
    T.StructField("line_total", MONEY),
    T.StructField("order_status", T.StringType()),
])

CLICKSTREAM = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
])

USER_SEGMENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("segment", T.StringType()),
])

EVENT_LOG = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("payload", T.StringType()),
])

HOST_METRICS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

_DOCUMENT_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("rating", T.DecimalType(3, 2)),
    T.StructField("reviews_count", T.IntegerType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("tags", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
]

CATALOG_PRODUCTS = T.StructType([T.StructField("id", T.LongType())] + _DOCUMENT_FIELDS)

CATALOG_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
] + _DOCUMENT_FIELDS)

SAVED_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("user_id", T.LongType()),
    T.StructField("channel", T.StringType()),
])

DOCUMENT_COLUMNS = [f.name for f in CATALOG_PRODUCTS.fields]

POSTINGS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("tf", T.IntegerType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
])

TABLES = {
    "orders_raw": ORDERS_RAW,
    "order_requests": ORDER_REQUESTS,
    "orders_flat": ORDERS_FLAT,
    "clickstream": CLICKSTREAM,
    "user_segments": USER_SEGMENTS,
    "event_log": EVENT_LOG,
    "event_log_copy": EVENT_LOG,
    "host_metrics": HOST_METRICS,
    "catalog_products": CATALOG_PRODUCTS,
    "catalog_changes": CATALOG_CHANGES,
    "saved_queries": SAVED_QUERIES,
}
