"""Normalisation, shop-table queries and changes against SQL over the same export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import normalize as nf
from shoplens.plans import shop
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (shop.unpack_order_lines, shop.UNPACK_ORDER_LINES_SQL),
    (shop.normalize_order_export, shop.NORMALIZE_ORDER_EXPORT_SQL),
    (shop.extract_customers, shop.EXTRACT_CUSTOMERS_SQL),
    (shop.extract_products, shop.EXTRACT_PRODUCTS_SQL),
    (shop.customer_addresses, shop.CUSTOMER_ADDRESSES_SQL),
    (shop.merge_order_items, shop.MERGE_ORDER_ITEMS_SQL),
    (shop.first_address_per_customer, shop.FIRST_ADDRESS_SQL),
    (shop.top_products_normalized, shop.TOP_PRODUCTS_NORMALIZED_SQL),
    (shop.monthly_product_sales, shop.MONTHLY_PRODUCT_SALES_SQL),
    (shop.refresh_monthly_sales_view, shop.REFRESH_MONTHLY_SALES_VIEW_SQL),
    (shop.latest_active_orders, shop.LATEST_ACTIVE_ORDERS_SQL),
    (shop.order_detail, shop.ORDER_DETAIL_SQL),
    (shop.customer_by_email, shop.CUSTOMER_BY_EMAIL_SQL),
    (shop.customer_name_search, shop.CUSTOMER_NAME_SEARCH_SQL),
    (shop.flatten_orders, shop.FLATTEN_ORDERS_SQL),
    (shop.update_order_status, shop.UPDATE_ORDER_STATUS_SQL),
    (shop.backfill_name_snapshot, shop.BACKFILL_NAME_SNAPSHOT_SQL),
    (shop.propagate_product_renames, shop.PROPAGATE_PRODUCT_RENAMES_SQL),
    (shop.add_product_attributes, shop.ADD_PRODUCT_ATTRIBUTES_SQL),
    (shop.delete_orders_cascade, shop.DELETE_ORDERS_CASCADE_SQL),
    (shop.dependency_anomalies, shop.DEPENDENCY_ANOMALIES_SQL),
    (shop.revenue_conservation_check, shop.REVENUE_CONSERVATION_SQL),
    (shop.pack_order_lines, shop.PACK_ORDER_LINES_SQL),
    (shop.order_export_csv_roundtrip, shop.ORDER_EXPORT_CSV_ROUNDTRIP_SQL),
    (shop.create_orders_from_requests, shop.CREATE_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_shop_job_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_shop_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def _raw(spark, rows):
    from shoplens import schemas
    return spark.createDataFrame(rows, schemas.ORDERS_RAW)


def test_violation_rules(spark):
    import datetime as dt
    from decimal import Decimal as D
    d = dt.date(2026, 1, 1)
    # made-up export rows, one per broken rule
    rows = [
        (1, d, "A", "a@x", "1", "City, St", "Mouse, Hub", "10, 20", "1, 2", D("50.00"), "new"),
        (2, d, "B", "b@x", None, "City", "Mouse, Hub", "10", "1, 2", D("10.00"), "new"),
        (3, d, "C", "c@x", "3", "City", "Mouse", "12O0", "two", D("1.00"), "on_hold"),
        (4, d, "D", "d@x", "4", "City", "Mouse", "10", "1", D("11.00"), "paid"),
        (5, d, "E", "e@x", "5", "City", "", "", "", D("0.00"), "paid"),
        (6, d, "F", "f@x", "6", "City", "Mouse", "10", "0", D("0.00"), "Paid"),
    ]
    got = sorted((r["order_id"], r["rule"]) for r in nf.violations(_raw(spark, rows)).collect())
    assert got == sorted([
        (2, "not_null_customer_phone"), (2, "list_lengths"),
        (3, "bad_price"), (3, "bad_quantity"), (3, "bad_status"),
        (4, "total_mismatch"),
        (5, "list_lengths"), (5, "bad_price"), (5, "bad_quantity"),
        (6, "bad_quantity"), (6, "bad_status"),
    ])


def test_pack_then_unpack_is_identity(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/orders_raw.parquet")
    lines = nf.unpack_lines(nf.valid_rows(raw))
    packed = nf.pack_lines(lines)
    again = packed.select("order_id", "order_date", F.lit("n").alias("customer_name"), "customer_email",
                          F.lit("p").alias("customer_phone"), F.lit("a").alias("delivery_address"),
                          "product_names", "product_prices", "product_quantities",
                          F.col("total_amount").cast("decimal(12,2)"), "status")
    relines = nf.unpack_lines(again)
    cols = ["order_id", "line_no", "product_name", "product_price", "quantity", "line_amount"]
    assert rows_of_spark(relines.select(*cols)) == rows_of_spark(lines.select(*cols))


def test_dense_ids_do_not_depend_on_partitioning(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/orders_raw.parquet")
    a = {tuple(r) for r in nf.extract_customers(nf.valid_rows(raw)).collect()}
    b = {tuple(r) for r in nf.extract_customers(nf.valid_rows(raw.repartition(7).orderBy(F.rand(3)))).collect()}
    assert a == b and sorted(r[0] for r in a) == list(range(1, len(a) + 1))


def test_key_integrity_is_clean(spark, sf_mid):
    assert shop.key_integrity_report(spark, sf_mid).count() == 0


def test_dense_ids_survive_recomputation(spark, sf_mid):
    # Dropping every cached block forces the range partitioning to be recomputed.
    raw = spark.read.parquet(f"{sf_mid}/orders_raw.parquet")
    customers = nf.extract_customers(nf.valid_rows(raw))
    first = sorted(tuple(r) for r in customers.collect())
    spark.catalog.clearCache()
    again = sorted(tuple(r) for r in customers.collect())
    assert first == again


def test_written_tables_agree_with_each_other(spark, sf_mid, tmp_path):
    from shoplens.operators import integrity
    raw = spark.read.parquet(f"{sf_mid}/orders_raw.parquet")
    out = str(tmp_path / "shop")
    shop.write_shop_tables(nf.shop_tables(nf.valid_rows(raw)), out)
    t = {name: spark.read.parquet(f"{out}/{name}") for name in
         ("customers", "addresses", "categories", "products", "orders", "order_items")}
    problems = [
        integrity.check_foreign_key(t["orders"], t["customers"], {"customer_id": "customer_id"}, "orders", "c"),
        integrity.check_foreign_key(t["orders"], t["addresses"], {"address_id": "address_id"}, "orders", "a"),
        integrity.check_foreign_key(t["order_items"], t["orders"], {"order_id": "order_id"}, "items", "o"),
        integrity.check_foreign_key(t["order_items"], t["products"], {"product_id": "product_id"}, "items", "p"),
        integrity.check_foreign_key(t["addresses"], t["customers"], {"customer_id": "customer_id"}, "addr", "c"),
    ]
    assert all(p.count() == 0 for p in problems)
    # each order's address belongs to the order's customer
    mismatched = t["orders"].join(t["addresses"].withColumnRenamed("customer_id", "owner"), "address_id") \
        .where(F.col("owner") != F.col("customer_id"))
    assert mismatched.count() == 0
