"""Formula generators against SQL, and the recorded benchmark figures reproduced on generated data."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.hashing import shard_of
from shoplens.operators import clickstream as cs
from shoplens.operators import normalize as nf
from shoplens.operators import rollup, sales
from shoplens.plans import synthetic
from shoplens.sources import generate
from tests.oracle import assert_same, duck

CASES = [
    (synthetic.gen_user_dictionary, synthetic.GEN_USER_DICTIONARY_SQL),
    (synthetic.gen_event_batches, synthetic.GEN_EVENT_BATCHES_SQL),
    (synthetic.gen_sales_fact, synthetic.GEN_SALES_FACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_generator_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small), sql)


@pytest.fixture(scope="module")
def fact(spark):
    return generate.sales_fact(spark, 1_000_000).cache()


def test_recorded_top_products(spark, fact):
    top = [(r["product_id"], r["total_quantity"], r["revenue"]) for r in
           sales.top_products_by_revenue(fact, 10).collect()][:3]
    assert top == [(1, 83334, Decimal("10416750000.00")), (10, 166666, Decimal("9333296000.00")),
                   (9, 83333, Decimal("6999972000.00"))]


def test_recorded_order_value_percentiles(spark, fact):
    row = sales.order_value_percentiles(fact).collect()[0]
    assert row["p95"] == row["p99"] == Decimal("170200.00")
    assert abs(row["mean"] - 130599.7117005766) < 1e-6


def test_recorded_monthly_and_rollup(spark, fact):
    first = sales.monthly_category_sales(fact).orderBy("month", "category").first()
    assert (str(first["month"]), first["category"], first["total_qty"], first["revenue"]) == \
        ("2026-01-01", "Accessories", 133344, Decimal("383364000.00"))
    rolled = rollup.partial_rollup(fact).orderBy("month", "category", "region").collect()
    assert len(rolled) == 100
    assert (rolled[0]["region"], rolled[0]["total_qty"], rolled[0]["total_sales"]) == \
        ("Region 2", 33336, Decimal("51670800.00"))


def test_recorded_retention_count(spark, fact):
    assert rollup.apply_retention(fact, "order_date", 90, "2026-06-08").count() == 539_977


def test_recorded_email_search(spark, fact):
    row = sales.customer_email_summary(fact, "customer120").collect()
    assert [(r["orders"], r["revenue"]) for r in row] == [(4000, Decimal("139916000.00"))]


def test_recorded_shard_split_and_placement(spark):
    clicks = generate.clickstream(spark, 2_000_000, 0)
    users = clicks.select("user_id").distinct().withColumn("shard", shard_of(F.col("user_id"), 2))
    per = {r["shard"]: r["count"] for r in users.groupBy("shard").count().collect()}
    assert per == {1: 50_118, 2: 49_882}
    placed = {r["user_id"]: r["shard"] for r in users.where(
        F.col("user_id").isin(1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 42, 1000, 99999)).collect()}
    assert {u for u, s in placed.items() if s == 1} == {2, 8, 9, 10, 99999}
    top = cs.top_users(clicks, 10).collect()
    assert [r["user_id"] for r in top] == list(range(1, 11)) and all(r["events"] == 20 for r in top)
    dictionary = generate.user_dictionary(spark, 100_000)
    groups = cs.segment_activity(clicks, dictionary).collect()
    assert len(groups) == 12 and all(r["events"] in (166_666, 166_667) and r["users"] == 25_000 for r in groups)


def test_generated_export_is_valid(spark):
    raw = generate.packed_orders(spark, 1200)
    assert nf.violations(raw).count() == 0
    t = nf.shop_tables(nf.valid_rows(raw))
    assert (t.orders.count(), t.products.count()) == (1200, 12)
    assert 100 <= t.customers.count() <= 150 and 1200 < t.order_items.count() <= 3600
    assert raw.exceptAll(generate.packed_orders(spark, 1200)).count() == 0


def test_generated_metrics_repeat(spark):
    a = generate.host_metrics(spark, 1000, "2026-07-01 00:00:00", 7)
    b = generate.host_metrics(spark, 1000, "2026-07-01 00:00:00", 7)
    assert a.exceptAll(b).count() == 0
    bounds = {r["metric_name"]: (r["lo"], r["hi"]) for r in a.groupBy("metric_name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    for name, lo, hi in generate.METRIC_RANGES:
        assert lo <= bounds[name][0] and bounds[name][1] <= hi
