"""Sales-fact reports against SQL over the same tables, plus rollup laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import rollup
from shoplens.plans import sales as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.top_products, jobs.TOP_PRODUCTS_SQL),
    (jobs.monthly_category_sales, jobs.MONTHLY_CATEGORY_SALES_SQL),
    (jobs.monthly_region_sales, jobs.MONTHLY_REGION_SALES_SQL),
    (jobs.order_value_percentiles, jobs.ORDER_VALUE_PERCENTILES_SQL),
    (jobs.customer_email_summary, jobs.CUSTOMER_EMAIL_SUMMARY_SQL),
    (jobs.maintain_sales_rollup, jobs.SALES_ROLLUP_SQL),
    (jobs.compact_sales_rollup, jobs.SALES_ROLLUP_SQL),
    (jobs.reconcile_sales_rollup, jobs.RECONCILE_SALES_ROLLUP_SQL),
    (jobs.apply_sales_retention, jobs.SALES_RETENTION_SQL),
    (jobs.partition_expiry_report, jobs.PARTITION_EXPIRY_SQL),
    (jobs.load_sales_fact, jobs.LOAD_SALES_FACT_SQL),
    (jobs.product_sales_change, jobs.PRODUCT_SALES_CHANGE_SQL),
    (jobs.table_counts, jobs.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_job_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_sales_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_quantile_floor_rule(spark):
    # 1..100 at p95 is the 96th value under the floor rule
    df = spark.range(1, 101).select(F.col("id").cast("decimal(12,2)").alias("v"))
    from shoplens.operators.ordering import values_at_positions
    row = values_at_positions(df, "v", [], {"p95": 0.95, "p100": 1.0, "p0": 0.0}).collect()[0]
    assert (int(row["p95"]), int(row["p100"]), int(row["p0"]), row["_m"]) == (96, 100, 1, 100)


def test_quantile_groups_and_single_row(spark):
    from shoplens.operators.ordering import values_at_positions
    rows = [("a", float(i)) for i in range(10)] + [("b", 7.0)] + [("c", 1.0)] * 5 + [("c", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["_m"], r["p"]) for r in values_at_positions(df, "v", ["g"], {"p": 0.5}).collect()}
    assert got == {"a": (10, 5.0), "b": (1, 7.0), "c": (6, 1.0)}


def test_rollup_independent_of_blocks(spark, sf_mid, tmp_path):
    flat = spark.read.parquet(f"{sf_mid}/orders_flat.parquet")
    whole = {tuple(r) for r in rollup.partial_rollup(flat).collect()}
    root = str(tmp_path / "rollup")
    for block in range(5):
        part = flat.where(F.pmod(F.xxhash64("order_id", "product_id"), F.lit(5)) == block)
        rollup.append_block(part, root, block)
    rollup.append_block(flat.where(F.pmod(F.xxhash64("order_id", "product_id"), F.lit(5)) == 3), root, 3)
    assert {tuple(r) for r in rollup.read_rollup(spark, root).collect()} == whole
    compacted = str(tmp_path / "compacted")
    rollup.compact_rollup(spark, root, compacted)
    assert {tuple(r) for r in rollup.read_rollup(spark, compacted).collect()} == whole
    # a replay of an absorbed block is skipped
    assert not rollup.append_block(flat.limit(10), compacted, 3)
    assert {tuple(r) for r in rollup.read_rollup(spark, compacted).collect()} == whole


def test_retention_boundary(spark):
    df = spark.createDataFrame([("2026-04-01",), ("2026-04-02",), ("2026-03-31",)], "d string") \
        .select(F.to_date("d").alias("order_date"))
    kept = [str(r[0]) for r in rollup.apply_retention(df, "order_date", 90, "2026-06-30").collect()]
    # 2026-04-01 is exactly 90 days before 2026-06-30 and expires
    assert kept == ["2026-04-02"]


def test_sales_line_review_matches_sql(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        assert_same(jobs.sales_line_review(spark, folder), duck(folder), jobs.SALES_LINE_REVIEW_SQL)


def test_rollup_vs_raw_report(spark, sf_mid):
    rows = {r["route"]: r for r in jobs.rollup_vs_raw_report(spark, sf_mid).collect()}
    assert rows["raw_fact"]["rows_returned"] == rows["rollup"]["rows_returned"]
    assert rows["rollup"]["rows_read"] <= rows["raw_fact"]["rows_read"]


def test_percentiles_of_an_empty_fact(spark, sf_mid):
    from shoplens.operators import sales
    empty = spark.read.parquet(f"{sf_mid}/orders_flat.parquet").limit(0)
    rows = sales.order_value_percentiles(empty).collect()
    assert len(rows) == 1 and rows[0]["orders"] == 0 and rows[0]["p95"] is None and rows[0]["p99"] is None


def stored_files(root):
    return {str(p): (p.stat().st_mtime_ns, p.stat().st_size) for p in root.rglob("*.parquet")}


def test_appending_a_load_again_changes_nothing(spark, odd_dir, tmp_path):
    flat = spark.read.parquet(f"{odd_dir}/orders_flat.parquet")
    jobs.store_sales_fact(flat, str(tmp_path))
    jobs.roll_up_load(jobs.read_sales_fact(spark, str(tmp_path)), str(tmp_path / "rollup"), jobs.SALES_LOAD)
    before = stored_files(tmp_path / "fact")
    # made-up lines: one in a month of the fact, one in a new month with text that CSV must quote
    row = flat.where("order_date < '2026-03-01'").first().asDict()
    rows = [row, row | {"order_date": row["order_date"].replace(year=2027), "region": 'No"rth, \nEast', "category": ""}]
    new = spark.createDataFrame(rows, flat.schema)
    totals = lambda df: {tuple(r) for r in df.collect()}
    want = totals(rollup.partial_rollup(flat.union(new)))
    for _ in range(2):
        assert totals(jobs.append_to_fact(new, str(tmp_path), "new")) == want
        assert jobs.read_sales_fact(spark, str(tmp_path)).count() == flat.count() + 2
        after = stored_files(tmp_path / "fact")
        assert {path: after[path] for path in before} == before
    assert totals(jobs.append_to_fact(new.limit(0), str(tmp_path), "nothing")) == want


def test_a_rollup_that_disagrees_fails_the_append(spark, sf_small, tmp_path):
    flat = spark.read.parquet(f"{sf_small}/orders_flat.parquet")
    jobs.store_sales_fact(flat, str(tmp_path))  # its rollup is missing
    with pytest.raises(ValueError, match="disagrees"):
        jobs.append_to_fact(flat.limit(3), str(tmp_path), "new")


def test_only_months_of_both_ranges_are_read(spark, sf_mid):
    plan = jobs.product_sales_change(spark, sf_mid)._jdf.queryExecution().toString()
    filters = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert ">= 202602" in filters and "<= 202606" in filters
