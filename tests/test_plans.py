"""Physical plans: pruning and pushdown reach the scan, co-located joins move no data, top-k stays partial."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import rollup, sales
from shoplens.plans import cluster
from shoplens.plans import search as jobs


def _plan(df) -> str:
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _final_tree(df) -> str:
    """The operator tree of the final adaptive plan (after the query ran)."""
    text = _plan(df)
    return text.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]


def test_scan_reads_only_needed_columns(spark, sf_mid):
    flat = spark.read.parquet(f"{sf_mid}/orders_flat.parquet")
    plan = _plan(sales.customer_email_summary(flat, "merrin"))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,customer_name:string,customer_email:string," \
           "line_total:decimal(12,2)>" in plan


def test_retention_filter_is_pushed_to_the_scan(spark, sf_mid):
    flat = spark.read.parquet(f"{sf_mid}/orders_flat.parquet")
    plan = _plan(rollup.apply_retention(flat, "order_date", 90, "2026-06-30"))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThan(order_date,2026-04-01)]" in plan


def test_top_k_is_a_partial_sort(spark, sf_mid):
    flat = spark.read.parquet(f"{sf_mid}/orders_flat.parquet")
    assert "TakeOrderedAndProject" in _plan(sales.top_products_by_revenue(flat, 10))


def test_colocated_join_has_no_exchange_below_it(spark, sf_mid):
    df = cluster.colocated_segment_filter(spark, sf_mid)
    df.collect()
    plan = _final_tree(df)
    below_join = plan[plan.index("SortMergeJoin"):]
    assert "Exchange" not in below_join


def test_rows_of_the_busiest_user_lie_in_several_buckets(spark, sf_mid):
    cluster.colocated_segment_filter(spark, sf_mid)
    table = next(t.name for t in spark.catalog.listTables() if t.name.startswith("colocated_clicks"))
    stored = spark.table(table)
    busiest = stored.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("slice").alias("slices")).orderBy(F.desc("n")).first()
    assert busiest.slices == cluster.USER_SLICES


def test_stemming_runs_on_distinct_words_only(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/catalog_products.parquet")
    terms = jobs._terms(spark, jobs.MATCH_ALL_QUERY)
    df = jobs.fts.match_all(jobs.fts.Corpus.of(docs).postings_for(terms), terms)
    df.collect()
    plan = _final_tree(df)
    assert "ArrowEvalPython" in plan
    for part in plan.split("ArrowEvalPython")[1:]:
        child = part.split("\n")[1]
        assert "HashAggregate" in child or "Exchange" in child or "AQEShuffleRead" in child or \
            "ShuffleQueryStage" in child, child


def test_filters_on_literals_reach_the_scan(spark, sf_mid):
    metrics = spark.read.parquet(f"{sf_mid}/host_metrics.parquet")
    plan = _plan(metrics.where(F.col("metric_name") == "memory_usage").groupBy("host").count())
    assert "EqualTo(metric_name,memory_usage)" in plan
