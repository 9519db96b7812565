"""Rejected input, batch counts, blocked deletes and tables that are stored once."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from tests.oracle import assert_same, duck
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import changes
from shoplens.plans import cluster, sales, shop
from shoplens.sources.bulk import read_bulk_commands
from shoplens.sources.prepared import built_once
from shoplens.streaming.ingest import file_stream


def test_stream_with_other_columns_fails(spark, tmp_path):
    spark.range(3).withColumn("other", F.lit("x")).write.parquet(str(tmp_path / "in"))
    with pytest.raises(ValueError, match="differ from declared"):
        file_stream(spark, str(tmp_path / "in"), schemas.EVENT_LOG)


@pytest.mark.parametrize("title, good", [("Lamp", True), (None, True), (5, False), ({"a": 1}, False)])
def test_bulk_text_must_be_text(spark, tmp_path, title, good):
    # commands made up for the test
    path = tmp_path / "commands.json"
    path.write_text(json.dumps({"insert": {"index": "products", "id": 1, "doc": {"title": title}}}) + "\n")
    docs = read_bulk_commands(spark, str(path))
    if good:
        assert docs.first().title == title
    else:
        with pytest.raises(Exception, match="title must be text"):
            docs.collect()


def test_changes_of_missing_ids_follow_earlier_changes(spark):
    docs = spark.createDataFrame([(1,)], "id long")
    chg = spark.createDataFrame([(1, "delete", 1), (2, "delete", 1), (3, "insert", 2), (4, "replace", 2), (5, "replace", 3),
                                 (6, "delete", 3)], "change_id long, op string, id long")
    assert sorted(r.change_id for r in changes.changes_of_missing(docs, chg).collect()) == [2, 5]


def test_delete_is_blocked_by_other_tables(spark, sf_small, tmp_path):
    tables = shop._shop(spark, sf_small)
    invoices = tables.orders.where("status = 'cancelled'").select("order_id")
    assert not invoices.isEmpty()
    with pytest.raises(RuntimeError, match="invoices"):
        shop.delete_cancelled(tables, str(tmp_path / "out"), {"invoices": invoices})
    assert not os.path.exists(tmp_path / "out")


def test_stored_tables_are_rebuilt_when_files_change(spark, tmp_path):
    path, built = str(tmp_path / "in"), []
    spark.range(2).write.parquet(path)
    for _ in range(2):
        built_once(spark, "test", path, built.append)
        built_once(spark, "test", path, built.append)
        spark.range(2).write.mode("append").parquet(path)
    assert Counter(built).total() == 2


@pytest.mark.parametrize("job, sql", [(cluster.checkout_funnel, cluster.CHECKOUT_FUNNEL_SQL),
                                      (sales.customer_cohorts, sales.CUSTOMER_COHORTS_SQL),
                                      (shop.products_bought_together, shop.PRODUCTS_BOUGHT_TOGETHER_SQL)])
def test_reports_match_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("doc", ['"tags": 5', '"tags": ["a"]', '"price": 12.345', '"title": 7', '"rating": 4.123'])
def test_a_value_of_the_wrong_type_fails_the_bulk_load(spark, tmp_path, doc):
    from shoplens.sources.bulk import load_bulk
    # made-up commands: a good line and one with a value that its column cannot hold
    (tmp_path / "commands.json").write_text(
        '{"insert": {"index": "p", "id": 1, "doc": {"title": "a", "price": 10.5, "tags": {"b": [1, null]}}}}\n')
    row = load_bulk(spark, str(tmp_path / "commands.json"), str(tmp_path / "good")).first()
    assert (row.title, str(row.price), row.tags) == ("a", "10.50", '{"b":[1,null]}')
    (tmp_path / "commands.json").write_text(f'{{"insert": {{"index": "p", "id": 2, "doc": {{{doc}}}}}}}\n')
    with pytest.raises(Exception):
        load_bulk(spark, str(tmp_path / "commands.json"), str(tmp_path / "bad")).collect()
