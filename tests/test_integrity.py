"""Key and row checks on made-up tables whose keys are broken."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import integrity


def found(df):
    return {tuple(r) for r in df.collect()}


def test_broken_keys_are_reported(spark):
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "d")], "id int, name string")
    assert found(integrity.check_unique(parents, ["id"], "parents", "pk")) == {
        ("parents", "pk", "2", 2), ("parents", "pk", "<null>", 2), ("parents", "pk_not_null", "<null>", 2)}
    assert found(integrity.check_unique(parents, ["id", "name"], "parents", "pair")) == {
        ("parents", "pair", "2|b", 2), ("parents", "pair_not_null", "<null>|c", 1), ("parents", "pair_not_null", "<null>|d", 1)}
    children = spark.createDataFrame([(1, 5), (3, 0), (3, -1), (None, None)], "parent int, n int")
    assert found(integrity.check_foreign_key(children, parents, {"parent": "id"}, "children", "fk")) == {("children", "fk", "3", 2)}
    assert found(integrity.check_rows(children, {"positive": F.col("n") <= 0}, ["parent", "n"], "children")) == {
        ("children", "positive", "3|0", 1), ("children", "positive", "3|-1", 1)}
