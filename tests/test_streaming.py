"""Stream jobs equal their batch versions, also across restarts and replays."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans import sales, search
from shoplens.streaming import jobs
from tests.oracle import assert_same, duck, rows_of_spark


def _split_by(spark, src: str, col: str, out: str) -> None:
    """Write the table as one file per value of ``col``, so the stream sees several batches."""
    df = spark.read.parquet(src)
    for i, r in enumerate(sorted(x[0] for x in df.select(col).distinct().collect())):
        df.where(F.col(col) == r).coalesce(1).write.parquet(f"{out}/part{i:04d}")


def _flatten_dirs(spark, src_root: str, out: str) -> None:
    import glob
    import os
    import shutil
    os.makedirs(out, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(f"{src_root}/part*/*.parquet"))):
        shutil.copy(f, f"{out}/batch{i:04d}.parquet")


def test_stream_rollup_equals_batch_and_survives_restart(spark, sf_mid, tmp_path):
    parts = str(tmp_path / "parts")
    _split_by(spark, f"{sf_mid}/orders_flat.parquet", "region", parts)
    src = str(tmp_path / "src")
    _flatten_dirs(spark, parts, src)
    root = str(tmp_path / "rollup")
    first = jobs.stream_rollup(spark, src, root)
    assert_same(first, duck(sf_mid), sales.SALES_ROLLUP_SQL)
    again = jobs.stream_rollup(spark, src, root)  # restart on a finished stream
    assert_same(again, duck(sf_mid), sales.SALES_ROLLUP_SQL)


def test_stream_catalog_equals_batch(spark, sf_mid, tmp_path):
    parts = str(tmp_path / "parts")
    _split_by(spark, f"{sf_mid}/catalog_changes.parquet", "batch_id", parts)
    src = str(tmp_path / "src")
    _flatten_dirs(spark, parts, src)
    docs = spark.read.schema(schemas.CATALOG_PRODUCTS).parquet(f"{sf_mid}/catalog_products.parquet")
    root = str(tmp_path / "catalog")
    got = jobs.stream_catalog(spark, docs, src, root, files_per_batch=1)
    assert_same(got, duck(sf_mid), search.APPLY_CATALOG_CHANGES_SQL)
    # the postings kept by the stream equal a rebuild over the final catalogue
    from shoplens.operators import search as fts
    kept = jobs.current_postings(spark, root)
    rebuilt = fts.Corpus.of(got).postings
    cols = ["term", "id", "field", "tf", "positions"]
    assert rows_of_spark(kept.select(*cols)) == rows_of_spark(rebuilt.select(*cols))


def _batches(root) -> int:
    return len([p for p in (root / "checkpoint" / "commits").iterdir() if p.name.isdigit()])


def _changes_in_files(spark, folder: str, n: int) -> None:
    """Made-up changes: one document inserted by every file."""
    columns = ["cast(id + 1 as long) change_id", "cast(id + 1 as int) batch_id", "timestamp'2026-01-01' changed_at", "'insert' op", "id",
               "concat('Router ', id) title", "'quiet' description", "'routers' category", "null brand", "1 price", "null rating",
               "0 reviews_count", "true in_stock", "'{}' tags", "timestamp'2026-01-01' created_at"]
    rows = spark.range(0, n, 1, n).selectExpr(*columns)
    types = {f.name: f.dataType for f in schemas.CATALOG_CHANGES}
    rows.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()]).write.parquet(folder)


def test_backlog_of_catalog_changes_is_one_batch(spark, tmp_path):
    _changes_in_files(spark, str(tmp_path / "src"), 6)
    docs = spark.createDataFrame([], schemas.CATALOG_PRODUCTS)
    got = jobs.stream_catalog(spark, docs, str(tmp_path / "src"), str(tmp_path / "out"))
    assert {r.id for r in got.collect()} == set(range(6)) and _batches(tmp_path / "out") == 1


def test_backlog_of_alerts_is_one_batch(spark, tmp_path):
    _changes_in_files(spark, str(tmp_path / "src"), 6)
    saved = spark.createDataFrame([(1, None, ["routers"], 5, "email")], schemas.SAVED_QUERIES)
    got = jobs.stream_alerts(spark, saved, str(tmp_path / "src"), str(tmp_path / "out"))
    assert {(r.change_id, r.id, r.user_id) for r in got.collect()} == {(i + 1, i, 5) for i in range(6)}
    assert _batches(tmp_path / "out") == 1


def test_catalog_state_ignores_older_replays(spark, sf_mid):
    docs = spark.read.schema(schemas.CATALOG_PRODUCTS).parquet(f"{sf_mid}/catalog_products.parquet")
    chg = spark.read.schema(schemas.CATALOG_CHANGES).parquet(f"{sf_mid}/catalog_changes.parquet")
    state, _ = jobs.apply_to_state(jobs.initial_state(docs), chg)
    twice, applied = jobs.apply_to_state(state, chg)
    assert applied.count() == 0
    assert rows_of_spark(twice) == rows_of_spark(state)


def test_stream_alerts_equal_batch_percolation(spark, sf_mid, tmp_path):
    saved = spark.read.schema(schemas.SAVED_QUERIES).parquet(f"{sf_mid}/saved_queries.parquet")
    chg = spark.read.schema(schemas.CATALOG_CHANGES).parquet(f"{sf_mid}/catalog_changes.parquet")
    root = str(tmp_path / "alerts")
    got = jobs.stream_alerts(spark, saved, f"{sf_mid}/catalog_changes.parquet", root)
    docs = chg.where(F.col("op").isin("insert", "replace"))
    from shoplens.operators import search as fts
    keyed = docs.select(F.col("change_id").alias("id"), "title", "description")
    want = fts.saved_query_matches(fts.Corpus.of(keyed).postings, saved).withColumnRenamed("id", "change_id")
    assert {(r[0], r[1]) for r in got.select("change_id", "query_id").collect()} == \
        {(r[0], r[1]) for r in want.select("change_id", "query_id").collect()}
    again = jobs.stream_alerts(spark, saved, f"{sf_mid}/catalog_changes.parquet", root)
    assert again.count() == got.count()


def _files(spark, src: str, col: str, tmp_path, name: str) -> str:
    parts = str(tmp_path / f"{name}-parts")
    _split_by(spark, src, col, parts)
    out = str(tmp_path / f"{name}-src")
    _flatten_dirs(spark, parts, out)
    return out


def test_only_touched_buckets_are_written(spark, tmp_path):
    from shoplens.sources import buckets
    path, schema = str(tmp_path / "t"), "id long, v string"
    buckets.write_buckets(spark.range(1000).selectExpr("id", "'old' v"), path, 64)
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "t").rglob("*.parquet")}
    before, ids = files(), spark.createDataFrame([(1,), (2,)], "id long")
    touched = buckets.touched_buckets(ids, 64)
    for _ in range(2):  # also when the write is repeated
        kept = buckets.read_buckets(spark, path, schema, touched).where("id > 2")
        buckets.write_buckets(kept.union(ids.selectExpr("id", "'new' v")), path, 64, touched)
        assert {r.id: r.v for r in buckets.read_buckets(spark, path, schema).collect()} == {
            i: "new" if i in (1, 2) else "old" for i in range(1000)}
    assert len(before.keys() - files().keys()) == len(touched) <= 2
    every = list(range(64))
    buckets.write_buckets(buckets.read_buckets(spark, path, schema, every).where("false"), path, 64, every)
    assert buckets.read_buckets(spark, path, schema).count() == 0
