"""Storage reports, shard balance and search filters against brute force over the same files."""

from __future__ import annotations

import json
import os
import struct
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import xxhash

from shoplens.plans import cluster, sales
from shoplens.plans import search as jobs
from tests import search_semantics as ref


def _half_up(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def _readable(n: int) -> str:
    units = ["B", "KiB", "MiB", "GiB", "TiB"]
    p = 0
    while p < len(units) - 1 and n >= 1024 ** (p + 1):
        p += 1
    return f"{n / 1024 ** p:.2f} {units[p]}"


def test_column_compression_report(spark, sf_mid):
    meta = pq.ParquetFile(f"{sf_mid}/orders_flat.parquet").metadata
    want = {}
    for g in range(meta.num_row_groups):
        for c in range(meta.row_group(g).num_columns):
            col = meta.row_group(g).column(c)
            acc = want.setdefault(col.path_in_schema, [0, 0])
            acc[0] += col.total_compressed_size
            acc[1] += col.total_uncompressed_size
    got = {r["column"]: r for r in sales.column_compression_report(spark, sf_mid).collect()}
    assert set(got) == set(want)
    for name, (comp, uncomp) in want.items():
        r = got[name]
        assert (r["compressed"], r["uncompressed"]) == (comp, uncomp)
        assert r["ratio"] == _half_up(uncomp / comp, 2)
        assert (r["readable_compressed"], r["readable_uncompressed"]) == (_readable(comp), _readable(uncomp))


def test_table_size_report(spark, sf_mid):
    rows = sales.table_size_report(spark, sf_mid).collect()
    want = []
    for t in sales.SIZE_REPORT_TABLES:
        path = f"{sf_mid}/{t}.parquet"
        want.append((t, pq.ParquetFile(path).metadata.num_rows, os.path.getsize(path)))
    want.sort(key=lambda x: (-x[2], x[0]))
    assert [(r["table"], r["rows"], r["bytes"], r["readable"]) for r in rows] == \
        [(t, n, b, _readable(b)) for t, n, b in want]


def _shard(data: bytes, n: int) -> int:
    return 1 + xxhash.xxh64(data, seed=0).intdigest() % n


def test_shard_balance(spark, sf_mid):
    users = [r[0] for r in spark.read.parquet(f"{sf_mid}/clickstream.parquet").select("user_id").collect()]
    counts = {}
    for u in users:
        s = _shard(struct.pack("<q", u), 2)
        counts[s] = counts.get(s, 0) + 1
    got = {r["shard"]: (r["rows"], r["share"]) for r in cluster.shard_balance(spark, sf_mid).collect()}
    assert got == {s: (c, _half_up(c / len(users), 4)) for s, c in counts.items()}


def test_series_shard_balance(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/host_metrics.parquet").select("host", "metric_name").collect()
    counts, series = {}, {}
    for h, m in rows:
        s = _shard(h.encode() + b"\x00" + m.encode(), 2)
        counts[s] = counts.get(s, 0) + 1
        series.setdefault(s, set()).add((h, m))
    got = {r["shard"]: (r["rows"], r["series"], r["share"]) for r in cluster.series_shard_balance(spark, sf_mid).collect()}
    assert got == {s: (c, len(series[s]), _half_up(c / len(rows), 4)) for s, c in counts.items()}


def _docs(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/catalog_products.parquet").collect()]


def test_search_filters_and_facets(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        docs = _docs(spark, folder)
        hits = ref.match_all(docs, jobs.FACET_QUERY)
        by_id = {d["id"]: d for d in docs}
        kept = [d for d in (by_id[i] for i in hits) if d["in_stock"] and Decimal("20000") <= d["price"] <= Decimal("150000")
                and d["rating"] is not None and d["rating"] >= Decimal("4.00")]
        want = [(d["id"], d["price"]) for d in sorted(kept, key=lambda d: (-d["price"], d["id"]))[:20]]
        got = [(r["id"], r["price"]) for r in jobs.search_filtered(spark, folder).collect()]
        assert sorted(got, key=lambda x: (-x[1], x[0])) == want
        facets = {}
        for i in hits:
            for f in ("category", "brand"):
                facets[(f, by_id[i][f])] = facets.get((f, by_id[i][f]), 0) + 1
        assert {(r["facet"], r["value"]): r["cnt"] for r in jobs.search_facets(spark, folder).collect()} == facets
        groups = {}
        for i in hits:
            groups.setdefault(by_id[i]["category"], []).append(by_id[i]["price"])
        want_g = {c: (len(p), (sum(p) / len(p)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for c, p in groups.items()}
        got_g = {r["category"]: (r["matches"], r["mean_price"]) for r in jobs.search_group_stats(spark, folder).collect()}
        assert got_g == want_g


def test_search_json_attribute(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        docs = _docs(spark, folder)
        text, key, value = jobs.JSON_QUERY
        want = set()
        for i in ref.match_all(docs, text):
            d = next(x for x in docs if x["id"] == i)
            try:
                tags = json.loads(d["tags"])
            except (TypeError, ValueError):
                continue
            if isinstance(tags, dict) and isinstance(tags.get(key), str) and tags[key] == value:
                want.add(i)
        assert {r["id"] for r in jobs.search_json_attribute(spark, folder).collect()} == want


def test_term_vectors(spark, sf_mid):
    docs = _docs(spark, sf_mid)
    stop = set(jobs.fts.STOP_WORDS)
    want = {}
    for d in docs:
        title_len = len(ref.regex.findall(r"[\p{L}\p{N}_]+", d["title"]))
        terms = {}
        for name, text in ref.fields(d).items():
            for pos, tok in ref.tokens(text):
                if tok in stop:
                    continue
                terms.setdefault(ref.stem_token(tok), []).append(pos + (title_len if name == "description" else 0))
        want[d["id"]] = sorted((t, sorted(p)) for t, p in terms.items())
    got = {r["id"]: [(e["term"], list(e["positions"])) for e in r["terms"]] for r in jobs.term_vector(spark, sf_mid).collect()}
    assert got == want
