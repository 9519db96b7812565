"""Jobs checked end to end against plain-Python statements of their rules."""

from __future__ import annotations

import json
import struct
from collections import Counter
from decimal import Decimal, InvalidOperation

import pytest
import xxhash

from shoplens.functions.stemmers import stem_token
from shoplens.plans import cluster, search, shop, synthetic
from tests import search_semantics as ref

STATUSES = {"new", "paid", "shipped", "delivered", "cancelled"}
COLUMNS = ["order_id", "order_date", "customer_name", "customer_email", "customer_phone", "delivery_address",
           "product_names", "product_prices", "product_quantities", "total_amount", "status"]


def _price(x: str):
    try:
        d = Decimal(x)
    except InvalidOperation:
        return None
    return d if d.is_finite() and d >= 0 else None


def _quantity(x: str):
    return int(x) if x.isdigit() and int(x) > 0 else None


def _rules(row) -> list[str]:
    """The broken rules of one export row."""
    out = [f"not_null_{c}" for c in COLUMNS if row[c] is None]
    lists = [row["product_names"], row["product_prices"], row["product_quantities"]]
    split = [[e.strip(" ") for e in v.split(",")] if v is not None else None for v in lists]
    if all(s is not None for s in split):
        if len({len(s) for s in split}) > 1 or any("" in s for s in split):
            out.append("list_lengths")
    if split[1] is not None and any(_price(p) is None for p in split[1]):
        out.append("bad_price")
    if split[2] is not None and any(_quantity(q) is None for q in split[2]):
        out.append("bad_quantity")
    if row["status"] is not None and row["status"] not in STATUSES:
        out.append("bad_status")
    if not out:
        total = sum(_price(p) * _quantity(q) for p, q in zip(split[1], split[2]))
        if row["total_amount"] != total:
            out.append("total_mismatch")
    return out


@pytest.fixture(params=["sf_mid", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_order_export_violations(spark, folder):
    raw = spark.read.parquet(f"{folder}/orders_raw.parquet").collect()
    want = Counter((r["order_id"], rule) for r in raw for rule in _rules(r))
    got = Counter((r["order_id"], r["rule"]) for r in shop.order_export_violations(spark, folder).collect())
    assert got == want


def test_export_quarantine(spark, folder):
    raw = spark.read.parquet(f"{folder}/orders_raw.parquet").collect()
    want = Counter((r["order_id"], tuple(sorted(_rules(r)))) for r in raw if set(_rules(r)) - {"total_mismatch"})
    got = Counter((r["order_id"], tuple(r["failed_rules"])) for r in shop.export_quarantine(spark, folder).collect())
    assert got == want


def test_tokenize_and_stem_vocabulary(spark, folder):
    docs = [r.asDict() for r in spark.read.parquet(f"{folder}/catalog_products.parquet").collect()]
    want = Counter((d["id"], f, p, t) for d in docs for f, text in ref.fields(d).items() for p, t in ref.tokens(text))
    got = Counter(tuple(r) for r in search.tokenize_catalog(spark, folder).collect())
    assert got == want
    vocab = {r["token"]: r["stem"] for r in search.stem_vocabulary(spark, folder).collect()}
    assert vocab == {t: stem_token(t) for (_i, _f, _p, t) in want}


def test_ingest_clickstream_routes_every_row(spark, sf_mid):
    stored = cluster.ingest_clickstream(spark, sf_mid).collect()
    source = spark.read.parquet(f"{sf_mid}/clickstream.parquet").collect()
    assert Counter(tuple(r)[:-1] for r in stored) == Counter(tuple(r) for r in source)
    assert all(r["shard"] == 1 + xxhash.xxh64(struct.pack("<q", r["user_id"]), seed=0).intdigest() % 2
               for r in stored)


def test_spread_rows_randomly(spark, sf_mid):
    rows = {r["shard"]: r["rows"] for r in cluster.spread_rows_randomly(spark, sf_mid).collect()}
    assert set(rows) <= {1, 2, 3, 4}
    assert sum(rows.values()) == spark.read.parquet(f"{sf_mid}/event_log.parquet").count()


def test_search_hit_page(spark, folder):
    docs = [r.asDict() for r in spark.read.parquet(f"{folder}/catalog_products.parquet").collect()]
    want = sorted(ref.match_all(docs, search.FACET_QUERY))[:20]
    assert [r["id"] for r in search.search_hit_page(spark, folder).collect()] == want


def test_rank_term_vector(spark, folder):
    docs = [r.asDict() for r in spark.read.parquet(f"{folder}/catalog_products.parquet").collect()]
    terms = ref.terms_of(search.TERM_VECTOR_QUERY)
    stop = set(search.fts.STOP_WORDS)
    ranks = {}
    for d in docs:
        title_len = len(ref.regex.findall(r"[\p{L}\p{N}_]+", d["title"]))
        occ = []
        for name, text in ref.fields(d).items():
            for pos, tok in ref.tokens(text):
                if tok not in stop and stem_token(tok) in terms:
                    occ.append((pos + (title_len if name == "description" else 0), stem_token(tok)))
        if {t for _, t in occ} != set(terms):
            continue
        import math
        tf = sum(1 + math.log(sum(1 for _, t in occ if t == term)) for term in terms)
        gaps = [abs(a - b) for a, ta in occ for b, tb in occ if ta != tb]
        ranks[d["id"]] = tf / (min(gaps) if gaps else 1)
    want = sorted(ranks.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["id"], r["rank"]) for r in search.rank_term_vector(spark, folder).collect()]
    got = sorted(got, key=lambda kv: (-kv[1], kv[0]))
    assert [g[0] for g in got] == [w[0] for w in want]
    assert all(abs(g[1] - w[1]) < 1e-9 for g, w in zip(got, want))


def test_stream_percolate_alerts(spark, sf_mid):
    got = {(r["change_id"], r["query_id"]) for r in search.stream_percolate_alerts(spark, sf_mid).collect()}
    changes = [r.asDict() for r in spark.read.parquet(f"{sf_mid}/catalog_changes.parquet").collect()]
    saved = [r.asDict() for r in spark.read.parquet(f"{sf_mid}/saved_queries.parquet").collect()]
    docs = [dict(c, id=c["change_id"]) for c in changes if c["op"] in ("insert", "replace")]
    post = ref.postings(docs)
    want = set()
    for q in saved:
        stems = {s for text in q["terms"] for _, _, s in ref.query(text)}
        if not stems:
            continue
        for d in docs:
            if all(any(t == s and i == d["id"] and (q["field"] is None or f == q["field"]) for (t, i, f) in post)
                   for s in stems):
                want.add((d["id"], q["query_id"]))
    assert got == want


def test_generated_packed_orders_and_catalog(spark, sf_mid):
    from shoplens.operators import normalize as nf
    packed = synthetic.gen_packed_orders(spark, sf_mid)
    assert packed.count() == spark.read.parquet(f"{sf_mid}/orders_raw.parquet").count()
    assert nf.violations(packed).count() == 0
    catalog = synthetic.gen_search_catalog(spark, sf_mid).collect()
    assert len(catalog) == spark.read.parquet(f"{sf_mid}/catalog_products.parquet").count()
    assert len({r["id"] for r in catalog}) == len(catalog)
    assert all(isinstance(json.loads(r["tags"]), dict) and r["title"] for r in catalog)
