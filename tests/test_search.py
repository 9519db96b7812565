"""Search jobs against a plain-Python statement of the same semantics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.functions.stemmers import porter_stem, russian_stem, stem_token
from shoplens.operators import search as fts
from shoplens.plans import search as jobs
from tests import search_semantics as ref


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def corpus(request, spark):
    folder = request.getfixturevalue(request.param)
    docs = [r.asDict() for r in spark.read.parquet(f"{folder}/catalog_products.parquet").collect()]
    return folder, docs


def test_strip_html(spark, corpus):
    folder, docs = corpus
    got = {r["id"]: r["text"] for r in jobs.strip_catalog_html(spark, folder).collect()}
    assert got == {d["id"]: ref.strip(d["description"]) for d in docs}


def test_tokens_and_postings(spark, corpus):
    folder, docs = corpus
    got = {(r["term"], r["id"], r["field"]): list(r["positions"]) for r in jobs.build_search_index(spark, folder).collect()}
    assert got == ref.postings(docs)


def test_match_all_terms(spark, corpus):
    folder, docs = corpus
    got = {r["id"] for r in jobs.match_all_terms(spark, folder).collect()}
    assert got == ref.match_all(docs, jobs.MATCH_ALL_QUERY)


def test_match_in_field(spark, corpus):
    folder, docs = corpus
    got = {r["id"] for r in jobs.match_in_field(spark, folder).collect()}
    assert got == ref.match_all(docs, jobs.MATCH_FIELD_QUERY[1], jobs.MATCH_FIELD_QUERY[0])


def test_match_phrase(spark, corpus):
    folder, docs = corpus
    got = {r["id"] for r in jobs.match_phrase(spark, folder).collect()}
    assert got == ref.match_phrase(docs, jobs.PHRASE_QUERY)


def test_match_near(spark, corpus):
    folder, docs = corpus
    got = {r["id"] for r in jobs.match_near(spark, folder).collect()}
    assert got == ref.match_near(docs, *jobs.NEAR_QUERY)


def test_search_ranked(spark, corpus):
    folder, docs = corpus
    want = ref.weights(docs, jobs.RANKED_QUERY)
    best = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["id"], r["weight"]) for r in jobs.search_ranked(spark, folder).collect()]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == best


def test_keyword_stats(spark, corpus):
    folder, docs = corpus
    post = ref.postings(docs)
    got = {r["qpos"]: (r["tokenized"], r["normalized"], r["docs"], r["hits"])
           for r in jobs.keyword_stats(spark, folder).collect()}
    want = {}
    for p, t, s in ref.query(jobs.KEYWORD_TEXT):
        ids = {i for (term, i, _f) in post if term == s}
        hits = sum(len(v) for (term, _i, _f), v in post.items() if term == s)
        want[p] = (t, s, len(ids), hits)
    assert got == want


def test_json_containment(spark, corpus):
    import json
    folder, docs = corpus
    got = {r["id"] for r in jobs.json_containment_filter(spark, folder).collect()}

    def same(a, b):
        return type(a) is type(b) and a == b

    want = set()
    for d in docs:
        try:
            obj = json.loads(d["tags"])
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict) and all(k in obj and same(obj[k], v) for k, v in jobs.CONTAINMENT_FRAGMENT.items()):
            want.add(d["id"])
    assert got == want


def test_json_type_edges(spark):
    rows = [(1, '{"a": 12}'), (2, '{"a": "12"}'), (3, '{"a": null}'), (4, '{"b": 1}'), (5, 'not json'),
            (6, '[1]'), (7, '{"a": 12, "x": true}')]
    df = spark.createDataFrame(rows, "id long, tags string")

    def ids(fragment):
        return sorted(r[0] for r in df.where(fts.json_contains(F.col("tags"), fragment)).collect())
    assert ids({"a": 12}) == [1, 7]
    assert ids({"a": "12"}) == [2]
    assert ids({"a": None}) == [3]
    assert ids({}) == [1, 2, 3, 4, 7]


def test_percolate(spark, corpus):
    folder, docs = corpus
    saved = [r.asDict() for r in spark.read.parquet(f"{folder}/saved_queries.parquet").collect()]
    post = ref.postings(docs)
    want = set()
    for q in saved:
        stems = {s for text in q["terms"] for _, _, s in ref.query(text)}
        if not stems:
            continue
        for d in docs:
            if all(any(term == s and i == d["id"] and (q["field"] is None or f == q["field"])
                       for (term, i, f) in post) for s in stems):
                want.add((q["query_id"], d["id"]))
    got = {(r["query_id"], r["id"]) for r in jobs.percolate_products(spark, folder).collect()}
    assert got == want


def test_phrase_edges(spark):
    # made-up documents: phrase split across fields, reversed order, gap from a short word
    docs = spark.createDataFrame([
        (1, "noise", "cancelling headphones"), (2, "cancelling noise", None),
        (3, "noise x cancelling", "text"), (4, "Noise-Cancelling", "text")],
        "id long, title string, description string")
    corpus = fts.Corpus.of(docs)
    phrase = fts.analyse_text(spark, "noise cancelling")
    got = {r["id"] for r in fts.match_phrase(corpus.postings, phrase).collect()}
    assert got == {4}
    gap = fts.analyse_text(spark, "noise a cancelling")
    assert {r["id"] for r in fts.match_phrase(corpus.postings, gap).collect()} == {3}


def test_stemmer_pairs():
    assert stem_token("headphones") == stem_token("headphone")
    assert russian_stem("игровой") == russian_stem("игровые")
    assert porter_stem("generalizations") == "gener"
    assert stem_token("abc1") == "abc1" and stem_token("ноутбук1") == "ноутбук1"


def test_highlight(spark, corpus):
    folder, docs = corpus
    rows = jobs.highlight_hits(spark, folder).collect()
    terms = set(ref.terms_of(jobs.RANKED_QUERY))
    by_id = {d["id"]: d for d in docs}
    for r in rows:
        text = ref.strip(by_id[r["id"]]["description"]) or ""
        words = text.split(" ") if text else []
        hit = [i for i, w in enumerate(words) if any(ref.stem_token(t) in terms for _, t in ref.tokens(w))]
        spans = []
        for i in hit:
            s, e = max(0, i - 5), min(len(words) - 1, i + 5)
            if spans and s <= spans[-1][1] + 1:
                spans[-1][1] = max(spans[-1][1], e)
            else:
                spans.append([s, e])
        marked = [f"<b>{w}</b>" if i in hit else w for i, w in enumerate(words)]
        want = " ... ".join(" ".join(marked[s:e + 1]) for s, e in spans)
        assert r["snippet"] == want


SQL_CASES = [
    (jobs.json_containment_filter, jobs.JSON_CONTAINMENT_SQL),
    (jobs.catalog_csv_export, jobs.CATALOG_CSV_EXPORT_SQL),
    (jobs.delete_catalog_where, jobs.DELETE_CATALOG_WHERE_SQL),
    (jobs.apply_catalog_changes, jobs.APPLY_CATALOG_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_catalog_jobs_match_sql(spark, request, folder, job, sql):
    from tests.oracle import assert_same, duck
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_update_search_index_equals_rebuild(spark, corpus):
    from shoplens.operators import changes
    folder, _docs = corpus
    docs = spark.read.parquet(f"{folder}/catalog_products.parquet")
    chg = spark.read.parquet(f"{folder}/catalog_changes.parquet")
    rebuilt = fts.Corpus.of(changes.apply_document_changes(docs, chg)).postings
    got = jobs.update_search_index(spark, folder)
    cols = ["term", "id", "field", "tf", "positions"]
    assert {tuple(map(str, r)) for r in got.select(*cols).collect()} == \
        {tuple(map(str, r)) for r in rebuilt.select(*cols).collect()}


def test_ranking_from_a_stored_index(spark, sf_mid, tmp_path):
    from shoplens.operators import search as ops
    docs = spark.read.parquet(f"{sf_mid}/catalog_products.parquet")
    jobs.write_index(ops.Corpus.of(docs), str(tmp_path / "index"))
    stored = [(r["id"], r["weight"]) for r in jobs.ranked_from_index(spark, str(tmp_path / "index"),
                                                                     jobs.RANKED_QUERY).collect()]
    fresh = [(r["id"], r["weight"]) for r in jobs.search_ranked(spark, sf_mid).collect()]
    assert sorted(stored) == sorted(fresh)
    plan = jobs.ranked_from_index(spark, str(tmp_path / "index"), jobs.RANKED_QUERY)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "In(term," in plan or "InSet(term," in plan


def test_matching_from_a_stored_index(spark, sf_mid, tmp_path):
    from shoplens.operators import search as ops
    docs = spark.read.parquet(f"{sf_mid}/catalog_products.parquet")
    index = str(tmp_path / "index")
    jobs.write_index(ops.Corpus.of(docs), index)

    def ids(df):
        return {r["id"] for r in df.collect()}
    assert ids(jobs.matches_from_index(spark, index, jobs.MATCH_ALL_QUERY)) == ids(jobs.match_all_terms(spark, sf_mid))
    field, text = jobs.MATCH_FIELD_QUERY
    assert ids(jobs.matches_from_index(spark, index, text, field=field)) == ids(jobs.match_in_field(spark, sf_mid))
    assert ids(jobs.matches_from_index(spark, index, jobs.PHRASE_QUERY, "phrase")) == \
        ids(jobs.match_phrase(spark, sf_mid))
    text, distance = jobs.NEAR_QUERY
    assert ids(jobs.matches_from_index(spark, index, text, "near", distance=distance)) == \
        ids(jobs.match_near(spark, sf_mid))
