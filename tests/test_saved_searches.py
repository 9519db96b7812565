"""Answers to all saved searches, word completions and the sweeps over word positions, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shoplens.operators import search as fts
from shoplens.plans import search as jobs
from tests import search_semantics as ref


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def catalog(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, [r.asDict() for r in spark.read.parquet(f"{folder}/catalog_products.parquet").collect()]


def test_saved_search_results(spark, catalog):
    folder, docs = catalog
    index = ref.Index(docs)
    want = set()
    for q in spark.read.parquet(f"{folder}/saved_queries.parquet").collect():
        terms = list(dict.fromkeys(s for text in q.terms or [] if text for _, _, s in ref.query(text)))
        found = index.weights(terms, q.field)
        best = sorted(found.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(q.query_id, n + 1, i, w, q.user_id, q.channel) for n, (i, w) in enumerate(best)}
    got = jobs.saved_search_results(spark, folder)
    assert want and {tuple(r) for r in got.collect()} == want
    assert "WindowGroupLimit" in got._jdf.queryExecution().executedPlan().toString()


def _shuffled_rows(df):
    """Rows that all shuffles of a query wrote."""
    df.collect()
    todo, total = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            todo.append(node.plan())
        else:
            todo += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange":
                total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.fixture(scope="module")
def popular(spark):
    """Made-up postings of 1,500 documents that all hold the one word that 150 users search for."""
    postings = spark.range(1500).selectExpr("'router' term", "id", "'title' field", "1 tf", "array(1) positions")
    saved = spark.range(150).selectExpr("id query_id", "'title' field", "array('Router', ' router') terms", "id + 7 user_id", "'email' channel")
    return postings, saved


def test_best_documents_are_found_without_shuffling_matches(spark, popular):
    postings, saved = popular
    statistics = spark.createDataFrame([("router", 1500)], "term string, docs long")
    corpus = spark.createDataFrame([(1500, 1.0)], "documents long, mean_length double")
    best = fts.best_for_saved_queries(postings, saved, statistics, corpus, 10)
    assert _shuffled_rows(best) < 1500 * 150 / 4
    assert {(r.query_id, r.position, r.id) for r in best.collect()} == {(q, i + 1, i) for q in range(150) for i in range(10)}


def test_saved_queries_are_matched_without_shuffling_matches(popular):
    postings, saved = popular
    found = fts.saved_query_matches(postings, saved)
    assert _shuffled_rows(found) < 1500 * 150 / 4
    assert found.where("user_id = query_id + 7 and channel = 'email'").distinct().count() == 1500 * 150


def test_parts_of_documents_and_searches_lose_no_match(popular, monkeypatch):
    monkeypatch.setattr(fts, "BLOCK_POSTINGS", 70)
    monkeypatch.setattr(fts, "SHARE_SEARCHES", 40)
    postings, saved = popular
    assert fts.saved_query_matches(postings, saved).distinct().count() == 1500 * 150


def test_completions(spark, catalog):
    folder, docs = catalog
    counts = Counter(t for d in docs for t in {t for text in ref.fields(d).values() for _, t in ref.tokens(text)})
    by_prefix = defaultdict(list)
    for token, n in counts.items():
        for end in range(2, len(token) + 1):
            by_prefix[token[:end]].append((-n, token))
    want = {(p, i + 1, t, -n) for p, found in by_prefix.items() for i, (n, t) in enumerate(sorted(found)[:10])}
    assert {tuple(r) for r in jobs.build_autocomplete(spark, folder).collect()} == want


def test_one_prefix_is_looked_up(spark, tmp_path):
    # made-up words; a short beginning that all share, and one of another alphabet
    rows = [(i, f"ab{i % 13:02}") for i in range(40)] + [(1, "ёж"), (2, "ёж"), (2, "ёжик"), (3, "x")]
    jobs.write_clustered(fts.completions(spark.createDataFrame(rows, "id long, token string")), str(tmp_path / "c"), None, ["prefix", "position"])
    found = jobs.complete_word(spark, str(tmp_path / "c"), "AB")
    assert [(r.position, r.token, r.docs) for r in found.collect()] == [
        (n + 1, f"ab{k:02}", 4 if k == 0 else 3) for n, k in enumerate(range(10))]
    assert [r.token for r in jobs.complete_word(spark, str(tmp_path / "c"), "Ёж").collect()] == ["ёж", "ёжик"]
    assert "EqualTo(prefix,ab)" in found._jdf.queryExecution().executedPlan().toString()
    assert fts.completions(spark.createDataFrame([], "id long, token string")).count() == 0


def test_close_words_of_long_fields_equal_all_pairs(spark):
    rng = random.Random(4)
    rows, want = [], {d: set() for d in range(6)}
    for i in range(300):
        places = {t: sorted(rng.sample(range(1, 60), rng.randint(1, 4))) for t in "abc"[:rng.choice([2, 3, 3])]}
        rows += [(t, i, "title", len(p), p) for t, p in places.items()]
        for d in want:
            if len(places) == 3 and any(all(any(a <= p < a + d + 2 for p in places[t]) for t in "abc") for p in places.values() for a in p):
                want[d].add(i)
    long = [list(range(k, 30_000, 7)) for k in (1, 2, 3)]
    rows += [(t, 999, "description", len(p), p) for t, p in zip("abc", long)]
    postings = spark.createDataFrame(rows, "term string, id long, field string, tf int, positions array<int>").cache()
    for d, ids in want.items():
        assert {r.id for r in fts.match_near(postings, ["a", "b", "c"], d).collect()} == ids | ({999} if d >= 1 else set()), d
