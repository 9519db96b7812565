"""Visits, campaigns, search demand, linked accounts, outages and document history against SQL and brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import search as fts
from shoplens.operators import visits
from shoplens.operators.accounts import connected, linked_accounts
from shoplens.operators.history import document_history
from shoplens.operators.outages import count_below, outages, with_others_silent
from shoplens.plans import cluster, search, shop, telemetry
from tests import search_semantics as ref
from tests.oracle import assert_same, duck, rows_of_spark

START = dt.datetime(2026, 3, 1, 23, 50)


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job, sql", [
    (cluster.build_visits, cluster.BUILD_VISITS_SQL),
    (cluster.campaign_checkouts, cluster.CAMPAIGN_CHECKOUTS_SQL),
    (search.catalog_history, search.CATALOG_HISTORY_SQL),
    (telemetry.host_outages, telemetry.HOST_OUTAGES_SQL),
])
def test_equals_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def click(user, seconds, kind="page_view", url="/"):
    at = START + dt.timedelta(seconds=seconds)
    return at.date(), at, user, "", kind, url, 1


def clicks(spark, *rows):
    return spark.createDataFrame([click(*r) for r in rows], schemas.CLICKSTREAM)


def test_visits_end_after_a_pause(spark):
    rows = [(1, 0, "page_view", "/b"), (1, 0, "page_view", "/a"), (1, 1800, "CHECKOUT", "/c"), (1, 1800, "CHECKOUT", "/c"),
            (1, 3601, "logout", "/a"), (2, 1799)]
    got = {(r.user_id, r.started_at): (r.ended_at, r.clicks, r.pages, r.entry_page, r.exit_page, r.checked_out)
           for r in visits.visits(clicks(spark, *rows)).collect()}
    at = lambda s: START + dt.timedelta(seconds=s)
    assert got == {(1, at(0)): (at(1800), 3, 3, "/a", "/c", True), (1, at(3601)): (at(3601), 1, 1, "/a", "/a", False),
                   (2, at(1799)): (at(1799), 1, 1, "/", "/", False)}
    assert visits.visits(clicks(spark, *rows).limit(0)).count() == 0


def test_checkouts_are_credited_to_the_latest_campaign(spark):
    rows = [(1, 0, "page_view", "/?UTM_Campaign=Old&utm_campaign=x"), (1, 90_000, "checkout", "/"), (1, 90_001, "page_view", "/?utm_campaign="),
            (1, 90_002, "checkout", "/?a=1&utm_campaign=new#top"), (1, 90_002, "page_view", "/?utm_campaign=zzz"),
            (2, 5, "checkout", "/"), (2, 6, "page_view", "/?utm_campaign=old")]
    assert {tuple(r) for r in visits.campaign_checkouts(clicks(spark, *rows)).collect()} == {
        ("old", 2, 2, 1, 1), ("new", 1, 1, 1, 1), ("zzz", 1, 1, 0, 0), (None, 0, 0, 1, 1)}


def test_search_texts_are_decoded(spark):
    texts = ["red+shoes%2B", "%D1%91%D0%B6", "100%", "%zz%41", "%D1%91%FF%d1", "%ED%A0%80", "%F0%9F%98%80", "", "%C0%80x"]
    want = []
    for text in texts:
        plain, at = "", 0
        text = text.replace("+", " ")
        while at < len(text):  # the shortest run of escapes that is a character, else the text as written
            for n in (1, 2, 3, 4):
                run = text[at:at + 3 * n]
                try:
                    char = unquote_to_bytes(run).decode()
                except UnicodeDecodeError:
                    continue
                if len(run) == 3 * n and len(char) == 1 and run[0] == "%":
                    plain, at = plain + char, at + 3 * n
                    break
            else:
                plain, at = plain + text[at], at + 1
    # the loop above appended to ``plain`` for each text; collect results one by one
        want.append(plain)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.d for r in rows.select("i", fts.decode_url_text(F.col("t")).alias("d")).orderBy("i").collect()] == want


def test_a_view_follows_a_search_within_half_an_hour(spark):
    rows = [(1, 0, "search", "/s?q=a"), (1, 1800, "product_view"), (2, 0, "search", "/s?q=a"), (2, 1801, "product_view"),
            (3, 9, "Search", "/s?Q=a"), (3, 8, "product_view"), (4, 700, "search", "/s?q=a"), (4, 700, "product_view"), (4, 700, "search", "/s?q=a")]
    assert {r.user_id: (r.text, r.searches, r.followed) for r in visits.searches(clicks(spark, *rows)).collect()} == {
        1: ("a", 1, 1), 2: ("a", 1, 0), 3: ("a", 1, 0), 4: ("a", 1, 1)}


def test_search_demand_report(spark, folder):
    index = ref.Index([r.asDict() for r in spark.read.parquet(f"{folder}/catalog_products.parquet").collect()])
    found, views = set(spark.read.parquet(f"{folder}/clickstream.parquet").collect()), defaultdict(list)
    for r in found:
        if r.event_type.lower() == "product_view":
            views[r.user_id].append(r.event_time)
    counts, users, followed = Counter(), defaultdict(set), Counter()
    text = {r.page_url: r.t for r in spark.createDataFrame([(r.page_url,) for r in found if r.event_type.lower() == "search"], "page_url string")
            .select("page_url", fts.decode_url_text(visits.url_parameter("page_url", "q")).alias("t")).collect()}
    for r in found:
        if r.event_type.lower() == "search":
            query = " ".join(t for _, t in ref.tokens(text[r.page_url]))
            counts[query] += 1
            users[query].add(r.user_id)
            followed[query] += any(r.event_time <= v <= r.event_time + dt.timedelta(minutes=30) for v in views[r.user_id])
    want = {(q, n, len(users[q]), followed[q], len(index.weights(list(dict.fromkeys(s for _, _, s in ref.query(q))), None)) if q else 0)
            for q, n in counts.items()}
    assert want and {tuple(r) for r in search.search_demand_report(spark, folder).collect()} == want


def test_linked_accounts(spark, folder):
    orders = spark.read.parquet(f"{folder}/orders_raw.parquet").select("customer_email", "customer_phone", "order_id").collect()
    holders, own = defaultdict(set), defaultdict(set)
    for email, phone, order in orders:
        if email is not None:
            own[email].add(order)
            holders["e" + email.strip().lower()].add(email)
            digits = "".join(c for c in phone or "" if c in "0123456789")
            if digits:
                holders["p" + digits].add(email)
    group = {e: {e} for e in own}
    for emails in holders.values():
        joined = set().union(*(group[e] for e in emails))
        for e in joined:
            group[e] = joined
    want = {(e, min(group[e], key=str.encode), len(group[e]), len(own[e] - {None})) for e in own}
    assert want and {tuple(r) for r in shop.link_customer_accounts(spark, folder).collect()} == want
    assert linked_accounts(spark.createDataFrame([], schemas.ORDERS_RAW)).count() == 0


def test_a_long_chain_of_accounts_is_one_group(spark):
    chain = [(f"{(i * 37) % 101:03}", f"k{k}") for i in range(101) for k in (i, i + 1)]
    got = connected(spark.createDataFrame([*chain, ("zz", "alone")], "node string, key string")).collect()
    assert {r.group for r in got if r.node != "zz"} == {"000"} and len(got) == 102


def test_numbers_below_a_limit():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 8, 300):
        values = rng.integers(0, n, n) if n else np.empty(0, np.int64)
        first, limit = rng.integers(0, n + 1, 50), rng.integers(0, n + 1, 50)
        assert count_below(values, first, limit).tolist() == [int((values[:f] < x).sum()) for f, x in zip(first, limit)]


def test_outages_over_days(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    times = {"a": [0, 5, 4000], "b": [0, 100, 1600, 1605, 1700, 4000], "c": [2, 3], "late": [3996, 4000], "on": range(0, 4001, 5)}
    rows = [(at(m), host, "cpu_usage", float("nan")) for host, minutes in times.items() for m in minutes]
    samples = spark.createDataFrame(rows + rows[:3], schemas.HOST_METRICS)
    got = {(r.host, r.last_seen): (r.back_at, r.others_silent) for r in with_others_silent(outages(samples)).collect()}
    assert got == {("a", at(5)): (at(4000), 2), ("b", at(0)): (at(100), 2), ("b", at(100)): (at(1600), 2),
                   ("b", at(1605)): (at(1700), 2), ("b", at(1700)): (at(4000), 2), ("c", at(3)): (None, 2)}


def test_history_in_parts_equals_history_at_once(spark, folder):
    docs, changes = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("catalog_products", "catalog_changes"))
    changes = changes.withColumn("id", F.col("id") % 5)  # few documents, each changed very often
    few = docs.where("id < 3")
    parts, whole = (rows_of_spark(document_history(few, changes, n)) for n in (7, 10 ** 9))
    assert parts == whole and sum(whole.values()) > 10
    current = document_history(docs, spark.read.parquet(f"{folder}/catalog_changes.parquet")).where("valid_to is null").select(docs.columns)
    assert rows_of_spark(current) == rows_of_spark(search.apply_catalog_changes(spark, folder))
