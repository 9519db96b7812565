"""Clickstream, sharding, event-log and telemetry jobs against SQL or brute force."""

from __future__ import annotations

import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.functions.hashing import series_shard_of, shard_of
from shoplens.operators import telemetry
from shoplens.plans import cluster
from shoplens.plans import telemetry as tele


def _shard(user_id: int, n: int) -> int:
    return 1 + xxhash.xxh64(struct.pack("<q", user_id), seed=0).intdigest() % n


def test_shard_rule_matches_seed0_xxhash(spark):
    ids = [0, 1, 2, 42, 1000, 99999, -5, 2**62, -(2**62), 1000000]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    for n in (2, 3, 7):
        got = {r[0]: r[1] for r in df.select("user_id", shard_of(F.col("user_id"), n)).collect()}
        assert got == {i: _shard(i, n) for i in ids}


def test_series_shard_rule(spark):
    rows = [("app-1", "cpu_usage"), ("ch-gateway.db.example", "memory_usage"), ("", "x")]
    df = spark.createDataFrame(rows, "host string, metric_name string")
    got = [r[0] for r in df.select(series_shard_of(F.col("host"), F.col("metric_name"), 2)).collect()]
    want = [1 + xxhash.xxh64(h.encode() + b"\x00" + m.encode(), seed=0).intdigest() % 2 for h, m in rows]
    assert got == want


def test_shard_jobs_by_brute_force(spark, sf_mid):
    clicks = spark.read.parquet(f"{sf_mid}/clickstream.parquet").select("user_id").collect()
    users = [r[0] for r in clicks]
    dist = {r["shard"]: (r["rows"], r["users"]) for r in cluster.shard_distribution(spark, sf_mid).collect()}
    want = {}
    for s in (1, 2):
        mine = [u for u in users if _shard(u, 2) == s]
        want[s] = (len(mine), len(set(mine)))
    assert dist == want
    assigned = {r[0]: r[1] for r in cluster.assign_user_shards(spark, sf_mid).collect()}
    assert assigned == {u: _shard(u, 3) for u in set(users)}
    plan = {(r["old_shard"], r["new_shard"]): r["rows"] for r in cluster.reshard_plan(spark, sf_mid).collect()}
    assert plan == dict(Counter((_shard(u, 2), _shard(u, 3)) for u in users))


def test_ingest_placement_and_rebalance(spark, sf_mid):
    placement = cluster.user_placement(spark, sf_mid).collect()
    assert all(r["shard_count"] == 1 and len(r["shards"]) == 1 for r in placement)
    total = spark.read.parquet(f"{sf_mid}/clickstream.parquet").count()
    assert sum(r["rows"] for r in placement) == total
    after = cluster.rebalance_shards(spark, sf_mid).collect()
    assert sum(r["rows"] for r in after) == total and all(r["misplaced"] == 0 for r in after)


def test_a_new_hour_adds_its_sketches(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("timestamp_seconds(id) timestamp", "'m' metric_name", "cast(id as double) value")
    broken = spark.range(5).selectExpr("timestamp_seconds(id) timestamp", "'none' metric_name", "double('NaN') value")
    out = str(tmp_path / "sketches")
    tele.store_sketches(rows.where("value < 7200").union(broken), out)
    first = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "sketches").rglob("*.parquet")}
    tele.store_sketches(rows.where("value >= 7200"), out)
    assert all((tmp_path / p).stat().st_mtime_ns == t for p, t in first.items())
    got = {r.metric_name: r for r in telemetry.summary_of_sketches(spark.read.schema(tele.SKETCHES).parquet(out)).collect()}
    assert (got["m"].samples, got["m"]["mean"]) == (20_000, 9999.5) and abs(got["m"].p99 - 19_800) < 100
    assert (got["none"].samples, got["none"]["mean"], got["none"].p99) == (5, None, None)


def test_spread_is_even(spark):
    df = spark.range(200_000)
    from shoplens.operators.sharding import spread_randomly
    counts = [r["count"] for r in spread_randomly(df, 4).groupBy("shard").count().collect()]
    assert sum(counts) == 200_000 and all(abs(c - 50_000) < 1000 for c in counts)


def test_approx_p99_within_rank_error(spark, sf_mid):
    approx = {r["metric_name"]: r["p99"] for r in tele.metric_summary_approx(spark, sf_mid).collect()}
    vals = {}
    for r in spark.read.parquet(f"{sf_mid}/host_metrics.parquet").collect():
        if r["value"] == r["value"]:
            vals.setdefault(r["metric_name"], []).append(r["value"])
    for m, v in vals.items():
        v.sort()
        lo, hi = v[int(0.98 * len(v))], v[min(len(v) - 1, len(v))]
        assert round(lo, 2) <= approx[m] <= round(hi, 2)


def test_exact_p99_by_brute_force(spark, sf_mid):
    got = {r["metric_name"]: (r["samples"], r["mean"], r["p99"])
           for r in tele.metric_summary_exact(spark, sf_mid).collect()}
    allv, vals = {}, {}
    for r in spark.read.parquet(f"{sf_mid}/host_metrics.parquet").collect():
        allv[r["metric_name"]] = allv.get(r["metric_name"], 0) + 1
        if r["value"] == r["value"]:
            vals.setdefault(r["metric_name"], []).append(r["value"])
    from decimal import ROUND_HALF_UP, Decimal

    def half_up(x):
        return float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    for m, v in vals.items():
        v.sort()
        want = (allv[m], half_up(sum(v) / len(v)), half_up(v[min(int(0.99 * len(v)), len(v) - 1)]))
        assert got[m][0] == want[0] and abs(got[m][1] - want[1]) < 0.011 and got[m][2] == want[2]


def test_counter_reset_and_single_sample(spark):
    # made-up samples: a reset inside one window and a window with one sample
    rows = [("2026-06-30 00:00:10", "h", 100.0), ("2026-06-30 00:00:30", "h", 160.0),
            ("2026-06-30 00:00:50", "h", 20.0), ("2026-06-30 00:00:50", "h", 20.0),
            ("2026-06-30 00:01:30", "h", 50.0)]
    df = spark.createDataFrame(rows, "t string, host string, value double").select(
        F.to_timestamp("t").alias("timestamp"), "host", F.lit("c").alias("metric_name"), "value")
    from shoplens.functions.timefn import epoch_seconds
    out = telemetry.counter_rate(df, "c", epoch_seconds("2026-06-30 00:00:00") * 1_000_000, 5).collect()
    assert len(out) == 1 and abs(out[0]["rate"] - (60.0 + 20.0) / 40.0) < 1e-9
