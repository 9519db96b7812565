"""Clickstream jobs: profiles, top lists, segment joins, sharded storage and resharding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.functions.hashing import series_shard_of, shard_of
from shoplens.functions.timefn import utc_date, year_month
from shoplens.operators import clickstream as cs
from shoplens.operators import sharding, visits
from shoplens.session import shuffle_partitions, work_path
from shoplens.streaming.ingest import file_stream, run_to_sink
from shoplens.tables import read_output, read_table, table_path, with_fields

CLICK_COLUMNS = schemas.CLICKSTREAM.fieldNames()
SHARDED_CLICKS = with_fields(schemas.CLICKSTREAM, ("shard", T.IntegerType()))

CLICKSTREAM_LOAD_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT user_id) AS users,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM clickstream
"""

TOP_USERS_SQL = """
SELECT user_id, count(*) AS events FROM clickstream
GROUP BY user_id ORDER BY events DESC, user_id LIMIT 10
"""

TOP_PAGES_SQL = """
SELECT page_url, count(*) AS visits FROM clickstream
GROUP BY page_url ORDER BY visits DESC, page_url LIMIT 10
"""

SEGMENT_ACTIVITY_SQL = """
SELECT u.segment, c.event_type, count(*) AS events, count(DISTINCT c.user_id) AS users
FROM clickstream c JOIN user_segments u USING (user_id)
GROUP BY 1, 2
"""

SEGMENT_EVENT_COUNT_SQL = """
SELECT event_type, count(*) AS events FROM clickstream
WHERE user_id IN (SELECT user_id FROM user_segments WHERE segment = 'vip')
GROUP BY 1
"""

EVENTS_OF_TOP_USERS_SQL = """
WITH top AS (SELECT user_id FROM clickstream GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10)
SELECT user_id, event_type, count(*) AS events FROM clickstream
WHERE user_id IN (SELECT user_id FROM top)
GROUP BY 1, 2
"""

CHECKOUT_FUNNEL_SQL = """
WITH e AS (SELECT user_id, event_time, lower(event_type) AS step FROM clickstream WHERE user_id IS NOT NULL),
v AS (SELECT user_id, min(event_time) AS t FROM e WHERE step = 'product_view' GROUP BY 1),
a AS (SELECT e.user_id, min(e.event_time) AS t FROM e JOIN v ON e.user_id = v.user_id
      WHERE step = 'add_to_cart' AND e.event_time >= v.t GROUP BY 1),
c AS (SELECT DISTINCT e.user_id FROM e JOIN a ON e.user_id = a.user_id WHERE step = 'checkout' AND e.event_time >= a.t)
SELECT s.segment, count(*) AS users, count(v.user_id) AS viewed, count(a.user_id) AS added, count(c.user_id) AS checked_out
FROM (SELECT DISTINCT user_id FROM e) u
LEFT JOIN (SELECT DISTINCT user_id, segment FROM user_segments) s ON s.user_id = u.user_id
LEFT JOIN v ON v.user_id = u.user_id LEFT JOIN a ON a.user_id = u.user_id LEFT JOIN c ON c.user_id = u.user_id
GROUP BY 1
"""

BUILD_VISITS_SQL = """
WITH c AS (SELECT DISTINCT * FROM clickstream),
gaps AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before FROM c),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR event_time > before + INTERVAL 30 MINUTE)
         OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit FROM gaps)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS clicks,
       count(DISTINCT page_url) AS pages, arg_min(page_url, (event_time, page_url)) AS entry_page,
       arg_min(page_url, (-epoch_us(event_time), page_url)) AS exit_page,
       bool_or(lower(event_type) = 'checkout') AS checked_out
FROM numbered GROUP BY user_id, visit
"""

CAMPAIGN_CHECKOUTS_SQL = """
WITH c AS (
  SELECT *, nullif(lower(regexp_extract(page_url, '[?&]utm_campaign=([^?&#]*)', 1, 'i')), '') AS campaign
  FROM (SELECT DISTINCT * FROM clickstream)),
told AS (SELECT user_id, event_time, min(campaign) AS campaign FROM c WHERE campaign IS NOT NULL GROUP BY 1, 2),
credited AS (
  SELECT told.campaign, c.user_id FROM c ASOF LEFT JOIN told
  ON c.user_id = told.user_id AND c.event_time >= told.event_time WHERE lower(c.event_type) = 'checkout'),
both_kinds AS (
  SELECT campaign, user_id, 1 AS click FROM c WHERE campaign IS NOT NULL
  UNION ALL SELECT campaign, user_id, 0 FROM credited)
SELECT campaign, count(*) FILTER (click = 1) AS clicks, count(DISTINCT user_id) FILTER (click = 1) AS users,
       count(*) FILTER (click = 0) AS checkouts, count(DISTINCT user_id) FILTER (click = 0) AS buyers
FROM both_kinds GROUP BY 1
"""


USER_SLICES = 8  # buckets over which the clicks of one user can spread


def _clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "clickstream")


def clickstream_load_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, exact distinct users, first and last event time of the clickstream."""
    return cs.load_profile(_clicks(spark, sf_dir), "user_id", "event_time")


def top_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most active users."""
    return cs.top_users(_clicks(spark, sf_dir), 10)


def top_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most visited URLs."""
    return cs.top_pages(_clicks(spark, sf_dir), 10)


def segment_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events and distinct users per segment and event type."""
    return cs.segment_activity(_clicks(spark, sf_dir), read_table(spark, sf_dir, "user_segments"))


def segment_event_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clicks per event type of vip users, as a semi join."""
    return cs.segment_event_count(_clicks(spark, sf_dir), read_table(spark, sf_dir, "user_segments"), "vip")


def events_of_top_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event-type breakdown of the ten most active users."""
    return cs.events_of_top_users(_clicks(spark, sf_dir), 10)


def checkout_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users per segment who viewed a product, then added one to the cart, then checked out."""
    return cs.checkout_funnel(_clicks(spark, sf_dir), read_table(spark, sf_dir, "user_segments"))


def build_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: the clickstream cut into visits, stored by the month in which they began."""
    out = work_path(spark, "visits")
    found = visits.visits(_clicks(spark, sf_dir))
    by_month = found.withColumn("ym", year_month(utc_date(F.col("started_at"))))
    by_month.hint("rebalance", "ym").write.partitionBy("ym").parquet(out)
    return spark.read.schema(by_month.schema).parquet(out).select(found.columns)


def campaign_checkouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clicks and credited checkouts of every marketing campaign."""
    return visits.campaign_checkouts(_clicks(spark, sf_dir))


def assign_user_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every distinct user for three shards."""
    users = _clicks(spark, sf_dir).select("user_id").distinct()
    return users.withColumn("shard", shard_of(F.col("user_id"), 3))


def shard_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and distinct users per shard with two shards."""
    return sharding.shard_distribution(sharding.assign_shard(_clicks(spark, sf_dir), "user_id", 2), "user_id")


def shard_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of clickstream rows per shard with two shards."""
    per = sharding.assign_shard(_clicks(spark, sf_dir), "user_id", 2).groupBy("shard").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    return sharding.with_share(per)


def series_shard_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of telemetry rows and series per shard, series routed by host and metric name."""
    metrics = read_table(spark, sf_dir, "host_metrics")
    routed = metrics.withColumn("shard", series_shard_of(F.col("host"), F.col("metric_name"), 2))
    per = routed.groupBy("shard").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                      F.countDistinct("host", "metric_name").cast("long").alias("series"))
    return sharding.with_share(per)


def reshard_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which users and rows move when the shard count grows from two to three."""
    return sharding.reshard_plan(_clicks(spark, sf_dir), "user_id", 2, 3)


def spread_rows_randomly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event-log rows spread over four shards at random."""
    spread = sharding.spread_randomly(read_table(spark, sf_dir, "event_log"), 4)
    return spread.groupBy("shard").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def ingest_clickstream_to(spark: SparkSession, source: str, out: str, checkpoint: str, n: int = 2) -> DataFrame:
    """Stream clickstream files into ``out``, one folder per shard; returns the stored rows."""
    stream = file_stream(spark, source, schemas.CLICKSTREAM)
    routed = stream.withColumn("shard", shard_of(F.col("user_id"), n))
    run_to_sink(routed, out, checkpoint, ["shard"])
    return read_output(spark, out, SHARDED_CLICKS).select(*CLICK_COLUMNS, F.col("shard").cast("int"))


def ingest_clickstream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole ingest job: the clickstream files streamed into a table sharded by user (two shards)."""
    root = work_path(spark, "clickstream-sharded")
    return ingest_clickstream_to(spark, table_path(sf_dir, "clickstream"), f"{root}/table",
                                 f"{root}/checkpoint")


def user_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user of the sharded clickstream: shards holding its rows, their number and its rows."""
    stored = ingest_clickstream(spark, sf_dir)
    return sharding.key_placement(stored, "user_id")


def rebalance_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grow the sharded clickstream from two to three shards, verify counts and checksum, report per shard."""
    stored = ingest_clickstream(spark, sf_dir)
    out = work_path(spark, "clickstream-rebalanced")
    # The hint gathers each shard into files of an even size and splits whatever is too large for one task.
    nxt = sharding.rebalance(stored, "user_id", 3).hint("rebalance", "shard")
    nxt.write.mode("overwrite").partitionBy("shard").parquet(out)
    moved = read_output(spark, out, SHARDED_CLICKS).select(*CLICK_COLUMNS, F.col("shard").cast("int"))
    before = sharding.table_fingerprint(stored, CLICK_COLUMNS).collect()[0]
    after = sharding.table_fingerprint(moved, CLICK_COLUMNS).collect()[0]
    if (before["rows"], before["checksum"]) != (after["rows"], after["checksum"]):
        raise RuntimeError(f"rebalance changed the table: {before} -> {after}")
    return sharding.placement_check(moved, "user_id", 3)


def colocated_segment_filter(spark: SparkSession, sf_dir: str, buckets: int | None = None) -> DataFrame:
    """The vip semi join run shard by shard on tables stored sharded and bucketed by user.

    Both tables are written split into two shard folders by the shard rule and,
    inside, bucketed alike, which lets Spark join bucket with bucket without
    moving either table.  Besides the user, a slice decides the bucket: clicks are
    dealt out over the slices and every dictionary row is stored once in each, so
    the rows of a very active user lie in several buckets.
    """
    n_buckets = buckets or shuffle_partitions(spark)
    root = work_path(spark, "colocated")
    tag = root.rsplit("-", 1)[-1]
    clicks = _clicks(spark, sf_dir)
    dealt = {"clicks": clicks.withColumn("slice", F.pmod(F.xxhash64(*clicks.columns), F.lit(USER_SLICES)).cast("int")),
             "users": read_table(spark, sf_dir, "user_segments").withColumn(
                 "slice", F.explode(F.sequence(F.lit(0), F.lit(USER_SLICES - 1))))}
    for name, df in dealt.items():
        (sharding.assign_shard(df, "user_id", 2).write.mode("overwrite").partitionBy("shard")
         .bucketBy(n_buckets, "user_id", "slice").sortBy("user_id", "slice").option("path", f"{root}/{name}")
         .saveAsTable(f"colocated_{name}_{tag}"))
    members = spark.table(f"colocated_users_{tag}").where(F.col("segment") == "vip").select("user_id", "slice")
    kept = spark.table(f"colocated_clicks_{tag}").join(members, ["user_id", "slice"], "left_semi")
    return kept.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
