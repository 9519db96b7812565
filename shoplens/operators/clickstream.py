"""Clickstream reports: load profile, most active users and pages, segment activity.

Joins to the user dictionary run on clicks pre-aggregated per user and event
type, so a crawler holding a large share of all clicks becomes a handful of
rows before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordering import top_k


def load_profile(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows, exact distinct keys, first and last timestamp."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                  F.countDistinct(key).cast("long").alias("users"),
                  F.min(ts).alias("first_event"), F.max(ts).alias("last_event"))


def clicks_per_user_type(clicks: DataFrame) -> DataFrame:
    """Clicks per (user_id, event_type): the map-side-combined base of the segment reports."""
    return clicks.groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("events"))


def top_users(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most rows, ties by lower user_id."""
    per_user = clicks.groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("events"))
    return top_k(per_user, k, F.col("events").desc(), F.col("user_id").asc())


def top_pages(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited URLs exactly as stored, ties by URL in code-point order."""
    per_page = clicks.groupBy("page_url").agg(F.count(F.lit(1)).cast("long").alias("visits"))
    return top_k(per_page, k, F.col("visits").desc(), F.col("page_url").asc())


def segment_activity(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Events and distinct users per segment and event type (inner join on user_id).

    A user listed twice in the dictionary counts once per listing, as the join
    does.
    """
    joined = clicks_per_user_type(clicks).join(users.select("user_id", "segment"), "user_id")
    return joined.groupBy("segment", "event_type").agg(
        F.sum("events").cast("long").alias("events"),
        F.countDistinct("user_id").cast("long").alias("users"))


def segment_event_count(clicks: DataFrame, users: DataFrame, segment: str) -> DataFrame:
    """Clicks per event type of users holding ``segment`` in some dictionary row (a semi join)."""
    members = users.where(F.col("segment") == segment).select("user_id")
    kept = clicks_per_user_type(clicks).join(members, "user_id", "left_semi")
    return kept.groupBy("event_type").agg(F.sum("events").cast("long").alias("events"))


def events_of_top_users(clicks: DataFrame, k: int = 10) -> DataFrame:
    """Event-type breakdown of the ``k`` most active users (ties by lower user_id).

    One pass builds per-(user, type) counts; the user totals and the top-k come
    from those (Spark reuses the one shuffle for both), and only ``k`` user ids
    are broadcast back.
    """
    per_type = clicks_per_user_type(clicks)
    totals = per_type.groupBy("user_id").agg(F.sum("events").alias("total"))
    best = top_k(totals, k, F.col("total").desc(), F.col("user_id").asc()).select("user_id")
    out = per_type.join(F.broadcast(best), "user_id", "left_semi")
    return out.select("user_id", "event_type", F.col("events").cast("long").alias("events"))


def checkout_funnel(clicks: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: distinct users, and those who reached each step at or after the step before.

    Each step keeps one time per user, so only the events of that step meet it in
    a join.  Users without a segment form the row with a null segment.
    """
    events = clicks.where(F.col("user_id").isNotNull()).select(
        "user_id", "event_time", F.lower("event_type").alias("step"))
    users, before = events.select("user_id").distinct(), None
    for step, name in (("product_view", "viewed"), ("add_to_cart", "added"), ("checkout", "checked_out")):
        reached = events.where(F.col("step") == step)
        if before is not None:
            reached = reached.join(before, "user_id").where(F.col("event_time") >= F.col("since"))
        before = reached.groupBy("user_id").agg(F.min("event_time").alias("since"))
        users = users.join(before.select("user_id", F.col("since").alias(name)), "user_id", "left")
    named = users.join(segments.select("user_id", "segment").distinct(), "user_id", "left")
    return named.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), *(
        F.count(name).alias(name) for name in ("viewed", "added", "checked_out")))
