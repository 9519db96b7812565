"""What users did over time: visits, the campaigns behind checkouts, and searches that led to a product.

One user may hold a large share of all clicks.  Clicks are therefore combined in
slots of time first; whatever looks at a user's whole past sees one row per slot,
and the time covered by the data bounds their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longest pause inside a visit, and longest time between a search and the view it led to.
PAUSE_SECONDS = 1800
#: Length of the slots in which the latest campaign of a user is looked up.
CAMPAIGN_SLOT_SECONDS = 3600


def time_slot(at: str, seconds: int) -> Column:
    """Number of the slot of ``seconds`` that holds a time."""
    return F.floor(F.unix_seconds(at) / F.lit(seconds))


def seconds_after(at: Column | str, seconds: int) -> Column:
    return (F.col(at) if isinstance(at, str) else at) + F.make_dt_interval(secs=F.lit(seconds))


def url_parameter(url: str, name: str) -> Column:
    """Value of the first parameter ``name`` of a URL as written, whatever the case of the name; '' without one."""
    return F.regexp_extract(url, rf"(?i)[?&]{name}=([^?&#]*)", 1)


def visits(clicks: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit: a user's clicks with no pause of more than ``pause_seconds`` between them.

    Exact repeats count once.  Clicks without a user or time belong to no visit.
    Of several first or last clicks at one time the page that sorts first counts.
    """
    clicks = clicks.where("user_id is not null and event_time is not null")
    # clicks of one slot are never a pause apart, so a slot belongs to one visit
    slot = time_slot("event_time", pause_seconds).alias("slot")
    slots = clicks.groupBy("user_id", slot).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    pages = clicks.distinct().groupBy("user_id", slot, "page_url").agg(
        F.count("*").alias("clicks"), F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.bool_or(F.lower("event_type") == "checkout").alias("checked_out"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(by_time)
    begins = before.isNull() | (F.col("first") > seconds_after(before, pause_seconds))
    slots = slots.select("user_id", "slot", F.when(begins, F.col("first")).alias("begun"))
    slots = slots.select("user_id", "slot", F.last("begun", ignorenulls=True).over(by_time).alias("started_at"))
    per_page = pages.join(slots, ["user_id", "slot"]).groupBy("user_id", "started_at", "page_url").agg(
        F.sum("clicks").alias("clicks"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.bool_or("checked_out").alias("checked_out"))
    entry, leave = F.min(F.struct("first", "page_url")), F.min(F.struct(-F.unix_micros("last"), "page_url"))
    return per_page.groupBy("user_id", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("clicks").alias("clicks"), F.count("page_url").alias("pages"),
        entry["page_url"].alias("entry_page"), leave["page_url"].alias("exit_page"),
        F.bool_or("checked_out").alias("checked_out"))


def campaign_checkouts(clicks: DataFrame) -> DataFrame:
    """Per campaign: clicks that carry it and their users, checkouts credited to it and their buyers.

    A checkout is credited to the campaign of its user's latest click with one, the
    checkout included; at equal times to the campaign that sorts first.  Those
    without any form the row with a null campaign.  Exact repeats count once.
    """
    campaign = F.nullif(F.lower(url_parameter("page_url", "utm_campaign")), F.lit(""))
    checkout = F.lower("event_type") == "checkout"
    told = clicks.where(campaign.isNotNull() | checkout).distinct().select(
        "user_id", "event_time", campaign.alias("campaign"), checkout.alias("checkout"))
    moments = told.groupBy("user_id", time_slot("event_time", CAMPAIGN_SLOT_SECONDS).alias("slot"), "event_time").agg(
        F.min("campaign").alias("campaign"), F.count_if("checkout").alias("checkouts"))
    latest = F.last("campaign", ignorenulls=True)
    within = moments.withColumn("latest", latest.over(Window.partitionBy("user_id", "slot").orderBy("event_time")))
    slots = moments.groupBy("user_id", "slot").agg(
        F.max_by("campaign", F.when(F.col("campaign").isNotNull(), F.col("event_time"))).alias("campaign"))
    earlier = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("user_id", "slot", latest.over(earlier).alias("earlier"))
    credited = within.where("checkouts > 0").join(slots, ["user_id", "slot"]).select(
        F.coalesce("latest", "earlier").alias("campaign"), "user_id", F.lit(0).alias("clicks"), "checkouts")
    clicked = told.where("campaign is not null").select("campaign", "user_id", F.lit(1).alias("clicks"), F.lit(0).alias("checkouts"))
    per_user = clicked.union(credited).groupBy("campaign", "user_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("checkouts").alias("checkouts"))
    return per_user.groupBy("campaign").agg(
        F.sum("clicks").alias("clicks"), F.count_if(F.col("clicks") > 0).alias("users"),
        F.sum("checkouts").alias("checkouts"), F.count_if(F.col("checkouts") > 0).alias("buyers"))


def searches(clicks: DataFrame, within_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Rows (text, user_id, searches, followed): what each user typed, as written in the URL, and how often.

    ``followed`` counts the searches after which the user viewed a product in
    ``within_seconds``.  Exact repeats count once.
    """
    slot, kind = time_slot("event_time", within_seconds).alias("slot"), F.lower("event_type")
    views = clicks.where(kind == "product_view").groupBy("user_id", slot).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    # the view after a search lies in the same slot, or in the next one
    nothing = F.lit(None).cast("timestamp")
    views = views.select("user_id", "slot", "last", nothing.alias("next")).union(
        views.select("user_id", F.col("slot") - 1, nothing, "first")).groupBy("user_id", "slot").agg(
        F.max("last").alias("last"), F.min("next").alias("next"))
    found = clicks.where(kind == "search").distinct().select(
        "user_id", slot, "event_time", url_parameter("page_url", "q").alias("text")).join(views, ["user_id", "slot"], "left")
    followed = (F.col("last") >= F.col("event_time")) | (F.col("next") <= seconds_after("event_time", within_seconds))
    return found.groupBy("text", "user_id").agg(F.count("*").alias("searches"), F.count_if(followed).alias("followed"))
