"""Times in which hosts sent no samples, and how many hosts were silent together."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.visits import seconds_after, time_slot

# The counting runs on Python workers; ship it by value so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY_SECONDS = 86_400


def outages(samples: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """(host, last_seen, back_at, until, since): stretches of more than ``gap_seconds`` without a sample of a host.

    ``back_at`` is null for a host that stayed silent; ``until`` is then the latest
    time of all samples.  ``since`` is the end of the host's outage before, or the
    earliest time of all samples.
    """
    samples = samples.where("host is not null and timestamp is not null")
    # samples of one slot are never a gap apart, so a very chatty host has one row per slot
    slots = samples.groupBy("host", time_slot("timestamp", gap_seconds).alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    span = samples.agg(F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest"))
    back_at = F.lead("first").over(Window.partitionBy("host").orderBy("slot"))
    silent = slots.select("host", F.col("last").alias("last_seen"), back_at.alias("back_at")).crossJoin(F.broadcast(span))
    silent = silent.withColumn("until", F.coalesce("back_at", "latest")).where(
        F.col("until") > seconds_after("last_seen", gap_seconds))
    since = F.coalesce(F.lag("until").over(Window.partitionBy("host").orderBy("last_seen")), "earliest")
    return silent.select("host", "last_seen", "back_at", "until", since.alias("since"))


def count_below(values: np.ndarray, first: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For every i, how many of the first ``first[i]`` values are below ``limit[i]``; all are numbers up to len(values).

    The values are divided by one binary digit after the other, from the highest, and
    every range of places is followed into the half where its limit lies.
    """
    start, end, below = np.zeros_like(first), first, np.zeros_like(first)
    for digit in reversed(range(len(values).bit_length())):
        high = values >> digit & 1 == 1
        lows = np.concatenate(([0], np.cumsum(~high)))
        low_start, low_end, up = lows[start], lows[end], limit >> digit & 1 == 1
        below += np.where(up, low_end - low_start, 0)
        start = np.where(up, lows[-1] + start - low_start, low_start)
        end = np.where(up, lows[-1] + end - low_end, low_end)
        values = np.concatenate((values[~high], values[high]))
    return below


def _others_silent(day: pd.DataFrame) -> pd.DataFrame:
    """Hosts whose outage overlaps each outage that begins on a day.

    At any time a host is either silent or before its next outage, so one row of it
    at most has ``since <= time < until``.  That outage overlaps if it begins in time.
    """
    since, last_seen, until = (np.sort(day[c].to_numpy()) for c in ("since", "last_seen", "until"))
    by_since = day.sort_values("since").last_seen.to_numpy()
    own = day[day.own]
    begun = count_below(np.searchsorted(last_seen, by_since), np.searchsorted(since, own.last_seen, "right"),
                        np.searchsorted(last_seen, own.until))
    over = np.searchsorted(until, own.last_seen, "right")
    return pd.DataFrame({"host": own.host, "last_seen": own.last_seen, "others_silent": begun - over - 1})


def with_others_silent(silent: DataFrame) -> DataFrame:
    """Add ``others_silent``: how many other hosts have an outage that overlaps it.

    Every outage is looked at on the days from ``since`` to its end, so a task holds
    about one row per host, and no two outages are paired.
    """
    day = lambda at: time_slot(at, DAY_SECONDS)
    days = silent.select(
        "host", *(F.unix_micros(c).alias(c) for c in ("since", "last_seen", "until")), day("last_seen").alias("first_day"),
        F.explode(F.sequence(day("since"), day("until"))).alias("day")).withColumn("own", F.expr("day = first_day"))
    counted = days.groupBy("day").applyInPandas(_others_silent, "host string, last_seen long, others_silent long")
    return silent.join(counted.withColumn("last_seen", F.timestamp_micros("last_seen")), ["host", "last_seen"])
