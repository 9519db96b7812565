"""Telemetry: metric summaries and dashboard series over (timestamp, host, metric, value) samples.

Dashboard series are evaluated on a fixed grid of instants.  Each sample is
sent only to the grid points whose look-back window holds it (at most a few),
so the work is linear in the samples and no grid-by-sample product is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ordering import values_at_positions

_MICROS = 1_000_000
# Items that a sketch keeps at each of its levels; more make quantiles closer and sketches larger.
SKETCH_SIZE = 1600


def _clean(value: Column) -> Column:
    """The value with NaN turned into null, so means and quantiles leave it out."""
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def metric_summary(samples: DataFrame, level: float = 0.99) -> DataFrame:
    """Per metric: samples (NaN included), mean and the exact ``level`` quantile, both rounded to 2 places.

    The quantile is the value at position floor(level * m), capped at m - 1, of the
    m values that are not NaN.
    """
    clean = samples.select("metric_name", _clean(F.col("value")).alias("value"))
    base = clean.groupBy("metric_name").agg(F.count(F.lit(1)).cast("long").alias("samples"),
                                            F.round(F.avg("value"), 2).alias("mean"))
    picked = values_at_positions(clean, "value", ["metric_name"], {"p99": level}).drop("_m", "_sum")
    out = base.join(picked, "metric_name", "left")
    return out.select("metric_name", "samples", F.col("mean").cast("double"),
                      F.round(F.col("p99"), 2).cast("double").alias("p99"))


def hourly_sketches(samples: DataFrame) -> DataFrame:
    """Per hour and metric: samples, values that are not NaN, their total and a KLL sketch of them.

    A sketch has a bounded size and tells quantiles within about 0.2% of rank.
    """
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3600 * _MICROS)).cast("int")
    value = _clean(F.col("value"))
    return samples.groupBy(hour.alias("hour"), "metric_name").agg(
        F.count(F.lit(1)).alias("samples"), F.count(value).alias("values"), F.sum(value).alias("total"),
        F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch"))


def summary_of_sketches(sketches: DataFrame, level: float = 0.99) -> DataFrame:
    """Like :func:`metric_summary` with an approximate quantile, from stored sketches of any hours."""
    merged = sketches.groupBy("metric_name").agg(
        F.sum("samples").alias("samples"), F.sum("values").alias("values"), F.sum("total").alias("total"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quantile = F.when(F.col("values") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(level)))
    return merged.select("metric_name", "samples", F.round(F.try_divide("total", "values"), 2).alias("mean"),
                         F.round(quantile, 2).alias("p99"))


def samples_by_host(samples: DataFrame) -> DataFrame:
    return samples.groupBy("host").agg(F.count(F.lit(1)).cast("long").alias("samples"))


def recent_summary(samples: DataFrame, since: Column) -> DataFrame:
    """Per metric over rows with ``timestamp >= since`` (no upper bound): samples, last time, mean."""
    recent = samples.where(F.col("timestamp") >= since)
    return recent.groupBy("metric_name").agg(
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.max("timestamp").alias("last_seen"),
        F.avg(_clean(F.col("value"))).cast("double").alias("mean"))


def _grid_index_range(ts: Column, grid_start_us: int, step_s: int, window_s: int):
    """First and last grid index i (t_i = start + i * step) with t_i - window < ts <= t_i."""
    us = F.unix_micros(ts)
    step = step_s * _MICROS
    first = F.ceil((us - F.lit(grid_start_us)) / F.lit(step)).cast("long")
    last = (F.ceil((us + F.lit(window_s * _MICROS) - F.lit(grid_start_us)) / F.lit(step)) - 1).cast("long")
    return first, last


def gauge_series(samples: DataFrame, metric: str, grid_start_us: int, points: int,
                 step_s: int = 60, lookback_s: int = 300) -> DataFrame:
    """Latest sample per series at each grid instant, summed per instance (host).

    Grid instants are ``grid_start + i * step`` for i in 1..points; a sample
    counts for instant t when ``t - lookback < timestamp <= t``.  Among samples
    sharing the latest timestamp the largest value wins.
    """
    rows = samples.where(F.col("metric_name") == metric)
    first, last = _grid_index_range(F.col("timestamp"), grid_start_us, step_s, lookback_s)
    first, last = F.greatest(first, F.lit(1).cast("long")), F.least(last, F.lit(points).cast("long"))
    # a sample outside the grid has no instant; sequence() would count backwards for it
    spread = rows.where(first <= last).select("host", "metric_name", "timestamp", "value",
                         F.explode(F.sequence(first, last)).alias("_i"))
    latest = spread.groupBy("host", "metric_name", "_i").agg(
        F.max(F.struct("timestamp", "value")).alias("_last"))
    per_instance = latest.groupBy(F.col("host").alias("instance"), "_i").agg(
        F.sum(F.col("_last.value")).alias("value"))
    ts = F.timestamp_micros(F.lit(grid_start_us) + F.col("_i") * F.lit(step_s * _MICROS))
    return per_instance.select("instance", ts.alias("ts"), F.col("value").cast("double"))


def counter_rate(samples: DataFrame, metric: str, grid_start_us: int, points: int,
                 window_s: int = 60) -> DataFrame:
    """Per-second rate of a counter over trailing windows, summed per instance (host).

    The grid step equals the window, so each sample falls in exactly one
    window.  Exact repeats count once; a drop between consecutive samples is a
    reset, adding the new value.  The rate divides the increase by the seconds
    between the window's first and last sample, with no extrapolation to the
    window edges; windows with fewer than two distinct timestamps give nothing.
    """
    first, _ = _grid_index_range(F.col("timestamp"), grid_start_us, window_s, window_s)
    rows = samples.where(F.col("metric_name") == metric).select(
        "host", "metric_name", "timestamp", "value").withColumn("_i", first).where(
        (F.col("_i") >= 1) & (F.col("_i") <= points))
    # One shuffle by window serves the de-duplication, the ordering and the
    # per-window sums, since each of them groups by a superset of its keys.
    rows = rows.repartition("host", "metric_name", "_i").dropDuplicates(
        ["host", "metric_name", "_i", "timestamp", "value"])
    order = Window.partitionBy("host", "metric_name", "_i").orderBy("timestamp", "value")
    prev = F.lag("value").over(order)
    step = F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev) \
        .otherwise(F.col("value"))
    stepped = rows.withColumn("_inc", step)
    per_window = stepped.groupBy("host", "metric_name", "_i").agg(
        F.sum("_inc").alias("_increase"),
        F.countDistinct("timestamp").alias("_stamps"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / F.lit(1e6))
        .alias("_seconds"))
    rates = per_window.where(F.col("_stamps") >= 2).withColumn(
        "_rate", F.col("_increase") / F.col("_seconds"))
    per_instance = rates.groupBy(F.col("host").alias("instance"), "_i").agg(F.sum("_rate").alias("rate"))
    ts = F.timestamp_micros(F.lit(grid_start_us) + F.col("_i") * F.lit(window_s * _MICROS))
    return per_instance.select("instance", ts.alias("ts"), F.col("rate").cast("double"))
