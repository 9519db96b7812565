"""Telemetry jobs: metric summaries, recent window, dashboard series and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.functions.timefn import epoch_seconds, utc_date, utc_instant, year_month
from shoplens.operators import telemetry
from shoplens.operators.outages import outages, with_others_silent
from shoplens.session import work_path
from shoplens.sources.files import export_report
from shoplens.streaming.ingest import file_stream, run_batches, sorted_batch_writer
from shoplens.tables import read_output, read_table, table_path, with_fields

# Dashboard grid: one point a minute over the day of 2026-06-30 (UTC), from 00:01 to 24:00.
GRID_START = "2026-06-30 00:00:00"
GRID_POINTS = 1440
RECENT_AS_OF = "2026-06-30 23:00:00"
RECENT_MINUTES = 60

SAMPLES_BY_HOST_SQL = "SELECT host, count(*) AS samples FROM host_metrics GROUP BY host"

RECENT_METRIC_SUMMARY_SQL = """
SELECT metric_name, count(*) AS samples, max(timestamp) AS last_seen,
       (SELECT avg(value) FROM host_metrics h
        WHERE h.metric_name = host_metrics.metric_name AND NOT isnan(h.value)
          AND h.timestamp >= TIMESTAMPTZ '2026-06-30 23:00:00+00' - INTERVAL 60 MINUTE) AS mean
FROM host_metrics
WHERE timestamp >= TIMESTAMPTZ '2026-06-30 23:00:00+00' - INTERVAL 60 MINUTE
GROUP BY 1
"""

GAUGE_BY_INSTANCE_SQL = """
WITH grid AS (SELECT TIMESTAMPTZ '2026-06-30 00:00:00+00' + to_minutes(i) AS t FROM range(1, 1441) r(i)),
s AS (SELECT * FROM host_metrics WHERE metric_name = 'memory_usage'),
w AS (SELECT g.t, s.host, s.timestamp, s.value FROM grid g JOIN s
      ON s.timestamp > g.t - INTERVAL 5 MINUTE AND s.timestamp <= g.t),
latest AS (SELECT host, t, arg_max(value, (timestamp, value)) AS value FROM w GROUP BY 1, 2)
SELECT host AS instance, t AS ts, value FROM latest
"""

COUNTER_RATE_BY_INSTANCE_SQL = """
WITH grid AS (SELECT TIMESTAMPTZ '2026-06-30 00:00:00+00' + to_minutes(i) AS t FROM range(1, 1441) r(i)),
s AS (SELECT DISTINCT host, timestamp, value FROM host_metrics WHERE metric_name = 'inserted_rows_total'),
w AS (SELECT g.t, s.host, s.timestamp, s.value FROM grid g JOIN s
      ON s.timestamp > g.t - INTERVAL 60 SECOND AND s.timestamp <= g.t),
d AS (SELECT host, t, timestamp, value,
             lag(value) OVER (PARTITION BY host, t ORDER BY timestamp, value) AS prev FROM w),
per AS (SELECT host, t, sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END) AS inc,
               count(DISTINCT timestamp) AS stamps,
               (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS secs
        FROM d GROUP BY 1, 2)
SELECT host AS instance, t AS ts, inc / secs AS rate FROM per WHERE stamps >= 2
"""

LOAD_HOST_METRICS_SQL = """
SELECT *, CAST(year(timestamp AT TIME ZONE 'UTC') * 100 + month(timestamp AT TIME ZONE 'UTC') AS INTEGER) AS ym
FROM host_metrics
"""

HOST_OUTAGES_SQL = """
WITH reports AS (SELECT DISTINCT host, timestamp AS last_seen FROM host_metrics),
gaps AS (SELECT *, lead(last_seen) OVER (PARTITION BY host ORDER BY last_seen) AS back_at,
                max(last_seen) OVER () AS latest FROM reports),
o AS (SELECT *, coalesce(back_at, latest) AS until FROM gaps WHERE coalesce(back_at, latest) > last_seen + INTERVAL 5 MINUTE)
SELECT a.host, a.last_seen, any_value(a.back_at) AS back_at, count(DISTINCT b.host) AS others_silent
FROM o a LEFT JOIN o b ON a.host <> b.host AND a.last_seen < b.until AND b.last_seen < a.until
GROUP BY 1, 2
"""

SKETCHES = "metric_name string, samples long, values long, total double, sketch binary, hour int"


def _metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "host_metrics")


def metric_summary_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per metric: samples, mean and exact p99, rounded; stored, and exported as tab-separated text."""
    out = work_path(spark, "metric-summary")
    summary = telemetry.metric_summary(_metrics(spark, sf_dir))
    summary.coalesce(1).write.parquet(f"{out}/summary")
    stored = spark.read.schema(summary.schema).parquet(f"{out}/summary")
    export_report(stored, f"{out}/tsv", "tsv")
    return stored


def store_sketches(samples: DataFrame, out: str) -> None:
    """Add a sketch for every hour and metric of ``samples`` to those at ``out``.

    An hour has a folder of its own: its sketches are replaced when it is stored
    again with all its samples, and those of other hours stay.
    """
    (telemetry.hourly_sketches(samples).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour").parquet(out))


def metric_summary_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per metric: samples, mean and an approximate p99, rounded, merged from stored hourly sketches."""
    out = work_path(spark, "metric-sketches")
    store_sketches(_metrics(spark, sf_dir), out)
    return telemetry.summary_of_sketches(spark.read.schema(SKETCHES).parquet(out))


def samples_by_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Telemetry samples per host."""
    return telemetry.samples_by_host(_metrics(spark, sf_dir))


def recent_metric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per metric over the hour before the cut-off (and anything later): samples, last time, mean."""
    since = utc_instant(RECENT_AS_OF) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(RECENT_MINUTES))
    return telemetry.recent_summary(_metrics(spark, sf_dir), since)


def gauge_by_instance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Memory gauge per instance at each minute of the day."""
    return telemetry.gauge_series(_metrics(spark, sf_dir), "memory_usage",
                                  epoch_seconds(GRID_START) * 1_000_000, GRID_POINTS)


def counter_rate_by_instance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-second insert rate per instance over one-minute windows."""
    return telemetry.counter_rate(_metrics(spark, sf_dir), "inserted_rows_total",
                                  epoch_seconds(GRID_START) * 1_000_000, GRID_POINTS)


def host_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When hosts stopped reporting for over five minutes, and how many others were silent meanwhile."""
    return with_others_silent(outages(_metrics(spark, sf_dir))).select("host", "last_seen", "back_at", "others_silent")


def load_metrics_to(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Stream sample files under ``source`` into ``root/table``, partitioned by month and sorted by series.

    Each micro-batch lands in its own ``batch`` partition, replaced on replay;
    rerunning with the same ``root`` resumes from its checkpoint.
    """
    stream = file_stream(spark, source, schemas.HOST_METRICS)
    with_month = stream.withColumn("ym", year_month(utc_date(F.col("timestamp"))))
    run_batches(with_month, sorted_batch_writer(f"{root}/table", "ym", ["host", "metric_name", "timestamp"]),
                f"{root}/checkpoint")
    stored = read_output(spark, f"{root}/table", with_fields(schemas.HOST_METRICS, ("ym", T.IntegerType()),
                                                             ("batch", T.LongType())))
    return stored.select(*schemas.HOST_METRICS.fieldNames(), F.col("ym").cast("int"))


def load_host_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole ingest job: samples streamed into a table partitioned by month, sorted by series and time."""
    return load_metrics_to(spark, table_path(sf_dir, "host_metrics"), work_path(spark, "host-metrics"))
