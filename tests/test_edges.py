"""Rows at the edge of a rule: null lists, tiny negative prices, samples outside the reported day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens import schemas
from shoplens.operators import normalize, telemetry


def test_rules_of_odd_order_rows(spark):
    # Orders made up for the test.
    def order(i, names, prices, quantities, total):
        return (i, dt.date(2026, 1, 1), "Ann", "ann@example.com", "555", "Road 1", names, prices, quantities, total, "new")
    rows = [order(1, None, "1, 2", "1", 5), order(2, "cup", "-0.001", "1", 1), order(3, "cup", "2.00", "1", 5),
            order(4, "cup, pan", "1", "1", 1), order(5, "cup", "2", "2", 4)]
    rows = [(*r[:9], Decimal(r[9]), r[10]) for r in rows]
    checked = normalize.validate_rows(spark.createDataFrame(rows, schemas.ORDERS_RAW)).withColumn(
        "out", normalize.is_quarantined())
    got = {r.order_id: (set(r.failed_rules), r.out) for r in checked.collect()}
    assert "list_lengths" not in got[1][0]
    assert got[2] == ({"bad_price"}, True)
    assert got[3] == ({"total_mismatch"}, False)
    assert got[4] == ({"list_lengths"}, True)
    assert got[5] == (set(), False)


def test_gauge_ignores_samples_outside_its_grid(spark):
    start = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    at = lambda **shift: start + dt.timedelta(**shift)
    samples = spark.createDataFrame(
        [(at(minutes=-10), "a", "cpu", 1.0), (at(days=1, seconds=30), "a", "cpu", 2.0), (at(minutes=3), "a", "cpu", 3.0)],
        "timestamp timestamp, host string, metric_name string, value double")
    series = telemetry.gauge_series(samples, "cpu", int(start.timestamp() * 1e6), 1440).collect()
    assert [r.value for r in series] == [3.0] * 5
