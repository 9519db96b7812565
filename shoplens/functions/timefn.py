"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_midnight(date_col: Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * F.lit(86400))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def year_month(date_col: Column) -> Column:
    """``year * 100 + month`` of a date, e.g. 202603."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def month_start(date_col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(date_col, "month")


def utc_instant(text: str) -> Column:
    """Literal instant from ``YYYY-MM-DD HH:MM:SS`` read as UTC."""
    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(dt.timestamp()) * 1_000_000))


def epoch_seconds(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())
