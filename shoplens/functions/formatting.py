"""Formatting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary size units, smallest first.
SIZE_UNITS = ["B", "KiB", "MiB", "GiB", "TiB"]


def readable_size(num_bytes: Column) -> Column:
    """Bytes in binary units with two decimals and a space, e.g. '11.16 KiB'."""
    b = num_bytes.cast("double")
    expr = None
    for power in range(len(SIZE_UNITS) - 1, -1, -1):
        unit = SIZE_UNITS[power]
        scaled = F.format_string(f"%.2f {unit}", b / F.lit(float(1024 ** power)))
        if expr is None:
            expr = scaled
        else:
            expr = F.when(b < F.lit(float(1024 ** (power + 1))), scaled).otherwise(expr)
    return F.when(num_bytes.isNull(), F.lit(None).cast("string")).otherwise(expr)
