"""Column expressions shared by the operators."""

from shoplens.functions.formatting import readable_size
from shoplens.functions.hashing import (checksum_sum, row_hash, series_shard_of, shard_of,
                                        unsigned_mod, xxhash64_seed0)
from shoplens.functions.timefn import month_start, utc_date, utc_instant, utc_midnight, year_month

__all__ = [
    "checksum_sum", "month_start", "readable_size", "row_hash", "series_shard_of", "shard_of",
    "unsigned_mod", "utc_date", "utc_instant", "utc_midnight", "xxhash64_seed0", "year_month",
]
