"""Row hashing: shard routing by seed-0 xxHash64 and order-independent checksums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and feeds each argument's hash to the next
# as its seed.  Hashing this long first with seed 42 gives exactly 0, so the
# arguments after it are hashed with seed 0, the standard xxHash64 seed.
SEED_ZERO_PREFIX = -365884300664092260

TWO_POW_64 = 1 << 64


def xxhash64_seed0(*cols: Column) -> Column:
    """Signed 64-bit seed-0 xxHash64 of the columns (longs as 8 little-endian bytes, strings as UTF-8)."""
    return F.xxhash64(F.lit(SEED_ZERO_PREFIX), *cols)


def unsigned_mod(h: Column, n: int) -> Column:
    """``h`` read as an unsigned 64-bit number, modulo ``n``; stays in long arithmetic."""
    wrap = TWO_POW_64 % n
    return F.when(h >= 0, F.pmod(h, F.lit(n))).otherwise(
        F.pmod(F.pmod(h, F.lit(n)) + F.lit(wrap), F.lit(n)))


def shard_of(key: Column, n: int) -> Column:
    """Shard 1..n of a long key: 1 + unsigned seed-0 xxHash64 of the key modulo n."""
    return (unsigned_mod(xxhash64_seed0(key.cast("long")), n) + 1).cast("int")


def series_shard_of(host: Column, metric: Column, n: int) -> Column:
    """Shard 1..n of a telemetry series: hash of host, a zero byte, then the metric name."""
    joined = F.concat(host, F.lit("\u0000"), metric)
    return (unsigned_mod(xxhash64_seed0(joined), n) + 1).cast("int")


def row_hash(*cols: Column) -> Column:
    """64-bit hash of a row that tells nulls, positions and types apart.

    xxhash64 skips null arguments, so every value is preceded by its null flag:
    ``('a', null)`` and ``(null, 'a')`` then hash differently.  Values keep their
    own types, and Spark hashes an int and a long differently.
    """
    parts: list[Column] = []
    for c in cols:
        parts.extend([c.isNull(), c])
    return xxhash64_seed0(*parts)


def checksum_sum(h: Column) -> Column:
    """Aggregate: sum of signed hashes reduced modulo 2^64, as decimal(20,0).

    The sum runs in decimal(38,0) so it never overflows, and the result does not
    depend on row order or on how the rows are split into files or tasks.  An
    empty table sums to 0.
    """
    total = F.coalesce(F.sum(h.cast("decimal(28,0)")), F.lit(0).cast("decimal(38,0)"))
    return F.pmod(total, F.lit(str(TWO_POW_64)).cast("decimal(38,0)")).cast("decimal(20,0)")
