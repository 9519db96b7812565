"""Key checks as reports: primary and unique keys, foreign keys, and row rules.

A database rejects a bad write; a data lake keeps the rows and reports them.
Each check returns the offending key values so they can be quarantined or fixed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_text(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in cols])


def check_unique(df: DataFrame, keys: Sequence[str], table: str, constraint: str) -> DataFrame:
    """Key values held by more than one row, and null parts of a primary key."""
    dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("rows")).where(F.col("rows") > 1)
           .select(F.lit(table).alias("table"), F.lit(constraint).alias("constraint"),
                   _key_text(keys).alias("key_value"), "rows"))
    null_cond = None
    for k in keys:
        c = F.col(k).isNull()
        null_cond = c if null_cond is None else (null_cond | c)
    nulls = (df.where(null_cond).groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(table).alias("table"), F.lit(f"{constraint}_not_null").alias("constraint"),
                     _key_text(keys).alias("key_value"), "rows"))
    return dup.unionByName(nulls)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: Mapping[str, str], table: str,
                      constraint: str) -> DataFrame:
    """Non-null child key values with no parent row (an anti join), with their row counts."""
    child_cols = list(on)
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).distinct()
    present = None
    for c in child_cols:
        cond = F.col(c).isNotNull()
        present = cond if present is None else (present & cond)
    orphans = child.where(present).join(parent_keys, child_cols, "left_anti")
    return (orphans.groupBy(*child_cols).agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select(F.lit(table).alias("table"), F.lit(constraint).alias("constraint"),
                    _key_text(child_cols).alias("key_value"), "rows"))


def check_rows(df: DataFrame, rules: Mapping[str, Column], key: Sequence[str], table: str) -> DataFrame:
    """One row per (row, broken rule); a rule whose result is null passes, as a CHECK does."""
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return (df.withColumn("_failed", failed).where(F.size("_failed") > 0)
            .select(F.lit(table).alias("table"), F.explode("_failed").alias("constraint"),
                    _key_text(key).alias("key_value"), F.lit(1).cast("long").alias("rows")))
