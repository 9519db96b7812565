"""Set-based changes: each function maps a table state and a batch of changes to the next state.

Plain Parquet tables have no UPDATE or DELETE; the next state is computed as
a DataFrame and written to a new location, so readers of the old one are
never disturbed and a failed job leaves the old state whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ordering import with_dense_ids


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Set columns on rows where ``predicate`` is true (null counts as false).

    Returns ``(next_state, changed_rows)``, the changed rows carrying their new
    values, as ``UPDATE .. RETURNING`` would.
    """
    hit = F.coalesce(predicate, F.lit(False))
    marked = df.withColumn("_hit", hit)
    nxt = marked.select(*[F.when(F.col("_hit"), assignments[c]).otherwise(F.col(c)).alias(c)
                          if c in assignments else F.col(c) for c in df.columns], "_hit")
    return nxt.drop("_hit"), nxt.where(F.col("_hit")).drop("_hit")


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is not true; a null predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def delete_cascade(parent: DataFrame, children: Mapping[str, tuple[DataFrame, Sequence[str]]],
                   predicate: Column, key: Sequence[str],
                   blockers: Mapping[str, tuple[DataFrame, Sequence[str]]] | None = None):
    """Delete parent rows matching ``predicate`` and, by cascade, the child rows referring to them.

    ``children`` maps a name to (table, foreign key columns) deleted with the
    parent; ``blockers`` holds tables whose references forbid the delete.
    Returns ``(next_parent, {name: next_child}, blocked_keys)``; when any key is
    blocked nothing should be written.
    """
    doomed = parent.where(F.coalesce(predicate, F.lit(False))).select(*key)
    blocked = None
    for name, (table, fk) in (blockers or {}).items():
        refs = table.select(*[F.col(c).alias(k) for c, k in zip(fk, key)]).join(doomed, list(key), "left_semi")
        refs = refs.distinct().withColumn("blocked_by", F.lit(name))
        blocked = refs if blocked is None else blocked.unionByName(refs)
    next_parent = parent.join(doomed, list(key), "left_anti")
    next_children = {}
    for name, (table, fk) in children.items():
        matches = doomed.select(*[F.col(k).alias(c) for c, k in zip(fk, key)])
        next_children[name] = table.join(matches, list(fk), "left_anti")
    return next_parent, next_children, blocked


def renamed_products(old: DataFrame, new: DataFrame, key: str = "product_id", name: str = "name") -> DataFrame:
    """Products whose name really changed between two versions: (key, old_name, new_name)."""
    o = old.select(key, F.col(name).alias("old_name"))
    n = new.select(key, F.col(name).alias("new_name"))
    return o.join(n, key).where(~F.col("old_name").eqNullSafe(F.col("new_name")))


def refresh_snapshot(items: DataFrame, products: DataFrame, key: str = "product_id", name: str = "name",
                     snapshot: str = "product_name_snapshot") -> tuple[DataFrame, DataFrame]:
    """Set each item's name snapshot to its product's current name where they differ (null-safe).

    Returns ``(next_items, changed)``; ``changed`` lists (order_id, key, old, new).
    """
    cur = products.select(key, F.col(name).alias("_current"))
    if snapshot not in items.columns:
        items = items.withColumn(snapshot, F.lit(None).cast("string"))
    joined = items.join(cur, key, "left")
    differs = F.col("_current").isNotNull() & ~F.col(snapshot).eqNullSafe(F.col("_current"))
    nxt = joined.withColumn("_differs", differs)
    changed = nxt.where("_differs").select("order_id", key, F.col(snapshot).alias("old_name"),
                                           F.col("_current").alias("new_name"))
    nxt = nxt.withColumn(snapshot, F.when(F.col("_differs"), F.col("_current")).otherwise(F.col(snapshot)))
    return nxt.drop("_current", "_differs"), changed


def apply_document_changes(docs: DataFrame, changes: DataFrame, key: str = "id",
                           order_col: str = "change_id") -> DataFrame:
    """Next state of a keyed table after inserts, whole-row replaces and deletes.

    Per key only the change with the highest ``order_col`` counts: a delete
    removes the key, an insert or replace sets the row to the change's columns
    (a replace of a missing key inserts it).  Keys without changes keep their row.
    The winning change per key is found with ``max_by``, a combinable
    aggregate, so a key changed very often never gathers its changes in one
    place.
    """
    cols = docs.columns
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*[c for c in changes.columns if c != key]),
                                               F.col(order_col)).alias("_c"))
    latest = latest.select(key, "_c.*")
    kept = docs.join(latest.select(key), key, "left_anti")
    upserts = latest.where(F.col("op").isin("insert", "replace")).select(*cols)
    return kept.unionByName(upserts)


def changes_of_missing(docs: DataFrame, changes: DataFrame, key: str = "id",
                       order_col: str = "change_id") -> DataFrame:
    """Replaces and deletes whose key does not exist when their turn comes.

    A key exists if the change before left it, or, for its first change, if the
    table holds it.
    """
    turn = Window.partitionBy(key).orderBy(order_col)
    stored = docs.select(key).distinct().withColumn("_stored", F.lit(True))
    seen = changes.withColumn("_before", F.lag("op").over(turn)).join(stored, key, "left")
    exists = F.when(F.col("_before").isNull(), F.col("_stored").isNotNull()).otherwise(F.col("_before") != "delete")
    return seen.where(F.col("op").isin("replace", "delete") & ~exists).select(*changes.columns)


def next_ids(new_rows: DataFrame, existing: DataFrame, order_by: Sequence[str], id_col: str,
             existing_id: str) -> DataFrame:
    """Give ``new_rows`` fresh ids after the largest id in ``existing``, in ``order_by`` order."""
    numbered = with_dense_ids(new_rows, list(order_by), "_n")
    top = existing.agg(F.coalesce(F.max(existing_id), F.lit(0)).cast("long").alias("_top"))
    return numbered.crossJoin(F.broadcast(top)).withColumn(id_col, F.col("_top") + F.col("_n")) \
        .drop("_n", "_top")


def first_per_key(df: DataFrame, key: str, order_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Per key, the row with the lowest ``order_col`` (a combinable min over a struct)."""
    best = F.min(F.struct(order_col, *value_cols)).alias("_first")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_first.{c}").alias(c)
                                                   for c in [order_col, *value_cols]])


