"""Every version of a keyed table with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Changes of one document that are put in order together; more are numbered in parts.
PART_CHANGES = 100_000


def document_history(docs: DataFrame, changes: DataFrame, part_changes: int = PART_CHANGES) -> DataFrame:
    """(id, version, valid_from, valid_to, document columns): all states that the documents went through.

    The stored row of an id is its first version.  Each insert or replace starts a
    version and, like a delete, ends the one before; other kinds of change are
    ignored.  Times are those of the changes, null where no change began or ended a
    version.  Changes are taken in order of change_id, which is unique.
    """
    columns = [c for c in docs.columns if c != "id"]
    stored = docs.select("id", F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("timestamp").alias("changed_at"),
                         F.lit(True).alias("starts"), *columns)
    changed = changes.where(F.col("op").isin("insert", "replace", "delete")).select(
        "id", "change_id", "changed_at", (F.col("op") != "delete").alias("starts"), *columns)
    # stored rows come before all changes
    part = F.coalesce(F.floor(F.col("change_id") / F.lit(part_changes)), F.lit(-2 ** 62))
    steps = stored.unionByName(changed).withColumn("part", part)
    in_part = Window.partitionBy("id", "part").orderBy("change_id")
    at = F.struct("change_id", "changed_at")
    parts = steps.groupBy("id", "part").agg(F.count_if("starts").alias("versions"), F.min(at).alias("first"))
    by_part = Window.partitionBy("id").orderBy("part")
    parts = parts.select(
        "id", "part", F.lead("first").over(by_part).alias("first_after"),
        F.coalesce(F.sum("versions").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("versions_before"))
    numbered = steps.withColumn("after", F.lead(at).over(in_part)).withColumn("version", F.count_if("starts").over(in_part))
    return numbered.where("starts").join(parts, ["id", "part"]).select(
        "id", (F.col("versions_before") + F.col("version")).cast("int").alias("version"), F.col("changed_at").alias("valid_from"),
        F.coalesce("after", "first_after")["changed_at"].alias("valid_to"), *columns)
