"""Customer accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_path


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage and read back, so that later steps don't compute it again."""
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(members: DataFrame) -> DataFrame:
    """(node, group): the smallest node that each node reaches over common keys.

    ``members`` has a row (node, key) for every key of a node.  In each round a node
    takes the smallest group found under its keys, and then the group of that one,
    which about halves the way to the smallest node.  A key may have any number of
    nodes: its group is a minimum, combined before the shuffle.
    """
    members = _stored(members.distinct(), "account-keys")
    groups = _stored(members.select("node", F.col("node").alias("group")).distinct(), "account-groups")
    while True:
        of_key = members.join(groups, "node").groupBy("key").agg(F.min("group").alias("group"))
        nearest = members.join(of_key, "key").groupBy("node").agg(F.min("group").alias("near"))
        further = groups.select(F.col("node").alias("near"), F.col("group").alias("further"))
        after = _stored(nearest.join(further, "near").select("node", F.least("near", "further").alias("group")), "account-groups")
        if after.join(groups, ["node", "group"], "left_anti").isEmpty():
            return after
        groups = after


def linked_accounts(orders: DataFrame) -> DataFrame:
    """Per email as stored: the smallest email and number of accounts of its group, and its own distinct orders.

    Accounts belong together when their emails differ only in case and outer white
    space, or when they share a phone by its digits, directly or through others.
    Rows without an email belong to no account.
    """
    orders = orders.where("customer_email is not null")
    email = F.lower(F.regexp_replace("customer_email", r"(?U)^\s+|\s+$", ""))
    digits = F.regexp_replace("customer_phone", "[^0-9]", "")
    keys = F.array(F.concat(F.lit("email "), email), F.concat(F.lit("phone "), F.nullif(digits, F.lit(""))))
    members = orders.select(F.col("customer_email").alias("node"), F.explode(keys).alias("key")).where("key is not null")
    groups = connected(members).select(F.col("node").alias("customer_email"), F.col("group").alias("group_email"))
    sizes = groups.groupBy("group_email").agg(F.count("*").alias("accounts"))
    counts = orders.groupBy("customer_email").agg(F.countDistinct("order_id").alias("orders"))
    return groups.join(sizes, "group_email").join(counts, "customer_email").select(
        "customer_email", "group_email", "accounts", "orders")
