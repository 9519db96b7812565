"""Reports over the flat sales fact (one row per order line).

Every stored line counts, repeated lines included: the fact has no key that
could tell a repeat from a second identical purchase.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timefn import month_start
from shoplens.operators.ordering import top_k, values_at_positions

STATUSES = ["new", "paid", "shipped", "delivered", "cancelled"]


def top_products_by_revenue(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ties by lower product_id."""
    per_product = flat.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"))
    return top_k(per_product, k, F.col("revenue").desc(), F.col("product_id").asc())


def monthly_category_sales(flat: DataFrame) -> DataFrame:
    """Quantity and revenue per month (first day) and category."""
    return (flat.groupBy(month_start(F.col("order_date")).alias("month"), "category")
            .agg(F.sum("quantity").cast("long").alias("total_qty"),
                 F.sum("line_total").cast("decimal(22,2)").alias("revenue")))


def monthly_region_sales(flat: DataFrame) -> DataFrame:
    """Quantity and revenue per month, category and region."""
    return (flat.groupBy(month_start(F.col("order_date")).alias("month"), "category", "region")
            .agg(F.sum("quantity").cast("long").alias("total_qty"),
                 F.sum("line_total").cast("decimal(22,2)").alias("total_sales")))


def order_values(flat: DataFrame) -> DataFrame:
    """Value of each order: the sum of its line totals."""
    return flat.groupBy("order_id").agg(F.sum("line_total").cast("decimal(22,2)").alias("value"))


def order_value_percentiles(flat: DataFrame, levels: dict[str, float] | None = None) -> DataFrame:
    """Exact quantiles of order value (value at position floor(p * n), capped at n - 1) and the mean.

    The quantiles are picked from per-value counts over a range-partitioned
    order (see :func:`values_at_positions`), so they keep the decimal type and
    never sort all orders in one task.
    """
    levels = levels or {"p95": 0.95, "p99": 0.99}
    picked = values_at_positions(order_values(flat), "value", [], levels)
    # One row even for an empty fact: the quantiles are then null.
    out = flat.sparkSession.range(1).join(picked, F.lit(True), "left")
    return out.select(F.coalesce("_m", F.lit(0)).cast("long").alias("orders"),
                      *[F.col(name).cast("decimal(22,2)").alias(name) for name in levels],
                      (F.col("_sum").cast("double") / F.col("_m")).alias("mean"))


def customer_email_summary(flat: DataFrame, needle: str) -> DataFrame:
    """Customers whose email contains ``needle`` as a literal substring, ignoring case."""
    hit = F.instr(F.lower(F.col("customer_email")), needle.lower()) > 0
    return (flat.where(hit).groupBy("customer_id")
            .agg(F.min("customer_name").alias("name"),
                 F.countDistinct("order_id").cast("long").alias("orders"),
                 F.sum("line_total").cast("decimal(22,2)").alias("revenue")))


def suspicious_lines(flat: DataFrame) -> DataFrame:
    """Lines worth a look: zero quantity, a total that is not price * quantity, or an unknown status.

    One row per line and reason; the fact itself is not changed.
    """
    reasons = F.array_compact(F.array(
        F.when(F.col("quantity") == 0, F.lit("zero_quantity")),
        F.when(~(F.col("line_total") == F.col("price") * F.col("quantity")), F.lit("total_mismatch")),
        F.when(~F.col("order_status").isin(*STATUSES), F.lit("unknown_status")),
    ))
    return (flat.withColumn("reasons", reasons).where(F.size("reasons") > 0)
            .select("*", F.explode("reasons").alias("reason")).drop("reasons"))


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: returning customers, their share and their revenue.

    Lines are summed per customer and month first, so what follows grows with
    customers and months only.
    """
    monthly = lines.groupBy("customer_id", month_start(F.col("order_date")).alias("month")).agg(
        F.sum("line_total").alias("revenue"))
    joined = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counted = joined.groupBy("cohort", "month").agg(F.count("customer_id").alias("customers"),
                                                    F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    sized = counted.withColumn("cohort_size", size)
    return sized.select("cohort", "month", "customers", "cohort_size",
                        (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def sales_change(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Quantity and revenue of every product from ``start`` to ``end`` and in the equally long range before.

    ``lines`` holds the lines of both ranges; a range without lines of a product gives 0.
    """
    current = F.col("order_date").between(F.lit(start), F.lit(end))
    quantity = lambda wanted: F.sum(F.when(wanted, F.col("quantity")).otherwise(0)).cast("long")
    revenue = lambda wanted: F.sum(F.when(wanted, F.col("line_total")).otherwise(0)).cast("decimal(22,2)")
    # by name first: sums alone are hashed, while the least name needs sorted rows, which are few by then
    named = lines.groupBy("product_id", "product_name").agg(
        quantity(current).alias("quantity"), quantity(~current).alias("previous_quantity"),
        revenue(current).alias("revenue"), revenue(~current).alias("previous_revenue"))
    sums = {c: F.sum(c).cast(named.schema[c].dataType) for c in named.columns[2:]}
    totals = named.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"), *(total.alias(c) for c, total in sums.items()))
    return totals.withColumn("revenue_change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(22,2)"))
