"""Normalising the packed order export into third normal form, and back.

The export packs an order's lines into three parallel comma-separated lists.
:func:`validate_rows` names every rule a row breaks, :func:`unpack_lines`
zips the lists of valid rows into one row per line, and :func:`shop_tables`
factors the lines into customers, addresses, categories, products, orders and
order items with dense ids.  :func:`flatten_orders` joins them back into the
wide sales fact and :func:`pack_lines` re-packs lines into export rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timefn import utc_midnight
from shoplens.operators.ordering import with_dense_ids

STATUSES = ["new", "paid", "shipped", "delivered", "cancelled"]

# Product categories in id order, each with the words that place a product in it
# (matched as case-insensitive substrings of the name, first category wins);
# a product matching none belongs to the last one.
CATEGORY_RULES = [
    ("Computers", ["Laptop", "SSD"]),
    ("Accessories", ["Mouse", "Hub", "Desk Mat", "Charger", "Cable"]),
    ("Peripherals", ["Keyboard", "Monitor", "Camera", "Headset", "Speaker"]),
    ("Mobile", ["Smartphone", "Tablet"]),
    ("Network", []),
]

REQUIRED_COLUMNS = ["order_id", "order_date", "customer_name", "customer_email", "customer_phone",
                    "delivery_address", "product_names", "product_prices", "product_quantities",
                    "total_amount", "status"]

MONEY = "decimal(12,2)"


def _items(col: str) -> Column:
    """The list in ``col`` split on ',' with each element trimmed."""
    return F.transform(F.split(F.col(col), ","), lambda x: F.trim(x))


def _price_ok(x: Column) -> Column:
    # the sign is tested before rounding to cents, which would turn -0.001 into 0.00
    return F.coalesce(x.try_cast(MONEY).isNotNull() & (x.try_cast("decimal(38,18)") >= 0), F.lit(False))


def _quantity_ok(x: Column) -> Column:
    return F.coalesce(x.try_cast("int") > 0, F.lit(False))


def rule_checks(raw: DataFrame) -> dict[str, Column]:
    """Each rule's failure condition; a rule whose inputs are null does not fail (except not_null)."""
    names, prices, qtys = _items("product_names"), _items("product_prices"), _items("product_quantities")
    checks: dict[str, Column] = {f"not_null_{c}": F.col(c).isNull() for c in REQUIRED_COLUMNS}
    shape_ok = ((F.size(names) == F.size(prices)) & (F.size(prices) == F.size(qtys))
                & (F.size(names) >= 1)
                & F.forall(names, lambda x: x != "") & F.forall(prices, lambda x: x != "")
                & F.forall(qtys, lambda x: x != ""))
    all_given = names.isNotNull() & prices.isNotNull() & qtys.isNotNull()
    checks["list_lengths"] = F.coalesce(all_given & ~shape_ok, F.lit(False))
    checks["bad_price"] = F.coalesce(~F.forall(prices, _price_ok), F.lit(False))
    checks["bad_quantity"] = F.coalesce(~F.forall(qtys, _quantity_ok), F.lit(False))
    checks["bad_status"] = F.coalesce(~F.col("status").isin(*STATUSES), F.lit(False))
    return checks


def _line_total_sum(prices: Column, qtys: Column) -> Column:
    amounts = F.zip_with(prices, qtys, lambda p, q: p.try_cast(MONEY) * q.try_cast("int"))
    return F.aggregate(amounts, F.lit(0).cast("decimal(38,2)"), lambda acc, x: acc + x)


def is_quarantined() -> Column:
    """Whether ``failed_rules`` keeps a row out of normalisation; a wrong total alone does not."""
    return F.size(F.array_remove("failed_rules", "total_mismatch")) > 0


def validate_rows(raw: DataFrame) -> DataFrame:
    """``raw`` with ``failed_rules``: the names of every rule the row breaks (empty when valid).

    ``total_mismatch`` (stated total differs from the sum of price * quantity)
    is only judged for rows passing every other rule.
    """
    checks = rule_checks(raw)
    others = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    total = _line_total_sum(_items("product_prices"), _items("product_quantities"))
    mismatch = F.when((F.size(others) == 0) & (F.col("total_amount") != total), F.lit("total_mismatch"))
    return raw.withColumn("failed_rules", F.array_compact(F.concat(others, F.array(mismatch))))


def violations(raw: DataFrame) -> DataFrame:
    """One row per (input row, failed rule); repeated bad rows are reported once per copy."""
    checked = validate_rows(raw)
    return checked.select("order_id", F.explode("failed_rules").alias("rule"))


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows passing every rule except the total check, exact repeats counted once."""
    checks = rule_checks(raw)
    bad = None
    for cond in checks.values():
        bad = cond if bad is None else (bad | cond)
    return raw.where(~bad).distinct()


def unpack_lines(valid: DataFrame) -> DataFrame:
    """One row per list position of each valid row: the first normal form of the export."""
    zipped = F.arrays_zip(
        _items("product_names").alias("name"),
        F.transform(_items("product_prices"), lambda x: x.try_cast(MONEY)).alias("price"),
        F.transform(_items("product_quantities"), lambda x: x.try_cast("int")).alias("qty"))
    exploded = valid.select("*", F.posexplode(zipped).alias("_pos", "_line"))
    return exploded.select(
        "order_id", "order_date", "customer_name", "customer_email", "customer_phone", "delivery_address",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_line.name").alias("product_name"),
        F.col("_line.price").alias("product_price"),
        F.col("_line.qty").alias("quantity"),
        (F.col("_line.price") * F.col("_line.qty")).cast(MONEY).alias("line_amount"),
        F.col("total_amount").alias("order_total"),
        "status")


def category_of(name: Column) -> Column:
    """Category id 1..5 of a product name by :data:`CATEGORY_RULES`."""
    lowered = F.lower(name)
    expr = F.lit(len(CATEGORY_RULES))
    for idx in range(len(CATEGORY_RULES) - 1, -1, -1):
        words = CATEGORY_RULES[idx][1]
        if not words:
            continue
        hit = None
        for w in words:
            cond = F.instr(lowered, w.lower()) > 0
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(idx + 1)).otherwise(expr)
    return expr.cast("int")


def categories_table(spark) -> DataFrame:
    rows = [(i + 1, name) for i, (name, _) in enumerate(CATEGORY_RULES)]
    return spark.createDataFrame(rows, "category_id int, name string")


def extract_customers(valid: DataFrame) -> DataFrame:
    """One row per email as stored: minimum name and phone, ids 1..n in email order."""
    per_email = valid.groupBy(F.col("customer_email").alias("email")).agg(
        F.min("customer_name").alias("name"), F.min("customer_phone").alias("phone"))
    numbered = with_dense_ids(per_email, ["email"], "customer_id")
    return numbered.select("customer_id", "name", "email", "phone")


def extract_products(lines: DataFrame) -> DataFrame:
    """One row per trimmed product name: lowest price, ids 1..n in name order, category by rule."""
    per_name = lines.groupBy(F.col("product_name").alias("name")).agg(
        F.min("product_price").alias("price"))
    numbered = with_dense_ids(per_name, ["name"], "product_id")
    return numbered.select("product_id", "name", category_of(F.col("name")).alias("category_id"),
                           F.col("price").cast(MONEY))


def extract_addresses(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (customer, delivery address as stored), ids in customer then address order."""
    pairs = (valid.select(F.col("customer_email").alias("email"), F.col("delivery_address").alias("address"))
             .distinct().join(customers.select("customer_id", "email"), "email")
             .select("customer_id", "address"))
    numbered = with_dense_ids(pairs, ["customer_id", "address"], "address_id")
    return numbered.select("address_id", "customer_id", "address")


def merge_lines(lines: DataFrame) -> DataFrame:
    """One row per (order, product name): summed quantity, lowest price and lines merged."""
    return lines.groupBy("order_id", "product_name").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.min("product_price").cast(MONEY).alias("price_at_order"),
        F.count(F.lit(1)).cast("long").alias("line_count"))


@dataclass
class ShopTables:
    """The third-normal-form shop, plus the 1NF lines it came from."""

    lines: DataFrame
    customers: DataFrame
    addresses: DataFrame
    categories: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "addresses": self.addresses, "categories": self.categories,
                "products": self.products, "orders": self.orders, "order_items": self.order_items}


def shop_tables(valid: DataFrame) -> ShopTables:
    """Factor valid export rows (see :func:`valid_rows`), best read from a stored table, into the six shop tables.

    The lines are persisted, since several tables read them; whoever has written
    the tables can release them.  Dense ids are numbered over persisted range
    partitions (see :func:`with_dense_ids`), never in a single task.
    """
    spark = valid.sparkSession
    lines = unpack_lines(valid).persist(StorageLevel.MEMORY_AND_DISK)
    customers = extract_customers(valid)
    products = extract_products(lines)
    addresses = extract_addresses(valid, customers)
    orders = (valid.join(customers.select("customer_id", F.col("email").alias("customer_email")),
                         "customer_email")
              .join(addresses.select("address_id", "customer_id", F.col("address").alias("delivery_address")),
                    ["customer_id", "delivery_address"])
              .select(F.col("order_id").cast("long"), F.col("customer_id").cast("long"),
                      F.col("address_id").cast("long"), "order_date", "status",
                      F.col("total_amount").cast(MONEY)))
    items = (merge_lines(lines).join(products.select("product_id", F.col("name").alias("product_name")),
                                     "product_name")
             .select(F.col("order_id").cast("long"), F.col("product_id").cast("long"), "quantity",
                     "price_at_order"))
    return ShopTables(lines, customers, addresses, categories_table(spark), products, orders, items)


def flatten_orders(t: ShopTables) -> DataFrame:
    """The 14-column order-line fact: one row per order item with its order, customer, product and category.

    Region is the delivery address up to its first comma.  Items are joined to
    orders on order_id (the one large join); every other side is a dimension.
    """
    orders = t.orders.join(t.customers.select("customer_id", F.col("name").alias("customer_name"),
                                              F.col("email").alias("customer_email")), "customer_id")
    orders = orders.join(t.addresses.select("address_id", "address"), "address_id")
    products = t.products.join(t.categories.select("category_id", F.col("name").alias("category")),
                               "category_id").select("product_id", F.col("name").alias("product_name"),
                                                     "category")
    joined = t.order_items.join(orders, "order_id").join(products, "product_id")
    return joined.select(
        "order_date", utc_midnight(F.col("order_date")).alias("order_datetime"),
        "order_id", "customer_id", "customer_name", "customer_email",
        F.substring_index(F.col("address"), ",", 1).alias("region"),
        "product_id", "product_name", "category", F.col("quantity").cast("long"),
        F.col("price_at_order").alias("price"),
        (F.col("quantity") * F.col("price_at_order")).cast(MONEY).alias("line_total"),
        F.col("status").alias("order_status"))


def pack_lines(lines: DataFrame) -> DataFrame:
    """One export row per order: lists joined with ', ' in line order, total = sum of line amounts.

    Each order's lines are collected together; an order's lines are few, so the
    collected list is bounded by the order, not by the data.
    """
    per_order = lines.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.min("customer_email").alias("customer_email"),
        F.min("status").alias("status"),
        F.sort_array(F.collect_list(F.struct("line_no", "product_name", "product_price", "quantity")))
        .alias("_lines"),
        F.sum("line_amount").cast("decimal(22,2)").alias("total_amount"))
    return per_order.select(
        "order_id", "order_date", "customer_email",
        F.array_join(F.transform("_lines", lambda x: x["product_name"]), ", ").alias("product_names"),
        F.array_join(F.transform("_lines", lambda x: x["product_price"].cast("string")), ", ")
        .alias("product_prices"),
        F.array_join(F.transform("_lines", lambda x: x["quantity"].cast("string")), ", ")
        .alias("product_quantities"),
        "total_amount", "status")


def dependency_anomalies(lines: DataFrame, deps: list[tuple[str, str]]) -> DataFrame:
    """Keys that hold more than one distinct non-null dependent value, per dependency."""
    out = None
    for key, dep in deps:
        one = (lines.groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.countDistinct(F.col(dep).cast("string")).cast("long").alias("distinct_values"))
            .where(F.col("distinct_values") > 1)
            .select(F.lit(f"{key}->{dep}").alias("dependency"), F.col("key_value").cast("string"),
                    "rows", "distinct_values"))
        out = one if out is None else out.unionByName(one)
    return out
