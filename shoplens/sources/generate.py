"""Synthetic data by fixed formulas, for like-for-like benchmarks.

Every generator is one distributed ``spark.range(n)`` followed by column
expressions of the row number, so generation scales with the cluster and the
same parameters always give the same rows.  Random-looking values come from a
hash of (seed, row), never from a sequential random stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.hashing import xxhash64_seed0
from shoplens.functions.timefn import epoch_seconds, utc_date, utc_midnight

STATUSES = ["new", "paid", "shipped", "delivered", "cancelled"]

# The twelve-product catalogue of the sales benchmark: (name, category, price), product ids 1..12 in this order.
BENCH_PRODUCTS = [
    ("Laptop Pro 15", "Computers", "125000"),
    ("Wireless Mouse", "Accessories", "1900"),
    ("Mechanical Keyboard", "Peripherals", "6500"),
    ("USB-C Hub", "Accessories", "4200"),
    ("Monitor 27", "Peripherals", "31000"),
    ("Desk Mat", "Accessories", "1200"),
    ("Web Camera", "Peripherals", "7900"),
    ("Headphones", "Peripherals", "11500"),
    ("Smartphone X", "Mobile", "84000"),
    ("Tablet Air", "Mobile", "56000"),
    ("External SSD 1TB", "Computers", "9800"),
    ("Router AX3000", "Network", "7200"),
]

CLICK_TYPES = ["page_view", "search", "product_view", "add_to_cart", "checkout", "logout"]
EVENT_TYPES = ["page_view", "add_to_cart", "checkout", "payment", "logout"]
SEGMENTS = ["new", "regular", "vip", "at_risk"]
# Metric name with the range its uniform values are drawn from.
METRIC_RANGES = [("cpu_usage", 20.0, 95.0), ("memory_usage", 512.0, 16384.0),
                 ("request_latency", 5.0, 455.0), ("disk_io", 100.0, 1000.0)]

_START = "2026-01-01 00:00:00"


def _pick(values: list, index: Column) -> Column:
    """``values[index]`` (0-based) as a column."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _padded(n: Column, width: int) -> Column:
    return F.lpad(n.cast("string"), width, "0")


def _instant(offset_seconds: Column) -> Column:
    return F.timestamp_seconds(F.lit(epoch_seconds(_START)) + offset_seconds)


def sales_fact(spark: SparkSession, n: int, products: list[tuple[str, str, str]] = BENCH_PRODUCTS) -> DataFrame:
    """Flat sales lines: one per r in 0..n-1 with date, customer, region, product and status by formula."""
    r = F.col("id")
    pid = r % len(products) + 1
    cust = r % 250 + 1
    date = F.date_add(F.lit("2026-01-01").cast("date"), (r % 150).cast("int"))
    price = _pick([p[2] for p in products], pid - 1).cast("decimal(12,2)")
    qty = (r % 4 + 1).cast("long")
    return spark.range(n).select(
        date.alias("order_date"),
        F.timestamp_seconds(F.unix_seconds(utc_midnight(date)) + r * 37 % 86400).alias("order_datetime"),
        (F.floor(r / 3) + 1).cast("long").alias("order_id"),
        cust.cast("long").alias("customer_id"),
        F.concat(F.lit("Customer "), _padded(cust, 3)).alias("customer_name"),
        F.concat(F.lit("customer"), _padded(cust, 3), F.lit("@shop.test")).alias("customer_email"),
        F.concat(F.lit("Region "), (r % 8 + 1).cast("string")).alias("region"),
        pid.cast("long").alias("product_id"),
        _pick([p[0] for p in products], pid - 1).alias("product_name"),
        _pick([p[1] for p in products], pid - 1).alias("category"),
        qty.alias("quantity"), price.alias("price"),
        (price * qty).cast("decimal(12,2)").alias("line_total"),
        _pick(STATUSES, r % 5).alias("order_status"))


def clickstream(spark: SparkSession, n: int, offset: int = 0) -> DataFrame:
    """Clicks of 100,000 users, one a second from the start instant plus ``offset``."""
    r = F.col("id")
    t = _instant(r + offset)
    return spark.range(n).select(
        utc_date(t).alias("event_date"), t.alias("event_time"), (r % 100000 + 1).cast("long").alias("user_id"),
        F.concat(F.lit("session_"), F.floor((r + offset) / 20).cast("string")).alias("session_id"),
        _pick(CLICK_TYPES, r % 6).alias("event_type"),
        F.concat(F.lit("/page/"), (r % 1000).cast("string")).alias("page_url"),
        (r % 5000 + 50).cast("long").alias("duration_ms"))


def event_batch(spark: SparkSession, n: int, offset: int = 0, label: str = "initial",
                source: str = "replica1") -> DataFrame:
    """Application events, one a second, with a ``batch=..; event_id=..; source=..`` payload."""
    r = F.col("id")
    return spark.range(n).select(
        _instant(r + offset).alias("event_time"), _pick(EVENT_TYPES, r % 5).alias("event_type"),
        (r % 25000 + 1).cast("long").alias("user_id"),
        F.concat(F.lit(f"batch={label}; event_id="), (r + offset).cast("string"),
                 F.lit(f"; source={source}")).alias("payload"))


def user_dictionary(spark: SparkSession, n: int) -> DataFrame:
    """Users 1..n in four segments by row number."""
    r = F.col("id")
    return spark.range(n).select((r + 1).cast("long").alias("user_id"),
                                 F.concat(F.lit("user_"), (r + 1).cast("string")).alias("name"),
                                 _pick(SEGMENTS, r % 4).alias("segment"))


def host_metrics(spark: SparkSession, n: int, as_of: str, seed: int) -> DataFrame:
    """Samples of 200 hosts and four metrics over the day before ``as_of``; values uniform per metric.

    The uniform value is a function of (seed, row) through a 64-bit hash, so a
    rerun with the same seed gives equal rows.
    """
    r = F.col("id")
    k = r % len(METRIC_RANGES)
    lo = _pick([m[1] for m in METRIC_RANGES], k)
    hi = _pick([m[2] for m in METRIC_RANGES], k)
    bits = F.col("_h").bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    return spark.range(n).withColumn("_h", xxhash64_seed0(F.lit(seed).cast("long"), r)).select(
        F.timestamp_seconds(F.lit(epoch_seconds(as_of)) - r % 86400).alias("timestamp"),
        F.concat(F.lit("app-"), (r % 200 + 1).cast("string")).alias("host"),
        _pick([m[0] for m in METRIC_RANGES], k).alias("metric_name"),
        F.round(lo + u * (hi - lo), 3).alias("value"))


def _draw(purpose: str, below: int | Column, *key: Column) -> Column:
    """A number from 0 to below - 1 that depends on the purpose and the key alone."""
    return F.pmod(F.xxhash64(F.lit(purpose), *key), F.lit(below) if isinstance(below, int) else below)


def packed_orders(spark: SparkSession, n: int, products: list[tuple[str, str, str]] = BENCH_PRODUCTS) -> DataFrame:
    """The packed order export: n orders of one to three lines as parallel ', '-joined lists.

    Everything is drawn by hash, so a rerun gives the same orders.  There is
    about one customer to eight orders; name, email, phone and address are the customer's.
    """
    order, customer = F.col("id"), F.col("_customer")
    catalogue = F.array(*[F.struct(F.lit(p[0]).alias("name"), F.lit(p[2]).alias("price")) for p in products])

    def line(number: Column) -> Column:
        product = F.get(catalogue, _draw("product", len(products), order, number).cast("int"))
        return F.struct(product["name"].alias("name"), product["price"].alias("price"),
                        (_draw("quantity", 5, order, number) + 1).alias("quantity"))

    def listed(field: str) -> Column:
        return F.array_join(F.transform("_lines", lambda x: x[field].cast("string")), ", ")
    total = F.aggregate("_lines", F.lit(0).cast("decimal(22,2)"), lambda sum_, x: (
        sum_ + x["price"].cast("decimal(12,2)") * x["quantity"]).cast("decimal(22,2)"))
    orders = spark.range(1, n + 1).withColumn("_customer", _draw("customer", max(1, n // 8), order)).withColumn(
        "_lines", F.transform(F.sequence(F.lit(0).cast("long"), _draw("lines", 3, order)), line))
    return orders.select(
        order.alias("order_id"),
        F.date_add(F.lit("2026-01-01").cast("date"), _draw("day", 181, order).cast("int")).alias("order_date"),
        F.concat(F.lit("Buyer "), customer.cast("string")).alias("customer_name"),
        F.concat(F.lit("buyer"), customer.cast("string"), F.lit("@mail.example")).alias("customer_email"),
        F.concat(F.lit("555"), F.lpad(_draw("phone", 10 ** 7, customer).cast("string"), 7, "0")).alias("customer_phone"),
        F.concat_ws(" ", _draw("house", 200, customer).cast("string"), F.lit("Road"),
                    _draw("road", 300, customer).cast("string")).alias("delivery_address"),
        listed("name").alias("product_names"), listed("price").alias("product_prices"),
        listed("quantity").alias("product_quantities"), total.cast("decimal(12,2)").alias("total_amount"),
        _pick(STATUSES, _draw("status", len(STATUSES), order)).alias("status"))


def search_catalog(spark: SparkSession, n: int, words: dict[str, DataFrame], seed: int = 7) -> DataFrame:
    """Catalogue documents built by formula from word tables.

    ``words`` maps ``category``, ``brand``, ``color``, ``material``, ``term``
    (product types) and ``russian`` to DataFrames ``(idx, word)`` with ``idx``
    running 0..size-1.  Every word and attribute is drawn by a hash of the
    document id, the seed and its purpose.  Words are picked by joins on the
    drawn index, so the word tables never pass through the driver.
    """
    i = F.col("id")
    draw = lambda purpose, below: _draw(purpose, below, i, F.lit(seed))
    picks = ["category", "brand", "color", "material", "main", "extra", "ru1", "ru2", "ru3"]
    table_of = {"main": "term", "extra": "term", "ru1": "russian", "ru2": "russian", "ru3": "russian"}
    sizes = {name: df.agg(F.count(F.lit(1)).alias(f"_n_{name}")) for name, df in words.items()}
    docs = spark.range(1, n + 1)
    for name, size in sizes.items():
        docs = docs.crossJoin(F.broadcast(size))
    for alias in picks:
        table = table_of.get(alias, alias)
        w = words[table].select(F.col("idx").alias(f"_i_{alias}"), F.col("word").alias(alias))
        size = F.col(f"_n_{table}")
        docs = docs.withColumn(f"_i_{alias}", F.when(size > 0, draw(alias, size))).join(w, f"_i_{alias}", "left")
    title = F.concat_ws(" ", F.col("brand"), F.initcap(F.col("main")), _padded(i, 6))
    russian = F.concat_ws(" ", F.col("ru1"), F.col("ru2"), F.col("ru3"))
    description = F.concat(
        F.lit("<p>"), title, F.lit(" &ndash; "), F.col("extra"), F.lit(" with fast delivery.</p><ul><li>"), russian,
        F.lit("</li><li>warranty &amp; support</li></ul><!-- generated -->"))
    # prices span three orders of magnitude, most of them low; one document in ten has no reviews and so no rating
    price = F.exp(F.lit(2.0) + draw("price", 7000) / 1000)
    reviews = F.when(draw("reviewed", 10) > 0, draw("reviews", 800) + 1).otherwise(0)
    rating = F.when(reviews > 0, (F.lit(500) - draw("rating", 350)) / 100)
    memory = _pick(["4gb", "8gb", "16gb", "32gb"], draw("memory", 4))
    tags = F.to_json(F.struct("color", "material", (draw("wireless", 3) == 0).alias("wireless"),
                              (draw("gaming", 5) == 0).alias("gaming"), memory.alias("memory")))
    return docs.select(
        i.alias("id"), title.alias("title"), description.alias("description"),
        F.col("category"), F.col("brand"), price.cast("decimal(12,2)").alias("price"),
        rating.cast("decimal(3,2)").alias("rating"), reviews.cast("int").alias("reviews_count"),
        (draw("stock", 8) > 0).alias("in_stock"), tags.alias("tags"),
        F.timestamp_seconds(F.lit(epoch_seconds("2026-06-30")) - draw("age", 86400 * 900)).alias("created_at"))
