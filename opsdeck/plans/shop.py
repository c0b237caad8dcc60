"""Shop reports: orders, customers, products and their lines.

Every job takes the folder holding the tables and returns a DataFrame.  Orders
are redelivered as identical copies, so jobs that count orders first keep one
row per ``order_id``.  Aggregates run before joins wherever the join only
needs per-key totals, so hot keys (customer 1, product 1) are combined
map-side instead of being joined row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.functions.common import clean_lower, round_half_up
from opsdeck.functions.jsonfields import ROW_JSON, field_is_string, field_number
from opsdeck.operators.ranking import (global_row_number, latest_per_key, rank_within_groups,
                                       top_k, top_n_per_group)
from opsdeck.session import new_output_dir
from opsdeck.sources.sinks import read_quarters, write_by_quarter
from opsdeck.sources.tables import read_distinct, read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 12, 31, tzinfo=UTC)


def _orders(spark, base, where=None):
    return read_distinct(spark, base, "shop_orders", where)


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- order counts

def orders_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Order count and billed amount per cleaned status."""
    return _orders(spark, base) \
        .groupBy(clean_lower("status").alias("status")) \
        .agg(F.count(F.lit(1)).alias("orders"),
             F.sum("total").cast("decimal(38,2)").alias("billed"))


ORDERS_BY_STATUS_SQL = """
SELECT lower(trim(status)) AS status, count(*) AS orders,
       CAST(sum(total) AS DECIMAL(38,2)) AS billed
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1
"""


def top_customers(spark: SparkSession, base: str, status: str = "paid",
                  k: int = 5) -> DataFrame:
    """Customers with the highest spend on orders of one status."""
    per_customer = _orders(spark, base, clean_lower("status") == status) \
        .groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("order_count"),
             F.sum("total").cast("decimal(38,2)").alias("spend"))
    customers = read_table(spark, base, "shop_customers") \
        .select("customer_id", "name", "email")
    joined = per_customer.join(customers, "customer_id")
    ranked = top_k(joined, [F.col("spend").desc_nulls_last(),
                            F.col("customer_id").asc()], k)
    return ranked.select("rank", "customer_id", "name", "email", "order_count", "spend")


TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id) AS INT) AS rank, *
FROM (SELECT c.customer_id, c.name, c.email, count(*) AS order_count,
             CAST(sum(o.total) AS DECIMAL(38,2)) AS spend
      FROM (SELECT DISTINCT * FROM shop_orders) o
      JOIN shop_customers c USING (customer_id)
      WHERE lower(trim(o.status)) = 'paid'
      GROUP BY ALL)
ORDER BY rank LIMIT 5
"""


def top_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Best-selling products by units, with revenue, over every line."""
    per_product = read_table(spark, base, "order_lines") \
        .groupBy("product_id") \
        .agg(F.sum("qty").cast("long").alias("units"),
             F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"))
    products = read_table(spark, base, "products").select("product_id", "sku", "name")
    joined = per_product.join(products, "product_id")
    ranked = top_k(joined, [F.col("units").desc(), F.col("product_id").asc()], k)
    return ranked.select("rank", "product_id", "sku", "name", "units", "revenue")


TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INT) AS rank, *
FROM (SELECT p.product_id, p.sku, p.name, CAST(sum(l.qty) AS BIGINT) AS units,
             CAST(sum(l.qty * l.unit_price) AS DECIMAL(38,2)) AS revenue
      FROM order_lines l JOIN products p USING (product_id) GROUP BY ALL)
ORDER BY rank LIMIT 10
"""


def recent_orders(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF,
                  days: int = 30) -> DataFrame:
    """Orders of the last ``days`` days with customer name and line count;
    orders without lines or of unknown customers drop out."""
    cutoff = as_of - dt.timedelta(days=days)
    orders = _orders(spark, base, F.col("created_at") >= _ts(cutoff))
    line_counts = read_table(spark, base, "order_lines") \
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    customers = read_table(spark, base, "shop_customers") \
        .select("customer_id", F.col("name").alias("customer_name"))
    return orders.join(line_counts, "order_id").join(customers, "customer_id") \
        .select("order_id", "customer_name", clean_lower("status").alias("status"),
                "total", "created_at", "line_count")


RECENT_ORDERS_SQL = """
SELECT o.order_id, c.name AS customer_name, lower(trim(o.status)) AS status, o.total,
       o.created_at, l.line_count
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN shop_customers c USING (customer_id)
JOIN (SELECT order_id, count(*) AS line_count FROM order_lines GROUP BY 1) l USING (order_id)
WHERE o.created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
"""


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and line count per product category (null category is a group)."""
    per_product = read_table(spark, base, "order_lines") \
        .groupBy("product_id") \
        .agg(F.sum(F.col("qty") * F.col("unit_price")).alias("revenue"),
             F.count(F.lit(1)).alias("line_count"))
    products = read_table(spark, base, "products").select("product_id", "category")
    return per_product.join(products, "product_id") \
        .groupBy("category") \
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
             F.sum("line_count").cast("long").alias("line_count"))


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(l.qty * l.unit_price) AS DECIMAL(38,2)) AS revenue,
       count(*) AS line_count
FROM order_lines l JOIN products p USING (product_id) GROUP BY 1
"""


def sales_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Orders, total sales and mean ticket per customer segment."""
    per_customer = _orders(spark, base).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("total_sales"),
        F.count("total").alias("priced"))
    customers = read_table(spark, base, "shop_customers").select("customer_id", "segment")
    by_segment = per_customer.join(customers, "customer_id").groupBy("segment").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"),
        F.sum("priced").alias("priced"))
    avg = F.try_divide(F.col("total_sales").cast("decimal(38,6)"),
                       F.col("priced").cast("decimal(38,0)"))
    return by_segment.select(
        "segment", "orders", "total_sales",
        round_half_up(avg, 2).cast("decimal(16,2)").alias("avg_ticket"))


SALES_BY_SEGMENT_SQL = """
SELECT c.segment, count(*) AS orders, CAST(sum(o.total) AS DECIMAL(38,2)) AS total_sales,
       CAST(round(avg(o.total), 2) AS DECIMAL(16,2)) AS avg_ticket
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN shop_customers c USING (customer_id)
GROUP BY 1
"""


def payment_stats(spark: SparkSession, base: str) -> DataFrame:
    """Order count and mean payment amount from the payment JSON, per status."""
    amount = field_number("payment", "amount", "decimal(30,6)")
    return _orders(spark, base) \
        .select(clean_lower("status").alias("status"), amount.alias("amount")) \
        .groupBy("status") \
        .agg(F.count(F.lit(1)).alias("orders"),
             F.count("amount").alias("with_amount"),
             round_half_up(F.avg("amount"), 2).cast("decimal(16,2)").alias("avg_amount"))


PAYMENT_STATS_SQL = """
WITH o AS (
  SELECT lower(trim(status)) AS status,
         CASE WHEN json_valid(payment)
              THEN TRY_CAST(json_extract_string(payment, '$.amount') AS DECIMAL(30,6)) END AS amount
  FROM (SELECT DISTINCT * FROM shop_orders))
SELECT status, count(*) AS orders, count(amount) AS with_amount,
       CAST(round(avg(amount), 2) AS DECIMAL(16,2)) AS avg_amount
FROM o GROUP BY 1
"""


# ---------------------------------------------------------------- joins

def order_details(spark: SparkSession, base: str) -> DataFrame:
    """Every order line joined to its order, customer and product."""
    orders = _orders(spark, base).select(
        "order_id", "customer_id", clean_lower("status").alias("status"), "created_at")
    lines = read_table(spark, base, "order_lines")
    customers = read_table(spark, base, "shop_customers") \
        .select("customer_id", F.col("name").alias("customer_name"))
    products = read_table(spark, base, "products") \
        .select("product_id", F.col("name").alias("product_name"))
    return lines.join(orders, "order_id").join(customers, "customer_id") \
        .join(products, "product_id") \
        .select("line_id", "order_id", "customer_id", "customer_name", "product_id",
                "product_name", "status", "qty", "unit_price",
                (F.col("qty") * F.col("unit_price")).cast("decimal(21,2)").alias("amount"),
                "created_at")


ORDER_DETAILS_SQL = """
SELECT l.line_id, l.order_id, o.customer_id, c.name AS customer_name, l.product_id,
       p.name AS product_name, lower(trim(o.status)) AS status, l.qty, l.unit_price,
       CAST(l.qty * l.unit_price AS DECIMAL(21,2)) AS amount, o.created_at
FROM order_lines l
JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
JOIN shop_customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id
"""


def orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    """Children whose parent is missing (a null key is an orphan), for every
    foreign key of the shop tables."""
    lines = read_table(spark, base, "order_lines")
    orders = _orders(spark, base)
    order_keys = orders.select("order_id")
    product_keys = read_table(spark, base, "products").select("product_id")
    customer_keys = read_table(spark, base, "shop_customers").select("customer_id")
    line_order = lines.join(order_keys, "order_id", "left_anti").select(
        F.lit("order_lines.order_id").alias("relation"),
        F.col("line_id").alias("child_id"), F.col("order_id").alias("parent_key"))
    line_product = lines.join(product_keys, "product_id", "left_anti").select(
        F.lit("order_lines.product_id").alias("relation"),
        F.col("line_id").alias("child_id"), F.col("product_id").alias("parent_key"))
    order_customer = orders.join(customer_keys, "customer_id", "left_anti").select(
        F.lit("shop_orders.customer_id").alias("relation"),
        F.col("order_id").alias("child_id"), F.col("customer_id").alias("parent_key"))
    return line_order.unionByName(line_product).unionByName(order_customer)


ORPHAN_ROWS_SQL = """
SELECT 'order_lines.order_id' AS relation, line_id AS child_id, order_id AS parent_key
FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'order_lines.product_id', line_id, product_id
FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
UNION ALL
SELECT DISTINCT 'shop_orders.customer_id', order_id, customer_id
FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
"""


def last_order_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's newest order and order count, keeping customers who
    never ordered."""
    orders = _orders(spark, base).withColumn("status", clean_lower("status"))
    newest = latest_per_key(orders, ["customer_id"], ["created_at", "order_id"],
                            ["status", "total"], prefix="last_")
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    per_customer = counts.join(newest, "customer_id")
    customers = read_table(spark, base, "shop_customers").select("customer_id")
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id", F.coalesce("order_count", F.lit(0)).alias("order_count"),
        "last_order_id", "last_status", "last_total", "last_created_at")


LAST_ORDER_PER_CUSTOMER_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC) AS rn,
             count(*) OVER (PARTITION BY customer_id) AS n FROM o)
SELECT c.customer_id, coalesce(r.n, 0) AS order_count, r.order_id AS last_order_id,
       lower(trim(r.status)) AS last_status, r.total AS last_total, r.created_at AS last_created_at
FROM shop_customers c LEFT JOIN r ON r.customer_id = c.customer_id AND r.rn = 1
"""


def newest_orders_per_customer(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` newest orders of every customer at once."""
    orders = _orders(spark, base)
    ranked = top_n_per_group(orders, ["customer_id"],
                             [F.col("created_at").desc(), F.col("order_id").desc()], n)
    return ranked.select("customer_id", "rank", "order_id",
                         clean_lower("status").alias("status"), "total", "created_at")


NEWEST_ORDERS_PER_CUSTOMER_SQL = """
SELECT customer_id, CAST(rank AS INT) AS rank, order_id, lower(trim(status)) AS status, total, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC) AS rank
      FROM (SELECT DISTINCT * FROM shop_orders))
WHERE rank <= 10
"""


def priciest_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The most expensive products, null prices last."""
    products = read_table(spark, base, "products").select(
        "product_id", "sku", "name", "price", "stock")
    ranked = top_k(products, [F.col("price").desc_nulls_last(), F.col("product_id").asc()], k)
    return ranked.select("rank", "product_id", "sku", "name", "price", "stock")


PRICIEST_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, product_id) AS INT) AS rank,
       product_id, sku, name, price, stock
FROM products ORDER BY rank LIMIT 10
"""


# ---------------------------------------------------------------- paging

def _newest_first():
    return [F.col("created_at").desc(), F.col("order_id").desc()]


def orders_page_offset(spark: SparkSession, base: str, offset: int = 10000,
                       size: int = 20) -> DataFrame:
    """One page of orders, newest first, after skipping ``offset`` rows.

    Planned as a bounded top-(offset + size) per partition; no full sort."""
    orders = _orders(spark, base).select(
        "order_id", "customer_id", clean_lower("status").alias("status"), "total",
        "created_at")
    page = orders.orderBy(*_newest_first()).offset(offset).limit(size)
    numbered = top_n_per_group(page.withColumn("_g", F.lit(0)), ["_g"],
                               _newest_first(), size, "_pos")
    return numbered.select((F.col("_pos") + F.lit(offset)).cast("long").alias("position"),
                           "order_id", "customer_id", "status", "total", "created_at")


ORDERS_PAGE_OFFSET_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, order_id DESC) AS position,
         order_id, customer_id, lower(trim(status)) AS status, total, created_at
  FROM (SELECT DISTINCT * FROM shop_orders))
WHERE position > 10000 AND position <= 10020
"""


def orders_page_keyset(spark: SparkSession, base: str,
                       cursor_ts: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=UTC),
                       cursor_id: int = 0, size: int = 20) -> DataFrame:
    """The page after a (created_at, order_id) cursor, newest first.  The
    predicate is a plain range on the scanned column, so it reaches the
    Parquet reader."""
    ts = _ts(cursor_ts)
    after = (F.col("created_at") < ts) | \
        ((F.col("created_at") == ts) & (F.col("order_id") < F.lit(cursor_id)))
    orders = _orders(spark, base, after).select(
        "order_id", "customer_id", clean_lower("status").alias("status"), "total",
        "created_at")
    return top_k(orders, _newest_first(), size, "position").select(
        "position", "order_id", "customer_id", "status", "total", "created_at")


ORDERS_PAGE_KEYSET_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, order_id DESC) AS INT) AS position,
       order_id, customer_id, lower(trim(status)) AS status, total, created_at
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
   OR (created_at = TIMESTAMPTZ '2025-07-01 00:00:00+00' AND order_id < 0)
ORDER BY position LIMIT 20
"""


def order_sample(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` distinct orders: each order's place is a
    seeded hash of its id, so every order can be chosen and a rerun picks the
    same rows."""
    orders = _orders(spark, base).select(
        "order_id", "customer_id", clean_lower("status").alias("status"), "total",
        "created_at")
    key = F.xxhash64(F.col("order_id"), F.lit(seed))
    return orders.withColumn("_k", key).orderBy("_k", "order_id").limit(n).drop("_k")


def orders_with_status(spark: SparkSession, base: str, status: str = "pending",
                       limit: int = 3) -> DataFrame:
    """Newest orders with a status, as a parameterised query: the status is a
    bound value, never part of the query text."""
    orders = read_table(spark, base, "shop_orders")
    found = spark.sql(
        "SELECT order_id, customer_id, lower(trim(status)) AS status, total, created_at "
        "FROM {orders} WHERE lower(trim(status)) = lower(trim(:status))",
        args={"status": status}, orders=orders).dropDuplicates(["order_id"])
    return top_k(found, _newest_first(), limit).select(
        "rank", "order_id", "customer_id", "status", "total", "created_at")


ORDERS_WITH_STATUS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, order_id DESC) AS INT) AS rank,
       order_id, customer_id, lower(trim(status)) AS status, total, created_at
FROM (SELECT DISTINCT * FROM shop_orders) WHERE lower(trim(status)) = 'pending'
ORDER BY rank LIMIT 3
"""


# ---------------------------------------------------------------- stacking

SHOP_TABLES = ("shop_customers", "products", "shop_orders", "order_lines")


def table_row_counts(spark: SparkSession, base: str, tables=SHOP_TABLES) -> DataFrame:
    """Rows of each table as read, stacked into one labelled result."""
    out = None
    for name in tables:
        part = read_table(spark, base, name).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
"""


def table_rows_as_json(spark: SparkSession, base: str,
                       tables=("shop_customers", "products")) -> DataFrame:
    """Rows of unlike tables as (table_name, JSON row); null values are kept."""
    out = None
    for name in tables:
        df = read_table(spark, base, name)
        part = df.select(F.lit(name).alias("table_name"),
                         F.to_json(F.struct(*df.columns), ROW_JSON).alias("row_json"))
        out = part if out is None else out.unionByName(part)
    return out


def order_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Orders of the third quarter of 2025 up to the start of its last day, answered from a table
    partitioned by quarter; only that quarter's files are read."""
    columns = ["order_id", "customer_id", "status", "total", "region", "created_at"]
    out = new_output_dir(spark, "order_date_range")
    orders = read_distinct(spark, base, "shop_orders").select(*columns)
    write_by_quarter(orders, out, "created_at")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in orders.schema)
    return read_quarters(spark, out, schema, "created_at", "2025-07-01T00:00:00Z", "2025-09-30T00:00:00Z")


ORDER_DATE_RANGE_SQL = """
SELECT DISTINCT order_id, customer_id, status, total, region, created_at,
       CAST(date_trunc('quarter', created_at AT TIME ZONE 'UTC') AS DATE) AS quarter
FROM shop_orders
WHERE created_at BETWEEN TIMESTAMPTZ '2025-07-01 00:00:00+00' AND TIMESTAMPTZ '2025-09-30 00:00:00+00'
"""


# ---------------------------------------------------------------- quality

def duplicate_customers(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of customers registered with the same email (trimmed, lower-cased).

    Only emails held by two or more customers take part in the self-join, so
    the join sees just the groups that produce pairs."""
    customers = read_table(spark, base, "shop_customers") \
        .select("customer_id", clean_lower("email").alias("email"))
    shared = customers.groupBy("email").agg(F.count(F.lit(1)).alias("_n")) \
        .where("_n > 1").select("email")
    members = customers.join(shared, "email")
    a = members.select(F.col("customer_id").alias("customer_id_a"), "email")
    b = members.select(F.col("customer_id").alias("customer_id_b"), "email")
    return a.join(b, "email").where(F.col("customer_id_a") < F.col("customer_id_b")) \
        .select("customer_id_a", "customer_id_b", "email")


DUPLICATE_CUSTOMERS_SQL = """
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, lower(trim(a.email)) AS email
FROM shop_customers a JOIN shop_customers b
  ON lower(trim(a.email)) = lower(trim(b.email)) AND a.customer_id < b.customer_id
"""


def payment_json_filter(spark: SparkSession, base: str,
                        document: dict | None = None) -> DataFrame:
    """Orders whose payment JSON holds all given top-level string pairs."""
    document = document or {"gateway": "paynova", "currency": "EUR"}
    cond = F.lit(True)
    for key, value in document.items():
        cond = cond & field_is_string("payment", key, value)
    return _orders(spark, base, cond).select(
        "order_id", "customer_id", clean_lower("status").alias("status"), "payment")


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null share, mean width, distinct count and most common values of every
    column of the orders table, in one pass over a stacked (column, text)
    view."""
    orders = read_table(spark, base, "shop_orders")
    cols = orders.columns
    total = orders.count()
    stacked = orders.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"))
        for c in cols])).alias("kv")).select("kv.column_name", "kv.text")
    per_value = stacked.where(F.col("text").isNotNull()) \
        .groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("freq"))
    summary = stacked.groupBy("column_name").agg(
        F.count_if(F.col("text").isNull()).alias("nulls"),
        F.avg(F.octet_length("text")).alias("avg_width"))
    distinct = per_value.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    top = top_n_per_group(per_value, ["column_name"],
                          [F.col("freq").desc(), F.col("text").asc()], 5, "_r") \
        .groupBy("column_name").agg(
            F.sort_array(F.collect_list(F.struct("_r", "text", "freq"))).alias("_top"))
    return summary.join(distinct, "column_name", "left").join(top, "column_name", "left") \
        .select("column_name",
                (F.col("nulls") / F.lit(float(total))).alias("null_frac"),
                "avg_width",
                F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                F.coalesce(F.transform("_top", lambda x: x["text"]),
                           F.array().cast("array<string>")).alias("top_values"),
                F.coalesce(F.transform("_top", lambda x: x["freq"] / F.lit(float(total))),
                           F.array().cast("array<double>")).alias("top_freqs"))


def load_order_correlation(spark: SparkSession, base: str) -> DataFrame:
    """How closely each column of the orders table follows the order of loading: the rank correlation of its
    values with ``order_id``.  Near 1 or -1, a range filter on the column can skip most files.

    Equal values share the mean of their ranks.  The values of all columns are numbered together over ranges, so no
    column is sorted in one task, and a frequent value is one row before the sums.
    """
    orders = read_distinct(spark, base, "shop_orders")
    kinds = {f.name: f.dataType.typeName() for f in orders.schema.fields}

    def value(name: str) -> Column:
        column, nothing = F.col(name), F.lit(None)
        number, text = {"timestamp": (F.unix_micros(column), nothing), "string": (nothing, column)}.get(
            kinds[name], (column, nothing))
        return F.when(F.col(name).isNotNull(), F.struct(number.cast("decimal(38,6)").alias("number"), text.cast("string").alias("text")))

    stacked = orders.select("order_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in kinds])).alias("kv")) \
        .select("order_id", "kv.*").where("value IS NOT NULL")
    loaded = rank_within_groups(stacked, ["column_name"], [F.asc("order_id")], "x")
    ranked = rank_within_groups(loaded, ["column_name"], [F.asc("value")], "y")
    # Rows of one value have consecutive numbers, whose mean is the rank they share.
    tied = ranked.groupBy("column_name", "value").agg(
        F.count("*").alias("n"), F.avg(F.col("y").cast("double")).alias("y"), F.sum(F.col("x").cast("double")).alias("x"))
    n, middle = F.sum("n").cast("double"), (F.sum("n") + 1) / 2
    sums = tied.groupBy("column_name").agg(
        F.sum("n").alias("values"), (F.sum(F.col("x") * F.col("y")) - n * middle * middle).alias("xy"),
        (F.sum(F.col("n") * F.col("y") * F.col("y")) - n * middle * middle).alias("yy"),
        (n * (n * n - 1) / 12).alias("xx"), F.count("*").alias("different"))
    names = spark.createDataFrame([(c,) for c in kinds], "column_name string")
    return names.join(sums, "column_name", "left").select(
        "column_name", F.coalesce("values", F.lit(0)).cast("long").alias("values"),
        F.when(F.col("different") > 1, F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("correlation"))


LOAD_ORDER_CORRELATION_SQL = "WITH d AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)" + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS values, CASE WHEN count(DISTINCT v) > 1 THEN corr(y, x) END AS correlation
FROM (SELECT {name} AS v, row_number() OVER (ORDER BY order_id) AS x,
             rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS y
      FROM d WHERE {name} IS NOT NULL)
""" for name in ("order_id", "customer_id", "status", "total", "region", "payment", "created_at", "updated_at"))


def null_audit(spark: SparkSession, base: str,
               tables=("shop_customers", "shop_orders")) -> DataFrame:
    """Null counts of every column, one aggregate pass per table."""
    out = None
    for name in tables:
        df = read_table(spark, base, name)
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        part = counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                             F.explode(F.array(*[
                                 F.struct(F.lit(c).alias("column_name"),
                                          F.col(c).cast("long").alias("nulls"))
                                 for c in df.columns])).alias("kv")) \
            .select("table_name", "kv.column_name", "rows", "kv.nulls")
        out = part if out is None else out.unionByName(part)
    return out


NULL_AUDIT_SQL = """
SELECT 'shop_customers' AS table_name, column_name, rows, nulls FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) - count(customer_id) AS customer_id,
                  count(*) - count(email) AS email, count(*) - count(name) AS name,
                  count(*) - count(segment) AS segment, count(*) - count(country) AS country,
                  count(*) - count(created_at) AS created_at FROM shop_customers)
  ON customer_id, email, name, segment, country, created_at INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'shop_orders', column_name, rows, nulls FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) - count(order_id) AS order_id,
                  count(*) - count(customer_id) AS customer_id, count(*) - count(status) AS status,
                  count(*) - count(total) AS total, count(*) - count(region) AS region,
                  count(*) - count(payment) AS payment, count(*) - count(created_at) AS created_at,
                  count(*) - count(updated_at) AS updated_at FROM shop_orders)
  ON order_id, customer_id, status, total, region, payment, created_at, updated_at
  INTO NAME column_name VALUE nulls)
"""


def migration_validation(spark: SparkSession, base: str) -> DataFrame:
    """The migration checklist over the order tables, one row per check."""
    raw = read_table(spark, base, "shop_orders")
    orders = raw.dropDuplicates(["order_id"])
    lines = read_table(spark, base, "order_lines")
    customers = read_table(spark, base, "shop_customers").select("customer_id")
    products = read_table(spark, base, "products").select("product_id")
    order_keys = orders.select("order_id")

    line_sums = lines.groupBy("order_id").agg(
        F.sum(F.col("qty") * F.col("unit_price")).alias("lines_amount"))
    order_side = orders.join(line_sums, "order_id", "left") \
        .join(customers.withColumn("_known", F.lit(True)), "customer_id", "left") \
        .agg(F.count(F.lit(1)).alias("distinct_orders"),
             F.count_if(F.col("_known").isNull()).alias("orders_unknown_customer"),
             F.count_if(F.col("total").isNull()).alias("orders_null_total"),
             F.count_if(F.col("lines_amount").isNull()).alias("orders_without_lines"),
             F.sum("total").alias("sum_order_total"),
             F.count_if(F.col("total").isNotNull() & F.col("lines_amount").isNotNull()
                        & (F.col("total") != F.col("lines_amount"))).alias("orders_total_mismatch"))
    line_side = lines \
        .join(order_keys.withColumn("_order", F.lit(True)), "order_id", "left") \
        .join(products.withColumn("_product", F.lit(True)), "product_id", "left") \
        .agg(F.count(F.lit(1)).alias("line_rows"),
             F.count_if(F.col("_order").isNull()).alias("lines_unknown_order"),
             F.count_if(F.col("_product").isNull()).alias("lines_unknown_product"),
             F.count_if(F.col("qty") <= 0).alias("lines_bad_qty"),
             F.sum(F.when(F.col("_order"), F.col("qty") * F.col("unit_price")))
             .alias("sum_line_amount"))
    raw_side = raw.agg(F.count(F.lit(1)).alias("order_rows"))
    wide = raw_side.crossJoin(order_side).crossJoin(line_side) \
        .withColumn("copied_rows", F.col("order_rows") - F.col("distinct_orders"))
    checks = ["order_rows", "distinct_orders", "copied_rows", "orders_unknown_customer",
              "orders_null_total", "orders_without_lines", "line_rows",
              "lines_unknown_order", "lines_unknown_product", "lines_bad_qty",
              "sum_order_total", "sum_line_amount", "orders_total_mismatch"]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"),
                 F.coalesce(F.col(c).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
                 .alias("value")) for c in checks])).alias("kv")) \
        .select("kv.check_name", "kv.value")


MIGRATION_VALIDATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
ls AS (SELECT order_id, sum(qty * unit_price) AS amt FROM order_lines GROUP BY 1)
SELECT check_name, CAST(value AS DECIMAL(38,2)) AS value FROM (
  SELECT 'order_rows' AS check_name, (SELECT count(*) FROM shop_orders)::DECIMAL(38,2) AS value
  UNION ALL SELECT 'distinct_orders', (SELECT count(*) FROM o)
  UNION ALL SELECT 'copied_rows', (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM o)
  UNION ALL SELECT 'orders_unknown_customer', (SELECT count(*) FROM o WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers))
  UNION ALL SELECT 'orders_null_total', (SELECT count(*) FROM o WHERE total IS NULL)
  UNION ALL SELECT 'orders_without_lines', (SELECT count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM order_lines))
  UNION ALL SELECT 'line_rows', (SELECT count(*) FROM order_lines)
  UNION ALL SELECT 'lines_unknown_order', (SELECT count(*) FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM o))
  UNION ALL SELECT 'lines_unknown_product', (SELECT count(*) FROM order_lines WHERE product_id NOT IN (SELECT product_id FROM products))
  UNION ALL SELECT 'lines_bad_qty', (SELECT count(*) FROM order_lines WHERE qty <= 0)
  UNION ALL SELECT 'sum_order_total', (SELECT coalesce(sum(total), 0) FROM o)
  UNION ALL SELECT 'sum_line_amount', (SELECT coalesce(sum(qty * unit_price), 0) FROM order_lines WHERE order_id IN (SELECT order_id FROM o))
  UNION ALL SELECT 'orders_total_mismatch', (SELECT count(*) FROM o JOIN ls USING (order_id) WHERE o.total IS NOT NULL AND o.total <> ls.amt))
"""


PAYMENT_JSON_FILTER_SQL = """
SELECT order_id, customer_id, lower(trim(status)) AS status, payment
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE CASE WHEN json_valid(payment)
           THEN coalesce(json_type(payment, '$.gateway') = 'VARCHAR'
                         AND json_extract_string(payment, '$.gateway') = 'paynova'
                         AND json_type(payment, '$.currency') = 'VARCHAR'
                         AND json_extract_string(payment, '$.currency') = 'EUR', false)
           ELSE false END
"""
