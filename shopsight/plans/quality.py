"""Data-quality checks over the sales tables as loaded.

Every check is one pass of conditional counts, a key-existence join, or a
grouped count.  Key existence joins the fact against the distinct parent
keys (one row per key), so a hot foreign key adds no rows to the join, and
AQE splits its partition if the parent side is too large to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import COMPLETED
from shopsight.plans.customers import AS_OF_SQL
from shopsight.settings import DEFAULT_AS_OF, DEFAULT_MIN_DATE
from shopsight.sources.schemas import TEXT_LIMITS

MIN_DATE_SQL = f"DATE '{DEFAULT_MIN_DATE.isoformat()}'"


def known_keys(parent: DataFrame, key: str, flag: str = "_known") -> DataFrame:
    """Distinct non-NULL ``key`` values of ``parent`` with a TRUE ``flag``."""
    return parent.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def table_counts(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL keys of each sales table."""

    def one(label: str, df: DataFrame, key: str) -> DataFrame:
        return df.agg(
            F.lit(label).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(key).alias("unique_ids"),
        )

    return (
        one("Customers", customers, "customer_id")
        .unionByName(one("Products", products, "product_id"))
        .unionByName(one("Orders", orders, "order_id"))
        .unionByName(one("Order Items", items, "order_item_id"))
    )


TABLE_COUNTS_SQL = """
SELECT 'Customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS unique_ids FROM customers
UNION ALL SELECT 'Products', count(*), count(DISTINCT product_id) FROM products
UNION ALL SELECT 'Orders', count(*), count(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'Order Items', count(*), count(DISTINCT order_item_id) FROM order_items
"""


def date_ranges(customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Earliest and latest signup, order and launch dates, with row counts."""

    def one(label: str, df: DataFrame, col: str) -> DataFrame:
        return df.agg(
            F.lit(label).alias("dataset"),
            F.min(col).alias("earliest_date"),
            F.max(col).alias("latest_date"),
            F.count(F.lit(1)).alias("records"),
        )

    return (
        one("Customers", customers, "signup_date")
        .unionByName(one("Orders", orders, "order_date"))
        .unionByName(one("Products", products, "launch_date"))
    )


DATE_RANGES_SQL = """
SELECT 'Customers' AS dataset, min(signup_date) AS earliest_date, max(signup_date) AS latest_date,
       count(*) AS records FROM customers
UNION ALL SELECT 'Orders', min(order_date), max(order_date), count(*) FROM shop_orders
UNION ALL SELECT 'Products', min(launch_date), max(launch_date), count(*) FROM products
"""


def null_key_check(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """NULL counts of key columns, in the dashboard's positional layout: the
    orders row holds NULL order_id, customer_id and order_amount counts under
    the customers row's headings."""

    def nulls(c: str) -> F.Column:
        return F.count_if(F.col(c).isNull())

    c = customers.agg(
        F.lit("customers").alias("table_name"),
        nulls("customer_id").alias("null_customer_id"),
        nulls("email").alias("null_email"),
        nulls("signup_date").alias("null_signup_date"),
    )
    o = orders.agg(
        F.lit("orders").alias("table_name"),
        nulls("order_id").alias("null_customer_id"),
        nulls("customer_id").alias("null_email"),
        nulls("order_amount").alias("null_signup_date"),
    )
    return c.unionByName(o)


NULL_KEY_CHECK_SQL = """
SELECT 'customers' AS table_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE signup_date IS NULL) AS null_signup_date FROM customers
UNION ALL SELECT 'orders', count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE order_amount IS NULL) FROM shop_orders
"""


def orphaned_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Number of order lines whose order_id is NULL or matches no order."""
    return (
        items.select("order_id")
        .join(known_keys(orders, "order_id"), "order_id", "left")
        .agg(F.count_if(F.col("_known").isNull()).alias("orphaned_order_items"))
    )


ORPHANED_ORDER_ITEMS_SQL = """
SELECT count(*) AS orphaned_order_items FROM order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""


def invalid_orders(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Order rows with a NULL or non-positive amount, or dated after ``as_of``."""
    amount = F.col("order_amount")
    bad = amount.isNull() | (amount <= 0) | (F.col("order_date") > F.lit(as_of))
    return orders.where(bad).select("order_id", "order_amount", "order_status")


INVALID_ORDERS_SQL = f"""
SELECT order_id, order_amount, order_status FROM shop_orders
WHERE order_amount IS NULL OR order_amount <= 0 OR order_date > {AS_OF_SQL}
"""


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """(order_id, customer, date, amount) identities with more than one row."""
    keys = ["order_id", "customer_id", "order_date", "order_amount"]
    return (
        orders.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


DUPLICATE_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, order_amount, count(*) AS duplicate_count
FROM shop_orders GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """E-mail values, compared exactly, held by more than one customer row."""
    return (
        customers.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


DUPLICATE_EMAILS_SQL = """
SELECT email, count(*) AS count FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""


def nonpositive_orders(orders: DataFrame) -> DataFrame:
    """Order rows whose amount is zero or negative."""
    return orders.where(F.col("order_amount") <= 0).select("order_id", "customer_id", "order_amount")


NONPOSITIVE_ORDERS_SQL = """
SELECT order_id, customer_id, order_amount FROM shop_orders WHERE order_amount <= 0
"""


def future_orders(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Order rows dated after ``as_of``, with ``today`` = as_of."""
    return orders.where(F.col("order_date") > F.lit(as_of)).select(
        "order_id", "order_date", F.lit(as_of).alias("today")
    )


FUTURE_ORDERS_SQL = f"""
SELECT order_id, order_date, {AS_OF_SQL} AS today FROM shop_orders WHERE order_date > {AS_OF_SQL}
"""


def data_quality_report(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Five order-quality counts as (metric, value) rows, from one pass over
    the orders plus one grouped count of repeated order ids."""
    amount = F.col("order_amount")
    counts = orders.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if((F.col("order_status") == COMPLETED) & (amount > 0)).alias("valid"),
        F.count_if((amount <= 0) | (F.col("order_date") > F.lit(as_of))).alias("invalid"),
        F.count_if(amount.isNull()).alias("null_amounts"),
    )
    repeated = (
        orders.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("repeated"))
    )
    return counts.crossJoin(repeated).select(
        F.stack(
            F.lit(5),
            F.lit("Total records"),
            F.col("total"),
            F.lit("Valid orders"),
            F.col("valid"),
            F.lit("Invalid orders"),
            F.col("invalid"),
            F.lit("Records with NULL amounts"),
            F.col("null_amounts"),
            F.lit("Duplicate orders (approx)"),
            F.col("repeated"),
        ).alias("metric", "value")
    ).select("metric", F.col("value").cast("long").alias("value"))


DATA_QUALITY_REPORT_SQL = f"""
SELECT 'Total records' AS metric, count(*) AS value FROM shop_orders
UNION ALL SELECT 'Valid orders', count(*) FROM shop_orders WHERE order_status = 'Completed' AND order_amount > 0
UNION ALL SELECT 'Invalid orders', count(*) FROM shop_orders WHERE order_amount <= 0 OR order_date > {AS_OF_SQL}
UNION ALL SELECT 'Records with NULL amounts', count(*) FROM shop_orders WHERE order_amount IS NULL
UNION ALL SELECT 'Duplicate orders (approx)', count(*) FROM (
  SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1)
"""


def constraint_violations(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Rows breaking the schema's primary keys, foreign keys and text limits.

    A primary-key violation is a NULL key or a key shared with another row;
    a foreign-key violation is a non-NULL key absent from the parent."""
    tables = {"customers": customers, "products": products, "shop_orders": orders, "order_items": items}
    parts = []

    for table, key in [
        ("customers", "customer_id"),
        ("products", "product_id"),
        ("shop_orders", "order_id"),
        ("order_items", "order_item_id"),
    ]:
        per_key = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.lit(table).alias("table_name"),
                F.lit(f"pk:{key}").alias("constraint"),
                F.coalesce(
                    F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)
                ).cast("long").alias("violations"),
            )
        )

    for table, key, parent, parent_key in [
        ("shop_orders", "customer_id", "customers", "customer_id"),
        ("order_items", "order_id", "shop_orders", "order_id"),
        ("order_items", "product_id", "products", "product_id"),
    ]:
        parts.append(
            tables[table]
            .where(F.col(key).isNotNull())
            .select(key)
            .join(known_keys(tables[parent], parent_key).withColumnRenamed(parent_key, key), key, "left")
            .agg(
                F.lit(table).alias("table_name"),
                F.lit(f"fk:{key}").alias("constraint"),
                F.count_if(F.col("_known").isNull()).cast("long").alias("violations"),
            )
        )

    for table, limits in TEXT_LIMITS.items():
        df = tables[table]
        counts = df.agg(*[F.count_if(F.char_length(c) > n).alias(c) for c, n in limits.items()])
        stacked = counts.select(
            F.stack(F.lit(len(limits)), *[x for c in limits for x in (F.lit(f"len:{c}"), F.col(c))]).alias(
                "constraint", "violations"
            )
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("table_name"), "constraint", F.col("violations").cast("long").alias("violations")
            )
        )

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _constraint_violations_sql() -> str:
    pk = []
    for table, key in [
        ("customers", "customer_id"),
        ("products", "product_id"),
        ("shop_orders", "order_id"),
        ("order_items", "order_item_id"),
    ]:
        pk.append(
            f"SELECT '{table}' AS table_name, 'pk:{key}' AS constraint, coalesce(sum(n) FILTER "
            f"(WHERE k IS NULL OR n > 1), 0)::BIGINT AS violations FROM "
            f"(SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key})"
        )
    fk = []
    for table, key, parent, parent_key in [
        ("shop_orders", "customer_id", "customers", "customer_id"),
        ("order_items", "order_id", "shop_orders", "order_id"),
        ("order_items", "product_id", "products", "product_id"),
    ]:
        fk.append(
            f"SELECT '{table}', 'fk:{key}', count(*) FROM {table} t WHERE t.{key} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_key} = t.{key})"
        )
    ln = []
    for table, limits in TEXT_LIMITS.items():
        for c, n in limits.items():
            ln.append(f"SELECT '{table}', 'len:{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {table}")
    return "\nUNION ALL ".join(pk + fk + ln)


CONSTRAINT_VIOLATIONS_SQL = _constraint_violations_sql()


def flag_order_rules(
    orders: DataFrame,
    customers: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    min_date: dt.date = DEFAULT_MIN_DATE,
) -> DataFrame:
    """Every order row with one non-NULL boolean per documented rule."""
    repeats = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    d, amount, cust = F.col("order_date"), F.col("order_amount"), F.col("customer_id")
    flagged = orders.join(repeats, "order_id", "left").join(known_keys(customers, "customer_id"), "customer_id", "left")
    return flagged.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_amount",
        "currency",
        "order_status",
        "created_at",
        cust.isNull().alias("null_customer"),
        d.isNull().alias("null_date"),
        (amount.isNull() | (amount <= 0)).alias("nonpositive_amount"),
        F.coalesce((d < F.lit(min_date)) | (d > F.lit(as_of)), F.lit(False)).alias("date_out_of_range"),
        F.coalesce(F.col("_rows") > 1, F.lit(False)).alias("duplicate_id"),
        F.coalesce(d > F.lit(as_of), F.lit(False)).alias("future_date"),
        (cust.isNotNull() & F.col("_known").isNull()).alias("unknown_customer"),
    )


FLAG_ORDER_RULES_SQL = f"""
SELECT o.*, o.customer_id IS NULL AS null_customer, o.order_date IS NULL AS null_date,
       coalesce(o.order_amount <= 0, TRUE) AS nonpositive_amount,
       coalesce(o.order_date < {MIN_DATE_SQL} OR o.order_date > {AS_OF_SQL}, FALSE) AS date_out_of_range,
       (SELECT count(*) FROM shop_orders x WHERE x.order_id = o.order_id) > 1 AS duplicate_id,
       coalesce(o.order_date > {AS_OF_SQL}, FALSE) AS future_date,
       o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
         AS unknown_customer
FROM shop_orders o
"""


def flag_item_rules(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with flags for quantity below one and unknown product."""
    return items.join(known_keys(products, "product_id"), "product_id", "left").select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        "created_at",
        F.coalesce(F.col("quantity") < 1, F.lit(False)).alias("quantity_below_one"),
        F.col("_known").isNull().alias("unknown_product"),
    )


FLAG_ITEM_RULES_SQL = """
SELECT i.*, coalesce(i.quantity < 1, FALSE) AS quantity_below_one,
       i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
         AS unknown_product
FROM order_items i
"""


def latest_rows(df: DataFrame, key: str, order: str = "created_at") -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order``.

    Implemented as a grouped ``max_by`` over a struct of the row, which Spark
    pre-aggregates on the map side: no window sorts a key's rows in one
    task, however many copies one key has.  The rows stay dealt by ``key``, so a
    join or grouping on it that follows needs no shuffle."""
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols if c != key])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(packed, F.col(order)).alias("_row"))
        .select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols])
    )


def order_line_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's amount against the total of its distinct order lines."""
    current = latest_rows(orders, "order_id")
    lines = (
        latest_rows(items.where(F.col("order_id").isNotNull()), "order_item_id")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("lines_total"))
    )
    amount = F.col("order_amount")
    difference = (amount - F.col("lines_total")).cast(T.DecimalType(23, 2))
    return (
        current.select("order_id", "order_amount")
        .join(lines, "order_id", "left")
        .select(
            "order_id",
            "order_amount",
            F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
            F.col("lines_total").cast(T.DecimalType(22, 2)).alias("lines_total"),
            difference.alias("difference"),
        )
        .withColumn(
            "status",
            F.when(amount.isNull(), "no_amount")
            .when(F.col("line_count") == 0, "no_lines")
            .when(F.col("difference") == 0, "match")
            .otherwise("mismatch"),
        )
    )


ORDER_LINE_RECONCILIATION_SQL = """
WITH cur AS (
  SELECT DISTINCT ON (order_id) order_id, order_amount FROM shop_orders
  WHERE order_id IS NOT NULL ORDER BY order_id, created_at DESC),
li AS (
  SELECT DISTINCT ON (order_item_id) order_item_id, order_id, line_total FROM order_items
  WHERE order_id IS NOT NULL ORDER BY order_item_id, created_at DESC),
per AS (SELECT order_id, count(*) AS n, sum(line_total) AS t FROM li GROUP BY order_id)
SELECT cur.order_id, cur.order_amount, coalesce(per.n, 0) AS line_count, per.t::DECIMAL(22,2) AS lines_total,
       (cur.order_amount - per.t)::DECIMAL(23,2) AS difference,
       CASE WHEN cur.order_amount IS NULL THEN 'no_amount' WHEN coalesce(per.n, 0) = 0 THEN 'no_lines'
            WHEN cur.order_amount - per.t = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM cur LEFT JOIN per ON cur.order_id = per.order_id
"""
