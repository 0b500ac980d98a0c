"""Cleaning: removing bad order rows and lines, normalising contact fields,
deduplicating orders and building the cleaned order-grain dataset.

Cleaning never rewrites its input.  Removal follows
SQL's three-valued logic: a row goes only when its removal predicate is
TRUE, so a NULL date or a NULL foreign key survives unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import COMPLETED, days_between
from shopsight.plans.customers import AS_OF_SQL
from shopsight.plans.quality import MIN_DATE_SQL, known_keys, latest_rows
from shopsight.settings import DEFAULT_AS_OF, DEFAULT_MIN_DATE


def clean_orders(
    orders: DataFrame,
    customers: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    min_date: dt.date = DEFAULT_MIN_DATE,
) -> DataFrame:
    """Orders without rows whose amount is NULL or not positive, whose date
    is outside [min_date, as_of], or whose non-NULL customer is unknown."""
    amount, d, cust = F.col("order_amount"), F.col("order_date"), F.col("customer_id")
    joined = orders.join(known_keys(customers, "customer_id"), "customer_id", "left")
    remove = (
        (amount <= 0)
        | amount.isNull()
        | (d > F.lit(as_of))
        | (d < F.lit(min_date))
        | (cust.isNotNull() & F.col("_known").isNull())
    )
    return joined.where(~F.coalesce(remove, F.lit(False))).select(*orders.columns)


CLEAN_ORDERS_SQL = f"""
SELECT * FROM shop_orders o WHERE NOT coalesce(
  o.order_amount <= 0 OR o.order_amount IS NULL OR o.order_date > {AS_OF_SQL} OR o.order_date < {MIN_DATE_SQL}
  OR (o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)),
  FALSE)
"""


def clean_order_items(items: DataFrame, cleaned_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines without rows whose non-NULL order is not among the cleaned
    orders or whose non-NULL product is unknown.  With no cleaned orders at
    all, every line goes (as ``NOT IN`` over an empty set of orders would
    keep none with a NULL key either)."""
    orders_known = known_keys(cleaned_orders, "order_id", "_order_known")
    products_known = known_keys(products, "product_id", "_product_known")
    any_order = cleaned_orders.limit(1).agg(F.count(F.lit(1)).alias("_has_orders"))
    joined = (
        items.join(orders_known, "order_id", "left")
        .join(products_known, "product_id", "left")
        .crossJoin(F.broadcast(any_order))
    )
    remove = (
        (F.col("_has_orders") == 0)
        | (F.col("order_id").isNotNull() & F.col("_order_known").isNull())
        | (F.col("product_id").isNotNull() & F.col("_product_known").isNull())
    )
    return joined.where(~remove).select(*items.columns)


CLEAN_ORDER_ITEMS_SQL = f"""
WITH co AS ({CLEAN_ORDERS_SQL})
SELECT * FROM order_items i
WHERE (SELECT count(*) FROM co) > 0
  AND NOT (i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM co WHERE co.order_id = i.order_id))
  AND NOT (i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
"""


def normalize_emails(customers: DataFrame) -> DataFrame:
    """Customers with e-mails stripped of leading and trailing spaces (only
    the space character) and lower-cased; idempotent."""
    return customers.withColumn("email", F.lower(F.btrim(F.col("email"), F.lit(" "))))


NORMALIZE_EMAILS_SQL = """
SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM customers
"""


def normalize_phones(customers: DataFrame) -> DataFrame:
    """Customers with every character other than ASCII 0-9 removed from phone."""
    return customers.withColumn("phone", F.regexp_replace(F.col("phone"), "[^0-9]", ""))


NORMALIZE_PHONES_SQL = """
SELECT * REPLACE (regexp_replace(phone, '[^0-9]', '', 'g') AS phone) FROM customers
"""


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: its latest loaded row, all columns as stored."""
    return latest_rows(orders, "order_id")


DEDUPLICATE_ORDERS_SQL = """
SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_id IS NOT NULL ORDER BY order_id, created_at DESC
"""


def order_calendar_fields(orders: DataFrame) -> DataFrame:
    """Orders with month number, quarter label (``Q1``..``Q4``) and year."""
    d = F.col("order_date")
    return orders.select(
        *orders.columns,
        F.month(d).alias("order_month"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("order_quarter"),
        F.year(d).alias("order_year"),
    )


ORDER_CALENDAR_FIELDS_SQL = """
SELECT *, month(order_date)::INT AS order_month, 'Q' || quarter(order_date) AS order_quarter,
       year(order_date)::INT AS order_year
FROM shop_orders
"""


def cleaned_dataset(
    orders: DataFrame,
    customers: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    min_date: dt.date = DEFAULT_MIN_DATE,
) -> DataFrame:
    """Valid, deduplicated orders with calendar fields, the buyer's tenure,
    and the buyer's completed value, frequency and recency over the kept
    orders.

    Stricter than ``clean_orders``: NULL customers, dates and amounts fail.
    """
    amount, d = F.col("order_amount"), F.col("order_date")
    passing = orders.join(known_keys(customers, "customer_id"), "customer_id").where(
        d.isNotNull() & (d >= F.lit(min_date)) & (d <= F.lit(as_of)) & amount.isNotNull() & (amount > 0)
    )
    kept = latest_rows(passing.select(*orders.columns), "order_id")
    done = kept.where(F.col("order_status") == COMPLETED)
    per_customer = done.groupBy("customer_id").agg(
        F.sum("order_amount").alias("_value"),
        F.count(F.lit(1)).alias("_frequency"),
        F.max("order_date").alias("_last"),
    )
    signup = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("signup_date").alias("_signup")
    )
    return (
        order_calendar_fields(kept.drop("created_at"))
        .join(signup, "customer_id", "left")
        .join(per_customer, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "order_amount",
            "currency",
            "order_status",
            "order_month",
            "order_quarter",
            "order_year",
            (days_between("_signup", as_of) / F.lit(365.25)).alias("customer_age_years"),
            F.coalesce(F.col("_value"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("customer_lifetime_value"),
            F.coalesce(F.col("_frequency"), F.lit(0)).cast("long").alias("purchase_frequency"),
            days_between("_last", as_of).alias("days_since_last_purchase"),
        )
    )


CLEANED_DATASET_SQL = f"""
WITH pass AS (
  SELECT o.* FROM shop_orders o
  WHERE o.customer_id IN (SELECT customer_id FROM customers)
    AND o.order_date BETWEEN {MIN_DATE_SQL} AND {AS_OF_SQL} AND o.order_amount > 0),
kept AS (SELECT DISTINCT ON (order_id) * FROM pass ORDER BY order_id, created_at DESC),
per AS (
  SELECT customer_id, sum(order_amount) AS v, count(*) AS f, max(order_date) AS lo FROM kept
  WHERE order_status = 'Completed' GROUP BY customer_id)
SELECT k.order_id, k.customer_id, k.order_date, k.order_amount, k.currency, k.order_status,
       month(k.order_date)::INT AS order_month, 'Q' || quarter(k.order_date) AS order_quarter,
       year(k.order_date)::INT AS order_year,
       ({AS_OF_SQL} - c.signup_date) / 365.25 AS customer_age_years,
       coalesce(per.v, 0)::DECIMAL(22,2) AS customer_lifetime_value, coalesce(per.f, 0) AS purchase_frequency,
       ({AS_OF_SQL} - per.lo)::INT AS days_since_last_purchase
FROM kept k JOIN customers c ON c.customer_id = k.customer_id LEFT JOIN per ON per.customer_id = k.customer_id
"""
