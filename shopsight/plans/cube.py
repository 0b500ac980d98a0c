"""Completed sales by month, country and category with every subtotal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import COMPLETED, month_start
from shopsight.plans.quality import latest_rows
from shopsight.session import tasks_for


def _with_total(value: str, total: str) -> Column:
    """Two rows for one: for the value of column ``value`` and for all values
    together, told apart by the flag ``total``."""
    one = F.struct(F.col(value).alias(value), F.lit(False).alias(total))
    every = F.struct(F.lit(None).alias(value), F.lit(True).alias(total))
    return F.inline(F.array(one, every))


def sales_cube(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders, distinct buyers, units and revenue of completed sales for
    every combination of month, buyer country and product category, with the
    totals over any of them.  ``all_months``, ``all_countries`` and
    ``all_categories`` tell a total from sales without a month, country or category.

    An order has one month and one buyer, and a buyer one country.  So lines are
    folded to orders, orders to buyers and buyers to countries, and each step adds
    the totals of the dimension that its key does not fix.  Every order, then every
    buyer, is by then one row per cell, and counting rows counts them exactly: no
    step needs a distinct count.

    Lines and orders are dealt to as many tasks as their number asks for, since a
    task holds several cells for each of its orders."""
    tasks = tasks_for(items)
    stated = orders.select("order_id", "customer_id", "order_date", "order_status", "created_at")
    sold = (
        latest_rows(stated.repartition(tasks, "order_id"), "order_id")
        .where(F.col("order_status") == COMPLETED)
        .select("order_id", "customer_id", month_start("order_date").alias("month"))
    )
    lines = items.where(F.col("order_id").isNotNull()).select("order_item_id", "order_id", "product_id", "quantity", "line_total", "created_at")
    lines = latest_rows(lines.repartition(tasks, "order_item_id"), "order_item_id")
    lines = lines.select("order_id", "product_id", "quantity", "line_total").repartition(tasks, "order_id").join(sold, "order_id")
    lines = lines.join(products.select("product_id", "category"), "product_id", "left")
    category, month, country = ["category", "all_categories"], ["month", "all_months"], ["country", "all_countries"]
    per_order = (
        lines.select("order_id", "customer_id", "month", "quantity", "line_total", _with_total("category", "all_categories"))
        .groupBy("order_id", "customer_id", "month", *category)
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    )
    per_buyer = (
        per_order.select("customer_id", *category, "units", "revenue", _with_total("month", "all_months"))
        .groupBy("customer_id", *month, *category)
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    per_buyer = per_buyer.join(customers.select("customer_id", "country"), "customer_id", "left")
    return (
        per_buyer.select("customer_id", *month, *category, "orders", "units", "revenue", _with_total("country", "all_countries"))
        .groupBy(*month, *country, *category)
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("buyers"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast(T.DecimalType(22, 2)).alias("revenue"),
        )
        .select("month", "country", "category", "all_months", "all_countries", "all_categories", "orders", "buyers", "units", "revenue")
    )


SALES_CUBE_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_id IS NOT NULL ORDER BY order_id, created_at DESC),
li AS (SELECT DISTINCT ON (order_item_id) * FROM order_items WHERE order_item_id IS NOT NULL ORDER BY order_item_id, created_at DESC),
s AS (SELECT date_trunc('month', o.order_date)::DATE AS month, c.country, p.category, o.order_id, o.customer_id, li.quantity, li.line_total
      FROM li JOIN cur o ON o.order_id = li.order_id AND o.order_status = 'Completed'
      LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN products p ON p.product_id = li.product_id)
SELECT month, country, category, grouping(month) = 1 AS all_months, grouping(country) = 1 AS all_countries,
       grouping(category) = 1 AS all_categories, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(22,2) AS revenue
FROM s GROUP BY CUBE (month, country, category) HAVING count(*) > 0
"""
