"""How often buyers come back, for replenishment reminders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import COMPLETED
from shopsight.plans.quality import latest_rows


def customer_purchase_intervals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer, the completed orders, the latest order date and the
    median days from one order to the next (NULL with a single order).  Each
    order counts once, by its latest row.

    Orders are folded to (customer, date) first: n orders on a day are n - 1
    intervals of 0 days, and the window sees a customer's days, which the
    calendar bounds, however many orders there are."""
    days = (
        latest_rows(orders, "order_id")
        .where((F.col("order_status") == COMPLETED) & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    )
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    days = days.withColumn("days", F.date_diff(following, "order_date"))
    gaps = F.array(
        F.struct("days", F.lit(1).cast("long").alias("times"), F.col("n").alias("orders")),
        F.struct(F.when(F.col("n") > 1, 0).alias("days"), (F.col("n") - 1).alias("times"), F.lit(0).cast("long").alias("orders")),
    )
    return (
        days.select("customer_id", "order_date", F.explode(gaps).alias("gap"))
        .groupBy("customer_id")
        .agg(
            F.sum("gap.orders").alias("orders"),
            F.max("order_date").alias("last_order_date"),
            F.percentile("gap.days", 0.5, F.col("gap.times")).alias("median_days"),
        )
    )


CUSTOMER_PURCHASE_INTERVALS_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_id IS NOT NULL
             ORDER BY order_id, created_at DESC),
     gaps AS (SELECT customer_id, order_date,
                     lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - order_date AS days
              FROM cur WHERE order_status = 'Completed' AND order_date IS NOT NULL
                AND customer_id IN (SELECT customer_id FROM customers))
SELECT customer_id, count(*) AS orders, max(order_date) AS last_order_date, median(days)::DOUBLE AS median_days
FROM gaps GROUP BY customer_id
"""
