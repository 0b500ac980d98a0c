"""Sales trends: order status mix, daily, monthly, quarterly and yearly
revenue, month-over-month and year-over-year change, and the executive
summary.

All of these fold order rows by a calendar key.  Spark aggregates partially
on the map side, so each shuffle carries one row per (task, calendar key),
however skewed the buyers are.  Distinct counts add one shuffle on
(calendar key, order id), which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import COMPLETED, exact_mean, money, money_mean, percent, ratio
from shopsight.plans._sql import div_half_up, pct_half_up
from shopsight.plans.customers import completed

MONTH_SQL = "date_trunc('month', order_date)::DATE"


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Rows, share, mean value and revenue per order status as stored."""
    total = orders.agg(F.count(F.lit(1)).alias("_total"))
    return (
        orders.groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            money_mean("order_amount").alias("_mean"),
            F.sum("order_amount").alias("_sum"),
        )
        .crossJoin(F.broadcast(total))
        .select(
            "order_status",
            "order_count",
            percent("order_count", "_total").alias("percentage"),
            F.col("_mean").alias("avg_order_value"),
            money("_sum").alias("total_revenue"),
        )
        .orderBy(F.desc("order_count"))
    )


ORDER_STATUS_DISTRIBUTION_SQL = f"""
SELECT order_status, count(*) AS order_count,
       {pct_half_up("count(*)", "(SELECT count(*) FROM shop_orders)")}::DECIMAL(9,2) AS percentage,
       {div_half_up("sum(order_amount)", "count(order_amount)")}::DECIMAL(22,2) AS avg_order_value,
       sum(order_amount)::DECIMAL(22,2) AS total_revenue
FROM shop_orders GROUP BY order_status
"""


def daily_order_volume(orders: DataFrame, n: int = 10) -> DataFrame:
    """Completed rows, mean amount and revenue for the ``n`` latest order
    dates (a NULL date sorts as the latest)."""
    return (
        completed(orders)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_mean("order_amount").alias("_mean"),
            F.sum("order_amount").alias("_sum"),
        )
        .orderBy(F.desc_nulls_first("order_date"))
        .limit(n)
        .select("order_date", "orders", F.col("_mean").alias("avg_amount"), money("_sum").alias("daily_revenue"))
    )


DAILY_ORDER_VOLUME_SQL = f"""
SELECT order_date, count(*) AS orders,
       {div_half_up("sum(order_amount)", "count(order_amount)")}::DECIMAL(22,2) AS avg_amount,
       sum(order_amount)::DECIMAL(22,2) AS daily_revenue
FROM shop_orders WHERE order_status = 'Completed'
GROUP BY order_date ORDER BY order_date DESC NULLS FIRST LIMIT 10
"""


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Completed order rows and revenue per calendar month."""
    return (
        completed(orders)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("order_amount").alias("_sum"))
        .select("month", "order_count", money("_sum").alias("revenue"))
        .orderBy("month")
    )


MONTHLY_REVENUE_SQL = f"""
SELECT {MONTH_SQL} AS month, count(*) AS order_count, sum(order_amount)::DECIMAL(22,2) AS revenue
FROM shop_orders WHERE order_status = 'Completed' GROUP BY 1
"""


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Unrounded completed-order measures per calendar month: distinct
    orders, revenue, mean order value and distinct buyers."""
    return (
        completed(orders)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("order_amount").cast(T.DecimalType(22, 2)).alias("revenue"),
            exact_mean("order_amount").cast("double").alias("avg_order_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy("month")
    )


MONTHLY_SALES_SQL = f"""
SELECT {MONTH_SQL} AS month, count(DISTINCT order_id) AS orders,
       sum(order_amount)::DECIMAL(22,2) AS revenue,
       sum(order_amount)::DOUBLE / count(order_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM shop_orders WHERE order_status = 'Completed' GROUP BY 1
"""


def _monthly_exact(orders: DataFrame) -> DataFrame:
    return (
        completed(orders)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("order_amount").alias("_sum"),
            money_mean("order_amount").alias("_mean"),
        )
    )


def monthly_trends(orders: DataFrame) -> DataFrame:
    """Dashboard feed: distinct completed orders, revenue and mean order value per month."""
    return (
        _monthly_exact(orders)
        .select(
            "month",
            F.col("orders").alias("order_count"),
            money("_sum").alias("revenue"),
            F.col("_mean").alias("avg_order_value"),
        )
        .orderBy("month")
    )


MONTHLY_TRENDS_SQL = f"""
SELECT {MONTH_SQL} AS month, count(DISTINCT order_id) AS order_count,
       sum(order_amount)::DECIMAL(22,2) AS revenue,
       {div_half_up("sum(order_amount)", "count(order_amount)")}::DECIMAL(22,2) AS avg_order_value
FROM shop_orders WHERE order_status = 'Completed' GROUP BY 1
"""


def kpi_trends(orders: DataFrame) -> DataFrame:
    """Dashboard feed: monthly active buyers, orders, revenue, mean order
    value and revenue per buyer."""
    return (
        _monthly_exact(orders)
        .select(
            "month",
            "active_customers",
            "orders",
            money("_sum").alias("revenue"),
            F.col("_mean").alias("avg_order_value"),
            ratio("_sum", "active_customers").alias("revenue_per_customer"),
        )
        .orderBy("month")
    )


KPI_TRENDS_SQL = f"""
SELECT {MONTH_SQL} AS month, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT order_id) AS orders, sum(order_amount)::DECIMAL(22,2) AS revenue,
       {div_half_up("sum(order_amount)", "count(order_amount)")}::DECIMAL(22,2) AS avg_order_value,
       {div_half_up("sum(order_amount)", "count(DISTINCT customer_id)")}::DECIMAL(22,2) AS revenue_per_customer
FROM shop_orders WHERE order_status = 'Completed' GROUP BY 1
"""


def mom_kpi_change(orders: DataFrame) -> DataFrame:
    """Monthly revenue and active buyers beside the immediately preceding
    calendar month (NULL when that month has no row), with percent changes.

    The previous month is found by an equi-join on ``add_months(month, -1)``
    over the month-grain table, not by "the previous present row"."""
    kpi = kpi_trends(orders).where(F.col("month").isNotNull()).select("month", "revenue", "active_customers")
    prev = kpi.select(
        F.add_months("month", 1).alias("month"),
        F.col("revenue").alias("prev_revenue"),
        F.col("active_customers").alias("prev_active_customers"),
    )
    change = T.DecimalType(12, 2)
    return (
        kpi.join(prev, "month", "left")
        .select(
            "month",
            "revenue",
            "prev_revenue",
            _pct_change("revenue", "prev_revenue").cast(change).alias("revenue_change_pct"),
            "active_customers",
            "prev_active_customers",
            _pct_change("active_customers", "prev_active_customers").cast(change).alias("customers_change_pct"),
        )
        .orderBy("month")
    )


def _pct_change(cur: str, prev: str) -> F.Column:
    num = (F.col(cur) - F.col(prev)).cast(T.DecimalType(24, 2)) * F.lit(100)
    return F.round(F.try_divide(num, F.col(prev).cast(T.DecimalType(24, 2))), 2)


MOM_KPI_CHANGE_SQL = f"""
WITH k AS ({KPI_TRENDS_SQL})
SELECT k.month, k.revenue, p.revenue AS prev_revenue,
       {div_half_up("100 * (k.revenue - p.revenue)", "p.revenue")}::DECIMAL(12,2) AS revenue_change_pct,
       k.active_customers, p.active_customers AS prev_active_customers,
       {div_half_up("100 * (k.active_customers - p.active_customers)", "p.active_customers")}::DECIMAL(12,2)
         AS customers_change_pct
FROM k LEFT JOIN k p ON p.month = k.month - INTERVAL 1 MONTH
WHERE k.month IS NOT NULL
"""


def year_month_sales(orders: DataFrame) -> DataFrame:
    """Completed distinct orders, revenue and mean order value per (year, month)."""
    d = F.col("order_date")
    return (
        completed(orders)
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("order_amount").alias("_sum"),
            money_mean("order_amount").alias("_mean"),
        )
        .select("year", "month", "orders", money("_sum").alias("revenue"), F.col("_mean").alias("avg_order_value"))
        .orderBy(F.desc("year"), "month")
    )


YEAR_MONTH_SALES_SQL = f"""
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, count(DISTINCT order_id) AS orders,
       sum(order_amount)::DECIMAL(22,2) AS revenue,
       {div_half_up("sum(order_amount)", "count(order_amount)")}::DECIMAL(22,2) AS avg_order_value
FROM shop_orders WHERE order_status = 'Completed' GROUP BY 1, 2
"""


def yoy_monthly_growth(orders: DataFrame) -> DataFrame:
    """Completed revenue per (year, month) beside the same month a year
    earlier, with growth in percent."""
    ym = year_month_sales(orders).where(F.col("year").isNotNull()).select("year", "month", "revenue")
    prior = ym.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_revenue"))
    return (
        ym.join(prior, ["year", "month"], "left")
        .select(
            "year",
            "month",
            "revenue",
            "prior_revenue",
            _pct_change("revenue", "prior_revenue").cast(T.DecimalType(12, 2)).alias("yoy_growth_pct"),
        )
        .orderBy("year", "month")
    )


YOY_MONTHLY_GROWTH_SQL = f"""
WITH y AS ({YEAR_MONTH_SALES_SQL})
SELECT y.year, y.month, y.revenue, p.revenue AS prior_revenue,
       {div_half_up("100 * (y.revenue - p.revenue)", "p.revenue")}::DECIMAL(12,2) AS yoy_growth_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1 AND p.month = y.month
WHERE y.year IS NOT NULL
"""


def quarterly_revenue(orders: DataFrame) -> DataFrame:
    """Completed distinct orders, revenue, buyers and revenue per buyer per quarter."""
    d = F.col("order_date")
    return (
        completed(orders)
        .groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("order_amount").alias("_sum"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .select(
            "year",
            "quarter",
            "orders",
            money("_sum").alias("revenue"),
            "unique_customers",
            ratio("_sum", "unique_customers").alias("revenue_per_customer"),
        )
        .orderBy(F.desc("year"), F.desc("quarter"))
    )


QUARTERLY_REVENUE_SQL = f"""
SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, count(DISTINCT order_id) AS orders,
       sum(order_amount)::DECIMAL(22,2) AS revenue, count(DISTINCT customer_id) AS unique_customers,
       {div_half_up("sum(order_amount)", "count(DISTINCT customer_id)")}::DECIMAL(22,2) AS revenue_per_customer
FROM shop_orders WHERE order_status = 'Completed' GROUP BY 1, 2
"""


def executive_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: customers, buyers, completed revenue, mean order value,
    completed and cancelled rows, and the cancellation rate in percent.

    One conditional aggregate over the orders replaces a scan per figure.
    """
    status = F.col("order_status")
    done_amount = F.when(status == COMPLETED, F.col("order_amount"))
    o = orders.agg(
        F.count_distinct(F.when(status == COMPLETED, F.col("customer_id"))).alias("customers_with_purchases"),
        F.sum(done_amount).alias("_sum"),
        money_mean(done_amount).alias("_mean"),
        F.count_if(status == COMPLETED).alias("total_completed_orders"),
        F.count_if(status == "Cancelled").alias("total_cancelled_orders"),
        F.count(F.lit(1)).alias("_rows"),
    )
    c = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    return c.crossJoin(o).select(
        "total_customers",
        "customers_with_purchases",
        money("_sum").alias("total_revenue"),
        F.col("_mean").alias("avg_order_value"),
        "total_completed_orders",
        "total_cancelled_orders",
        percent("total_cancelled_orders", "_rows").alias("cancellation_rate"),
    )


EXECUTIVE_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM customers) AS total_customers,
       count(DISTINCT customer_id) FILTER (WHERE order_status = 'Completed') AS customers_with_purchases,
       (sum(order_amount) FILTER (WHERE order_status = 'Completed'))::DECIMAL(22,2) AS total_revenue,
       {div_half_up("sum(order_amount) FILTER (WHERE order_status = 'Completed')",
                    "count(order_amount) FILTER (WHERE order_status = 'Completed')")}::DECIMAL(22,2)
         AS avg_order_value,
       count(*) FILTER (WHERE order_status = 'Completed') AS total_completed_orders,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS total_cancelled_orders,
       {pct_half_up("count(*) FILTER (WHERE order_status = 'Cancelled')", "count(*)")}::DECIMAL(9,2)
         AS cancellation_rate
FROM shop_orders
"""


def sales_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, completed orders and revenue per country, keeping the
    outer-join filter as written: a customer joined to orders survives only
    through Completed rows, or when it has no order row at all.

    Planned as two parts so that the order rows are always the left,
    splittable side of an inner join (one buyer holds a large share of the
    orders): completed orders folded to (customer, order) and joined to the
    customers, plus the customers without any order row, found by an anti
    join against the distinct buyers."""
    base = customers.select("customer_id", "country")
    known = orders.where(F.col("customer_id").isNotNull())
    per_order = (
        known.where(F.col("order_status") == COMPLETED)
        .groupBy("customer_id", "order_id")
        .agg(F.sum("order_amount").alias("_sum"), F.count("order_amount").alias("_valued"))
    )
    with_orders = per_order.join(base, "customer_id")
    without_orders = base.join(known.select("customer_id").distinct(), "customer_id", "left_anti").select(
        "customer_id",
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast(T.DecimalType(22, 2)).alias("_sum"),
        F.lit(0).cast("long").alias("_valued"),
        "country",
    )
    rows = with_orders.unionByName(without_orders)
    return rows.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        money(F.sum("_sum")).alias("revenue"),
        ratio(F.sum("_sum"), F.sum("_valued")).alias("avg_order_value"),
    )


SALES_BY_COUNTRY_SQL = f"""
SELECT c.country, count(DISTINCT c.customer_id) AS customers, count(DISTINCT o.order_id) AS orders,
       sum(o.order_amount)::DECIMAL(22,2) AS revenue,
       {div_half_up("sum(o.order_amount)", "count(o.order_amount)")}::DECIMAL(22,2) AS avg_order_value
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
WHERE o.order_status = 'Completed' OR o.customer_id IS NULL
GROUP BY c.country
"""


def approx_monthly_buyers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct buyers of completed orders per month from one
    HyperLogLog sketch per month (2^lg_config_k buckets; relative standard
    error about 1.04 / sqrt(2^lg_config_k), 0.8% at the default), so memory
    does not grow with the order history.  Repeated rows add nothing to a
    distinct sketch, and sketches of different periods merge exactly."""
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_config_k)
    return (
        completed(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_buyers"))
        .orderBy("month")
    )


def new_vs_returning_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue per month split between buyers in their first
    purchase month (new) and buyers who bought in an earlier month
    (returning), with distinct buyers of each kind and the new share.

    Orders are folded to (buyer, month) first; a buyer's first month comes
    from a window over that buyer's months, which the calendar bounds, so
    even the busiest buyer is a few dozen rows there."""
    per_month = (
        completed(orders)
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("order_amount").alias("_value"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = per_month.withColumn("_new", F.col("month") == first)
    out = tagged.groupBy("month").agg(
        F.count_if(F.col("_new")).alias("new_buyers"),
        F.sum(F.when(F.col("_new"), F.col("_value"))).alias("_new_value"),
        F.count_if(~F.col("_new")).alias("returning_buyers"),
        F.sum(F.when(~F.col("_new"), F.col("_value"))).alias("_old_value"),
        F.sum("_value").alias("_all"),
    )
    return out.select(
        "month",
        "new_buyers",
        money(F.coalesce(F.col("_new_value"), F.lit(0))).alias("new_revenue"),
        "returning_buyers",
        money(F.coalesce(F.col("_old_value"), F.lit(0))).alias("returning_revenue"),
        F.round(F.try_divide(F.coalesce("_new_value", F.lit(0)) * F.lit(100), F.col("_all")), 2)
        .cast(T.DecimalType(9, 2))
        .alias("new_revenue_share"),
    ).orderBy("month")


NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH pm AS (
  SELECT customer_id, {MONTH_SQL} AS month, sum(order_amount) AS v FROM shop_orders
  WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, month = min(month) OVER (PARTITION BY customer_id) AS is_new FROM pm)
SELECT month, count(*) FILTER (WHERE is_new) AS new_buyers,
       coalesce(sum(v) FILTER (WHERE is_new), 0)::DECIMAL(22,2) AS new_revenue,
       count(*) FILTER (WHERE NOT is_new) AS returning_buyers,
       coalesce(sum(v) FILTER (WHERE NOT is_new), 0)::DECIMAL(22,2) AS returning_revenue,
       {div_half_up("100 * coalesce(sum(v) FILTER (WHERE is_new), 0)", "sum(v)")}::DECIMAL(9,2) AS new_revenue_share
FROM t GROUP BY month
"""
