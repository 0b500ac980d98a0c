"""Signup cohorts: activity, retention, churn and revenue by cohort month.

Order rows meet the customers at order grain here (each order needs its
buyer's cohort).  Buyers are skewed, so that join relies on AQE: it
broadcasts the customers when their measured size allows and otherwise
splits the hot buyer's partition.  Everything after the join is folded
to (cohort, period) rows, a few thousand at most, before any window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import calendar_months, money, ratio
from shopsight.plans._sql import div_half_up
from shopsight.plans.customers import completed

_COHORT_SQL = "date_trunc('month', c.signup_date)::DATE"
_MONTHS_SQL = (
    "(year(age(o.order_date, date_trunc('month', c.signup_date)::DATE)) * 12"
    " + month(age(o.order_date, date_trunc('month', c.signup_date)::DATE)))::INT"
)


def cohort_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per completed, dated order of a known customer: cohort month,
    customer, order month and whole months since the cohort month (negative
    when the order precedes it)."""
    dated = completed(orders).where(F.col("order_date").isNotNull()).select("customer_id", "order_date")
    cohort = F.trunc("signup_date", "month")
    return (
        customers.select("customer_id", "signup_date")
        .join(dated, "customer_id")
        .select(
            cohort.alias("cohort_month"),
            "customer_id",
            F.trunc("order_date", "month").alias("order_month"),
            calendar_months(cohort, "order_date").alias("months_since_signup"),
        )
    )


COHORT_ACTIVITY_SQL = f"""
SELECT {_COHORT_SQL} AS cohort_month, c.customer_id, date_trunc('month', o.order_date)::DATE AS order_month,
       {_MONTHS_SQL} AS months_since_signup
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
WHERE o.order_status = 'Completed' AND o.order_date IS NOT NULL
"""


def _active_per_period(activity: DataFrame) -> DataFrame:
    return (
        activity.select("cohort_month", "months_since_signup", "customer_id")
        .distinct()
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort, period) as a percentage of the
    cohort's first active period (which may be negative and may be smaller
    than later periods, so rates can exceed 100)."""
    per = _active_per_period(activity)
    first = Window.partitionBy("cohort_month").orderBy(F.asc_nulls_last("months_since_signup"))
    base = F.first("customers").over(first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return per.select(
        "cohort_month",
        "months_since_signup",
        "customers",
        (F.lit(100.0) * F.col("customers") / base).alias("retention_rate"),
    ).orderBy(F.desc_nulls_last("cohort_month"), "months_since_signup")


COHORT_RETENTION_SQL = f"""
WITH a AS ({COHORT_ACTIVITY_SQL}),
p AS (SELECT cohort_month, months_since_signup, count(DISTINCT customer_id) AS customers FROM a GROUP BY 1, 2)
SELECT cohort_month, months_since_signup, customers,
       100.0 * customers / first_value(customers) OVER (
         PARTITION BY cohort_month ORDER BY months_since_signup NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS retention_rate
FROM p
"""


def cohort_churn(activity: DataFrame, horizon: int = 12) -> DataFrame:
    """Monthly churn rate per (cohort, period) for periods up to ``horizon``,
    relative to the cohort's first active period in that range:
    100 * (first - current) / first / 12."""
    per = _active_per_period(
        activity.where(F.col("months_since_signup").isNotNull() & (F.col("months_since_signup") <= horizon))
    )
    first = Window.partitionBy("cohort_month").orderBy("months_since_signup")
    base = F.first("customers").over(first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    num = (base - F.col("customers")).cast(T.DecimalType(20, 0)) * F.lit(100)
    rate = F.try_divide(num, (base * 12).cast(T.DecimalType(20, 0)))
    return per.select(
        "cohort_month",
        "months_since_signup",
        F.round(rate, 2).cast(T.DecimalType(9, 2)).alias("monthly_churn_rate"),
    ).orderBy(F.desc_nulls_last("cohort_month"), "months_since_signup")


COHORT_CHURN_SQL = f"""
WITH a AS ({COHORT_ACTIVITY_SQL}),
p AS (SELECT cohort_month, months_since_signup, count(DISTINCT customer_id) AS cur FROM a
      WHERE months_since_signup IS NOT NULL AND months_since_signup <= 12 GROUP BY 1, 2),
f AS (SELECT *, first_value(cur) OVER (PARTITION BY cohort_month ORDER BY months_since_signup
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fst FROM p)
SELECT cohort_month, months_since_signup,
       {div_half_up("100 * (fst - cur)", "fst * 12")}::DECIMAL(9,2) AS monthly_churn_rate
FROM f
"""


def cohort_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers (non-buyers included), completed revenue, mean order value
    and revenue per customer per signup cohort.

    Orders are folded to one row per customer first, so the join and the
    cohort fold are customer-grain."""
    per_customer = (
        completed(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("order_amount").alias("_sum"), F.count("order_amount").alias("_valued"))
    )
    per_cohort = (
        customers.join(per_customer, "customer_id", "left")
        .groupBy(F.trunc("signup_date", "month").alias("cohort_month"))
        .agg(
            F.count_distinct("customer_id").alias("customers_in_cohort"),
            F.sum("_sum").alias("_sum"),
            F.sum("_valued").alias("_valued"),
        )
    )
    return per_cohort.select(
        "cohort_month",
        "customers_in_cohort",
        money("_sum").alias("total_revenue"),
        ratio("_sum", "_valued").alias("avg_order_value"),
        ratio("_sum", "customers_in_cohort").alias("revenue_per_customer"),
    ).orderBy(F.desc_nulls_last("cohort_month"))


COHORT_REVENUE_SQL = f"""
SELECT {_COHORT_SQL} AS cohort_month, count(DISTINCT c.customer_id) AS customers_in_cohort,
       sum(o.order_amount)::DECIMAL(22,2) AS total_revenue,
       {div_half_up("sum(o.order_amount)", "count(o.order_amount)")}::DECIMAL(22,2) AS avg_order_value,
       {div_half_up("sum(o.order_amount)", "count(DISTINCT c.customer_id)")}::DECIMAL(22,2) AS revenue_per_customer
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id AND o.order_status = 'Completed'
GROUP BY 1
"""


def cohort_retention_export(customers: DataFrame, orders: DataFrame, wrap_years: bool = True) -> DataFrame:
    """Distinct customers per (cohort month, months after signup), any order
    status.  With ``wrap_years`` (the dashboard's layout) only the months
    part of the calendar difference is kept, so month 13 folds into month 1;
    customers without orders, and orders without a date, give a NULL period."""
    cohort = F.trunc("signup_date", "month")
    months = calendar_months(cohort, "order_date")
    period = (months % 12).cast("int") if wrap_years else months
    buyers = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    return (
        customers.select("customer_id", "signup_date")
        .join(buyers, "customer_id", "left")
        .select(cohort.alias("cohort_month"), period.alias("months_after_signup"), "customer_id")
        .groupBy("cohort_month", "months_after_signup")
        .agg(F.count_distinct("customer_id").alias("retained_customers"))
    )


COHORT_RETENTION_EXPORT_SQL = f"""
SELECT {_COHORT_SQL} AS cohort_month,
       month(age(o.order_date, date_trunc('month', c.signup_date)::DATE))::INT AS months_after_signup,
       count(DISTINCT c.customer_id) AS retained_customers
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY 1, 2
"""
