"""Customer value: per-customer metrics, value bands, activity and recency.

Order facts are always aggregated to one row per customer before they meet
the customers table, so the join is customer-grain on both sides and a buyer
with a huge share of all orders (one account places 1.5% of them) never
concentrates order rows in one task: partial aggregation folds them first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import (
    COMPLETED,
    days_between,
    exact_mean,
    full_name,
    money,
    money_mean,
    percent,
    ratio,
    whole_years,
)
from shopsight.operators.components import component_labels, with_group_sizes
from shopsight.plans._sql import div_half_up, pct_half_up
from shopsight.settings import DEFAULT_AS_OF

AS_OF_SQL = f"DATE '{DEFAULT_AS_OF.isoformat()}'"


def completed(orders: DataFrame) -> DataFrame:
    """Order rows whose status is exactly ``Completed`` (repeats kept)."""
    return orders.where(F.col("order_status") == COMPLETED)


def customer_metrics(customers: DataFrame, orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Tenure, completed-order frequency, recency and lifetime value per customer.

    One row per customers row.  Non-buyers get zero frequency and value, and
    their signup date stands in for the last purchase.  Money is unrounded.
    """
    per_customer = (
        completed(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("_frequency"),
            F.max("order_date").alias("_last_order"),
            F.sum("order_amount").alias("_value"),
            exact_mean("order_amount").alias("_mean"),
        )
    )
    last = F.coalesce(F.col("_last_order"), F.col("signup_date"))
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "country",
        "signup_date",
        days_between("signup_date", as_of).alias("days_customer"),
        whole_years("signup_date", as_of).alias("years_customer"),
        F.coalesce(F.col("_frequency"), F.lit(0)).cast("long").alias("purchase_frequency"),
        last.alias("last_purchase_date"),
        days_between(last, as_of).alias("days_since_last_purchase"),
        F.coalesce(F.col("_value"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("customer_lifetime_value"),
        F.coalesce(F.col("_mean").cast("double"), F.lit(0.0)).alias("avg_order_value"),
    )


CUSTOMER_METRICS_SQL = f"""
WITH per AS (
  SELECT customer_id, count(DISTINCT order_id) AS f, max(order_date) AS lo,
         sum(order_amount) AS v, sum(order_amount)::DOUBLE / count(order_amount) AS m
  FROM shop_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL
  GROUP BY customer_id)
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.country, c.signup_date,
       ({AS_OF_SQL} - c.signup_date)::INT AS days_customer,
       year(age({AS_OF_SQL}, c.signup_date))::INT AS years_customer,
       coalesce(p.f, 0)::BIGINT AS purchase_frequency,
       coalesce(p.lo, c.signup_date) AS last_purchase_date,
       ({AS_OF_SQL} - coalesce(p.lo, c.signup_date))::INT AS days_since_last_purchase,
       coalesce(p.v, 0)::DECIMAL(22,2) AS customer_lifetime_value,
       coalesce(p.m, 0)::DOUBLE AS avg_order_value
FROM customers c LEFT JOIN per p ON c.customer_id = p.customer_id
"""


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customers per country value as stored, with their share of all rows."""
    counts = customers.groupBy("country").agg(F.count(F.lit(1)).alias("customer_count"))
    total = customers.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select("country", "customer_count", percent("customer_count", "_total").alias("percentage"))
        .orderBy(F.desc("customer_count"), F.asc_nulls_last("country"))
    )


CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS customer_count,
       {pct_half_up("count(*)", "(SELECT count(*) FROM customers)")}::DECIMAL(9,2) AS percentage
FROM customers GROUP BY country
"""


def signups_by_month(customers: DataFrame) -> DataFrame:
    """New customers per signup month (NULL signup dates form one row)."""
    return (
        customers.groupBy(F.trunc("signup_date", "month").alias("signup_month"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("signup_month")
    )


SIGNUPS_BY_MONTH_SQL = """
SELECT date_trunc('month', signup_date)::DATE AS signup_month, count(*) AS customers
FROM customers GROUP BY 1
"""


def customers_without_orders(customers: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lowest-id customers who never placed an order of any status."""
    buyers = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (
        customers.join(buyers, "customer_id", "left_anti")
        .select("customer_id", "first_name", "last_name", "signup_date", "country")
        .orderBy("customer_id")
        .limit(n)
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, first_name, last_name, signup_date, country FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
ORDER BY customer_id LIMIT 10
"""


def order_frequency_histogram(orders: DataFrame) -> DataFrame:
    """How many buyers placed 1, 2, 3, ... completed order rows."""
    per_customer = completed(orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return (
        per_customer.groupBy("order_count")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy("order_count")
    )


ORDER_FREQUENCY_HISTOGRAM_SQL = """
SELECT order_count, count(*) AS customer_count FROM (
  SELECT customer_id, count(*) AS order_count FROM shop_orders
  WHERE order_status = 'Completed' GROUP BY customer_id) GROUP BY order_count
"""


def top_customers_by_ltv(customers: DataFrame, orders: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` known customers with the highest completed-order value."""
    per_customer = (
        completed(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("order_amount").alias("_value"),
            money_mean("order_amount").alias("_mean"),
            F.max("order_date").alias("last_purchase_date"),
        )
    )
    return (
        customers.join(per_customer, "customer_id")
        .select(
            "customer_id",
            full_name().alias("customer_name"),
            "order_count",
            money("_value").alias("lifetime_value"),
            F.col("_mean").alias("avg_order_value"),
            "last_purchase_date",
        )
        .orderBy(F.desc_nulls_last("lifetime_value"), "customer_id")
        .limit(n)
    )


TOP_CUSTOMERS_BY_LTV_SQL = f"""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, count(*) AS order_count,
       sum(o.order_amount)::DECIMAL(22,2) AS lifetime_value,
       {div_half_up("sum(o.order_amount)", "count(o.order_amount)")}::DECIMAL(22,2) AS avg_order_value,
       max(o.order_date) AS last_purchase_date
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
WHERE o.order_status = 'Completed'
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY lifetime_value DESC NULLS LAST, c.customer_id LIMIT 20
"""


def order_value_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed order rows, mean value and revenue per customer country.

    Orders are first folded to one row per customer, then joined, then
    folded per country: no order row crosses the join.
    """
    per_customer = (
        completed(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("order_amount").alias("_value"),
            F.count("order_amount").alias("_valued"),
        )
    )
    return (
        customers.join(per_customer, "customer_id")
        .groupBy("country")
        .agg(
            F.sum("_rows").alias("order_count"),
            F.sum("_value").alias("_value"),
            F.sum("_valued").alias("_valued"),
        )
        .select(
            "country",
            F.col("order_count").cast("long").alias("order_count"),
            ratio("_value", "_valued").alias("avg_order_value"),
            money("_value").alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("avg_order_value"))
    )


ORDER_VALUE_BY_COUNTRY_SQL = f"""
SELECT c.country, count(*) AS order_count,
       {div_half_up("sum(o.order_amount)", "count(o.order_amount)")}::DECIMAL(22,2) AS avg_order_value,
       sum(o.order_amount)::DECIMAL(22,2) AS total_revenue
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
WHERE o.order_status = 'Completed' GROUP BY c.country
"""


def customer_ltv_detail(
    customers: DataFrame, orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF, n: int = 100
) -> DataFrame:
    """The ``n`` highest-value customers with order counts by status.

    Value uses Completed orders; counts and recency use every status.
    """
    status = F.col("order_status")
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(status == COMPLETED).alias("_completed"),
            F.count_if(status == "Cancelled").alias("_cancelled"),
            F.sum(F.when(status == COMPLETED, F.col("order_amount"))).alias("_value"),
            money_mean(F.when(status == COMPLETED, F.col("order_amount"))).alias("_mean"),
            F.max("order_date").alias("last_purchase"),
        )
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            full_name().alias("name"),
            "signup_date",
            "country",
            F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("total_orders"),
            F.coalesce(F.col("_completed"), F.lit(0)).cast("long").alias("completed_orders"),
            F.coalesce(F.col("_cancelled"), F.lit(0)).cast("long").alias("cancelled_orders"),
            money(F.coalesce(F.col("_value"), F.lit(0))).alias("ltv"),
            F.col("_mean").alias("avg_order_value"),
            "last_purchase",
            days_between("last_purchase", as_of).alias("days_since_purchase"),
        )
        .orderBy(F.desc("ltv"), "customer_id")
        .limit(n)
    )


CUSTOMER_LTV_DETAIL_SQL = f"""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, c.signup_date, c.country,
       count(o.customer_id) AS total_orders,
       count(*) FILTER (WHERE o.order_status = 'Completed') AS completed_orders,
       count(*) FILTER (WHERE o.order_status = 'Cancelled') AS cancelled_orders,
       coalesce(sum(o.order_amount) FILTER (WHERE o.order_status = 'Completed'), 0)::DECIMAL(22,2) AS ltv,
       {div_half_up("sum(o.order_amount) FILTER (WHERE o.order_status = 'Completed')",
                    "count(o.order_amount) FILTER (WHERE o.order_status = 'Completed')")}::DECIMAL(22,2)
         AS avg_order_value,
       max(o.order_date) AS last_purchase,
       ({AS_OF_SQL} - max(o.order_date))::INT AS days_since_purchase
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.signup_date, c.country
ORDER BY ltv DESC, c.customer_id LIMIT 100
"""


def at_risk_customers(
    customers: DataFrame, orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Known customers whose latest order (any status) is ``days`` or more old."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_purchase"),
            F.sum("order_amount").alias("lifetime_value"),
            F.count(F.lit(1)).alias("total_orders"),
        )
        .withColumn("days_inactive", days_between("last_purchase", as_of))
        .where(F.col("days_inactive") >= days)
    )
    return (
        customers.join(per_customer, "customer_id")
        .select(
            "customer_id",
            full_name().alias("name"),
            "email",
            "last_purchase",
            "days_inactive",
            F.col("lifetime_value").cast(T.DecimalType(22, 2)).alias("lifetime_value"),
            "total_orders",
        )
        .orderBy(F.desc("days_inactive"), "customer_id")
    )


AT_RISK_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, c.email,
       max(o.order_date) AS last_purchase, ({AS_OF_SQL} - max(o.order_date))::INT AS days_inactive,
       sum(o.order_amount)::DECIMAL(22,2) AS lifetime_value, count(*) AS total_orders
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.email
HAVING ({AS_OF_SQL} - max(o.order_date)) >= 90
"""


def _band(value: F.Column, bounds: tuple[int, ...], labels: list[str]) -> F.Column:
    expr = F.lit(labels[-1])
    for bound, label in reversed(list(zip(bounds, labels[:-1]))):
        expr = F.when(value < bound, label).otherwise(expr)
    return expr


def segment_labels(bounds: tuple[int, ...]) -> list[str]:
    """Band labels built from the bounds: Low, Medium, High, Very High, Premium."""
    names = ["Low", "Medium", "High", "Very High", "Premium"]
    edges = [0, *bounds]
    labels = [f"{names[i]} (${edges[i]}-${edges[i + 1]})" for i in range(len(bounds))]
    return [*labels, f"{names[len(bounds)]} (>${bounds[-1]})"]


def bucket_labels(bounds: tuple[int, ...]) -> list[str]:
    """Bucket labels built from the bounds: ``$0-$500`` ... ``>$5000``."""
    edges = [0, *bounds]
    return [f"${edges[i]}-${edges[i + 1]}" for i in range(len(bounds))] + [f">${bounds[-1]}"]


def ltv_segments(metrics: DataFrame, bounds: tuple[int, ...] = (500, 1000, 2000, 5000)) -> DataFrame:
    """Customers, share, mean and total lifetime value per value band."""
    v = F.col("customer_lifetime_value")
    banded = metrics.select(_band(v, bounds, segment_labels(bounds)).alias("ltv_segment"), v)
    total = metrics.agg(F.count(F.lit(1)).alias("_total"))
    return (
        banded.groupBy("ltv_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            money_mean(v).alias("_mean"),
            F.sum(v).alias("_sum"),
        )
        .crossJoin(F.broadcast(total))
        .select(
            "ltv_segment",
            "customers",
            percent("customers", "_total").alias("percentage"),
            F.col("_mean").alias("avg_ltv"),
            money("_sum").alias("total_revenue"),
        )
        .orderBy(F.desc("avg_ltv"))
    )


_SEGMENT_CASE_SQL = """CASE WHEN customer_lifetime_value < 500 THEN 'Low ($0-$500)'
     WHEN customer_lifetime_value < 1000 THEN 'Medium ($500-$1000)'
     WHEN customer_lifetime_value < 2000 THEN 'High ($1000-$2000)'
     WHEN customer_lifetime_value < 5000 THEN 'Very High ($2000-$5000)'
     ELSE 'Premium (>$5000)' END"""

LTV_SEGMENTS_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL})
SELECT {_SEGMENT_CASE_SQL} AS ltv_segment, count(*) AS customers,
       {pct_half_up("count(*)", "(SELECT count(*) FROM m)")}::DECIMAL(9,2) AS percentage,
       {div_half_up("sum(customer_lifetime_value)", "count(customer_lifetime_value)")}::DECIMAL(22,2) AS avg_ltv,
       sum(customer_lifetime_value)::DECIMAL(22,2) AS total_revenue
FROM m GROUP BY 1
"""


def ltv_distribution(metrics: DataFrame, bounds: tuple[int, ...] = (500, 1000, 2000, 5000)) -> DataFrame:
    """Customers and mean lifetime value per value bucket."""
    v = F.col("customer_lifetime_value")
    return (
        metrics.select(_band(v, bounds, bucket_labels(bounds)).alias("ltv_bucket"), v)
        .groupBy("ltv_bucket")
        .agg(F.count(F.lit(1)).alias("customer_count"), money_mean(v).alias("_mean"))
        .select("ltv_bucket", "customer_count", F.col("_mean").alias("avg_ltv"))
    )


LTV_DISTRIBUTION_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL})
SELECT CASE WHEN customer_lifetime_value < 500 THEN '$0-$500'
            WHEN customer_lifetime_value < 1000 THEN '$500-$1000'
            WHEN customer_lifetime_value < 2000 THEN '$1000-$2000'
            WHEN customer_lifetime_value < 5000 THEN '$2000-$5000'
            ELSE '>$5000' END AS ltv_bucket,
       count(*) AS customer_count,
       {div_half_up("sum(customer_lifetime_value)", "count(customer_lifetime_value)")}::DECIMAL(22,2) AS avg_ltv
FROM m GROUP BY 1
"""


def repeat_customers(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Repeat, single and no-purchase customers with their share of all
    distinct customers; always three rows."""
    f = F.col("purchase_frequency")
    counts = metrics.agg(
        F.count_if(f > 1).alias("repeat"),
        F.count_if(f == 1).alias("single"),
        F.count_if(f == 0).alias("none"),
    )
    total = customers.agg(F.count_distinct("customer_id").alias("_total"))
    stacked = counts.crossJoin(total).select(
        F.stack(
            F.lit(3),
            F.lit("Repeat Purchase Customers"),
            F.col("repeat"),
            F.lit("Single Purchase Customers"),
            F.col("single"),
            F.lit("No Purchase Customers"),
            F.col("none"),
        ).alias("segment", "count"),
        "_total",
    )
    return stacked.select(
        "segment",
        F.col("count").cast("long").alias("count"),
        percent("count", "_total").alias("percentage_of_total"),
    )


REPEAT_CUSTOMERS_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL}),
t AS (SELECT count(DISTINCT customer_id) AS total FROM customers),
g AS (
  SELECT 'Repeat Purchase Customers' AS segment, count(*) FILTER (WHERE purchase_frequency > 1) AS n FROM m
  UNION ALL SELECT 'Single Purchase Customers', count(*) FILTER (WHERE purchase_frequency = 1) FROM m
  UNION ALL SELECT 'No Purchase Customers', count(*) FILTER (WHERE purchase_frequency = 0) FROM m)
SELECT segment, n AS count, {pct_half_up("n", "total")}::DECIMAL(9,2) AS percentage_of_total FROM g, t
"""


def customer_acquisition(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Signups per month and how many of them ever placed any order."""
    buyers = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("_bought", F.lit(True))
    )
    return (
        customers.join(buyers, "customer_id", "left")
        .groupBy(F.trunc("signup_date", "month").alias("signup_month"))
        .agg(
            F.count_distinct("customer_id").alias("new_customers"),
            F.count_distinct(F.when(F.col("_bought"), F.col("customer_id"))).alias("customers_with_orders"),
        )
        .withColumn("conversion_rate", percent("customers_with_orders", "new_customers"))
        .orderBy("signup_month")
    )


CUSTOMER_ACQUISITION_SQL = f"""
SELECT date_trunc('month', c.signup_date)::DATE AS signup_month,
       count(DISTINCT c.customer_id) AS new_customers,
       count(DISTINCT o.customer_id) AS customers_with_orders,
       {pct_half_up("count(DISTINCT o.customer_id)", "count(DISTINCT c.customer_id)")}::DECIMAL(9,2)
         AS conversion_rate
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY 1
"""


def summary_metrics(
    customers: DataFrame, metrics: DataFrame, orders: DataFrame, active_days: int = 90
) -> DataFrame:
    """Six headline figures as (metric, text value) rows."""
    m = metrics.agg(
        F.count_if(F.col("days_since_last_purchase") <= active_days).alias("active"),
        F.sum("customer_lifetime_value").alias("revenue"),
        money_mean("customer_lifetime_value").alias("avg_ltv"),
    )
    c = customers.agg(F.count_distinct("customer_id").alias("total"))
    o = completed(orders).agg(
        F.count(F.lit(1)).alias("orders"),
        money_mean("order_amount").alias("aov"),
    )

    def text(col: str) -> F.Column:
        return money(col).cast("string")

    return (
        c.crossJoin(m)
        .crossJoin(o)
        .select(
            F.stack(
                F.lit(6),
                F.lit("Total Customers"),
                F.col("total").cast("string"),
                F.lit("Active Customers"),
                F.col("active").cast("string"),
                F.lit("Total Revenue"),
                text("revenue"),
                F.lit("Average LTV"),
                text("avg_ltv"),
                F.lit("Total Orders"),
                F.col("orders").cast("string"),
                F.lit("Average Order Value"),
                text("aov"),
            ).alias("metric", "value")
        )
    )


SUMMARY_METRICS_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL}),
o AS (SELECT * FROM shop_orders WHERE order_status = 'Completed')
SELECT 'Total Customers' AS metric, (SELECT count(DISTINCT customer_id) FROM customers)::VARCHAR AS value
UNION ALL SELECT 'Active Customers', (SELECT count(*) FROM m WHERE days_since_last_purchase <= 90)::VARCHAR
UNION ALL SELECT 'Total Revenue', (SELECT sum(customer_lifetime_value)::DECIMAL(22,2) FROM m)::VARCHAR
UNION ALL SELECT 'Average LTV', (SELECT {div_half_up("sum(customer_lifetime_value)",
                                                     "count(customer_lifetime_value)")}::DECIMAL(22,2)
                                   FROM m)::VARCHAR
UNION ALL SELECT 'Total Orders', (SELECT count(*) FROM o)::VARCHAR
UNION ALL SELECT 'Average Order Value', (SELECT {div_half_up("sum(order_amount)", "count(order_amount)")}
                                         ::DECIMAL(22,2) FROM o)::VARCHAR
"""


def customer_age_years(customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's tenure in years: days since signup / 365.25."""
    return customers.select(
        "customer_id", (days_between("signup_date", as_of) / F.lit(365.25)).alias("customer_age_years")
    )


CUSTOMER_AGE_YEARS_SQL = f"""
SELECT customer_id, ({AS_OF_SQL} - signup_date) / 365.25 AS customer_age_years FROM customers
"""


def customer_identity_resolution(customers: DataFrame) -> DataFrame:
    """Accounts that belong to one person: linked through an e-mail equal
    after trimming spaces and lower-casing, or through equal lower-cased
    first name, last name and postal code; links are transitive.

    Returns one row per customers row: customer_id, person_id (the smallest
    customer_id of the group) and group_size."""
    ids = customers.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id")).distinct()
    email = F.lower(F.btrim(F.col("email"), F.lit(" ")))
    name_parts = [F.lower(F.col(c)) for c in ("first_name", "last_name", "postal_code")]
    name_key = F.when(
        name_parts[0].isNotNull() & name_parts[1].isNotNull() & name_parts[2].isNotNull(),
        F.concat(F.lit("n:"), F.concat_ws("\u0001", *name_parts)),
    )
    memberships = customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("id"),
        F.explode(F.array(F.concat(F.lit("e:"), email), name_key)).alias("link_key"),
    )
    groups = with_group_sizes(component_labels(ids, memberships))
    return customers.select("customer_id").join(
        groups.select(F.col("id").alias("customer_id"), F.col("label").alias("person_id"), "group_size"),
        "customer_id",
        "left",
    ).select(
        "customer_id",
        F.coalesce(F.col("person_id"), F.col("customer_id")).alias("person_id"),
        F.coalesce(F.col("group_size"), F.lit(1)).cast("long").alias("group_size"),
    )


CUSTOMER_IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE k AS (
  SELECT customer_id, 'e:' || lower(trim(email, ' ')) AS link_key FROM customers WHERE email IS NOT NULL
  UNION ALL
  SELECT customer_id, 'n:' || lower(first_name) || chr(1) || lower(last_name) || chr(1) || lower(postal_code)
  FROM customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND postal_code IS NOT NULL),
e AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM k a JOIN k b USING (link_key)),
reach(a, b) AS (
  SELECT customer_id, customer_id FROM customers
  UNION
  SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a),
p AS (SELECT a AS customer_id, min(b) AS person_id FROM reach GROUP BY a)
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS group_size FROM p
"""
