"""Order-value distribution and outliers: sigma and percentile outliers,
unusual customers, exact distribution statistics and approximate quantiles.

Thresholds come from one-row aggregates and enter the row filters as
literals.  Exact percentiles use ``shopsight.operators.quantiles``, which
checks the number of distinct values before letting one task merge them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import money, money_mean
from shopsight.operators.quantiles import exact_percentiles
from shopsight.plans._sql import div_half_up
from shopsight.plans.customers import completed


def sigma_outlier_orders(orders: DataFrame, k: float = 4.0) -> DataFrame:
    """Order rows of any status whose amount exceeds the completed-order mean
    by more than ``k`` sample standard deviations."""
    stats = completed(orders).agg(
        F.avg(F.col("order_amount").cast("double")).alias("_mean"),
        F.stddev_samp(F.col("order_amount").cast("double")).alias("_sd"),
    )
    threshold = stats.select((F.col("_mean") + F.lit(k) * F.col("_sd")).alias("_threshold"))
    return (
        orders.crossJoin(F.broadcast(threshold))
        .where(F.col("order_amount").cast("double") > F.col("_threshold"))
        .select("order_id", "customer_id", "order_amount", "order_date")
        .orderBy(F.desc("order_amount"))
    )


SIGMA_OUTLIER_ORDERS_SQL = """
SELECT order_id, customer_id, order_amount, order_date FROM shop_orders
WHERE order_amount::DOUBLE > (SELECT avg(order_amount::DOUBLE) + 4 * stddev_samp(order_amount::DOUBLE)
                              FROM shop_orders WHERE order_status = 'Completed')
"""


def percentile_outlier_orders(orders: DataFrame, q: float = 0.99, n: int = 20) -> DataFrame:
    """The ``n`` largest completed orders (NULL amounts first) with their
    ratio to the mean and an outlier flag above the exact ``q`` percentile."""
    done = completed(orders)
    (p,) = exact_percentiles(done, "order_amount", [q])
    sums = done.agg(F.sum("order_amount").alias("_sum"), F.count("order_amount").alias("_n"))
    amount = F.col("order_amount")
    flag = F.when(amount.cast("double") > F.lit(p), "Outlier (>99th percentile)").otherwise("Normal")
    ratio = F.try_divide(
        (amount * F.col("_n")).cast(T.DecimalType(26, 2)), F.col("_sum").cast(T.DecimalType(22, 2))
    )
    top = done.orderBy(F.desc_nulls_first("order_amount"), "order_id").limit(n)
    return top.crossJoin(F.broadcast(sums)).select(
        "order_id",
        "order_amount",
        money(ratio).alias("ratio_to_avg"),
        flag.alias("outlier_flag") if p is not None else F.lit("Normal").alias("outlier_flag"),
    )


PERCENTILE_OUTLIER_ORDERS_SQL = f"""
WITH d AS (SELECT * FROM shop_orders WHERE order_status = 'Completed'),
s AS (SELECT sum(order_amount) AS total, count(order_amount) AS n,
             quantile_cont(order_amount::DOUBLE, 0.99) AS p99 FROM d)
SELECT d.order_id, d.order_amount,
       {div_half_up("d.order_amount * s.n", "s.total")}::DECIMAL(22,2) AS ratio_to_avg,
       CASE WHEN d.order_amount::DOUBLE > s.p99 THEN 'Outlier (>99th percentile)' ELSE 'Normal' END AS outlier_flag
FROM d, s ORDER BY d.order_amount DESC NULLS FIRST, d.order_id LIMIT 20
"""


def unusual_customers(customers: DataFrame, orders: DataFrame, q: float = 0.95) -> DataFrame:
    """Customers above the ``q`` percentile of order rows (non-buyers count
    as 0) or of order value (non-NULL values only), labelled by which."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("order_amount").alias("_value"))
    )
    metrics = customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("order_count"),
        F.col("_value").cast(T.DecimalType(22, 2)).alias("lifetime_value"),
    )
    (pc,) = exact_percentiles(metrics, "order_count", [q])
    (pv,) = exact_percentiles(metrics, "lifetime_value", [q])
    high_count = F.col("order_count") > F.lit(pc) if pc is not None else F.lit(False)
    high_value = F.col("lifetime_value").cast("double") > F.lit(pv) if pv is not None else F.lit(False)
    return metrics.where(high_count | high_value).select(
        "customer_id",
        "order_count",
        "lifetime_value",
        F.when(high_count, "High Frequency").otherwise("High Value").alias("customer_type"),
    )


UNUSUAL_CUSTOMERS_SQL = """
WITH m AS (
  SELECT c.customer_id, count(o.customer_id) AS order_count, sum(o.order_amount)::DECIMAL(22,2) AS lifetime_value
  FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id GROUP BY c.customer_id),
p AS (SELECT quantile_cont(order_count::DOUBLE, 0.95) AS pc, quantile_cont(lifetime_value::DOUBLE, 0.95) AS pv FROM m)
SELECT customer_id, order_count, lifetime_value,
       CASE WHEN order_count > pc THEN 'High Frequency' ELSE 'High Value' END AS customer_type
FROM m, p WHERE order_count > pc OR lifetime_value::DOUBLE > pv
"""


def order_value_stats(orders: DataFrame) -> DataFrame:
    """Min, max, mean (rounded), exact quartiles and sample deviation of
    completed order amounts."""
    done = completed(orders)
    q1, med, q3 = exact_percentiles(done, "order_amount", [0.25, 0.5, 0.75])
    amount = F.col("order_amount")
    return done.agg(
        F.min(amount).alias("min_order"),
        F.max(amount).alias("max_order"),
        money_mean(amount).alias("avg_order"),
        F.lit(med).cast("double").alias("median_order"),
        F.lit(q1).cast("double").alias("q1_order"),
        F.lit(q3).cast("double").alias("q3_order"),
        F.stddev_samp(amount.cast("double")).alias("stddev_order"),
    )


ORDER_VALUE_STATS_SQL = f"""
SELECT min(order_amount) AS min_order, max(order_amount) AS max_order,
       {div_half_up("sum(order_amount)", "count(order_amount)")}::DECIMAL(22,2) AS avg_order,
       quantile_cont(order_amount::DOUBLE, 0.5) AS median_order,
       quantile_cont(order_amount::DOUBLE, 0.25) AS q1_order,
       quantile_cont(order_amount::DOUBLE, 0.75) AS q3_order,
       stddev_samp(order_amount::DOUBLE) AS stddev_order
FROM shop_orders WHERE order_status = 'Completed'
"""

APPROX_FRACTIONS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_order_value_quantiles(
    orders: DataFrame, fractions: tuple[float, ...] = APPROX_FRACTIONS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of completed order amounts in one pass with a
    fixed-size sketch: each value's rank is within ``1 / accuracy`` of the
    wanted fraction of the rows."""
    qs = F.array(*[F.lit(float(q)) for q in fractions])
    sketch = completed(orders).agg(
        F.percentile_approx("order_amount", list(fractions), accuracy).alias("_values")
    )
    pairs = F.transform(
        F.col("_values"), lambda v, i: F.struct(F.element_at(qs, i + 1).alias("q"), v.alias("value"))
    )
    return sketch.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.value").cast(T.DecimalType(12, 2)).alias("value")
    )
