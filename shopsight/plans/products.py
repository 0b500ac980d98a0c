"""Product and category performance.

Order lines are the largest table and one product sits on about a tenth of
them, so lines are always folded to one row per product (map-side partial
aggregation absorbs the hot product) before meeting the catalogue.  Only
measures that cannot be summed from per-product rows, like distinct orders
per category, read the lines at line grain, and then through a join whose
skewed key AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import COMPLETED, exact_mean, money, money_mean
from shopsight.plans._sql import div_half_up

PERCENT_PRICE = T.DecimalType(9, 2)


def _per_product(items: DataFrame) -> DataFrame:
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_distinct("order_id").alias("_orders"),
            F.sum("quantity").alias("_units"),
            exact_mean("unit_price").alias("_mean_price"),
            money_mean("unit_price").alias("_avg_price"),
            F.sum("unit_price").alias("_price_sum"),
            F.count("unit_price").alias("_price_n"),
            F.sum("line_total").alias("_revenue"),
        )
    )


def product_performance(products: DataFrame, items: DataFrame) -> DataFrame:
    """Margin, distinct orders, units, mean paid price and line revenue per
    product, unsold products included (any order status, repeats counted)."""
    price, cost = F.col("price"), F.col("cost")
    margin = F.when(price == 0, F.lit(None)).otherwise(
        F.round(F.try_divide((price - cost) * F.lit(100), price), 2)
    )
    return products.join(_per_product(items), "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "price",
        "cost",
        margin.cast(PERCENT_PRICE).alias("profit_margin_pct"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("order_count"),
        F.col("_units").cast("long").alias("units_sold"),
        F.coalesce(F.col("_mean_price").cast("double"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("total_revenue"),
    )


PRODUCT_PERFORMANCE_SQL = f"""
WITH per AS (
  SELECT product_id, count(DISTINCT order_id) AS o, sum(quantity) AS u,
         sum(unit_price)::DOUBLE / count(unit_price) AS ap, sum(line_total) AS r
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.subcategory, p.price, p.cost,
       {div_half_up("100 * (p.price - p.cost)", "p.price")}::DECIMAL(9,2) AS profit_margin_pct,
       coalesce(per.o, 0) AS order_count, per.u::BIGINT AS units_sold, coalesce(per.ap, 0) AS avg_price,
       coalesce(per.r, 0)::DECIMAL(22,2) AS total_revenue
FROM products p LEFT JOIN per ON p.product_id = per.product_id
"""


def active_product_revenue(products: DataFrame, items: DataFrame) -> DataFrame:
    """Product performance of products whose status is exactly ``Active``."""
    active = products.where(F.col("status") == "Active")
    return product_performance(active, items)


ACTIVE_PRODUCT_REVENUE_SQL = f"""
SELECT pp.* FROM ({PRODUCT_PERFORMANCE_SQL}) pp JOIN products p USING (product_id) WHERE p.status = 'Active'
"""


def product_margin(products: DataFrame) -> DataFrame:
    """Each product's margin as a fraction of its price (NULL for price 0)."""
    price, cost = F.col("price"), F.col("cost")
    frac = F.try_divide(price - cost, price).cast("double")
    return products.select("product_id", F.when(price == 0, F.lit(None)).otherwise(frac).alias("profit_margin"))


PRODUCT_MARGIN_SQL = """
SELECT product_id, CASE WHEN price = 0 THEN NULL ELSE (price - cost)::DOUBLE / price::DOUBLE END AS profit_margin
FROM products
"""


def product_profit(products: DataFrame, items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` top-revenue products with profit estimated from the exact
    mean paid price, cost and units (ranked by revenue, as written).

    estimated_profit = (sum_price / priced_lines - cost) * units is computed
    as one exact decimal quotient, so it is rounded only once."""
    per = _per_product(items)
    perf = products.join(per, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "cost",
        F.col("_units").cast("long").alias("units_sold"),
        F.coalesce(F.col("_mean_price"), F.lit(0)).alias("_mean_price"),
        "_price_sum",
        "_price_n",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("total_revenue"),
    )
    exact_price = F.col("_mean_price")
    price_n = F.col("_price_n")
    # (sum_price - cost * n) * units / n; with no priced line the mean price is 0.
    numerator = F.when(
        price_n > 0, (F.col("_price_sum") - F.col("cost") * price_n) * F.col("units_sold")
    ).otherwise(-F.col("cost") * F.col("units_sold"))
    denominator = F.when(price_n > 0, price_n).otherwise(F.lit(1))
    profit = F.try_divide(numerator.cast(T.DecimalType(30, 2)), denominator.cast(T.DecimalType(20, 0)))
    return (
        perf.orderBy(F.desc("total_revenue"), "product_id")
        .limit(n)
        .select(
            "product_id",
            "product_name",
            "category",
            "units_sold",
            money(exact_price).alias("avg_price"),
            money("total_revenue").alias("revenue"),
            F.round(profit, 2).cast(T.DecimalType(22, 2)).alias("estimated_profit"),
        )
    )


PRODUCT_PROFIT_SQL = f"""
WITH per AS (
  SELECT product_id, sum(quantity) AS u, sum(unit_price) AS sp, count(unit_price) AS np, sum(line_total) AS r
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id),
pp AS (
  SELECT p.product_id, p.product_name, p.category, p.cost, per.u::BIGINT AS units_sold, per.sp, per.np,
         coalesce(per.r, 0)::DECIMAL(22,2) AS total_revenue
  FROM products p LEFT JOIN per ON p.product_id = per.product_id
  ORDER BY total_revenue DESC, p.product_id LIMIT 20)
SELECT product_id, product_name, category, units_sold,
       coalesce({div_half_up("sp", "np")}, 0)::DECIMAL(22,2) AS avg_price,
       total_revenue AS revenue,
       (CASE WHEN coalesce(np, 0) = 0 THEN round(-cost * units_sold, 2)
             ELSE {div_half_up("(sp - cost * np) * units_sold", "np")} END)::DECIMAL(22,2) AS estimated_profit
FROM pp
"""


def category_performance(performance: DataFrame) -> DataFrame:
    """Products, units, revenue, mean product price (unsold products as 0)
    and revenue per unit per category as stored."""
    return performance.groupBy("category").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        money(F.sum("total_revenue")).alias("category_revenue"),
        F.avg("avg_price").alias("avg_product_price"),
        F.try_divide(F.sum("total_revenue"), F.sum("units_sold")).cast("double").alias("revenue_per_unit"),
    )


CATEGORY_PERFORMANCE_SQL = f"""
WITH pp AS ({PRODUCT_PERFORMANCE_SQL})
SELECT category, count(DISTINCT product_id) AS products, sum(units_sold)::BIGINT AS units_sold,
       sum(total_revenue)::DECIMAL(22,2) AS category_revenue, avg(avg_price) AS avg_product_price,
       CASE WHEN sum(units_sold) = 0 THEN NULL ELSE sum(total_revenue)::DOUBLE / sum(units_sold) END
         AS revenue_per_unit
FROM pp GROUP BY category
"""


def category_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders, units, line revenue and mean paid price per category.

    Distinct orders per category cannot be summed from per-product counts,
    so lines meet the catalogue at line grain, as the left side of an inner
    join (the catalogue is broadcast when small, and a hot product's
    partition can be split when not).  Categories whose products have no
    lines are added back with no measures."""
    lines = items.where(F.col("product_id").isNotNull()).select(
        "product_id", "order_id", "quantity", "unit_price", "line_total"
    )
    catalogue = products.select("product_id", "category")
    sold = (
        lines.join(catalogue, "product_id")
        .groupBy("category")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").cast("long").alias("units_sold"),
            money(F.sum("line_total")).alias("revenue"),
            money_mean("unit_price").alias("avg_price"),
        )
    )
    categories = catalogue.select("category").distinct()
    return (
        categories.join(sold, categories["category"].eqNullSafe(sold["category"]), "left")
        .select(
            categories["category"],
            F.coalesce(sold["orders"], F.lit(0)).alias("orders"),
            "units_sold",
            "revenue",
            "avg_price",
        )
    )


CATEGORY_SALES_SQL = f"""
SELECT p.category, count(DISTINCT i.order_id) AS orders, sum(i.quantity)::BIGINT AS units_sold,
       sum(i.line_total)::DECIMAL(22,2) AS revenue,
       {div_half_up("sum(i.unit_price)", "count(i.unit_price)")}::DECIMAL(22,2) AS avg_price
FROM products p LEFT JOIN order_items i ON p.product_id = i.product_id
GROUP BY p.category
"""


def top_products_by_revenue(products: DataFrame, items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` catalogue products with the highest line revenue, any status."""
    return (
        _per_product(items)
        .join(products.select("product_id", "product_name", "category"), "product_id")
        .select(
            "product_id",
            "product_name",
            "category",
            F.col("_orders").alias("orders"),
            F.col("_units").cast("long").alias("units_sold"),
            F.col("_avg_price").alias("avg_price"),
            money("_revenue").alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), "product_id")
        .limit(n)
    )


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT p.product_id, p.product_name, p.category, count(DISTINCT i.order_id) AS orders,
       sum(i.quantity)::BIGINT AS units_sold,
       {div_half_up("sum(i.unit_price)", "count(i.unit_price)")}::DECIMAL(22,2) AS avg_price,
       sum(i.line_total)::DECIMAL(22,2) AS total_revenue
FROM order_items i JOIN products p ON p.product_id = i.product_id
GROUP BY p.product_id, p.product_name, p.category
ORDER BY total_revenue DESC NULLS LAST, p.product_id LIMIT 20
"""


def top_products(products: DataFrame, items: DataFrame, n: int = 15) -> DataFrame:
    """Dashboard feed: the ``n`` products with the highest line revenue
    (unsold products have NULL revenue and sort last)."""
    return (
        products.join(_per_product(items), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("orders"),
            F.col("_units").cast("long").alias("units_sold"),
            money("_revenue").alias("revenue"),
        )
        .orderBy(F.desc_nulls_last("revenue"), "product_id")
        .limit(n)
    )


TOP_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.category, count(DISTINCT i.order_id) AS orders,
       sum(i.quantity)::BIGINT AS units_sold, sum(i.line_total)::DECIMAL(22,2) AS revenue
FROM products p LEFT JOIN order_items i ON p.product_id = i.product_id
GROUP BY p.product_id, p.product_name, p.category
ORDER BY revenue DESC NULLS LAST, p.product_id LIMIT 15
"""


def low_selling_products(products: DataFrame, items: DataFrame, max_lines: int = 5) -> DataFrame:
    """Products with at most ``max_lines`` order lines, never-sold ones included."""
    return (
        products.join(_per_product(items), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("orders"),
            money("_revenue").alias("revenue"),
        )
        .where(F.col("orders") <= max_lines)
        .orderBy("orders", "product_id")
    )


LOW_SELLING_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.category, count(i.product_id) AS orders,
       sum(i.line_total)::DECIMAL(22,2) AS revenue
FROM products p LEFT JOIN order_items i ON p.product_id = i.product_id
GROUP BY p.product_id, p.product_name, p.category HAVING count(i.product_id) <= 5
"""


def products_by_category(products: DataFrame) -> DataFrame:
    """Product count and list price statistics per category as stored."""
    return (
        products.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            money_mean("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .orderBy(F.desc("product_count"))
    )


PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS product_count,
       {div_half_up("sum(price)", "count(price)")}::DECIMAL(22,2) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM products GROUP BY category
"""


def top_product_names(products: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (name, category) pairs with the highest line revenue;
    namesake SKUs merge.  A NULL revenue sorts first."""
    lines = items.where(F.col("product_id").isNotNull()).select("product_id", "order_id", "line_total")
    return (
        products.select("product_id", "product_name", "category")
        .join(lines, "product_id")
        .groupBy("product_name", "category")
        .agg(
            F.sum("line_total").cast(T.DecimalType(22, 2)).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("product_name"), F.asc_nulls_last("category"))
        .limit(n)
    )


TOP_PRODUCT_NAMES_SQL = """
SELECT p.product_name, p.category, sum(i.line_total)::DECIMAL(22,2) AS revenue,
       count(DISTINCT i.order_id) AS orders
FROM products p JOIN order_items i ON p.product_id = i.product_id
GROUP BY p.product_name, p.category
ORDER BY revenue DESC NULLS FIRST, p.product_name, p.category LIMIT 10
"""


def category_trend(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed distinct orders, units and line revenue per (month, category).

    Every matching (line, order row) combination counts, so a line whose
    order row is repeated counts once per copy.  Lines are reduced to
    (order, category) sums before meeting the orders, and orders to
    (order, month, copies) before meeting the lines."""
    lines = (
        items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("order_id", "category")
        .agg(F.sum("quantity").alias("_units"), F.sum("line_total").alias("_revenue"))
    )
    order_rows = (
        orders.where((F.col("order_status") == COMPLETED) & F.col("order_id").isNotNull())
        .groupBy("order_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        lines.join(order_rows, "order_id")
        .groupBy("month", "category")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("_units") * F.col("_copies")).cast("long").alias("units"),
            money(F.sum(F.col("_revenue") * F.col("_copies"))).alias("revenue"),
        )
        .orderBy("month", "category")
    )


CATEGORY_TREND_SQL = """
SELECT date_trunc('month', o.order_date)::DATE AS month, p.category, count(DISTINCT o.order_id) AS orders,
       sum(i.quantity)::BIGINT AS units, sum(i.line_total)::DECIMAL(22,2) AS revenue
FROM order_items i JOIN products p ON i.product_id = p.product_id
JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'Completed'
GROUP BY 1, 2
"""


def category_revenue_share(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each category's completed line revenue per month and its share of the
    month's total, in percent.  Built on ``category_trend``; the window runs
    over one month's categories, a handful of rows."""
    trend = category_trend(products, items, orders).where(F.col("month").isNotNull())
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return trend.select(
        "month",
        "category",
        "revenue",
        F.round(F.try_divide(F.col("revenue") * F.lit(100), total), 2).cast(T.DecimalType(9, 2)).alias("share_pct"),
    ).orderBy("month", F.desc("revenue"))


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH t AS ({CATEGORY_TREND_SQL})
SELECT month, category, revenue,
       {div_half_up("100 * revenue", "sum(revenue) OVER (PARTITION BY month)")}::DECIMAL(9,2) AS share_pct
FROM t WHERE month IS NOT NULL
"""
