"""Table profiling as DataFrames: shape, preview, NULL counts, numeric
summaries, value frequencies, revenue and customer totals, correlations.

Each profile is an aggregate whose few result rows are all that leave the
executors; wide per-column counts are computed in one pass and unpivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import COMPLETED, money, money_mean, percent, ratio
from shopsight.operators.quantiles import exact_percentiles
from shopsight.plans._sql import div_half_up, pct_half_up
from shopsight.sources.tables import SalesTables

TABLE_ORDER = ("customers", "products", "shop_orders", "order_items")


def _named(t: SalesTables) -> dict[str, DataFrame]:
    return {"customers": t.customers, "products": t.products, "shop_orders": t.orders, "order_items": t.order_items}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_shape(tables: SalesTables) -> DataFrame:
    """Rows and stored columns of each sales table."""
    return _union(
        [
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("records"),
                F.lit(len(df.columns)).cast("int").alias("columns"),
            )
            for name, df in _named(tables).items()
        ]
    )


PROFILE_SHAPE_SQL = """
SELECT 'customers' AS table_name, count(*) AS records, 11 AS columns FROM customers
UNION ALL SELECT 'products', count(*), 10 FROM products
UNION ALL SELECT 'shop_orders', count(*), 7 FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 7 FROM order_items
"""


def _as_text(c: str, dtype: T.DataType) -> F.Column:
    col = F.col(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        base = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        frac = F.regexp_replace(F.date_format(col, "SSSSSS"), "0+$", "")
        return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))
    return col.cast("string")


def profile_preview(tables: SalesTables, n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest key of each table (ties by load
    time), one output row per (row, column) with its type and text value."""
    parts = []
    for name, df in _named(tables).items():
        key = df.columns[0]
        first = df.orderBy(F.asc_nulls_last(key), "created_at").limit(n)
        pairs = [x for f in df.schema.fields for x in (F.lit(f.name), _as_text(f.name, f.dataType))]
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        type_map = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
        parts.append(
            first.select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("long").alias("row_key"),
                F.stack(F.lit(len(df.columns)), *pairs).alias("column_name", "value"),
            ).select(
                "table_name", "row_key", "column_name", F.element_at(type_map, F.col("column_name")).alias("data_type"), "value"
            )
        )
    return _union(parts)


def profile_nulls(tables: SalesTables) -> DataFrame:
    """NULL counts per column, for columns with at least one NULL."""
    parts = []
    for name, df in _named(tables).items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.stack(F.lit(len(df.columns)), *[x for c in df.columns for x in (F.lit(c), F.col(c))]).alias(
                    "column_name", "null_count"
                ),
            )
        )
    return _union(parts).where(F.col("null_count") > 0).select(
        "table_name", "column_name", F.col("null_count").cast("long").alias("null_count")
    )


def _profile_nulls_sql() -> str:
    from shopsight.sources.schemas import TABLE_SCHEMAS

    arms = []
    for name in TABLE_ORDER:
        for f in TABLE_SCHEMAS[name].fields:
            arms.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count FROM {name}"
            )
    return "SELECT * FROM (" + "\nUNION ALL ".join(arms) + ") WHERE null_count > 0"


PROFILE_NULLS_SQL = _profile_nulls_sql()


def profile_numeric(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the
    order amount and the order-line quantity, unit price and line total."""
    parts = []
    for column, df in [
        ("order_amount", orders),
        ("quantity", items),
        ("unit_price", items),
        ("line_total", items),
    ]:
        p25, p50, p75 = exact_percentiles(df, column, [0.25, 0.5, 0.75])
        x = F.col(column).cast("double")
        parts.append(
            df.agg(
                F.lit(column).alias("column_name"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.lit(p25).cast("double").alias("p25"),
                F.lit(p50).cast("double").alias("p50"),
                F.lit(p75).cast("double").alias("p75"),
                F.max(x).alias("max"),
            )
        )
    return _union(parts)


def _profile_numeric_sql() -> str:
    arms = []
    for column, table in [
        ("order_amount", "shop_orders"),
        ("quantity", "order_items"),
        ("unit_price", "order_items"),
        ("line_total", "order_items"),
    ]:
        x = f"{column}::DOUBLE"
        arms.append(
            f"SELECT '{column}' AS column_name, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
            f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM {table}"
        )
    return "\nUNION ALL ".join(arms)


PROFILE_NUMERIC_SQL = _profile_numeric_sql()


def profile_value_counts(products: DataFrame, orders: DataFrame, customers: DataFrame, top: int = 10) -> DataFrame:
    """Frequencies of product category and order status, and the ``top``
    most common countries (count descending, then value)."""

    def counts(df: DataFrame, column: str) -> DataFrame:
        return (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(column).alias("column_name"), "value", "count")
        )

    countries = counts(customers, "country").orderBy(F.desc("count"), "value").limit(top)
    return counts(products, "category").unionByName(counts(orders, "order_status")).unionByName(countries)


PROFILE_VALUE_COUNTS_SQL = """
SELECT 'category' AS column_name, category AS value, count(*) AS count FROM products
WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'order_status', order_status, count(*) FROM shop_orders
WHERE order_status IS NOT NULL GROUP BY order_status
UNION ALL SELECT * FROM (SELECT 'country', country, count(*) AS n FROM customers WHERE country IS NOT NULL
                         GROUP BY country ORDER BY n DESC, country LIMIT 10)
"""


def profile_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue and mean order value, row counts by status and the
    cancellation rate, in one pass."""
    status = F.col("order_status")
    done = F.when(status == COMPLETED, F.col("order_amount"))
    agg = orders.agg(
        F.sum(done).alias("_sum"),
        money_mean(done).alias("_mean"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == COMPLETED).alias("completed_orders"),
        F.count_if(status == "Cancelled").alias("cancelled_orders"),
    )
    return agg.select(
        money(F.coalesce(F.col("_sum"), F.lit(0))).alias("total_revenue"),
        F.col("_mean").alias("avg_order_value"),
        "total_orders",
        "completed_orders",
        "cancelled_orders",
        percent("cancelled_orders", "total_orders").alias("cancellation_rate"),
    )


PROFILE_REVENUE_SQL = f"""
SELECT coalesce(sum(order_amount) FILTER (WHERE order_status = 'Completed'), 0)::DECIMAL(22,2) AS total_revenue,
       {div_half_up("sum(order_amount) FILTER (WHERE order_status = 'Completed')",
                    "count(order_amount) FILTER (WHERE order_status = 'Completed')")}::DECIMAL(22,2)
         AS avg_order_value,
       count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'Completed') AS completed_orders,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
       {pct_half_up("count(*) FILTER (WHERE order_status = 'Cancelled')", "count(*)")}::DECIMAL(9,2)
         AS cancellation_rate
FROM shop_orders
"""


def profile_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, distinct buyer ids in the orders, non-buyers by
    subtraction, and mean and max order rows per buyer id."""
    per_buyer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    buyers = per_buyer.agg(
        F.count(F.lit(1)).alias("with_orders"),
        F.sum("_n").alias("_rows"),
        F.max("_n").alias("max_orders"),
    )
    total = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    return total.crossJoin(buyers).select(
        "total_customers",
        "with_orders",
        (F.col("total_customers") - F.col("with_orders")).alias("without_orders"),
        ratio("_rows", "with_orders").alias("avg_orders"),
        F.col("max_orders").cast("long").alias("max_orders"),
    )


PROFILE_CUSTOMERS_SQL = f"""
WITH b AS (SELECT customer_id, count(*) AS n FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT (SELECT count(*) FROM customers) AS total_customers, count(*) AS with_orders,
       (SELECT count(*) FROM customers) - count(*) AS without_orders,
       {div_half_up("sum(n)", "count(*)")}::DECIMAL(22,2) AS avg_orders, max(n) AS max_orders
FROM b
"""


def profile_products(products: DataFrame) -> DataFrame:
    """Products and distinct non-NULL categories as stored."""
    return products.agg(
        F.count(F.lit(1)).alias("total_products"), F.count_distinct("category").alias("total_categories")
    )


PROFILE_PRODUCTS_SQL = """
SELECT count(*) AS total_products, count(DISTINCT category) AS total_categories FROM products
"""


def profile_top_products(items: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` catalogue products with the largest summed line totals."""
    per = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("line_total"),
        F.sum("quantity").cast("long").alias("quantity"),
    )
    return (
        per.join(products.select("product_id", "product_name"), "product_id")
        .orderBy(F.desc("line_total"), "product_id")
        .limit(n)
        .select("product_id", "line_total", "quantity", "product_name")
    )


PROFILE_TOP_PRODUCTS_SQL = """
SELECT i.product_id, coalesce(sum(i.line_total), 0)::DECIMAL(22,2) AS line_total, sum(i.quantity)::BIGINT AS quantity,
       p.product_name
FROM order_items i JOIN products p ON p.product_id = i.product_id
GROUP BY i.product_id, p.product_name ORDER BY line_total DESC, i.product_id LIMIT 5
"""

CORRELATION_PAIRS = (("quantity", "unit_price"), ("quantity", "line_total"), ("unit_price", "line_total"))


def numeric_correlations(items: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of order-line numeric columns over
    rows where both are non-NULL; one pass computes all pairs."""
    aggs = []
    for i, (a, b) in enumerate(CORRELATION_PAIRS):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.corr(F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))).alias(f"c{i}"))
    row = items.agg(*aggs)
    pairs = [x for i, (a, b) in enumerate(CORRELATION_PAIRS) for x in (F.lit(a), F.lit(b), F.col(f"c{i}"))]
    return row.select(F.stack(F.lit(len(CORRELATION_PAIRS)), *pairs).alias("column_a", "column_b", "correlation"))


NUMERIC_CORRELATIONS_SQL = """
SELECT 'quantity' AS column_a, 'unit_price' AS column_b, corr(quantity::DOUBLE, unit_price::DOUBLE) AS correlation
FROM order_items WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
UNION ALL SELECT 'quantity', 'line_total', corr(quantity::DOUBLE, line_total::DOUBLE) FROM order_items
WHERE quantity IS NOT NULL AND line_total IS NOT NULL
UNION ALL SELECT 'unit_price', 'line_total', corr(unit_price::DOUBLE, line_total::DOUBLE) FROM order_items
WHERE unit_price IS NOT NULL AND line_total IS NOT NULL
"""

