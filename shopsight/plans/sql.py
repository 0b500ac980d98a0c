"""Running a caller's parameterised SQL over the sales tables and the
derived views.

The tables and lazily defined views are registered as temporary views; the
caller's text runs through ``spark.sql`` with named parameters bound by
Spark (``:name`` markers), never by string formatting.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from shopsight.plans import cohorts, customers, products, rfm, sales
from shopsight.plans.customers import CUSTOMER_METRICS_SQL
from shopsight.settings import DEFAULT_AS_OF
from shopsight.sources.tables import SalesTables


def derived_views(tables: SalesTables, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """The derived views by name, each built when called: some start jobs."""
    c, p, o, i = tables.customers, tables.products, tables.orders, tables.order_items

    def metrics() -> DataFrame:
        return customers.customer_metrics(c, o, as_of)

    def segments() -> DataFrame:
        return rfm.rfm_segments(rfm.rfm_scores(metrics()))

    return {
        "customer_metrics": metrics,
        "product_performance": lambda: products.product_performance(p, i),
        "monthly_sales": lambda: sales.monthly_sales(o),
        "monthly_trends": lambda: sales.monthly_trends(o),
        "kpi_trends": lambda: sales.kpi_trends(o),
        "cohort_activity": lambda: cohorts.cohort_activity(c, o),
        "rfm_scores": lambda: rfm.rfm_scores(metrics()),
        "rfm_segments": segments,
        "rfm_summary": lambda: rfm.rfm_summary(segments(), metrics()),
        "top_products": lambda: products.top_products(p, i),
        "category_sales": lambda: products.category_sales(p, i),
        "category_trend": lambda: products.category_trend(p, i, o),
        "sales_by_country": lambda: sales.sales_by_country(c, o),
        "ltv_distribution": lambda: customers.ltv_distribution(metrics()),
        "repeat_customers": lambda: customers.repeat_customers(metrics(), c),
        "customer_acquisition": lambda: customers.customer_acquisition(c, o),
        "cohort_retention_export": lambda: cohorts.cohort_retention_export(c, o),
        "executive_summary": lambda: sales.executive_summary(c, o),
    }


def run_sql(
    tables: SalesTables, text: str, args: Mapping[str, object] | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Run ``text`` with named parameters ``args`` over the four tables and the
    derived views that it names."""
    views = {
        "customers": tables.customers,
        "products": tables.products,
        "shop_orders": tables.orders,
        "order_items": tables.order_items,
    }
    named = set(re.findall(r"\w+", text.lower()))
    views |= {name: build() for name, build in derived_views(tables, as_of).items() if name in named}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return tables.customers.sparkSession.sql(text, args=dict(args or {}))


# An example report over a derived view: buyers and value per country for
# customers with at least a given number of completed orders.
COUNTRY_VALUE_QUERY = """
SELECT country, count(*) AS customers, sum(customer_lifetime_value) AS lifetime_value
FROM customer_metrics WHERE purchase_frequency >= :min_orders
GROUP BY country
"""

# The example report with ``min_orders = 2``, stated in DuckDB SQL.
SQL_QUERY_SQL = f"""
WITH customer_metrics AS ({CUSTOMER_METRICS_SQL})
SELECT country, count(*) AS customers, sum(customer_lifetime_value) AS lifetime_value
FROM customer_metrics WHERE purchase_frequency >= 2 GROUP BY country
"""
