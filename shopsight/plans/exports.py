"""Dashboard exports and physical layouts of the fact tables.

Exports are snapshots written for BI tools: one row per customer with its
metrics and RFM segment, plus the monthly, product and segment tables.
Every write makes a new version the current one (``shopsight.session.publish``),
so a rerun never fails on an existing target.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.plans.customers import AS_OF_SQL, CUSTOMER_METRICS_SQL
from shopsight.plans.loading import MERGE_ORDER_DROPS_SQL
from shopsight.plans.quality import MIN_DATE_SQL
from shopsight.plans.rfm import RFM_SEGMENTS_SQL
from shopsight.plans.sales import KPI_TRENDS_SQL
from shopsight.session import publish
from shopsight.sources.csv_drops import INGEST_CUSTOMER_DROPS_SQL
from shopsight.sources.csv_files import export_csv

# Order lines per bucket, about 64 megabytes as Parquet.  One task sorts a bucket.
BUCKET_ROWS = 4_000_000

EXPORT_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "country",
    "signup_date",
    "days_customer",
    "purchase_frequency",
    "customer_lifetime_value",
    "avg_order_value",
    "days_since_last_purchase",
)


def customer_export(metrics: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per customer: its metrics, unrounded, with its RFM segment
    and combined score (NULL for customers that were not scored)."""
    return metrics.select(*EXPORT_COLUMNS).join(
        segments.select("customer_id", "rfm_segment", "rfm_score_combined"), "customer_id", "left"
    )


EXPORT_CUSTOMERS_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL}), s AS ({RFM_SEGMENTS_SQL})
SELECT m.customer_id, m.first_name, m.last_name, m.email, m.country, m.signup_date, m.days_customer,
       m.purchase_frequency, m.customer_lifetime_value, m.avg_order_value, m.days_since_last_purchase,
       s.rfm_segment, s.rfm_score_combined
FROM m LEFT JOIN s ON m.customer_id = s.customer_id
"""


def write_exports(snapshots: dict[str, DataFrame], root: str, csv_copies: bool = False) -> dict[str, DataFrame]:
    """Write each dashboard snapshot under ``root`` and return what was
    written.  With ``csv_copies`` each is also written as headed CSV, for
    desktop tools."""
    written = {name: publish(df, f"{root}/{name}") for name, df in snapshots.items()}
    if csv_copies:
        export_csv(written, f"{root}/csv")
    return written


def layout_orders(orders: DataFrame, path: str) -> DataFrame:
    """Write the orders partitioned by order month, each file sorted by order
    date and customer, so date filters prune whole folders and row groups.  Rows
    are dealt out by ranges, so a busy month is written by several tasks.  Returns
    the copy, without the month folders' column."""
    by = ["order_month", "order_date", "customer_id", "order_id"]
    (
        orders.withColumn("order_month", F.date_format(F.trunc("order_date", "month"), "yyyy-MM"))
        .repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .write.partitionBy("order_month")
        .parquet(path)
    )
    return orders.sparkSession.read.parquet(path).select(*orders.columns)


def layout_order_items(items: DataFrame, table: str, path: str, buckets: int | None = None) -> None:
    """Write the order lines bucketed and sorted by order_id as catalogue
    table ``table`` stored at ``path``, so joins on order_id with another
    table bucketed the same way need no shuffle.  By default there is a bucket
    for every BUCKET_ROWS lines, rounded up to a power of two: tables of
    different sizes then have bucket counts that divide each other."""
    buckets = buckets or 1 << math.ceil(math.log2(max(1, items.count() / BUCKET_ROWS)))
    (
        items.repartition(buckets, "order_id")
        .write.mode("overwrite")
        .bucketBy(buckets, "order_id")
        .sortBy("order_id")
        .option("path", path)
        .saveAsTable(table)
    )


# Reading the laid-out orders gives back exactly the loaded rows.
TABLE_LAYOUT_SQL = "SELECT * FROM shop_orders"

# The monthly figures of the merged orders without those that cleaning removes.
REFRESH_DASHBOARDS_SQL = f"""
WITH merged AS ({MERGE_ORDER_DROPS_SQL}),
accounts AS (SELECT customer_id FROM customers UNION SELECT customer_id FROM ({INGEST_CUSTOMER_DROPS_SQL})),
cleaned AS (SELECT * FROM merged WHERE order_amount > 0 AND coalesce(order_date BETWEEN {MIN_DATE_SQL} AND {AS_OF_SQL}, TRUE)
            AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM accounts)))
SELECT * FROM ({KPI_TRENDS_SQL.replace("shop_orders", "cleaned")})
"""
