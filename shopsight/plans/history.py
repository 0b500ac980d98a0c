"""How accounts and booked revenue changed from load to load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import COMPLETED, month_start
from shopsight.sources import schemas
from shopsight.sources.csv_drops import CUSTOMER_DROPS, ingest_sql

ACCOUNT_DETAILS = [f.name for f in schemas.CUSTOMERS.fields if f.name not in ("customer_id", "created_at")]


def customer_history(customers: DataFrame, drops: DataFrame) -> DataFrame:
    """Every version of every account with the time it was valid.

    A row of ``customers`` or ``drops`` describes its account in full from its
    created_at on.  Of rows with one created_at the last counts: the loaded row
    comes first, then dropped rows by file name and line number.  A row equal to
    the one before it opens no version, so repeated deliveries add nothing, and
    since times order the rows, it doesn't matter in which order files arrive.

    The windows run over one account's states, one per load time at most."""

    def states(rows: DataFrame, file_name: Column, line_number: Column) -> DataFrame:
        return rows.select("customer_id", "created_at", F.struct(*ACCOUNT_DETAILS).alias("details"), F.struct(file_name, line_number).alias("place"))

    loaded = states(customers, F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_number"))
    both = loaded.union(states(drops, F.col("file_name"), F.col("line_number"))).where(F.col("customer_id").isNotNull())
    by_time = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        both.groupBy("customer_id", F.col("created_at").alias("valid_from"))
        .agg(F.max_by("details", "place").alias("details"))
        .withColumn("before", F.lag("details").over(by_time))
        .where(F.col("before").isNull() | ~F.col("details").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("valid_from").over(by_time))
        .select("customer_id", "details.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
    )


_DETAILS_SQL = ", ".join(ACCOUNT_DETAILS)
_SAME_SQL = " AND ".join(f"s.{c} IS NOT DISTINCT FROM b.{c}" for c in ACCOUNT_DETAILS)
CUSTOMER_HISTORY_SQL = f"""
WITH u AS (SELECT customer_id, {_DETAILS_SQL}, created_at, '' AS file_name, 0 AS line_number FROM customers
           UNION ALL SELECT customer_id, {_DETAILS_SQL}, created_at, file_name, line_number FROM ({ingest_sql(CUSTOMER_DROPS)})),
last AS (SELECT DISTINCT ON (customer_id, created_at) * FROM u ORDER BY customer_id, created_at, file_name DESC, line_number DESC),
s AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at) AS i FROM last),
v AS (SELECT s.* FROM s LEFT JOIN s b ON b.customer_id = s.customer_id AND b.i = s.i - 1 WHERE b.i IS NULL OR NOT ({_SAME_SQL}))
SELECT customer_id, {_DETAILS_SQL}, created_at AS valid_from,
       lead(created_at) OVER w AS valid_to, lead(created_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY created_at)
"""


def revenue_revisions(orders: DataFrame) -> DataFrame:
    """How each load month changed the completed revenue of each order month.

    An order's last row of every month in which it was loaded is compared with
    the one before.  Only the differences travel on: revenue that leaves one order
    month and revenue that enters one.  So the work follows the rows loaded, not
    orders times months, and the running total sums a row per pair of months."""
    month = F.when(F.col("order_status") == COMPLETED, month_start("order_date"))
    amount = F.coalesce("order_amount", F.lit(0).cast(T.DecimalType(12, 2)))
    states = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id", month_start("created_at").alias("load_month"))
        .agg(F.max_by(F.struct(month.alias("month"), amount.alias("amount")), "created_at").alias("now"))
        .withColumn("before", F.lag("now").over(Window.partitionBy("order_id").orderBy("load_month")))
    )
    now, before = F.col("now"), F.col("before")
    stays = F.coalesce(now["month"] == before["month"], F.lit(False))

    def change(month: Column, added: Column, removed: Column, value: Column) -> Column:
        return F.struct(
            month.alias("order_month"), added.cast("long").alias("added"), removed.cast("long").alias("removed"), value.cast(T.DecimalType(22, 2)).alias("value")
        )

    entered = change(now["month"], ~stays, F.lit(False), F.when(stays, now["amount"] - before["amount"]).otherwise(now["amount"]))
    left = change(F.when(~stays, before["month"]), F.lit(False), F.lit(True), -before["amount"])
    total = Window.partitionBy("order_month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        states.select("load_month", F.inline(F.array(entered, left)))
        .where(F.col("order_month").isNotNull() & ((F.col("added") + F.col("removed") > 0) | (F.col("value") != 0)))
        .groupBy("order_month", "load_month")
        .agg(
            F.sum("added").alias("orders_added"),
            F.sum("removed").alias("orders_removed"),
            F.sum("value").cast(T.DecimalType(22, 2)).alias("revenue_change"),
        )
        .withColumn("revenue", F.sum("revenue_change").over(total).cast(T.DecimalType(22, 2)))
    )


# States every order at the end of every load month and compares neighbouring months.
REVENUE_REVISIONS_SQL = """
WITH lm AS (SELECT m, row_number() OVER (ORDER BY m) AS i
            FROM (SELECT DISTINCT date_trunc('month', created_at)::DATE AS m FROM shop_orders WHERE order_id IS NOT NULL)),
st AS (SELECT DISTINCT ON (i, order_id) i, order_id, order_status, date_trunc('month', order_date)::DATE AS om,
              coalesce(order_amount, 0) AS amount
       FROM lm JOIN shop_orders o ON o.created_at < m + INTERVAL 1 MONTH WHERE order_id IS NOT NULL
       ORDER BY i, order_id, created_at DESC),
c AS (SELECT * FROM st WHERE order_status = 'Completed' AND om IS NOT NULL),
d AS (SELECT coalesce(a.om, b.om) AS om, coalesce(a.i, b.i + 1) AS i, (b.i IS NULL)::INT AS added, (a.i IS NULL)::INT AS removed,
             coalesce(a.amount, 0) - coalesce(b.amount, 0) AS value
      FROM c a FULL JOIN c b ON a.order_id = b.order_id AND a.om = b.om AND a.i = b.i + 1)
SELECT d.om AS order_month, lm.m AS load_month, sum(added)::BIGINT AS orders_added, sum(removed)::BIGINT AS orders_removed,
       sum(value)::DECIMAL(22,2) AS revenue_change,
       (SELECT coalesce(sum(amount), 0) FROM c WHERE c.i = d.i AND c.om = d.om)::DECIMAL(22,2) AS revenue
FROM d JOIN lm ON lm.i = d.i WHERE added + removed > 0 OR value <> 0 GROUP BY d.om, d.i, lm.m
"""
