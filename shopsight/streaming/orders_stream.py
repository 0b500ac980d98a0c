"""Streaming order measures that honour late rows and restatements.

Orders arrive as a stream of loaded rows; an order_id may be re-sent or
restated later (a new status or amount).  Only each order's latest row
(by created_at) may count.  Each micro-batch is processed as DataFrames:

1. Its latest row per order is joined with the row that counted so far, found in
   the change log by order_id.  A later row is logged with sign +1 and the row it
   replaces with sign -1; older and repeated rows change nothing.
2. The daily table's new version is its last version plus the signed changes.
3. The buyer table's new version takes over all buyers without changes and
   computes the others again from their logged orders.

The log lies in the output folder, so no state grows in executor memory.  A batch
replayed after a stop finds only earlier batches, logs the same rows again, which
readers count once, and publishes its versions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions import COMPLETED
from shopsight.session import current_version, publish, read_if_there, tasks_for
from shopsight.sources.schemas import ORDERS

ROW = ("created_at", "customer_id", "order_date", "order_amount", "completed")
LOG_SCHEMA = (
    "order_id long, sign int, created_at timestamp_ntz, customer_id long, order_date date, "
    "order_amount decimal(12,2), completed boolean, batch_id long"
)
DAY_SCHEMA = "order_date date, orders long, revenue decimal(22,2), valued long"
BUYER_SCHEMA = "customer_id long, orders long, lifetime_value decimal(22,2), last_order_date date"


def order_changes(orders: DataFrame, log: DataFrame) -> DataFrame:
    """The signed changes that ``orders`` (loaded rows) make to the orders in
    ``log`` (earlier changes): order_id, sign and the row's fields."""
    rows = orders.where(F.col("order_id").isNotNull()).withColumn(
        "completed", F.coalesce(F.col("order_status") == COMPLETED, F.lit(False))
    )
    new = rows.groupBy("order_id").agg(F.max(F.struct(*ROW)).alias("new"))
    old = (
        log.where("sign = 1")
        .join(new.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.max(F.struct(*ROW)).alias("old"))
    )
    first_stamp = F.col("old.created_at").isNull() & F.col("new.created_at").isNotNull()
    later = F.coalesce(F.col("new.created_at") > F.col("old.created_at"), first_stamp)
    change = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
        F.when(F.col("old").isNotNull(), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row"))),
    )
    counted = new.join(old, "order_id", "left").where(F.col("old").isNull() | later)
    return counted.select("order_id", F.explode(F.array_compact(change)).alias("c")).select("order_id", "c.sign", "c.row.*")


def totals(value: str) -> list[F.Column]:
    """Signed orders, value and number of orders with a value."""
    sign, amount = F.col("sign"), F.col("order_amount")
    return [
        F.sum(sign).alias("orders"),
        F.coalesce(F.sum(amount * sign), F.lit(0)).cast("decimal(22,2)").alias(value),
        F.sum(F.when(amount.isNotNull(), sign).otherwise(0)).alias("valued"),
    ]


def days_after(days: DataFrame, changes: DataFrame) -> DataFrame:
    """The daily totals ``days`` after ``changes``."""
    dated = changes.where(F.col("completed") & F.col("order_date").isNotNull())
    both = days.unionByName(dated.groupBy("order_date").agg(*totals("revenue")))
    sums = [F.sum(c).cast(both.schema[c].dataType).alias(c) for c in ("orders", "revenue", "valued")]
    return both.groupBy("order_date").agg(*sums)


def buyers_after(buyers: DataFrame, changes: DataFrame, log: DataFrame) -> DataFrame:
    """The buyer table after ``changes``, which ``log`` already holds."""
    changed = changes.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    orders = log.where("completed").repartition(tasks_for(log), "customer_id").join(changed, "customer_id", "left_semi")
    logged = orders.select("order_id", "sign", "batch_id", "customer_id", "order_date", "order_amount").distinct()
    per_day = logged.groupBy("customer_id", "order_date").agg(*totals("value"))
    fresh = (
        per_day.where("orders > 0")
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.when(F.sum("valued") > 0, F.sum("value")).cast("decimal(22,2)").alias("lifetime_value"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return buyers.join(changed, "customer_id", "left_anti").unionByName(fresh)


def run_order_stream(orders_stream: DataFrame, root: str, trigger_once: bool = True):
    """Start the stream, which keeps its checkpoint, the change log and both
    published tables under ``root``.  With ``trigger_once`` every available row
    is processed and the call returns when done; otherwise the running query is
    returned."""
    log_path = f"{root}/order_changes"

    def read_log(spark: SparkSession) -> DataFrame:
        log = read_if_there(spark, log_path, LOG_SCHEMA)
        return spark.createDataFrame([], LOG_SCHEMA) if log is None else log

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = order_changes(batch, read_log(spark).where(F.col("batch_id") < batch_id))
        changes.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(log_path)
        log = read_log(spark).where(F.col("batch_id") <= batch_id)
        changes = log.where(F.col("batch_id") == batch_id).distinct()
        days = current_version(spark, f"{root}/daily_revenue", below=batch_id)
        days = spark.createDataFrame([], DAY_SCHEMA) if days is None else days
        publish(days_after(days, changes), f"{root}/daily_revenue", batch_id)
        buyers = current_version(spark, f"{root}/customer_value", below=batch_id)
        buyers = spark.createDataFrame([], BUYER_SCHEMA) if buyers is None else buyers
        publish(buyers_after(buyers, changes, log), f"{root}/customer_value", batch_id)

    writer = orders_stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    if trigger_once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and revenue per order date, as last published."""
    days = current_version(spark, f"{root}/daily_revenue")
    days = spark.createDataFrame([], DAY_SCHEMA) if days is None else days
    return days.where("orders > 0").select("order_date", "orders", F.when(F.col("valued") > 0, F.col("revenue")).alias("revenue"))


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's completed orders, value and latest order date, as last published."""
    buyers = current_version(spark, f"{root}/customer_value")
    return spark.createDataFrame([], BUYER_SCHEMA) if buyers is None else buyers


def order_stream_source(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Loaded order rows read as a stream with the declared schema: ``path``
    is a folder (or a file glob) of Parquet files, each new file new input.

    A batch takes all files that wait.  Each batch reads the change log and the
    buyer table once, so a backlog of many files costs one reading of them, not
    one a file.  ``files_per_batch`` takes fewer at a time, in arrival order, for
    a feed that should show its progress during a long backlog."""
    if path.endswith(".parquet"):
        # A single table file is read through a one-name glob, which the
        # streaming file source accepts where a plain file path is refused.
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(ORDERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


STREAM_DAILY_REVENUE_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_id IS NOT NULL
             ORDER BY order_id, created_at DESC)
SELECT order_date, count(*) AS orders, sum(order_amount)::DECIMAL(22,2) AS revenue FROM cur
WHERE order_status = 'Completed' AND order_date IS NOT NULL GROUP BY order_date
"""

STREAM_CUSTOMER_VALUE_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_id IS NOT NULL
             ORDER BY order_id, created_at DESC)
SELECT customer_id, count(*) AS orders, sum(order_amount)::DECIMAL(22,2) AS lifetime_value,
       max(order_date) AS last_order_date FROM cur
WHERE order_status = 'Completed' AND customer_id IS NOT NULL GROUP BY customer_id
"""
