"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.session import materialize

# Products of one basket that a task pairs with each other at once.
BLOCK_PRODUCTS = 200


def basket_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct (order_id, product_id) of all order lines with an order and a
    catalogue product."""
    held = items.where(F.col("order_id").isNotNull()).select("order_id", "product_id")
    return held.join(products.select("product_id"), "product_id", "left_semi").select("order_id", "product_id").distinct()


def pair_counts(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """(product_a, product_b, baskets_together) for each two products of one of
    ``baskets`` (distinct order_id, product_id), product_a below product_b.

    A basket's products are dealt into blocks of about ``block_products``, and
    every two blocks meet in a group of their own.  An ordinary order is a single
    block; a very large one is spread over many groups, so no task pairs it alone."""
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("blocks"))
    dealt = baskets.join(sizes, "order_id").withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    meeting = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = ["order_id", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")]
    held = meeting.groupBy(*group).agg(F.collect_list(F.struct("product_id", "block")).alias("held")).where(F.size("held") > 1)
    other_side = (F.col("low") == F.col("high")) | (F.col("other.block") != F.col("one.block"))
    return (
        held.select("low", "high", "held", F.explode("held").alias("one"))
        .select("low", "high", "one", F.explode("held").alias("other"))
        .where((F.col("one.product_id") < F.col("other.product_id")) & other_side)
        .groupBy(F.col("one.product_id").alias("product_a"), F.col("other.product_id").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("baskets_together"))
    )


def products_bought_together(items: DataFrame, products: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Each pair of catalogue products that share an order, with the share of all
    orders that hold both (support), of the orders with one that hold the other
    (confidence), and how much more often than by chance they meet (lift).
    Statuses, quantities and repeated lines don't matter."""
    baskets = materialize(basket_products(items, products))
    total = baskets.agg(F.count_distinct("order_id").alias("all_baskets"))
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    together = F.col("baskets_together")
    return (
        pair_counts(baskets, block_products)
        .join(single.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(single.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .crossJoin(F.broadcast(total))
        .select(
            "product_a",
            "product_b",
            "baskets_together",
            (together / F.col("all_baskets")).alias("support"),
            (together / F.col("n_a")).alias("confidence_a_b"),
            (together / F.col("n_b")).alias("confidence_b_a"),
            (together / F.col("n_a") / (F.col("n_b") / F.col("all_baskets"))).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS t FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS k
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, k AS baskets_together, k::DOUBLE / t AS support, k::DOUBLE / a.n AS confidence_a_b,
       k::DOUBLE / c.n AS confidence_b_a, k::DOUBLE * t / (a.n * c.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b, t
"""
