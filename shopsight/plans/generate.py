"""Synthetic sales tables of any size, generated as distributed Spark jobs.

Every random draw is a pure function of (seed, row id, column name) through
``xxhash64``, so the output does not depend on partitioning or on which
executor computes a row: a lost task recomputes exactly the same rows.
Rows come from ``spark.range``; nothing is built on the driver.

Countries, categories and subcategories are drawn from those of given tables.
The rest follows fixed rules: all countries are equally likely, about 30% of
accounts have no state, prices are uniform in [10, 500) with cost 30-70% of price,
orders are uniform over 2022-2025 with 1-5 lines each, quantities are 1-3 at list
price, and 5% of orders are cancelled.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.operators.ranking import with_global_row_number
from shopsight.sources.tables import SalesTables

# Syllables that compose invented names.
SYLLABLES = ["an", "bel", "cor", "da", "el", "fen", "gar", "hal", "is", "jor", "ka", "lin", "mar", "nor", "os"]

# Accounts, products and orders are from these days.
FIRST_DAY = dt.date(2022, 1, 1)
DAYS = (dt.date(2025, 12, 31) - FIRST_DAY).days + 1
# Values that fewer of the rows have are taken for slips.
LEAST_SHARE = 0.01


def common_values(df: DataFrame, *columns: str) -> list[tuple[str, ...]]:
    """What at least LEAST_SHARE of the rows hold in ``columns``, so 100 values at most."""
    held = df.dropna(subset=list(columns)).groupBy(*columns).count()
    return [tuple(r)[:-1] for r in held.where(F.col("count") >= LEAST_SHARE * df.count()).orderBy(*columns).collect()]


def _u(seed: int, key: Column, name: str) -> Column:
    """A uniform draw in [0, 1) from (seed, key, name)."""
    h = F.xxhash64(F.lit(seed), key, F.lit(name))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def _pick(seed: int, key: Column, name: str, values: list) -> Column:
    if not values:
        return F.lit(None).cast("string")
    idx = F.floor(_u(seed, key, name) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _name(seed: int, key: Column, name: str) -> Column:
    parts = [_pick(seed, key, f"{name}{i}", SYLLABLES) for i in range(3)]
    return F.initcap(F.concat(*parts))


def _day(seed: int, key: Column, name: str) -> Column:
    return F.date_add(F.lit(FIRST_DAY), F.floor(_u(seed, key, name) * DAYS).cast("int"))


@dataclass(frozen=True)
class GeneratedTables:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame


def generate_customers(spark: SparkSession, n: int, countries: list[str], seed: int = 42) -> DataFrame:
    """``n`` accounts with ids 1..n."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("customer_id"))
    k = F.col("customer_id")
    first, last = _name(seed, k, "first"), _name(seed, k, "last")
    phone = F.format_string("(555) %03d-%04d", F.floor(_u(seed, k, "ph1") * 1000).cast("int"),
                            F.floor(_u(seed, k, "ph2") * 10000).cast("int"))
    return ids.select(
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("@example.com"))).alias("email"),
        F.substring(phone, 1, 15).alias("phone"),
        _pick(seed, k, "country", countries).alias("country"),
        F.when(_u(seed, k, "state") < 0.3, F.lit(None)).otherwise(_name(seed, k, "st")).alias("state_province"),
        _name(seed, k, "city").alias("city"),
        F.lpad(F.floor(_u(seed, k, "zip") * 100000).cast("string"), 5, "0").alias("postal_code"),
        _day(seed, k, "signup").alias("signup_date"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
    )


def generate_products(spark: SparkSession, n: int, kinds: list[tuple[str, str]], seed: int = 42) -> DataFrame:
    """Products with ids from 1, as many in each category of ``kinds`` (category,
    subcategory), and ``n`` in all, less what doesn't divide."""
    held: dict[str, list[str]] = {}
    for category, subcategory in kinds:
        held.setdefault(category, []).append(subcategory)
    held = held or {None: []}
    per = max(1, n // len(held))
    k = F.col("product_id")
    ids = spark.range(1, per * len(held) + 1).select(F.col("id").alias("product_id"))
    place = F.floor((k - 1) / per).cast("int") + 1
    cat = F.element_at(F.array(*[F.lit(c) for c in held]), place)
    sub = F.element_at(F.array(*[_pick(seed, k, "sub", subs) for subs in held.values()]), place)
    price = (F.lit(10) + _u(seed, k, "price") * 490).cast(T.DecimalType(10, 2))
    cost = (price * (F.lit(0.3) + _u(seed, k, "cost") * 0.4)).cast(T.DecimalType(10, 2))
    return ids.select(
        "product_id",
        F.concat(_name(seed, k, "brand"), F.lit(" "), sub).alias("product_name"),
        cat.alias("category"),
        sub.alias("subcategory"),
        price.alias("price"),
        cost.alias("cost"),
        F.substring(F.concat(_name(seed, k, "sup"), F.lit(" Supply")), 1, 30).alias("supplier"),
        _day(seed, k, "launch").alias("launch_date"),
        F.lit("Active").alias("status"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
    )


def generate_orders(
    spark: SparkSession, catalogue: DataFrame, n_orders: int, n_customers: int, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """``n_orders`` orders over customers 1..n_customers with 1-5 lines each,
    drawn with replacement from ``catalogue`` (product_id, price), and each
    order's amount the sum of its lines.  Returns (orders, order_items).

    Products are drawn by rank: the catalogue is numbered once by a
    partitioned window over (product_id) ranges, then lines join to it on the
    drawn rank, so the catalogue may be of any size."""
    ranked, n_products = with_global_row_number(
        catalogue.select("product_id", "price"), [], "product_id", out="_rank"
    )
    k = F.col("order_id")
    orders = spark.range(1, n_orders + 1).select(F.col("id").alias("order_id"))
    lines = orders.select(
        "order_id", F.explode(F.sequence(F.lit(1), (F.floor(_u(seed, k, "lines") * 5) + 1).cast("int"))).alias("_line")
    )
    lk = k * 10 + F.col("_line")
    lines = lines.select(
        "order_id",
        lk.alias("order_item_id"),
        (F.floor(_u(seed, lk, "product") * n_products).cast("long") + 1).alias("_rank"),
        (F.floor(_u(seed, lk, "qty") * 3).cast("int") + 1).alias("quantity"),
    )
    items = lines.join(ranked, "_rank").select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        F.col("price").alias("unit_price"),
        (F.col("price") * F.col("quantity")).cast(T.DecimalType(12, 2)).alias("line_total"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
    )
    totals = items.groupBy("order_id").agg(F.sum("line_total").cast(T.DecimalType(12, 2)).alias("order_amount"))
    heads = orders.select(
        "order_id",
        (F.floor(_u(seed, k, "customer") * n_customers).cast("long") + 1).alias("customer_id"),
        _day(seed, k, "date").alias("order_date"),
        F.lit("USD").alias("currency"),
        F.when(_u(seed, k, "status") < 0.05, "Cancelled").otherwise("Completed").alias("order_status"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
    )
    out = heads.join(totals, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "order_amount", "currency", "order_status", "created_at"
    )
    return out, items


def generate_sales_tables(
    spark: SparkSession, like: SalesTables, n_customers: int, n_products: int, n_orders: int, seed: int = 42
) -> GeneratedTables:
    """All four tables at the given sizes, with the countries and categories of ``like``."""
    countries = [country for (country,) in common_values(like.customers, "country")]
    customers = generate_customers(spark, n_customers, countries, seed)
    products = generate_products(spark, n_products, common_values(like.products, "category", "subcategory"), seed)
    orders, items = generate_orders(spark, products, n_orders, n_customers, seed)
    return GeneratedTables(customers, products, orders, items)
