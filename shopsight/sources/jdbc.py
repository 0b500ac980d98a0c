"""Copying the sales tables to and from an external relational database.

Writes go through Spark's JDBC sink from every task in parallel (batched
inserts); reads split the key range into ``partitions`` parallel queries.
Connection details come from the caller; nothing is hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Primary key of each sales table, used to split parallel reads.
TABLE_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
}


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Append to (``mode="append"``) or replace (``mode="overwrite"``) a
    database table.  Replacing truncates the table instead of dropping it,
    so its definition, keys and grants stay."""
    writer = df.write.mode(mode).option("batchsize", 10_000)
    if mode == "overwrite":
        writer = writer.option("truncate", True)
    writer.jdbc(url, table, properties=properties or {})


def read_table(
    spark: SparkSession, url: str, table: str, key: str, partitions: int, properties: dict | None = None
) -> DataFrame:
    """Read a database table in ``partitions`` parallel range queries over
    ``key``; the key's bounds come from one small aggregate query."""
    props = properties or {}
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=max(1, partitions),
        properties=props,
    )


def copy_tables(
    tables: dict[str, DataFrame], url: str, mode: str = "append", partitions: int = 8, properties: dict | None = None
) -> dict[str, DataFrame]:
    """Write each named table to the database and return each read back in
    parallel."""
    out = {}
    for name, df in tables.items():
        write_table(df, url, name, mode, properties)
        out[name] = read_table(df.sparkSession, url, name, TABLE_KEYS[name], partitions, properties)
    return out
