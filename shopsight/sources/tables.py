"""Reading the sales tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopsight.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table, ``<data_dir>/<name>.parquet``, read with its declared schema.

    Parquet keeps filters and column selections of later steps at the scan,
    so only the columns and row groups an analysis needs are read.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SalesTables:
    """The four sales tables as loaded (raw: repeats and defects included)."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame


def load_sales(spark: SparkSession, data_dir: str) -> SalesTables:
    """Lazy frames over the four sales tables of ``data_dir``."""
    return SalesTables(
        customers=read_table(spark, data_dir, "customers"),
        products=read_table(spark, data_dir, "products"),
        orders=read_table(spark, data_dir, "shop_orders"),
        order_items=read_table(spark, data_dir, "order_items"),
    )
