"""Declared schemas of the sales tables.

Tables are always read with these schemas, never inferred: inference would
turn the postal code ``00501`` into the number 501 and money into doubles.
Money is exact DECIMAL; load stamps are TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state_province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("cost", T.DecimalType(10, 2)),
        T.StructField("supplier", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_amount", T.DecimalType(12, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("line_total", T.DecimalType(12, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Storage name of each table and its schema.
TABLE_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "landing_files": LANDING_FILES,
}

# Maximum text lengths, in characters, that the sales schema allows.
TEXT_LIMITS = {
    "customers": {
        "first_name": 100,
        "last_name": 100,
        "email": 150,
        "phone": 20,
        "country": 100,
        "state_province": 100,
        "city": 100,
        "postal_code": 20,
    },
    "products": {
        "product_name": 200,
        "category": 100,
        "subcategory": 100,
        "supplier": 150,
        "status": 50,
    },
    "shop_orders": {"currency": 3, "order_status": 50},
}
