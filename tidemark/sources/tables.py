"""Relational inputs of the commerce reports: orders, order items and products.

Each table is read from ``<base>/<name>.parquet`` (a file or a folder of part
files) with a fixed schema, so no inference pass runs and column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
    T.StructField("order_delivered_timestamp", T.TimestampNTZType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("freight_value", T.DecimalType(18, 2)),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_name_length", T.IntegerType()),
    T.StructField("product_description_length", T.IntegerType()),
    T.StructField("product_photos_qty", T.IntegerType()),
    T.StructField("product_weight_g", T.IntegerType()),
])

SCHEMAS = {
    "shop_orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
}

# Key of each commerce table: the columns that should name one row.
TABLE_KEYS = {
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "products": ["product_id"],
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table by name with its fixed schema (Parquet files under ``base``)."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


class CommerceTables:
    """The three commerce inputs, read lazily from one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @property
    def orders(self) -> DataFrame:
        return read_table(self.spark, self.base, "shop_orders")

    @property
    def items(self) -> DataFrame:
        return read_table(self.spark, self.base, "order_items")

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.base, "products")
