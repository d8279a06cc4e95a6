"""Schemas of the RAW history tables, the ingestion log and the landing area."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
# quantity (bigint) times a decimal(10,2) price, computed exactly.
SALES_AMOUNT = DecimalType(31, 2)

LINEAGE_FIELDS = [
    StructField("_source_file", StringType()),
    StructField("_ingestion_timestamp", TimestampNTZType()),
    StructField("_pipeline_run_id", StringType()),
]


def _raw(*fields: StructField) -> StructType:
    return StructType([*fields, *LINEAGE_FIELDS])


RAW_CUSTOMERS = _raw(
    StructField("customer_id", LongType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("email", StringType()),
    StructField("country", StringType()),
    StructField("created_at", DateType()),
)
RAW_PRODUCTS = _raw(
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("price", MONEY),
)
RAW_ORDERS = _raw(
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("order_date", DateType()),
    StructField("status", StringType()),
)
RAW_ORDER_ITEMS = _raw(
    StructField("order_item_id", LongType()),
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("quantity", LongType()),
    StructField("unit_price", MONEY),
)

RAW_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
}

INGESTION_LOG = StructType(
    [
        StructField("file_name", StringType()),
        StructField("file_hash", StringType()),
        StructField("target_table", StringType()),
        StructField("pipeline_run_id", StringType()),
        StructField("status", StringType()),
        StructField("rows_loaded", LongType()),
        StructField("ingestion_timestamp", TimestampNTZType()),
        StructField("error_message", StringType()),
    ]
)

LANDING_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)

FEED_REGISTRY = StructType(
    [
        StructField("file_name", StringType()),
        StructField("target_table", StringType()),
        StructField("key_column", StringType()),
        StructField("columns", ArrayType(StringType())),
        StructField("load_order", IntegerType()),
    ]
)

FACT_SALES = StructType(
    [
        StructField("order_item_id", LongType()),
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("order_date", DateType()),
        StructField("status", StringType()),
        StructField("quantity", LongType()),
        StructField("unit_price", MONEY),
        StructField("sales_amount", SALES_AMOUNT),
    ]
)
FACT_SALES_STAMPED = StructType(
    [*FACT_SALES.fields, StructField("_ingestion_timestamp", TimestampNTZType())]
)


def business_columns(schema: StructType) -> list[str]:
    """Columns of a RAW schema without the three lineage columns."""
    lineage = {f.name for f in LINEAGE_FIELDS}
    return [f.name for f in schema.fields if f.name not in lineage]
