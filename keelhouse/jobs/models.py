"""Jobs that return one model of the retail star schema, built from RAW."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelhouse.plans import retail
from keelhouse.sources.tables import read_raw


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_raw(spark, tables_dir, name)


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.stg_customers(_raw(spark, tables_dir, "raw_customers"))


def stg_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.stg_products(_raw(spark, tables_dir, "raw_products"))


def stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.stg_orders(_raw(spark, tables_dir, "raw_orders"))


def stg_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.stg_order_items(_raw(spark, tables_dir, "raw_order_items"))


def int_customers_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.current_customers(_raw(spark, tables_dir, "raw_customers"))


def int_products_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.current_products(_raw(spark, tables_dir, "raw_products"))


def int_orders_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.current_orders(_raw(spark, tables_dir, "raw_orders"))


def int_order_items_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.current_order_items(_raw(spark, tables_dir, "raw_order_items"))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored version of every order item key, from uncleaned RAW."""
    from keelhouse.operators.latest import latest_per_key as newest

    return newest(_raw(spark, tables_dir, "raw_order_items"), retail.ORDER_ITEM_KEY)


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.dim_customers(int_customers_deduped(spark, tables_dir))


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.dim_products(int_products_deduped(spark, tables_dir))


def distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.distinct_dates(int_orders_deduped(spark, tables_dir))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.dim_date(int_orders_deduped(spark, tables_dir))


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.fact_sales(
        int_order_items_deduped(spark, tables_dir), int_orders_deduped(spark, tables_dir)
    )


def raw_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full stored history of the order item RAW table, lineage included."""
    return _raw(spark, tables_dir, "raw_order_items")
