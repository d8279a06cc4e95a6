"""Data-quality jobs: source rules over RAW and warehouse checks over marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.jobs import models
from keelhouse.operators import quality
from keelhouse.plans.source_rules import ACCEPTED_STATUSES
from keelhouse.sources.tables import read_raw

# Status values a current, cleaned order may carry.
WAREHOUSE_STATUSES = ("completed", "pending", "cancelled")


def dq_source_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored customer rows (every version) whose email is NULL."""
    raw = read_raw(spark, tables_dir, "raw_customers")
    return quality.not_null_violations(raw, "email").select(
        "customer_id", "_source_file", "_ingestion_timestamp", "_pipeline_run_id"
    )


def dq_source_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored order item rows whose unit price is zero or negative."""
    raw = read_raw(spark, tables_dir, "raw_order_items")
    return quality.positive_violations(raw, "unit_price").select(
        "order_item_id", "unit_price", "_ingestion_timestamp"
    )


def dq_source_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw order statuses outside the accepted set, before cleaning."""
    raw = read_raw(spark, tables_dir, "raw_orders")
    return quality.accepted_values_violations(raw, "status", ACCEPTED_STATUSES).select("status")


def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers without an email."""
    return quality.not_null_violations(models.dim_customers(spark, tables_dir), "email").select("customer_id")


def dq_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned current order statuses outside the accepted set, with counts."""
    return quality.accepted_values_violations(
        models.int_orders_deduped(spark, tables_dir), "status", WAREHOUSE_STATUSES
    )


def dq_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact rows whose customer is missing from the customer dimension."""
    fact = models.fact_sales(spark, tables_dir)
    dim = models.dim_customers(spark, tables_dir)
    return quality.relationship_violations(fact, "customer_id", dim, "customer_id").select(
        "order_item_id", "customer_id"
    )


def positive_sales_violations(fact: DataFrame) -> DataFrame:
    """Fact rows with a non-positive quantity or a negative unit price."""
    return fact.where((F.col("quantity") <= 0) | (F.col("unit_price") < 0))


def sales_amount_violations(fact: DataFrame) -> DataFrame:
    """Fact rows whose amount is not exactly quantity times unit price."""
    return fact.where(F.col("sales_amount") != F.col("quantity") * F.col("unit_price"))


def dq_positive_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positive_sales_violations(models.fact_sales(spark, tables_dir)).select(
        "order_item_id", "quantity", "unit_price"
    )


def dq_sales_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_amount_violations(models.fact_sales(spark, tables_dir)).select(
        "order_item_id", "quantity", "unit_price", "sales_amount"
    )
