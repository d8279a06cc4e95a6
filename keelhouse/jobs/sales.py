"""Sales analyses over the star schema and its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.jobs import models
from keelhouse.plans import history, retail
from keelhouse.sources.tables import read_raw
from keelhouse.storage import stored


def sales_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per month, customer country and product category, with subtotals.

    Level 3 groups by all three, 2 by month and country, 1 by month, and 0
    is the total.  Sales to unknown customers or of unknown products stay,
    with a NULL country or category.
    """
    countries = models.dim_customers(spark, tables_dir).select("customer_id", "country")
    categories = models.dim_products(spark, tables_dir).select("product_id", "category")
    sales = (
        models.fact_sales(spark, tables_dir)
        .where("status = 'completed'")
        .join(countries, "customer_id", "left")
        .join(categories, "product_id", "left")
        .select(F.trunc("order_date", "month").alias("month"), "country", "category", "order_id", "quantity", "sales_amount")
    )
    return sales.rollup("month", "country", "category").agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(38,2)").alias("sales_amount"),
    ).select("level", "month", "country", "category", "orders", "quantity", "sales_amount")


def _in_force(key: str) -> Column:
    """Joins a sale to the version of `key` in force on its order date.

    The version's days start with its load date and end before the next
    version's; the first one also covers all days before it.
    """
    day = F.col("s.order_date")
    began = (F.col("v.version_number") == 1) | (F.col("v.valid_from").cast("date") <= day)
    lasts = F.col("v.valid_to").isNull() | (F.col("v.valid_to").cast("date") > day)
    return (F.col(f"s.{key}") == F.col(f"v.{key}")) & day.isNotNull() & began & lasts


def sales_as_of_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with the customer and product versions in force on its order
    date, so later moves and price changes do not rewrite past sales.

    Where the date or the key is NULL or unknown, the sale stays and the
    version's columns are NULL.
    """
    customers = history.version_history(retail.stg_customers(read_raw(spark, tables_dir, "raw_customers")), "customer_id", ["country"])
    products = history.version_history(retail.stg_products(read_raw(spark, tables_dir, "raw_products")), "product_id", ["category", "price"])
    sales = models.fact_sales(spark, tables_dir).select("order_item_id", "customer_id", "product_id", "order_date", "sales_amount")
    placed = sales.alias("s").join(customers.alias("v"), _in_force("customer_id"), "left").select(
        "s.*", F.col("v.version_number").alias("customer_version"), "v.country"
    )
    return placed.alias("s").join(products.alias("v"), _in_force("product_id"), "left").select(
        "s.*", F.col("v.version_number").alias("product_version"), "v.category", F.col("v.price").alias("list_price")
    )


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products of one order: how often, and how much more than by chance.

    `lift` is 1 when the two products meet in as many orders as independent
    purchases would make them.
    """
    bought = models.fact_sales(spark, tables_dir).where("product_id is not null").select("order_id", "product_id").distinct()
    bought = stored(bought, "baskets")
    total = bought.agg(F.count_distinct("order_id")).first()[0]
    orders = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    pairs = (
        bought.withColumnRenamed("product_id", "product_a")
        .join(bought.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
