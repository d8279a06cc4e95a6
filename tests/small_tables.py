"""Small hand-made tables for edge-case tests.

All rows here are made up for the tests: a handful of customers, products,
orders and items with the traits each test needs.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from keelhouse.sources import schemas

T1 = dt.datetime(2025, 1, 1, 0, 0, 0)
T2 = dt.datetime(2025, 1, 2, 0, 0, 0)
T3 = dt.datetime(2025, 1, 3, 0, 0, 0)

REGISTRY = [
    ("customers.csv", "RAW_CUSTOMERS", "customer_id",
     ["customer_id", "first_name", "last_name", "email", "country", "created_at"], 1),
    ("products.csv", "RAW_PRODUCTS", "product_id", ["product_id", "product_name", "category", "price"], 2),
    ("orders.csv", "RAW_ORDERS", "order_id", ["order_id", "customer_id", "order_date", "status"], 3),
    ("order_items.csv", "RAW_ORDER_ITEMS", "order_item_id",
     ["order_item_id", "order_id", "product_id", "quantity", "unit_price"], 4),
]


def lineage(ts, run="run_1", file=None):
    return (file, ts, run)


def clean_history():
    """A history every warehouse check passes."""
    customers = [
        (44, "Ilse\t", " Brandt", "Ilse.Brandt@Post.example ", " Norway", dt.date(2023, 11, 19), *lineage(T1, file="customers.csv")),
        (7, "Tomasz", "Wrona", "wrona@post.example", "Poland", dt.date(2024, 6, 30), *lineage(T2, "run_2", "customers.csv")),
        (44, "Ilse", "Brandt-Moe", "ilse@post.example", "Norway", dt.date(2023, 11, 19), *lineage(T3, "run_3", "customers.csv")),
    ]
    products = [
        (630, " Rope 10 m", "Sailing", Decimal("18.25"), *lineage(T1, file="products.csv")),
        (612, "Bilge pump", "Repair", Decimal("74.00"), *lineage(T1, file="products.csv")),
        (655, "Flag", "Signals", Decimal("6.40"), *lineage(T2, "run_2", "products.csv")),
        (612, "Bilge pump", "Engine", Decimal("71.50"), *lineage(T3, "run_3", "products.csv")),
    ]
    orders = [
        (815, 7, dt.date(2024, 8, 14), "cancelled", *lineage(T1, file="orders.csv")),
        (802, 44, dt.date(2024, 7, 1), "PENDING", *lineage(T1, file="orders.csv")),
        (802, 44, dt.date(2024, 7, 1), "completed ", *lineage(T3, "run_3", "orders.csv")),
    ]
    items = [
        (31, 802, 655, 12, Decimal("6.15"), *lineage(T1, file="order_items.csv")),
        (36, 815, 612, 1, Decimal("74.00"), *lineage(T1, file="order_items.csv")),
        (31, 802, 655, 15, Decimal("6.15"), *lineage(T2, "run_2", "order_items.csv")),
        (38, 802, 630, 2, Decimal("0.00"), *lineage(T3, "run_3", "order_items.csv")),
    ]
    return {"raw_customers": customers, "raw_products": products, "raw_orders": orders, "raw_order_items": items}


def write_tables(spark, raw: dict, landing: list | None = None, log: list | None = None) -> str:
    """Write made-up tables as `<name>.parquet` folders; returns the folder."""
    folder = tempfile.mkdtemp(prefix="keelhouse-small-")
    for name, rows in raw.items():
        spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    spark.createDataFrame(log or [], schemas.INGESTION_LOG).coalesce(1).write.parquet(
        os.path.join(folder, "ingestion_file_log.parquet")
    )
    spark.createDataFrame(landing or [], schemas.LANDING_FILES).coalesce(1).write.parquet(
        os.path.join(folder, "landing_files.parquet")
    )
    spark.createDataFrame(REGISTRY, schemas.FEED_REGISTRY).coalesce(1).write.parquet(
        os.path.join(folder, "feed_registry.parquet")
    )
    return folder
