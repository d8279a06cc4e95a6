"""Reports over RAW history and the ingestion log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.jobs import models
from keelhouse.plans import history, retail
from keelhouse.sources.schemas import RAW_SCHEMAS
from keelhouse.sources.tables import read_raw, read_table

# Business key of each RAW table.
RAW_KEYS = {
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_orders": "order_id",
    "raw_order_items": "order_item_id",
}
# Point in time the order snapshot reconstructs.
SNAPSHOT_TIME = dt.datetime(2025, 3, 31, 23, 59, 59)
# Relative standard deviation asked of the distinct-key sketch: 0.007 keeps
# 2% within about 3.5 standard errors while the sketch stays small enough
# (32K registers) to compile and merge quickly.
KEY_SKETCH_RSD = 0.007


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each RAW table and successful entries of the ingestion log."""
    parts = [
        read_raw(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in RAW_SCHEMAS
    ]
    log = read_table(spark, tables_dir, "ingestion_file_log")
    parts.append(
        log.agg(F.count_if(F.col("status") == "SUCCESS").alias("row_count")).select(
            F.lit("ingestion_file_log_success").alias("table_name"), "row_count"
        )
    )
    return _union(parts).select("table_name", F.col("row_count").cast("bigint"))


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first `n` current orders by key (a top-k, not a full sort)."""
    current = models.int_orders_deduped(spark, tables_dir)
    return current.where(F.col("order_id").isNotNull()).orderBy("order_id").limit(n)


def approx_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and an approximate distinct-key count per RAW table.

    The distinct count is a HyperLogLog++ sketch merged across tasks, so
    its memory stays fixed however many keys there are.
    """
    parts = []
    for name, key in RAW_KEYS.items():
        raw = read_raw(spark, tables_dir, name)
        agg = raw.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(key).alias("_keyed_rows"),
            F.approx_count_distinct(key, KEY_SKETCH_RSD).alias("_keys"),
        )
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.col("_keys").cast("double").alias("approx_distinct_keys"),
                F.try_divide("_keyed_rows", "_keys").cast("double").alias("approx_versions_per_key"),
            )
        )
    return _union(parts)


def as_of_snapshot(spark: SparkSession, tables_dir: str, when: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Every order as the warehouse saw it at `when`."""
    stg = models.stg_orders(spark, tables_dir)
    return history.as_of(stg, retail.ORDER_KEY, when)


def key_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered order versions with validity intervals."""
    stg = models.stg_orders(spark, tables_dir)
    return history.version_history(stg, retail.ORDER_KEY, ["customer_id", "order_date", "status"])


def dim_customers_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every customer with the interval in which it was valid."""
    columns = ["first_name", "last_name", "email", "country", "created_at"]
    return history.version_history(models.stg_customers(spark, tables_dir), "customer_id", columns)


def noop_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored order versions that change nothing once cleaned."""
    stg = models.stg_orders(spark, tables_dir)
    return history.repeated_versions(
        stg, retail.ORDER_KEY, ["customer_id", "order_date", "status"]
    ).select("order_id", "status", "_ingestion_timestamp", "_pipeline_run_id")


def run_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and RAW table: rows with new keys, changed keys and NULL keys."""
    return _union(
        [
            history.change_counts(read_raw(spark, tables_dir, name), key, name)
            for name, key in RAW_KEYS.items()
        ]
    ).select("_pipeline_run_id", "table_name", "new_rows", "changed_rows", "null_key_rows")


def ingestion_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and target table: files succeeded and failed, rows, time span."""
    log = read_table(spark, tables_dir, "ingestion_file_log")
    ok = F.col("status") == "SUCCESS"
    return log.groupBy("pipeline_run_id", "target_table").agg(
        F.count_if(ok).alias("files_succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("files_failed"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_loaded"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.min("ingestion_timestamp").alias("first_at"),
        F.max("ingestion_timestamp").alias("last_at"),
    )


def pending_retry_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File contents that failed and never loaded successfully."""
    log = read_table(spark, tables_dir, "ingestion_file_log")
    failed = F.col("status") == "FAILED"
    latest_failure = F.max_by(
        F.struct("file_name", "error_message"),
        F.when(failed, F.struct("ingestion_timestamp", "file_name", "error_message")),
    )
    grouped = log.groupBy("file_hash", "target_table").agg(
        F.count_if(failed).alias("failures"),
        F.count_if(F.col("status") == "SUCCESS").alias("_successes"),
        F.max(F.when(failed, F.col("ingestion_timestamp"))).alias("last_failed_at"),
        latest_failure.alias("_last"),
    )
    return grouped.where((F.col("failures") > 0) & (F.col("_successes") == 0)).select(
        "file_hash",
        "target_table",
        F.col("failures").cast("bigint"),
        "last_failed_at",
        F.col("_last.file_name").alias("file_name"),
        F.col("_last.error_message").alias("last_error"),
    )


def orphan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items the sales fact drops because their current order is missing."""
    items = models.int_order_items_deduped(spark, tables_dir)
    orders = models.int_orders_deduped(spark, tables_dir).select("order_id").where(F.col("order_id").isNotNull())
    null_order = items.where(F.col("order_id").isNull()).select(
        "order_item_id", "order_id", F.lit("null_order").alias("reason")
    )
    unknown = (
        items.where(F.col("order_id").isNotNull())
        .join(orders, "order_id", "left_anti")
        .select("order_item_id", "order_id", F.lit("unknown_order").alias("reason"))
    )
    return null_order.unionByName(unknown)


def late_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items first loaded before their current order, with the delay."""
    raw_items = read_raw(spark, tables_dir, "raw_order_items")
    raw_orders = read_raw(spark, tables_dir, "raw_orders")
    current = retail.current_order_items(raw_items).where(
        F.col("order_item_id").isNotNull() & F.col("order_id").isNotNull()
    )
    item_first = history.first_loaded(raw_items, "order_item_id", "item_first_loaded")
    order_first = history.first_loaded(raw_orders, "order_id", "order_first_loaded")
    joined = current.select("order_item_id", "order_id").join(item_first, "order_item_id").join(order_first, "order_id")
    # Wall-clock difference, independent of the session time zone.
    micros = F.expr("timestampdiff(MICROSECOND, item_first_loaded, order_first_loaded)")
    delay = F.floor(micros / 1_000_000).cast("bigint")
    return joined.where(F.col("item_first_loaded") < F.col("order_first_loaded")).select(
        "order_item_id", "order_id", "item_first_loaded", "order_first_loaded", delay.alias("delay_seconds")
    )


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact rolled up per order date and status: items, quantity and amount.

    The first reporting table the marts feed; partial aggregates are
    combined map-side, so one busy day or status costs one row per task.
    """
    fact = models.fact_sales(spark, tables_dir)
    return fact.groupBy(F.col("order_date"), F.col("status")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").cast("decimal(38,2)").alias("sales_amount"),
    )


def load_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows logged as loaded against rows stored, per run and table.

    A difference above 0 means rows stored but not logged, below 0 rows
    logged but missing: loads that are half committed.
    """
    none = F.lit(0).cast("bigint")
    loaded = F.when(F.col("status") == "SUCCESS", F.col("rows_loaded"))
    log = read_table(spark, tables_dir, "ingestion_file_log").select(
        "pipeline_run_id", "target_table", F.coalesce(loaded, none).alias("logged"), none.alias("stored")
    )
    raw = [
        read_raw(spark, tables_dir, name)
        .groupBy(F.col("_pipeline_run_id").alias("pipeline_run_id"))
        .agg(F.count("*").alias("stored"))
        .select("pipeline_run_id", F.lit(name.upper()).alias("target_table"), none.alias("logged"), "stored")
        for name in RAW_KEYS
    ]
    return _union([log, *raw]).groupBy("pipeline_run_id", "target_table").agg(
        F.sum("logged").alias("logged_rows"),
        F.sum("stored").alias("stored_rows"),
        (F.sum("stored") - F.sum("logged")).alias("difference"),
    )
