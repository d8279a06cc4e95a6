"""Warehouse build, declared checks, gated build, publishing and views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from keelhouse.jobs import checks
from keelhouse.plans import warehouse as wh
from keelhouse.plans.ingest import RawStore
from keelhouse.storage import new_workspace


def _report(df):
    return {(r.model, r.column_name, r.check): r.failures for r in df.collect()}


def test_view_reflects_later_appends(spark, sf001):
    raw = RawStore.open(spark, new_workspace(spark, "t-view"), base_dir=sf001)
    wh.publish_views(spark, raw.tables)
    n = spark.table("int_orders_deduped").count()
    # A made-up order appended after publishing.
    new = spark.createDataFrame(
        [(99999999, 1, dt.date(2025, 1, 1), "pending", "orders.csv", dt.datetime(2030, 1, 1), "run_x")],
        raw.tables["raw_orders"].schema,
    )
    raw.tables["raw_orders"].append(new)
    assert spark.table("int_orders_deduped").count() == n + 1


def test_table_replace_keeps_old_version_on_failure(spark):
    table = wh.MartStore(spark, new_workspace(spark, "t-atomic")).table("t")
    table.replace(spark.range(3))
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 4)).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        table.replace(bad.select(F.assert_true(F.col("id") < 0).alias("x")))
    except Exception:
        pass
    assert table.read().count() == 3
