"""Edge cases of loading and modelling, on small made-up files and rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from keelhouse.jobs import models
from keelhouse.plans.ingest import RawStore, run_ingest
from keelhouse.sources.tables import read_table
from keelhouse.storage import new_workspace
from small_tables import T1, clean_history, write_tables

CLOCK = dt.datetime(2026, 1, 2, 3, 0, 0)
HEADER = b"customer_id,first_name,last_name,email,country,created_at\n"


def _landing(files):
    """Landing rows (path, modified_at, content) for made-up files."""
    return [(p, dt.datetime(2025, 12, 26, 0, 0, i), c) for i, (p, c) in enumerate(files)]


def _ingest(spark, tables, store=None, clock=CLOCK, landing=None):
    store = store or RawStore.open(spark, new_workspace(spark, "t-edge"), base_dir=tables)
    lf = landing if landing is not None else read_table(spark, tables, "landing_files")
    res = run_ingest(spark, lf, read_table(spark, tables, "feed_registry"), store,
                     f"run_{clock:%Y%m%d_%H%M%S}_0000abcd", clock)
    return store, {p.path: (p.status, p.rows_loaded) for p in res.files}


def test_same_content_is_loaded_once_per_table(spark):
    a = HEADER + b"1,Al,Bo,a@x.io,Peru,2025-01-01\n"
    b = HEADER + b"1,Al,Bo,a@x.io,Chile,2025-01-01\n"
    files = [("in/b1/customers.csv", a), ("in/b2/customers.csv", a), ("in/b3/customers.csv", b), ("in/b4/customers.csv", a)]
    tables = write_tables(spark, {k: [] for k in clean_history()}, landing=_landing(files))
    store, got = _ingest(spark, tables)
    assert [got[p][0] for p, _ in files] == ["SUCCESS", "SKIPPED", "SUCCESS", "SKIPPED"]
    assert store.log.read_appended().count() == 2
    current = store.tables["raw_customers"].read().orderBy(F.desc("_ingestion_timestamp")).first()
    assert current.country == "Chile"


def test_text_diff_rules(spark):
    hist = {k: [] for k in clean_history()}
    hist["raw_products"] = [(1, "Lamp", None, Decimal("25.90"), "products.csv", T1, "run_1")]
    hist["raw_orders"] = [(7, 1, dt.date(2025, 1, 1), "pending", "orders.csv", T1, "run_1")]
    files = [
        # Empty category equals the stored NULL; '25.9' differs from the stored '25.90'.
        ("in/b1/products.csv", b"product_id,product_name,category,price\n1,Lamp,,25.90\n1,Lamp,,25.9\n"),
        ("in/b1/orders.csv", b"order_id,customer_id,order_date,status\n7,1,2025-01-01,Pending\n"),
    ]
    tables = write_tables(spark, hist, landing=_landing(files))
    _, got = _ingest(spark, tables)
    assert got["in/b1/products.csv"] == ("SUCCESS", 1)
    assert got["in/b1/orders.csv"] == ("SUCCESS", 1)


def test_reverts_repeats_and_null_keys(spark):
    hdr = b"order_id,customer_id,order_date,status\n"
    files = [
        ("in/b1/orders.csv", hdr + b"7,1,2025-01-01,x\n8,1,2025-01-01,new\n8,1,2025-01-01,new\n,1,2025-01-01,n\n"),
        ("in/b2/orders.csv", hdr + b"7,1,2025-01-01,y\n,1,2025-01-01,n\n"),
        ("in/b3/orders.csv", hdr + b"7,1,2025-01-01,x\n"),
    ]
    tables = write_tables(spark, {k: [] for k in clean_history()}, landing=_landing(files))
    store, got = _ingest(spark, tables)
    assert [got[p] for p, _ in files] == [("SUCCESS", 4), ("SUCCESS", 2), ("SUCCESS", 1)]
    current = {r.order_id: r.status for r in models.retail.current_orders(store.tables["raw_orders"].read()).collect()}
    assert current == {7: "x", 8: "new", None: "n"}


def test_parsing_rules_and_stop_then_fix(spark):
    hdr = b"ORDER_ID,Customer,DATE,STATUS\r\n"
    good = hdr + b'9,1,2025-01-01,"on ""hold"", late"\r\n'
    short = b"order_id,customer_id,order_date,status\n10,1,2025-01-01\n"
    bad_cast = b"order_item_id,order_id,product_id,quantity,unit_price\n1,9,2,abc,1.00\n"
    later = b"product_id,product_name,category,price\n3,Cup,Home,2.50\n"
    files = [("in/a/orders.csv", good), ("in/b/orders.csv", short), ("in/c/order_items.csv", bad_cast), ("in/d/products.csv", later)]
    tables = write_tables(spark, {k: [] for k in clean_history()}, landing=_landing(files))
    store, got = _ingest(spark, tables)
    assert [got[p][0] for p, _ in files] == ["SUCCESS", "FAILED", "NOT_RUN", "NOT_RUN"]
    row = store.tables["raw_orders"].read().first()
    assert row.status == 'on "hold", late'
    fixed = [("in/a/orders.csv", good), ("in/c/order_items.csv", bad_cast.replace(b"abc", b"2")), ("in/d/products.csv", later)]
    lf = spark.createDataFrame(_landing(fixed), read_table(spark, tables, "landing_files").schema)
    _, again = _ingest(spark, tables, store=store, clock=CLOCK + dt.timedelta(hours=1), landing=lf)
    assert again == {"in/a/orders.csv": ("SKIPPED", None), "in/c/order_items.csv": ("SUCCESS", 1),
                     "in/d/products.csv": ("SUCCESS", 1)}
    log = store.log.read_appended().groupBy("status").count().collect()
    assert {r.status: r["count"] for r in log} == {"SUCCESS": 3, "FAILED": 1}


def test_ties_break_the_same_for_any_partitioning(spark):
    rows = [(1, 5, dt.date(2025, 1, 1), s, "orders.csv", T1, r) for s, r in
            [("a", "run_1"), ("b", "run_1"), ("c", "run_0"), (None, "run_1")]]
    hist = {k: [] for k in clean_history()}
    hist["raw_orders"] = rows
    tables = write_tables(spark, hist)
    for parts in (1, 3, 8):
        raw = read_table(spark, tables, "raw_orders").repartition(parts)
        (r,) = models.retail.current_orders(raw).collect()
        assert (r.status, r._pipeline_run_id) == ("b", "run_1")


def test_date_dimension_keeps_gaps_sundays_and_null(spark):
    hist = {k: [] for k in clean_history()}
    hist["raw_orders"] = [
        (1, 1, dt.date(2025, 3, 2), "completed", "orders.csv", T1, "run_1"),
        (2, 1, dt.date(2025, 3, 5), "completed", "orders.csv", T1, "run_1"),
        (3, 1, None, "completed", "orders.csv", T1, "run_1"),
    ]
    tables = write_tables(spark, hist)
    got = {r.date_day: r for r in models.dim_date(spark, tables).collect()}
    assert set(got) == {dt.date(2025, 3, 2), dt.date(2025, 3, 5), None}
    sunday = got[dt.date(2025, 3, 2)]
    assert (sunday.day_of_week, sunday.day_name, sunday.month_name, sunday.quarter) == (0, "Sun", "Mar", 1)
    assert all(v is None for v in got[None])


def test_source_and_warehouse_thresholds_differ(spark):
    hist = clean_history()
    tables = write_tables(spark, hist)
    from keelhouse.jobs import checks

    # 'PENDING' fails the raw status rule but passes once staging cleans it.
    assert {r.status for r in checks.dq_source_accepted_values(spark, tables).collect()} == {"PENDING", "completed "}
    assert checks.dq_accepted_values(spark, tables).count() == 0
    # A 0.00 price fails the source rule but not the warehouse rule.
    assert [r.order_item_id for r in checks.dq_source_positive(spark, tables).collect()] == [38]
    assert checks.dq_positive_sales(spark, tables).count() == 0
