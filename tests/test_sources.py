"""Reading feed files from a real folder, and the checked single-file scan."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from keelhouse.plans.ingest import RawStore, run_ingest
from keelhouse.sources.csv_files import checked_csv_scan
from keelhouse.sources.landing import read_landing_dir, registered_files, split_records
from keelhouse.sources.tables import read_table
from keelhouse.storage import new_workspace


def _folder(files: dict[str, bytes]) -> str:
    root = tempfile.mkdtemp(prefix="keelhouse-landing-")
    for rel, content in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)
    return root


# Made-up feed files for the tests.
ORDERS = b"order_id,customer_id,order_date,status\r\n1,7,2025-01-02,pending\r\n2,8,2025-01-03,\"a,b\"\r\n"
PRODUCTS = b"product_id,product_name,category,price\n5,Cup,Home,2.5\n"


def test_landing_folder_is_discovered_and_loaded(spark, sf001):
    root = _folder({"b1/orders.csv": ORDERS, "b1/Orders.csv": ORDERS, "b1/readme.txt": b"x", "b2/products.csv": PRODUCTS})
    landing = read_landing_dir(spark, root)
    registry = read_table(spark, sf001, "feed_registry")
    names = sorted(r.file_name for r in registered_files(landing, registry).collect())
    assert names == ["orders.csv", "products.csv"]
    records = {(r.path.rsplit("/", 2)[-2], r.row_number): list(r.fields) for r in split_records(registered_files(landing, registry)).collect()}
    assert records[("b1", 2)] == ["2", "8", "2025-01-03", "a,b"]
    store = RawStore.open(spark, new_workspace(spark, "t-folder"), base_dir=sf001)
    result = run_ingest(spark, landing, registry, store, "run_20260102_030000_00000009", dt.datetime(2026, 1, 2, 3))
    statuses = {p.file_name: p.status for p in result.files}
    assert statuses == {"orders.csv": "SUCCESS", "products.csv": "SUCCESS"}


def test_checked_scan(spark):
    root = _folder({"orders.csv": ORDERS, "empty/orders.csv": b"order_id,customer_id,order_date,status\n"})
    df = checked_csv_scan(spark, os.path.join(root, "orders.csv"))
    assert df.columns == ["order_id", "customer_id", "order_date", "status"]
    assert dict(df.dtypes)["order_id"] == "int" and dict(df.dtypes)["order_date"] == "date"
    assert [r.status for r in df.orderBy("order_id").collect()] == ["pending", "a,b"]
    with pytest.raises(FileNotFoundError):
        checked_csv_scan(spark, os.path.join(root, "missing.csv"))
    with pytest.raises(ValueError):
        checked_csv_scan(spark, os.path.join(root, "empty", "orders.csv"))


def test_late_arrival_ignores_session_time_zone(spark, odd):
    from conftest import rows_of
    from keelhouse.jobs import reports

    utc = rows_of(reports.late_order_items(spark, odd))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of(reports.late_order_items(spark, odd)) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cluster_settings_size_partitions():
    from keelhouse.config import cluster_settings

    s = cluster_settings(100 * (1 << 40), 8000)
    assert int(s["spark.sql.shuffle.partitions"]) == 819200
    small = cluster_settings(1 << 20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
