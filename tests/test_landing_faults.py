"""Landing files with faults: nothing is lost unseen, and only the faulty file fails."""

from __future__ import annotations

import datetime as dt

import pytest
from keelhouse.jobs import reports
from keelhouse.plans.ingest import RawStore, run_ingest
from keelhouse.sources.tables import read_table
from keelhouse.storage import new_workspace
from small_tables import clean_history, write_tables

HEAD = b"order_id,customer_id,order_date,status\n"
# Made-up files: broken quoting, a bare carriage return, text that is not UTF-8.
FILES = {
    "incoming/a/1/orders.csv": HEAD + b'1,2,2025-01-01,"pen"ding\n',
    "incoming/a/2/orders.csv": HEAD + b"91,2,2025-01-01,x\r93,2,2025-01-02,pending\n92,2,2025-01-02,a\rb\r\n",
    "incoming/a/3/orders.csv": HEAD + "5,2,2025-01-01,\u00e9t\u00e9\n".encode("latin-1"),
    "incoming/a/4/orders.csv": HEAD + b"6,2,2025-01-01,completed\n",
    "incoming/a/5/orders.csv": "order_id,customer_id,order_date,\u00e9tat".encode("latin-1"),
}


def _tables(spark, names="12345"):
    files = [(p, dt.datetime(2025, 1, 1), bytearray(b)) for p, b in FILES.items() if p.split("/")[2] in names]
    return write_tables(spark, {k: [] for k in clean_history()}, landing=files)


def test_only_faulty_files_fail(spark):
    tables = _tables(spark)
    store = RawStore.open(spark, new_workspace(spark, "t-faults"), base_dir=tables)
    args = (read_table(spark, tables, "landing_files"), read_table(spark, tables, "feed_registry"), store, "run_f", dt.datetime(2025, 2, 1))
    result = run_ingest(spark, *args, stop_on_failure=False)
    assert {f.path.split("/")[2]: f.status for f in result.files} == {"1": "FAILED", "2": "FAILED", "3": "FAILED", "4": "SUCCESS", "5": "FAILED"}
    assert {(r.status, r.rows_loaded) for r in store.log.read().collect()} == {("FAILED", 0), ("SUCCESS", 1)}
    assert [r.order_id for r in store.tables["raw_orders"].read().collect()] == [6]


def test_append_that_raises_is_logged_and_stops_the_run(spark, monkeypatch):
    from keelhouse.plans import ingest

    def broken(self, files):
        raise OSError("disk full")

    monkeypatch.setattr(ingest.FeedLoader, "load", broken)
    tables = _tables(spark, "4")
    store = RawStore.open(spark, new_workspace(spark, "t-raise"), base_dir=tables)
    result = run_ingest(spark, read_table(spark, tables, "landing_files"), read_table(spark, tables, "feed_registry"), store, "run_f", dt.datetime(2025, 2, 1))
    assert [f.status for f in result.files] == ["FAILED"]
    assert [r.error_message for r in store.log.read().collect()] == ["OSError: disk full"]


def test_profile_of_empty_tables(spark):
    rows = reports.approx_key_profile(spark, _tables(spark, "4")).collect()
    assert len(rows) == 4 and all(r.row_count == 0 and r.approx_versions_per_key is None for r in rows)


def test_customer_history_ends_with_the_current_version(spark):
    rows = reports.dim_customers_history(spark, write_tables(spark, clean_history())).collect()
    got = {(r.customer_id, r.version_number): (r.last_name, r.is_current, r.valid_to) for r in rows}
    assert got[44, 1][:2] == ("Brandt", False) and got[44, 2] == ("Brandt-Moe", True, None)
    assert got[7, 1] == ("Wrona", True, None)
