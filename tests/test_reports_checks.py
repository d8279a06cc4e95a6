"""Report and check jobs against independent SQL over the same tables."""

from __future__ import annotations

import pytest

from conftest import rows_of
from keelhouse.jobs import checks, reports, sales

JOBS = {
    "row_count": reports.row_count,
    "preview": reports.preview,
    "as_of_snapshot": reports.as_of_snapshot,
    "key_version_history": reports.key_version_history,
    "noop_versions": reports.noop_versions,
    "run_change_summary": reports.run_change_summary,
    "ingestion_run_report": reports.ingestion_run_report,
    "pending_retry_files": reports.pending_retry_files,
    "orphan_order_items": reports.orphan_order_items,
    "late_order_items": reports.late_order_items,
    "daily_sales": reports.daily_sales,
    "load_reconcile": reports.load_reconcile,
    "sales_by_market": sales.sales_by_market,
    "sales_as_of_order_date": sales.sales_as_of_order_date,
    "products_bought_together": sales.products_bought_together,
    "dq_source_not_null": checks.dq_source_not_null,
    "dq_source_positive": checks.dq_source_positive,
    "dq_source_accepted_values": checks.dq_source_accepted_values,
    "dq_not_null": checks.dq_not_null,
    "dq_accepted_values": checks.dq_accepted_values,
    "dq_relationships": checks.dq_relationships,
    "dq_positive_sales": checks.dq_positive_sales,
    "dq_sales_amount": checks.dq_sales_amount,
}


def test_approx_key_profile_within_two_percent(spark, sf01):
    from conftest import duck_rows

    got = {r.table_name: r for r in reports.approx_key_profile(spark, sf01).collect()}
    for table, key in reports.RAW_KEYS.items():
        exact = duck_rows(sf01, f"SELECT count(*), count({key}), count(DISTINCT {key}) FROM {table}")
        (rows, keyed, distinct), = list(exact)
        r = got[table]
        assert r.row_count == rows
        assert abs(r.approx_distinct_keys - distinct) <= 0.02 * distinct
        assert abs(r.approx_versions_per_key - keyed / distinct) <= 0.02 * keyed / distinct


def test_as_of_after_newest_load_equals_current(spark, sf001):
    import datetime as dt

    from keelhouse.jobs import models

    later = reports.as_of_snapshot(spark, sf001, dt.datetime(2100, 1, 1))
    assert rows_of(later) == rows_of(models.int_orders_deduped(spark, sf001))
