"""Physical plans: the shapes that keep the models scalable."""

from __future__ import annotations

import pytest

from keelhouse.jobs import checks, models, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [models.int_orders_deduped, models.int_order_items_deduped, models.latest_per_key, models.fact_sales],
)
def test_dedup_limits_rows_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job",
    [
        models.fact_sales,
        models.dim_date,
        checks.dq_relationships,
        reports.run_change_summary,
        reports.late_order_items,
        reports.orphan_order_items,
        reports.key_version_history,
    ],
)
def test_no_cartesian_products_or_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    df = checks.dq_source_positive(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_item_id:bigint,unit_price:decimal(10,2),_ingestion_timestamp:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(unit_price), LessThanOrEqual(unit_price,0.00)]" in plan


def test_snapshot_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.as_of_snapshot(spark, sf001))
    assert "LessThanOrEqual(_ingestion_timestamp" in plan
