"""The incremental fact split by order date: moves between periods and broken merges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import rows_of
from keelhouse.operators.merge import merge_upsert
from keelhouse.plans.incremental import IncrementalFact, incremental_table
from keelhouse.sources.schemas import FACT_SALES_STAMPED, RAW_ORDER_ITEMS, RAW_ORDERS
from keelhouse.storage import VersionedTable, list_dirs, new_workspace

JAN, FEB, MAY = dt.date(2024, 1, 9), dt.date(2024, 2, 20), dt.date(2024, 5, 2)


def _loaded(day):
    return None, dt.datetime(2025, 1, day), f"run_{day}"


def _history(spark, items, orders):
    """Made-up history: items as (item, order, day loaded), orders as (order, date, day loaded)."""
    return (
        spark.createDataFrame([(i, o, 5, 1, Decimal("2.50"), *_loaded(d)) for i, o, d in items], RAW_ORDER_ITEMS),
        spark.createDataFrame([(o, 3, date, "completed", *_loaded(d)) for o, date, d in orders], RAW_ORDERS),
    )


ITEMS = [(1, 10, 1), (2, 20, 1), (3, 20, 1), (4, 30, 1), (None, 20, 1)]
ORDERS = [(10, JAN, 1), (20, FEB, 1), (30, None, 1)]


@pytest.mark.parametrize(
    ("items", "orders", "rewritten"),
    [
        ([], [(10, MAY, 2)], {202401, 202405}),  # the only sale of January moves away
        ([], [(20, JAN, 2)], {202401, 202402}),
        ([(2, 10, 2)], [], {202401, 202402}),
        ([], [(30, FEB, 2)], {0, 202402}),
        ([], [(10, None, 2)], {0, 202401}),
        ([(9, 40, 2)], [(40, MAY, 2)], {202405}),
        ([(3, 99, 2)], [], set()),  # moved to an unknown order: the old row stays
    ],
)
def test_merge_rewrites_old_and_new_period(spark, items, orders, rewritten):
    by_month = incremental_table(spark, new_workspace(spark, "t-periods"))
    facts = IncrementalFact(by_month), IncrementalFact(VersionedTable(spark, new_workspace(spark, "t-whole")))
    for fact in facts:
        fact.run(*_history(spark, ITEMS, ORDERS))
    stats = [fact.run(*_history(spark, ITEMS + items, ORDERS + orders)) for fact in facts]
    assert stats[0] == stats[1]
    assert rows_of(facts[0].read()) == rows_of(facts[1].read())
    later = [v for v in list_dirs(spark, by_month.path) if v.startswith("v=")][1:]
    assert {int(b[8:]) for v in later for b in list_dirs(spark, f"{by_month.path}/{v}") if b.startswith("_bucket=")} == rewritten


def test_full_refresh_drops_periods_without_sales(spark):
    fact = IncrementalFact(incremental_table(spark, new_workspace(spark, "t-refresh")))
    fact.full_refresh(*_history(spark, ITEMS, ORDERS))
    fact.full_refresh(*_history(spark, ITEMS[:1], ORDERS[:1]))
    assert [(r.order_item_id, r.order_date) for r in fact.read().collect()] == [(1, JAN)]
    fact.full_refresh(*_history(spark, [], []))
    assert fact.read().isEmpty()


def test_broken_merge_stays_invisible(spark):
    table = incremental_table(spark, new_workspace(spark, "t-broken"))
    fact = IncrementalFact(table)
    fact.run(*_history(spark, ITEMS, ORDERS))
    before = rows_of(fact.read())
    delta = spark.createDataFrame([(1, 10, 3, 5, MAY, "completed", 1, Decimal("2.50"), Decimal("2.50"), dt.datetime(2025, 1, 2))], FACT_SALES_STAMPED)

    def breaks_off(old, new):
        return merge_upsert(old, new, "order_item_id").selectExpr(
            "* except (status)", "if(order_item_id = 1, raise_error('lost'), status) as status"
        )

    with pytest.raises(Exception, match="lost"):
        table.upsert(delta, breaks_off, "order_item_id")
    assert rows_of(table.read()) == before
    assert table.upsert(delta, lambda old, new: merge_upsert(old, new, "order_item_id"), "order_item_id")
    assert {r.order_item_id: r.order_date for r in table.read().collect()}[1] == MAY


def test_unknown_period_is_refused(spark):
    with pytest.raises(ValueError, match="period"):
        incremental_table(spark, "unused", "week")
