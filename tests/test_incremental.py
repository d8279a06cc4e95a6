"""Incremental fact, high-water mark and upsert against independent SQL."""

from __future__ import annotations

import pytest

from conftest import rows_of


@pytest.mark.parametrize("layout", ["versioned", "bucketed"])
def test_full_refresh_then_merge_changes_nothing(spark, sf001, layout):
    from keelhouse.plans.incremental import IncrementalFact, incremental_table
    from keelhouse.sources.tables import read_raw
    from keelhouse.storage import VersionedTable, new_workspace

    items = read_raw(spark, sf001, "raw_order_items")
    orders = read_raw(spark, sf001, "raw_orders")
    path = new_workspace(spark, "t") + "/f"
    table = VersionedTable(spark, path) if layout == "versioned" else incremental_table(spark, path)
    fact = IncrementalFact(table)
    fact.full_refresh(items, orders)
    before = rows_of(fact.read())
    stats = fact.run(items, orders)
    assert stats.merged_rows == 0
    assert rows_of(fact.read()) == before


def test_merge_of_one_item_rewrites_one_day(spark, odd):
    import datetime as dt

    from keelhouse.plans.incremental import IncrementalFact, incremental_table
    from keelhouse.sources.tables import read_raw
    from keelhouse.storage import VersionedTable, list_dirs, new_workspace

    items = read_raw(spark, odd, "raw_order_items")
    orders = read_raw(spark, odd, "raw_orders")
    bucketed = incremental_table(spark, new_workspace(spark, "t-b") + "/f", "day")
    plain = IncrementalFact(VersionedTable(spark, new_workspace(spark, "t-v") + "/f"))
    fact = IncrementalFact(bucketed)
    for f in (fact, plain):
        f.run(items, orders)
    # A made-up later version of one existing item: quantity changed.
    one = items.where("order_item_id IS NOT NULL").orderBy("order_item_id").limit(1).collect()[0]
    newer = spark.createDataFrame(
        [(one.order_item_id, one.order_id, one.product_id, (one.quantity or 0) + 1, one.unit_price,
          "order_items.csv", dt.datetime(2030, 1, 1), "run_20300101_000000_00000000")],
        items.schema,
    )
    later = items.unionByName(newer)
    stats = fact.run(later, orders)
    assert stats == plain.run(later, orders)
    assert (stats.merged_rows, stats.updated_rows) == (1, 1)
    assert rows_of(fact.read()) == rows_of(plain.read())
    versions = [v for v in list_dirs(spark, bucketed.path) if v.startswith("v=")]
    assert len(versions) == 2
    second = [b for b in list_dirs(spark, f"{bucketed.path}/{versions[1]}") if b.startswith("_bucket=")]
    assert len(second) == 1
