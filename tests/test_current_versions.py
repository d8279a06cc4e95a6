"""The kept table of current versions against a ranking of the whole history."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import rows_of
from keelhouse.jobs import ingest
from keelhouse.operators.latest import latest_per_key
from keelhouse.plans.current_versions import CurrentVersions
from keelhouse.sources.schemas import RAW_ORDERS
from keelhouse.sources.tables import read_raw
from keelhouse.storage import AppendTable, new_workspace
from small_tables import clean_history, write_tables

START = dt.datetime(2025, 1, 1)


def _orders(spark, ids, load, status="pending"):
    """Made-up order versions of one load."""
    rows = [(i, 7, dt.date(2024, 5, 1), status, "orders.csv", START + dt.timedelta(days=load), f"run_{load}") for i in ids]
    return spark.createDataFrame(rows, RAW_ORDERS)


def _kept(spark, rows_per_range=10):
    folder = new_workspace(spark, "t-current")
    history = AppendTable(spark, RAW_ORDERS, f"{folder}/raw_orders")
    return history, CurrentVersions(history, "order_id", f"{folder}/current", rows_per_range)


def _ranked(history, keys):
    return rows_of(latest_per_key(history.read().join(keys, "order_id", "left_semi"), "order_id"))


def test_equals_ranking_after_every_load(spark):
    history, kept = _kept(spark)
    keys = spark.createDataFrame([(i,) for i in (-5, 3, 41, 99, 250, 10**18, 777, None)], "order_id long")
    kept.catch_up()
    assert kept.newest_load() is None and kept.of(keys).isEmpty()
    loads = [[*range(100), 41, -5, None, 10**18], [3, 250, 250], [None], [], [10**18, *range(90, 110)]]
    for n, ids in enumerate(loads):
        history.append(_orders(spark, ids, n, f"status {n}"))
        kept.catch_up()
        assert rows_of(kept.of(keys)) == _ranked(history, keys)
        assert kept.newest_load() == START + dt.timedelta(days=n if ids else n - 1)


def test_reads_only_the_ranges_of_the_keys(spark):
    history, kept = _kept(spark)
    history.append(_orders(spark, range(1000), 0))
    kept.catch_up()
    table = kept._table(kept._state().range_width, kept._state().buckets)
    few = spark.createDataFrame([(500,), (501,)], "order_id long")
    assert len(table.read().inputFiles()) > 50
    assert len(kept.of(few).inputFiles()) <= 3  # two ranges at most, and the keys
    history.append(_orders(spark, [500, 501], 1))
    kept.catch_up()
    assert len(table._buckets_in(2)) <= 2


def test_run_that_dies_before_noting_its_state(spark, monkeypatch):
    history, kept = _kept(spark)
    keys = spark.createDataFrame([(i,) for i in range(60)], "order_id long")
    for n, ids in enumerate([range(50), range(40, 60)]):
        history.append(_orders(spark, ids, n, f"status {n}"))
        with monkeypatch.context() as m:
            m.setattr(kept.state, "replace", lambda _: (_ for _ in ()).throw(OSError("lost")))
            with pytest.raises(OSError, match="lost"):
                kept.catch_up()
        kept.catch_up()
        assert rows_of(kept.of(keys)) == _ranked(history, keys)


def test_loads_of_a_lasting_folder_find_changes_against_earlier_ones(spark):
    head = b"customer_id,first_name,last_name,email,country,created_at\n"
    # Made-up deliveries: the second changes one customer of the first and brings a stored one back unchanged.
    first = head + b"91,Ana,Lund,ana@post.example,Norway,2025-01-01\n7,Tomasz,Wrona,wrona@post.example,Norway,2024-06-30\n"
    second = head + b"91,Ana,Lund,lund@post.example,Norway,2025-01-01\n7,Tomasz,Wrona,wrona@post.example,Norway,2024-06-30\n"
    files = [("a/customers.csv", START, bytearray(first)), ("b/customers.csv", START, bytearray(second))]
    folder = new_workspace(spark, "t-days")
    loaded = []
    for day, landed in enumerate([files[:1], files, files]):
        tables = write_tables(spark, clean_history(), landing=landed)
        run = ingest.ingest_run(spark, tables, f"run_{day}", dt.datetime(2025, 6, 1 + day), folder)
        loaded.append([(r.status, r.rows_loaded) for r in run.orderBy("path").collect()])
    assert loaded == [[("SUCCESS", 2)], [("SKIPPED", None), ("SUCCESS", 1)], [("SKIPPED", None)] * 2]
    changes = ingest.detect_changes(spark, tables, folder).select("path", "customer_id", "change")
    assert rows_of(changes) == {("a/customers.csv", 91, "changed"): 1}
    assert read_raw(spark, tables, "raw_customers").count() == 3
