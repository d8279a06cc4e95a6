"""Loads that break off leave nothing behind, and the next run makes up for them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from brute_ingest import simulate
from conftest import rows_of
from keelhouse.jobs import ingest
from keelhouse.plans.ingest import RawStore, run_ingest
from keelhouse.sources.schemas import LANDING_FILES
from keelhouse.sources.tables import read_table
from keelhouse.storage import Load, finish_loads, new_workspace
from keelhouse.streaming import ingest_stream
from small_tables import clean_history, write_tables

CLOCK = dt.datetime(2025, 3, 1)
HEADS = {"customers": b"customer_id,first_name,last_name,email,country,created_at\n", "orders": b"order_id,customer_id,order_date,status\n"}
# Made-up files: a new and a repeated order without a key, and files after them.
FILES = {
    "incoming/a/customers.csv": HEADS["customers"] + b"91,Ana,Lund,ana@post.example,Norway,2025-01-01\n",
    "incoming/a/orders.csv": HEADS["orders"] + b"901,91,2025-01-01,pending\n,91,2025-01-01,pending\n",
    "incoming/b/customers.csv": HEADS["customers"] + b"92,Bo,Lund,bo@post.example,Norway,2025-01-01\n",
    "incoming/b/orders.csv": HEADS["orders"] + b"901,91,2025-01-01,completed\n,91,2025-01-01,pending\n",
}


@pytest.fixture(scope="module")
def tables(spark):
    files = [(p, dt.datetime(2025, 1, 1), bytearray(b)) for p, b in FILES.items()]
    return write_tables(spark, clean_history(), landing=files)


def _contents(store):
    return {n: Counter(tuple(r)[:-3] for r in t.read().collect()) for n, t in store.tables.items()}


def _run(spark, tables, store, hour=0, **how):
    args = read_table(spark, tables, "landing_files"), read_table(spark, tables, "feed_registry")
    return run_ingest(spark, *args, store, f"run_{hour}", CLOCK + dt.timedelta(hours=hour), **how)


def test_broken_append_is_undone_and_made_up_for(spark, tables):
    rows = {r.path[9:]: tuple(r)[1:] for r in ingest.ingest_fault_recovery(spark, tables, CLOCK).collect()}
    assert rows == {
        "a/customers.csv": ("SUCCESS", 1, "SKIPPED", None),
        "a/orders.csv": ("FAILED", 0, "SUCCESS", 2),
        "b/customers.csv": ("NOT_RUN", None, "SUCCESS", 1),
        "b/orders.csv": ("NOT_RUN", None, "SUCCESS", 2),
    }
    smooth, broken = (RawStore.open(spark, new_workspace(spark, "t-broken"), base_dir=tables) for _ in range(2))
    _run(spark, tables, smooth)
    _run(spark, tables, broken, load_type=ingest._BreaksOrders)
    assert broken.tables["raw_orders"].read_appended().isEmpty()
    assert [r.error_message for r in broken.log.read().where("status = 'FAILED'").collect()] == ["OSError: the append of orders broke off"]
    _run(spark, tables, broken, 1)
    assert _contents(broken) == _contents(smooth)


@pytest.mark.parametrize("marked", [False, True])
def test_stream_killed_while_loading_ends_as_if_undisturbed(spark, tables, monkeypatch, marked):
    """The application dies before the load counts, or before its files are in place."""

    def dies(self):
        if marked:
            spark.range(0).write.parquet(f"{self.path}/complete")
        raise OSError("killed")

    def run(store, results, folder):
        stream = spark.readStream.schema(LANDING_FILES).parquet(f"{tables}/landing_files.parquet")
        ingest_stream.run_ingest_stream(spark, stream, read_table(spark, tables, "feed_registry"), store, results, CLOCK, f"{folder}/ckpt")

    folders = [new_workspace(spark, "t-killed") for _ in range(2)]
    stores = [RawStore.open(spark, f, base_dir=tables) for f in folders]
    results = [ingest_stream.results_table(spark, f) for f in folders]
    run(stores[0], results[0], folders[0])
    with monkeypatch.context() as m:
        m.setattr(Load, "commit", dies)
        with pytest.raises(Exception, match="killed"):
            run(stores[1], results[1], folders[1])
    assert stores[1].log.read().isEmpty()
    run(stores[1], results[1], folders[1])
    ends = [rows_of(ingest_stream.final_results(r)) for r in results]
    assert ends[0] == ends[1] and sum(ends[0].values()) == 4
    assert _contents(stores[0]) == _contents(stores[1])
    assert stores[1].log.read().count() == 4
    finish_loads(spark, folders[1])
    assert stores[1].log.read().count() == 4


def test_file_versions_add_up_to_rows_loaded(spark, tables, sf001):
    rows = {(r.path[9:], r.business_key): (r.versions, r.superseded) for r in ingest.ingest_file_versions(spark, tables).collect()}
    assert rows == {
        ("a/customers.csv", 91): (1, False),
        ("a/orders.csv", 901): (1, True),
        ("a/orders.csv", None): (1, True),
        ("b/customers.csv", 92): (1, False),
        ("b/orders.csv", 901): (1, False),
        ("b/orders.csv", None): (1, False),
    }
    loaded = Counter()
    for r in ingest.ingest_file_versions(spark, sf001).collect():
        loaded[r.path] += r.versions
    expected, _ = simulate(sf001, stop_on_failure=False)
    assert loaded == {p: n for p, (status, n) in expected.items() if n}
