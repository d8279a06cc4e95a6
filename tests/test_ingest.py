"""Loading landing files: statuses, counts and appended rows against a
plain-Python sequential loader, plus the idempotence laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute_ingest import simulate
from keelhouse.jobs import ingest
from keelhouse.plans.ingest import RawStore, run_ingest
from keelhouse.sources.tables import read_table
from keelhouse.storage import new_workspace

CLOCK = dt.datetime(2026, 1, 2, 3, 0, 0)


def _run(spark, tables_dir, store=None, landing=None, clock=CLOCK, run_id="run_20260102_030000_0a1b2c3d"):
    store = store or RawStore.open(spark, new_workspace(spark, "t-ingest"), base_dir=tables_dir)
    landing = landing if landing is not None else read_table(spark, tables_dir, "landing_files")
    result = run_ingest(spark, landing, read_table(spark, tables_dir, "feed_registry"), store, run_id, clock)
    return store, result


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_ingest_matches_sequential_loader(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    store, result = _run(spark, tables_dir)
    expected, appended = simulate(tables_dir)
    got = {p.path: (p.status, p.rows_loaded) for p in result.files}
    assert got == expected
    for table, rows in appended.items():
        cols = [f.name for f in store.tables[table.lower()].schema.fields[:-3]]
        stored = store.tables[table.lower()].read_appended().select(*cols).collect()
        assert Counter(tuple(r) for r in stored) == Counter(rows), table


def test_rerun_loads_nothing_and_log_rows(spark, sf001):
    store, first = _run(spark, sf001)
    attempted = [p for p in first.files if p.status in ("SUCCESS", "FAILED")]
    log = store.log.read_appended().collect()
    assert len(log) == len(attempted)
    assert all((r.status == "FAILED") == (r.error_message is not None) for r in log)
    assert all(r.rows_loaded == 0 for r in log if r.status == "FAILED")
    before = {n: t.read_appended().count() for n, t in store.tables.items()}
    # Without the failing files, a second run skips everything that loaded.
    failed = [p.path for p in first.files if p.status == "FAILED"]
    landing = read_table(spark, sf001, "landing_files").where(~F.col("path").isin(failed))
    _, second = _run(spark, sf001, store=store, landing=landing, clock=CLOCK + dt.timedelta(hours=1),
                     run_id="run_20260102_040000_0a1b2c3e")
    by_path = {p.path: p for p in second.files}
    for p in first.files:
        if p.status == "SUCCESS":
            assert by_path[p.path].status == "SKIPPED"
    loaded_again = {p.path for p in second.files if p.status == "SUCCESS"}
    assert loaded_again <= {p.path for p in first.files if p.status == "NOT_RUN"}
    after = {n: t.read_appended().count() for n, t in store.tables.items()}
    assert sum(after.values()) - sum(before.values()) == sum(p.rows_loaded or 0 for p in second.files)


def test_stamps_are_later_than_history(spark, sf001):
    store, result = _run(spark, sf001)
    newest_base = read_table(spark, sf001, "raw_orders").agg(F.max("_ingestion_timestamp")).first()[0]
    stamps = [p.loaded_at for p in result.files]
    assert stamps == sorted(stamps)
    assert all(s > newest_base for s in stamps)


def test_lineage_stamps_files_in_load_order_without_collecting_them(spark, sf01):
    stamps = ingest.lineage_stamp(spark, sf01)
    assert stamps.inputFiles()
    order = {r.file_name: r.load_order for r in read_table(spark, sf01, "feed_registry").collect()}
    paths = [r.path for r in read_table(spark, sf01, "landing_files").select("path").collect()]
    expected = sorted((p.rpartition("/")[0], order[p.rpartition("/")[2]], p) for p in paths if p.rpartition("/")[2] in order)
    rows = stamps.collect()
    assert [(r.path, r._source_file) for r in rows] == [(p, p.rpartition("/")[2]) for *_, p in expected]
    assert [r._ingestion_timestamp - rows[0]._ingestion_timestamp for r in rows] == [dt.timedelta(microseconds=i) for i in range(len(rows))]
    newest = RawStore.open(spark, new_workspace(spark, "t-lineage"), base_dir=sf01).newest_load()
    assert rows[0]._ingestion_timestamp >= CLOCK and rows[0]._ingestion_timestamp > newest and len({r._pipeline_run_id for r in rows}) == 1
