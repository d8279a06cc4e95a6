"""Many files compared at once against loading them one after another."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from keelhouse.plans.ingest import RawStore, run_ingest
from keelhouse.sources.schemas import LANDING_FILES
from keelhouse.sources.tables import read_table
from keelhouse.storage import Load, new_workspace
from keelhouse.streaming import ingest_stream
from small_tables import clean_history, write_tables

FIELDS = StructType().add("id", "long").add("name", "string").add("price", "decimal(10,2)")
CLOCK = dt.datetime(2025, 3, 1)
HEAD = b"order_id,customer_id,order_date,status\n"


def one_by_one(history, files):
    """Rows (position, id, name, price text) that sequential loads append."""
    text = lambda name, price: (name or "", "" if price is None else f"{price:.2f}")
    size = lambda v: ((v[0] is not None, v[0] or ""), (v[1] is not None, v[1] or 0))
    latest, out = {k: text(*v) for k, v in history.items()}, Counter()
    for position, records in enumerate(files):
        new = [(k, n, p) for k, n, p in records if k is None or latest.get(k) != (n or "", p or "")]
        out.update((position, *r) for r in new)
        for key in {k for k, *_ in new} - {None}:
            latest[key] = text(*max(((n, Decimal(p) if p else None) for k, n, p in new if k == key), key=size))
    return out


def breaks_for_first_file(self, table, df, path):
    """A made-up fault: appends with rows of the first file break off."""
    df.write.parquet(path)
    if table == "raw_orders" and self.spark.read.parquet(path).agg(F.min("_ingestion_timestamp")).first()[0] == CLOCK:
        raise OSError("broke off")


def _copies(spark):
    files = [(f"incoming/{d}/orders.csv", dt.datetime(2025, 1, i), bytearray(HEAD + b"5,1,2025-01-01,shipped\n")) for i, d in enumerate("abc", 1)]
    return write_tables(spark, {k: [] for k in clean_history()}, landing=files)


def test_copy_of_a_file_whose_append_broke_off_is_loaded(spark, monkeypatch):
    monkeypatch.setattr(Load, "_put", breaks_for_first_file)
    tables = _copies(spark)
    store = RawStore.open(spark, new_workspace(spark, "t-copy"), base_dir=tables)
    args = read_table(spark, tables, "landing_files"), read_table(spark, tables, "feed_registry"), store, "run_1", CLOCK
    result = run_ingest(spark, *args, stop_on_failure=False)
    assert [(f.status, f.rows_loaded) for f in result.files] == [("FAILED", 0), ("SUCCESS", 1), ("SKIPPED", None)]
    assert [r.order_id for r in store.tables["raw_orders"].read().collect()] == [5]


def test_copy_is_loaded_in_a_stream_too(spark, monkeypatch):
    tables, folder = _copies(spark), new_workspace(spark, "t-copy")
    monkeypatch.setattr(Load, "_put", breaks_for_first_file)
    store, results = RawStore.open(spark, folder, base_dir=tables), ingest_stream.results_table(spark, folder)
    stream = spark.readStream.schema(LANDING_FILES).parquet(f"{tables}/landing_files.parquet")
    ingest_stream.run_ingest_stream(spark, stream, read_table(spark, tables, "feed_registry"), store, results, CLOCK, f"{folder}/ckpt")
    ends = {r.path[9]: (r.status, r.rows_loaded) for r in ingest_stream.final_results(results).collect()}
    assert ends == {"a": ("FAILED", 0), "b": ("SUCCESS", 1), "c": ("SKIPPED", None)}
    assert [r.order_id for r in store.tables["raw_orders"].read().collect()] == [5]
