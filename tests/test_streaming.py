"""Streaming jobs reach the batch results whatever the batching."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from conftest import rows_of
from keelhouse.sources.tables import read_table
from keelhouse.storage import new_workspace


def _split(spark, df, parts: int, seed: int) -> str:
    """Write `df` as several files in a shuffled order, to stream in batches."""
    folder = tempfile.mkdtemp(prefix="keelhouse-split-") + "/data"
    df.withColumn("_part", F.abs(F.xxhash64(*df.columns, F.lit(seed))) % parts).repartition(
        parts, "_part"
    ).drop("_part").write.parquet(folder)
    return folder


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_ingest_restart_processes_nothing_twice(spark, sf001):
    import datetime as dt

    from keelhouse.plans.ingest import RawStore
    from keelhouse.sources.schemas import LANDING_FILES
    from keelhouse.streaming.ingest_stream import final_results, results_table, run_ingest_stream

    ws = new_workspace(spark, "t-ingest-stream")
    landing = _split(spark, read_table(spark, sf001, "landing_files"), 3, 11)
    store = RawStore.open(spark, ws, base_dir=sf001)
    results = results_table(spark, ws)
    registry = read_table(spark, sf001, "feed_registry")
    clock = dt.datetime(2026, 1, 2, 3, 0, 0)

    def run():
        run_ingest_stream(spark, _stream(spark, landing, LANDING_FILES), registry, store, results, clock, f"{ws}/ckpt")

    run()
    first = rows_of(final_results(results))
    log_rows = store.log.read_appended().count()
    raw_rows = {n: t.read_appended().count() for n, t in store.tables.items()}
    run()
    assert rows_of(final_results(results)) == first
    assert store.log.read_appended().count() == log_rows
    assert {n: t.read_appended().count() for n, t in store.tables.items()} == raw_rows
    assert len(first) == sum(first.values())
