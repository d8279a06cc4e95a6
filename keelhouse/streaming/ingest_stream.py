"""Continuous ingestion: landing files processed as they arrive.

The landing area is read as a stream.  Each micro-batch of newly seen
files is handled exactly like a batch run handles its files (skip by
content hash, diff against the latest versions including rows appended by
earlier files, append, log), in order of modification time then path,
except that a failed file does not stop later ones.

The outcome of every file is stored with the micro-batch id, in the same step
as the batch's RAW and log rows.  A micro-batch that Spark replays after a
restart has therefore either left all of these or nothing, and a restart at any
point ends with the same results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.operators.lineage import pipeline_run_id
from keelhouse.plans.ingest import RawStore, RunResult, run_ingest
from keelhouse.storage import AppendTable, Load, finish_loads

RESULTS_TABLE = "stream_results"
RESULTS_SCHEMA = "batch_id long, path string, status string, rows_loaded long"


def results_table(spark: SparkSession, folder: str) -> AppendTable:
    """Outcomes of one stream, in the folder of the RAW store it loads."""
    from pyspark.sql.types import StructType

    return AppendTable(spark, StructType.fromDDL(RESULTS_SCHEMA), f"{folder}/{RESULTS_TABLE}")


def run_ingest_stream(
    spark: SparkSession,
    landing_stream: DataFrame,
    registry: DataFrame,
    store: RawStore,
    results: AppendTable,
    clock: dt.datetime,
    checkpoint: str,
) -> None:
    """Drain the landing stream (available files, then stop)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        finish_loads(spark, store.folder)
        if not results.read().where(F.col("batch_id") == batch_id).isEmpty():
            return
        batch_clock = clock + dt.timedelta(seconds=batch_id)
        run_id = pipeline_run_id(batch_clock, f"{batch_id:08x}")

        def outcomes(result: RunResult, load: Load) -> None:
            rows = [(batch_id, p.path, p.status, p.rows_loaded) for p in result.files]
            if rows:
                load.write(RESULTS_TABLE, spark.createDataFrame(rows, RESULTS_SCHEMA), RESULTS_TABLE)

        run_ingest(
            spark, batch, registry, store, run_id, batch_clock,
            stop_on_failure=False, arrival_order=True, also=outcomes,
        )

    query = (
        landing_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(each)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def final_results(results: AppendTable) -> DataFrame:
    """One row per settled file: path, status, rows_loaded."""
    return results.read().select("path", "status", "rows_loaded")
