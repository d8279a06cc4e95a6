"""Jobs that load landing files into RAW, and their parts on their own.

Loads never touch the input folder: RAW history there is read in place.
Appends go to a fresh workspace, so a job can be rerun at will, or to a lasting
folder that the caller names.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelhouse.functions.text import ntz_literal
from keelhouse.jobs.common import workspace
from keelhouse.operators.changes import change_kind, compare_with_latest, keys_of
from keelhouse.operators.latest import latest_per_key
from keelhouse.operators.lineage import file_stamps, in_sequence, pipeline_run_id
from keelhouse.operators.merge import semi_join_keys
from keelhouse.plans.ingest import (
    FAILED,
    FeedLoader,
    ParsedLanding,
    RawStore,
    bulk_load as bulk_load_files,
    run_ingest,
)
from keelhouse.jobs.landing import clean_file_records, feed_records
from keelhouse.sources import landing
from keelhouse.sources.feeds import FeedSpec, feed_specs, spec_for
from keelhouse.sources.tables import read_raw, read_table
from keelhouse.storage import Load, finish_loads

# Wall-clock time of the scheduled run the load jobs reproduce.
RUN_CLOCK = dt.datetime(2026, 1, 2, 3, 0, 0)
# Run id of that run, as recorded in the ingestion log.
RUN_ID = "run_20260102_030000_5e7a1c9d"


def _inputs(spark: SparkSession, tables_dir: str, folder: str | None = None) -> tuple[DataFrame, DataFrame, RawStore]:
    store = RawStore.open(spark, folder or workspace(spark, "ingest"), base_dir=tables_dir, recurring=folder is not None)
    return (
        read_table(spark, tables_dir, "landing_files"),
        read_table(spark, tables_dir, "feed_registry"),
        store,
    )


def ingest_run(
    spark: SparkSession, tables_dir: str, run_id: str = RUN_ID, clock: dt.datetime = RUN_CLOCK, folder: str | None = None
) -> DataFrame:
    """Load every registered landing file not loaded before; one row per file.

    Appends go below `folder`, where the next run finds them; by default to a new one."""
    landing_files, registry, store = _inputs(spark, tables_dir, folder)
    return run_ingest(spark, landing_files, registry, store, run_id, clock).to_frame(spark)


def ingest_log(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID, clock: dt.datetime = RUN_CLOCK) -> DataFrame:
    """The ingestion-log rows one run appends (earlier rows stay unchanged)."""
    landing_files, registry, store = _inputs(spark, tables_dir)
    run_ingest(spark, landing_files, registry, store, run_id, clock)
    return store.log.read().where(F.col("pipeline_run_id") == run_id)


def lineage_stamp(spark: SparkSession, tables_dir: str, clock: dt.datetime = RUN_CLOCK) -> DataFrame:
    """File name, load time and run id for every registered file, in load order."""
    landing_files, registry, store = _inputs(spark, tables_dir)
    files = landing.registered_files(landing_files, registry).select("path", "file_name", "load_order")
    start = file_stamps(clock, store.newest_load(), 1)[0]
    loaded_at = ntz_literal(start) + F.expr("interval '0.000001' second") * F.col("position")
    return (
        in_sequence(files, landing.directory_of(F.col("path")), "load_order", "path")
        .select(
            "path",
            F.col("file_name").alias("_source_file"),
            F.lit(pipeline_run_id(clock)).alias("_pipeline_run_id"),
            loaded_at.alias("_ingestion_timestamp"),
        )
        .orderBy("_ingestion_timestamp")
    )


def raw_append(spark: SparkSession, tables_dir: str, clock: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Append each incoming orders file's new and changed rows, in path order.

    Every file sees the history plus rows appended from earlier files;
    failing files append nothing.  Returns the appended records by path.
    """
    landing_files, registry, store = _inputs(spark, tables_dir)
    run_id = pipeline_run_id(clock)
    parsed = ParsedLanding(landing_files, registry)
    try:
        spec = spec_for(parsed.specs, "orders.csv")
        plans = sorted(
            (p for p in parsed.plan(store.log.read().limit(0)) if p.file_name == spec.file_name),
            key=lambda p: p.path,
        )
        load = Load(spark, store.folder)
        for p, t in zip(plans, file_stamps(clock, store.newest_load(), len(plans))):
            p.loaded_at = t
        clean = [p for p in plans if p.error is None]
        if clean:
            FeedLoader(spec, store, parsed.records[spec.file_name], run_id, load).load(clean)
        load.commit()
    finally:
        parsed.release()
    by_stamp = spark.createDataFrame(
        [(p.path, p.loaded_at.isoformat(sep=" ")) for p in clean],
        "path string, _stamp string",
    ).withColumn("_ingestion_timestamp", F.col("_stamp").cast("timestamp_ntz"))
    appended = store.tables[spec.table].read_appended().where(F.col("_pipeline_run_id") == run_id)
    return appended.join(by_stamp, "_ingestion_timestamp").select(
        "path", "order_id", "customer_id", "order_date", "status"
    )


def _feed(spark: SparkSession, tables_dir: str, file_name: str) -> tuple[FeedSpec, DataFrame]:
    """The spec of one feed and the typed records of all its landing files."""
    spec = spec_for(feed_specs(read_table(spark, tables_dir, "feed_registry")), file_name)
    return spec, feed_records(spark, tables_dir, spec)


def detect_changes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each incoming customer record that is new or changed against stored history.

    Every file is compared on its own with the history as stored, with what earlier
    runs appended below `folder` if one is given.
    """
    spec, records = _feed(spark, tables_dir, "customers.csv")
    records = clean_file_records(records)
    _, _, store = _inputs(spark, tables_dir, folder)
    finish_loads(spark, store.folder)
    latest = store.latest_versions(spec.table, spec.key, keys_of(records, spec.key))
    compared = compare_with_latest(records, latest, spec.key, spec.field_schema)
    return compared.select("path", "row_number", spec.key, change_kind(compared).alias("change")).where(
        F.col("change").isNotNull()
    )


def row_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each incoming product record with a stored version differs as text."""
    spec, records = _feed(spark, tables_dir, "products.csv")
    usable = records.where(
        (F.size("fields") == len(spec.columns)) & F.col(spec.key).isNotNull() & ~F.col("malformed")
    )
    raw = read_raw(spark, tables_dir, spec.table)
    latest = latest_per_key(semi_join_keys(raw, keys_of(usable, spec.key), spec.key), spec.key)
    compared = compare_with_latest(usable, latest, spec.key, spec.field_schema)
    return compared.where("_matched").select(
        "path", "row_number", spec.key, F.col("_differs").alias("changed")
    )


def bulk_load(spark: SparkSession, tables_dir: str, clock: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Initial load of every registered file into empty RAW tables."""
    store = RawStore.open(spark, workspace(spark, "bulk"))
    return bulk_load_files(
        spark,
        read_table(spark, tables_dir, "landing_files"),
        read_table(spark, tables_dir, "feed_registry"),
        store,
        clock,
    )


def ingest_restart(spark: SparkSession, tables_dir: str, clock: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Run, remove the files that failed, and run again with a later clock."""
    landing_files, registry, store = _inputs(spark, tables_dir)
    first = run_ingest(spark, landing_files, registry, store, pipeline_run_id(clock), clock)
    failed = [p.path for p in first.files if p.status == FAILED]
    remaining = landing_files.join(spark.createDataFrame([(p,) for p in failed], "path string"), "path", "left_anti")
    later = clock + dt.timedelta(hours=1)
    second = run_ingest(spark, remaining, registry, store, pipeline_run_id(later), later)
    by_path = {p.path: p for p in second.files}
    rows = [
        (
            p.path,
            p.status,
            by_path[p.path].status if p.path in by_path else None,
            by_path[p.path].rows_loaded if p.path in by_path else None,
        )
        for p in first.files
    ]
    return spark.createDataFrame(
        rows, "path string, first_status string, second_status string, second_rows_loaded bigint"
    )


class _BreaksOrders(Load):
    """A load that breaks off, after rows were written, whenever it appends the
    first file of this load with a new order."""

    at: dt.datetime | None = None

    def _put(self, table: str, df: DataFrame, path: str) -> None:
        super()._put(table, df, path)
        if table == "raw_orders":
            first = self.spark.read.schema(df.schema).parquet(path).agg(F.min("_ingestion_timestamp")).first()[0]
            self.at = self.at or first
            if first is not None and first == self.at:
                raise OSError("the append of orders broke off")


def ingest_fault_recovery(spark: SparkSession, tables_dir: str, clock: dt.datetime = RUN_CLOCK) -> DataFrame:
    """A drill: break off the first append of orders, then run again.

    Shows per file how both runs ended.  The second run loads what the first
    left out, as if nothing had happened.
    """
    landing_files, registry, store = _inputs(spark, tables_dir)
    first = run_ingest(spark, landing_files, registry, store, pipeline_run_id(clock), clock, load_type=_BreaksOrders)
    later = clock + dt.timedelta(hours=1)
    second = run_ingest(spark, landing_files, registry, store, pipeline_run_id(later), later)
    now = {p.path: p for p in second.files}
    rows = [(p.path, p.status, p.rows_loaded, now[p.path].status, now[p.path].rows_loaded) for p in first.files]
    return spark.createDataFrame(
        rows, "path string, first_status string, first_rows_loaded bigint, second_status string, second_rows_loaded bigint"
    )


def ingest_file_versions(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID, clock: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Versions that each landing file appended per business key, and whether a
    later file of the run superseded them.  Failed files do not stop the run."""
    landing_files, registry, store = _inputs(spark, tables_dir)
    result = run_ingest(spark, landing_files, registry, store, run_id, clock, stop_on_failure=False)
    files = spark.createDataFrame(
        [(p.path, p.target_table, p.loaded_at.isoformat(sep=" ")) for p in result.files if p.rows_loaded],
        "path string, target_table string, loaded_at string",
    ).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    appended = [
        store.tables[s.table].read_appended().select(F.lit(s.table.upper()).alias("target_table"), F.col(s.key).cast("bigint").alias("business_key"), F.col("_ingestion_timestamp").alias("loaded_at"))
        for s in feed_specs(registry)
    ]
    versions = reduce(DataFrame.union, appended).groupBy("target_table", "business_key", "loaded_at").agg(F.count("*").alias("versions"))
    newest = F.max("loaded_at").over(Window.partitionBy("target_table", "business_key"))
    return (
        versions.withColumn("superseded", F.col("loaded_at") < newest)
        .join(files, ["target_table", "loaded_at"])
        .select("path", "target_table", "business_key", "versions", "superseded")
    )
