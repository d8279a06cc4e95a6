"""Idempotent loading of landing files into the RAW history tables.

One run works like this:

1. Route landing files to feeds by exact file name, fingerprint them and
   parse every file once (a single distributed pass).  Only per-file
   facts reach the driver: path, table, hash, directory, load order,
   whether the hash already loaded, and the first parse error.
2. Decide each file's fate in load order (directory, then the feed's load
   order): SKIPPED when its content already loaded successfully into the
   same table (this run included), FAILED on a field-count mismatch or a
   failed cast, after which every later file is NOT_RUN; else loaded.
3. Write all files of a table in one pass (tables concurrently, as they are
   independent).  The latest stored version of every key the files mention is
   looked up once (in the kept current versions of a recurring store, else by a
   semi join and a window over RAW); the versions that each
   file adds follow from it for all files together, as if they were loaded one
   after another.  Only new and changed records are appended, stamped with
   file name, a per-file time later than every earlier load, and the run id.
   If a write breaks off, nothing of it counts, and the files are written one
   by one to find the file at fault.
4. Each attempted (SUCCESS or FAILED) file gets one row in the ingestion
   log; skipped files leave none.  The rows of all files and the log take
   effect in one step at the end of the run.  A run that dies before it has
   loaded nothing, and the next one starts from the same history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.concurrency import run_all
from keelhouse.operators.changes import keys_of
from keelhouse.operators.file_changes import new_or_changed_by_file
from keelhouse.operators.latest import latest_per_key
from keelhouse.operators.lineage import file_stamps
from keelhouse.operators.merge import semi_join_keys
from keelhouse.plans.current_versions import CurrentVersions
from keelhouse.sources import landing
from keelhouse.sources.feeds import FeedSpec, feed_specs
from keelhouse.sources.schemas import INGESTION_LOG, RAW_SCHEMAS
from keelhouse.storage import AppendTable, Load, finish_loads, stored

SUCCESS, FAILED, SKIPPED, NOT_RUN, LOADED = "SUCCESS", "FAILED", "SKIPPED", "NOT_RUN", "LOADED"

FILE_RESULT_SCHEMA = (
    "path string, target_table string, file_hash string, status string, rows_loaded bigint"
)


@dataclass
class RawStore:
    """The four RAW history tables and the ingestion log, all append-only."""

    folder: str
    tables: dict[str, AppendTable]
    log: AppendTable
    current: dict[str, CurrentVersions] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, base_dir: str | None = None, recurring: bool = False) -> RawStore:
        """Tables whose appends go under `folder`; `base_dir` holds existing
        history as `<table>.parquet` (read in place, never copied).

        A `recurring` store is loaded again and again.  It keeps the current
        versions of each table, so that a load need not rank all history."""

        def table(name, schema):
            base = [f"{base_dir.rstrip('/')}/{name}.parquet"] if base_dir else []
            return AppendTable(spark, schema, f"{folder}/{name}", base)

        tables = {n: table(n, s) for n, s in RAW_SCHEMAS.items()}
        # The business key is the first column of every RAW table.
        current = {n: CurrentVersions(t, t.schema.fieldNames()[0], f"{folder}/current_versions/{n}") for n, t in tables.items()}
        return cls(folder, tables, table("ingestion_file_log", INGESTION_LOG), current if recurring else {})

    def newest_load(self) -> dt.datetime | None:
        """Newest load time anywhere in RAW or the log."""
        parts = [t.read().select(F.col("_ingestion_timestamp").alias("t")) for n, t in self.tables.items() if n not in self.current]
        parts.append(self.log.read().select(F.col("ingestion_timestamp").alias("t")))
        times = [reduce(DataFrame.unionByName, parts).agg(F.max("t")).first()[0]]
        times += [kept.newest_load() for kept in self.current.values()]
        return max((t for t in times if t is not None), default=None)

    def latest_versions(self, table: str, key: str, keys: DataFrame) -> DataFrame:
        """The newest stored version of each of `keys` (one column)."""
        kept = self.current.get(table)
        if kept is None or kept.key != key:
            return latest_per_key(semi_join_keys(self.tables[table].read(), keys, key), key)
        kept.catch_up()
        return kept.of(keys)


@dataclass
class FilePlan:
    path: str
    file_name: str
    target_table: str
    file_hash: str
    load_order: int
    already_loaded: bool
    error: str | None
    records: int = 0
    status: str | None = None
    rows_loaded: int | None = None
    loaded_at: dt.datetime | None = None


@dataclass
class RunResult:
    run_id: str
    files: list[FilePlan] = field(default_factory=list)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(f.path, f.target_table, f.file_hash, f.status, f.rows_loaded) for f in self.files],
            FILE_RESULT_SCHEMA,
        )


def unprocessed_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """Files whose (hash, table) has no SUCCESS row in the log.

    FAILED rows never block a retry; names and paths do not matter.
    """
    done = (
        log.where(F.col("status") == SUCCESS)
        .select("file_hash", "target_table")
        .distinct()
    )
    return files.join(done, ["file_hash", "target_table"], "left_anti")


class ParsedLanding:
    """Every registered landing file parsed once, typed per feed.

    Files whose content `log` lists as loaded are known but not parsed.
    """

    def __init__(self, landing_files: DataFrame, registry: DataFrame, log: DataFrame | None = None) -> None:
        self.specs = feed_specs(registry)
        files = landing.with_fingerprint(landing.registered_files(landing_files, registry))
        self.files = files.withColumn("directory", landing.directory_of(F.col("path")))
        to_parse = self.files if log is None else unprocessed_files(self.files, log)
        self.records: dict[str, DataFrame] = {}
        for spec in self.specs:
            recs = landing.split_records(to_parse.where(F.col("file_name") == spec.file_name))
            self.records[spec.file_name] = landing.typed_records(recs, spec.field_schema).persist(
                StorageLevel.MEMORY_AND_DISK
            )

    def summary(self) -> DataFrame:
        """Per path: record count and first parse error (one pass over all feeds)."""
        parts = [landing.file_summary(self.records[s.file_name], s.field_schema) for s in self.specs]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def plan(self, log: DataFrame, arrival_order: bool = False) -> list[FilePlan]:
        """Per-file facts in load order: directory, then feed load order
        (or, with `arrival_order`, modification time, then path)."""
        done = (
            log.where(F.col("status") == SUCCESS)
            .select("file_hash", "target_table", F.lit(True).alias("already_loaded"))
            .distinct()
        )
        meta = (
            self.files.select(
                "path", "file_name", "target_table", "file_hash", "load_order", "directory", "modified_at"
            )
            .join(done, ["file_hash", "target_table"], "left")
            .join(self.summary(), "path", "left")
        )
        order = ["modified_at", "path"] if arrival_order else ["directory", "load_order", "path"]
        meta = meta.orderBy(*order)
        return [
            FilePlan(
                r.path, r.file_name, r.target_table, r.file_hash, int(r.load_order),
                bool(r.already_loaded), r.error_message, int(r.records or 0),
            )
            for r in meta.collect()
        ]

    def release(self) -> None:
        for df in self.records.values():
            df.unpersist()


def decide(plans: list[FilePlan], stop_on_failure: bool = True) -> None:
    """Set each file's status in order (loaded files get SUCCESS)."""
    succeeded: set[tuple[str, str]] = set()
    stopped = False
    for p in plans:
        if stopped:
            p.status = NOT_RUN
        elif p.already_loaded or (p.file_hash, p.target_table) in succeeded:
            p.status = SKIPPED
        elif p.error is not None:
            p.status, p.rows_loaded = FAILED, 0
            stopped = stop_on_failure
        else:
            p.status = SUCCESS
            succeeded.add((p.file_hash, p.target_table))


class FeedLoader:
    """Writes files of one feed in load order against the latest stored versions.

    The latest version of every key the landing files mention is looked up
    once and stored.  Each call of `load` takes any number of files
    and sees what earlier calls wrote.
    """

    def __init__(self, spec: FeedSpec, store: RawStore, records: DataFrame, run_id: str, into: Load) -> None:
        self.spec, self.records, self.run_id, self.into = spec, records, run_id, into
        self.latest = stored(store.latest_versions(spec.table, spec.key, keys_of(records, spec.key)), "latest")
        self.written: list[DataFrame] = []

    def _latest(self) -> DataFrame:
        if not self.written:
            return self.latest
        return latest_per_key(reduce(DataFrame.unionByName, self.written, self.latest), self.spec.key)

    def load(self, files: list[FilePlan]) -> list[int]:
        """Write the new and changed records of `files`; return their count in each."""
        spark = self.records.sparkSession
        rows = [(f.path, i, f.loaded_at.isoformat(sep=" ")) for i, f in enumerate(files)]
        places = stored(spark.createDataFrame(rows, "path string, position bigint, loaded_at string"), "files")
        delta = new_or_changed_by_file(self.records.join(places, "path"), self._latest(), self.spec.key, self.spec.field_schema)
        stamped = delta.select(
            *self.spec.columns,
            landing.file_name_of(F.col("path")).alias("_source_file"),
            F.col("loaded_at").cast("timestamp_ntz").alias("_ingestion_timestamp"),
            F.lit(self.run_id).alias("_pipeline_run_id"),
        )
        added = self.into.write(self.spec.table, stamped.select(*self.spec.raw_schema.fieldNames()), f"{self.spec.table} {len(self.written)}")
        counts = {r["_ingestion_timestamp"]: r["count"] for r in added.groupBy("_ingestion_timestamp").count().collect()}
        if counts:
            self.written.append(added)
        return [counts.get(f.loaded_at, 0) for f in files]

    def discard(self) -> None:
        """Take back everything this loader wrote."""
        for n in range(len(self.written)):
            self.into.discard(f"{self.spec.table} {n}")
        self.written = []


def _retry_for(failed: FilePlan, plans: list[FilePlan]) -> FilePlan | None:
    """The next file that was skipped only because `failed` has the same content."""
    later = plans[plans.index(failed) + 1 :]
    same = (p for p in later if p.status == SKIPPED and not p.already_loaded and (p.file_hash, p.target_table) == (failed.file_hash, failed.target_table))
    return next(same, None)


def _load_feed(loader: FeedLoader, plans: list[FilePlan], stop_on_failure: bool) -> None:
    """Load the files of one feed that `plans` lets load, in order.

    A file whose append raises becomes FAILED.  The run then stops, or goes on
    with the files behind it, among them one that was skipped as its copy.
    """
    own = lambda: [p for p in plans if p.file_name == loader.spec.file_name and p.status == SUCCESS and p.rows_loaded is None]

    def load(files: list[FilePlan]) -> Exception | None:
        try:
            for p, count in zip(files, loader.load(files), strict=True):
                p.rows_loaded = count
        except Exception as e:
            return e
        return None

    while (todo := own()) and load(todo) is not None:
        for p in todo:
            error = load([p])
            if error is not None:
                p.status, p.rows_loaded, p.error = FAILED, 0, f"{type(error).__name__}: {error}"[:2000]
                if stop_on_failure:
                    return
                again = _retry_for(p, plans)
                if again is not None:
                    again.status = SUCCESS
                break


def _stop_at_first_failure(plans: list[FilePlan], loaders: dict[str, FeedLoader]) -> None:
    """Take back what other feeds loaded from files behind the first failed one."""
    first = next((i for i, p in enumerate(plans) if p.status == FAILED), len(plans))
    behind = plans[first + 1 :]
    too_many = {p.file_name for p in behind if p.rows_loaded}
    for p in behind:
        p.status, p.rows_loaded, p.error = NOT_RUN, None, None
    for name in too_many:
        loaders[name].discard()
        kept = [p for p in plans[:first] if p.file_name == name and p.status == SUCCESS]
        if kept:
            loaders[name].load(kept)


def log_rows(spark: SparkSession, plans: list[FilePlan], run_id: str) -> DataFrame:
    rows = [
        (
            p.file_name, p.file_hash, p.target_table, run_id, p.status,
            int(p.rows_loaded or 0), p.loaded_at,
            p.error if p.status == FAILED else None,
        )
        for p in plans
    ]
    return spark.createDataFrame(rows, INGESTION_LOG)


def run_ingest(
    spark: SparkSession,
    landing_files: DataFrame,
    registry: DataFrame,
    store: RawStore,
    run_id: str,
    clock: dt.datetime,
    stop_on_failure: bool = True,
    arrival_order: bool = False,
    also: Callable[[RunResult, Load], None] | None = None,
    load_type: type[Load] = Load,
) -> RunResult:
    """Load every registered landing file not loaded before (see module doc).

    A file whose append raises is logged as FAILED with the error and, like
    a malformed one, stops the run: files after it in load order are NOT_RUN.
    `stop_on_failure=False` keeps loading after a failed file, and a copy of it
    then gets its own try;
    `arrival_order` processes files by modification time instead of load
    order; what `also` writes to the load takes effect with it.
    """
    finish_loads(spark, store.folder)
    parsed = ParsedLanding(landing_files, registry, store.log.read())
    try:
        plans = parsed.plan(store.log.read(), arrival_order)
        decide(plans, stop_on_failure)
        for p, t in zip(plans, file_stamps(clock, store.newest_load(), len(plans))):
            p.loaded_at = t
        load = load_type(spark, store.folder)
        loaders: dict[str, FeedLoader] = {}

        def load_feed(spec: FeedSpec) -> None:
            if any(p.file_name == spec.file_name and p.status == SUCCESS for p in plans):
                loaders[spec.file_name] = FeedLoader(spec, store, parsed.records[spec.file_name], run_id, load)
                _load_feed(loaders[spec.file_name], plans, stop_on_failure)

        # Different tables are independent, so they are written concurrently.
        run_all({spec.file_name: (lambda spec=spec: load_feed(spec)) for spec in parsed.specs})
        if stop_on_failure:
            _stop_at_first_failure(plans, loaders)
        result = RunResult(run_id, plans)
        attempted = [p for p in plans if p.status in (SUCCESS, FAILED)]
        if attempted:
            load.write("ingestion_file_log", log_rows(spark, attempted, run_id), "log")
        if also is not None:
            also(result, load)
        if load.written:
            load.commit()
        return result
    finally:
        parsed.release()


def bulk_load(
    spark: SparkSession,
    landing_files: DataFrame,
    registry: DataFrame,
    store: RawStore,
    clock: dt.datetime,
    run_id: str = "initial_load",
) -> DataFrame:
    """Initial load: every row of every registered file, no diff, no log.

    A file with a field-count mismatch or failed cast loads nothing and is
    FAILED; the others are appended whole (repeats and NULL keys included)
    with one load time per file.  One write per table covers all its
    files, the tables are written concurrently and take effect together.  Returns path,
    target_table, status (LOADED or FAILED), rows_loaded.
    """
    parsed = ParsedLanding(landing_files, registry)
    try:
        plans = parsed.plan(store.log.read().limit(0))
        stamps = dict(zip([p.path for p in plans], file_stamps(clock, None, len(plans))))
        stamp_rows = spark.createDataFrame(
            [(p.path, stamps[p.path].isoformat(sep=" ")) for p in plans if p.error is None],
            "path string, _stamp string",
        )

        def write_feed(spec: FeedSpec) -> None:
            clean = [p.path for p in plans if p.file_name == spec.file_name and p.error is None]
            if not clean:
                return
            recs = parsed.records[spec.file_name].where(F.col("path").isin(clean))
            # One stamp row per file: a small, bounded table.
            rows = recs.join(F.broadcast(stamp_rows), "path").select(
                *spec.columns,
                landing.file_name_of(F.col("path")).alias("_source_file"),
                F.col("_stamp").cast("timestamp_ntz").alias("_ingestion_timestamp"),
                F.lit(run_id).alias("_pipeline_run_id"),
            )
            load.write(spec.table, rows, spec.table)

        load = Load(spark, store.folder)
        run_all({spec.file_name: (lambda spec=spec: write_feed(spec)) for spec in parsed.specs})
        load.commit()
        out = [
            (p.path, p.target_table, FAILED if p.error else LOADED, 0 if p.error else p.records)
            for p in plans
        ]
        return spark.createDataFrame(out, "path string, target_table string, status string, rows_loaded bigint")
    finally:
        parsed.release()
