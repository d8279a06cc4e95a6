"""Tables on a shared file system: append-only history and replaceable marts.

No table format such as Delta or Iceberg is assumed; tables are plain
Parquet directories, managed with the Hadoop file-system API that Spark
already ships, so the same code works on HDFS, object stores and local
disk.

* `AppendTable` is an append-only table: read-only base locations (for
  example a history delivered by another system) plus one directory this
  run may append to.  Appends never rewrite existing files.
* `Load` appends to several such tables at once, whole or not at all.
* `VersionedTable` is a table replaced in full on each build.  Every build
  writes a new version directory; readers take the newest version whose
  write committed (`_SUCCESS` present), so a failed build leaves the
  earlier contents readable and a replacement is atomic for readers.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "spark.keelhouse.warehouse.dir"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of `path` (empty when it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for this library's working tables and checkpoints.

    Uses `spark.keelhouse.warehouse.dir` when set, else a sub-folder of the
    cluster's checkpoint folder (`spark.checkpoint.dir`).  Only a session
    running in local mode with neither setting gets a fresh temporary
    folder (also used for checkpoints); on a cluster a machine-local
    folder is not safe, so one of the settings is required.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = root
        if not ckpt:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir (or spark.keelhouse.warehouse.dir) to a shared folder")
            ckpt = tempfile.mkdtemp(prefix="keelhouse-")
        spark.sparkContext.setCheckpointDir(f"{ckpt.rstrip('/')}/checkpoints")
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(ckpt)
    if root:
        return root.rstrip("/")
    return ckpt.rstrip("/") + "/keelhouse"


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh, unique folder under the scratch root for one run's tables."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, row_group_bytes: int | None = None) -> DataFrame:
    """Write `df` as Parquet to a new shared folder and read it back.

    This cuts the lineage, so a lost executor costs no more than the step it
    was working on, and gives the planner the rows' true size.  The folder is
    removed when the application ends.

    A reader holds up to 4096 rows of one row group at once.  Set
    `row_group_bytes` for rows with long arrays, so that these stay few.
    """
    path, schema = new_workspace(df.sparkSession, label), df.schema
    writer = df.write
    if row_group_bytes is not None:
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(path)
    fs, folder = _fs_path(df.sparkSession, path)
    fs.deleteOnExit(folder)
    return df.sparkSession.read.schema(schema).parquet(path)


class AppendTable:
    """Append-only Parquet table: read-only base paths plus an append folder."""

    def __init__(
        self,
        spark: SparkSession,
        schema: StructType,
        append_path: str,
        base_paths: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.append_path = append_path
        self.base_paths = list(base_paths)

    def read(self) -> DataFrame:
        """Every stored row; listed afresh on each call."""
        paths = list(self.base_paths)
        if path_exists(self.spark, self.append_path):
            paths.append(self.append_path)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_appended(self) -> DataFrame:
        """Only the rows appended to this table's append folder."""
        if not path_exists(self.spark, self.append_path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.append_path)

    def append(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("append").parquet(self.append_path)


class Load:
    """Appends to tables of one folder that take effect together.

    Rows are first written below `loads/`.  `commit` marks the load as complete
    with one new folder and then moves its files into the append folders of the
    tables.  If the application dies before the mark, nothing of the load
    counts; if it dies after it, `finish_loads` ends the moves.  One load may
    run on a folder at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.path = f"{folder}/loads/{uuid.uuid4().hex}"
        self.written: dict[str, str] = {}

    def _put(self, table: str, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def write(self, table: str, df: DataFrame, label: str) -> DataFrame:
        """Write rows for `table` and return them as stored; a write that
        breaks off leaves nothing behind.  `label` names them for `discard`."""
        path = f"{self.path}/rows/{table}/{uuid.uuid4().hex}"
        self.written[label] = path
        try:
            self._put(table, df, path)
        except Exception:
            self.discard(label)
            raise
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, label: str) -> None:
        """Take back what this load wrote under `label`, if anything."""
        path = self.written.pop(label, None)
        if path is not None:
            fs, hpath = _fs_path(self.spark, path)
            fs.delete(hpath, True)

    def commit(self) -> None:
        _make_dir(self.spark, f"{self.path}/complete")
        _move_rows(self.spark, self.folder, self.path)


def _make_dir(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    if not fs.mkdirs(hpath):
        raise OSError(f"cannot create {path}")


def _move_rows(spark: SparkSession, folder: str, load: str) -> None:
    for table in list_dirs(spark, f"{load}/rows"):
        _make_dir(spark, f"{folder}/{table}")
        for part in list_dirs(spark, f"{load}/rows/{table}"):
            fs, source = _fs_path(spark, f"{load}/rows/{table}/{part}")
            for file in fs.listStatus(source):
                name = file.getPath().getName()
                if name.startswith("part-") and not fs.rename(file.getPath(), _fs_path(spark, f"{folder}/{table}/{name}")[1]):
                    raise OSError(f"cannot move {name} to {folder}/{table}")
    _make_dir(spark, f"{load}/moved")


def finish_loads(spark: SparkSession, folder: str) -> None:
    """End the moves of loads that were complete when their application died."""
    for name in list_dirs(spark, f"{folder}/loads"):
        marks = list_dirs(spark, f"{folder}/loads/{name}")
        if "complete" in marks and "moved" not in marks:
            _move_rows(spark, folder, f"{folder}/loads/{name}")


class VersionedTable:
    """Parquet table replaced atomically by writing a new version folder."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _committed_versions(self) -> list[str]:
        return [
            v
            for v in list_dirs(self.spark, self.path)
            if v.startswith("v=") and path_exists(self.spark, f"{self.path}/{v}/_SUCCESS")
        ]

    def exists(self) -> bool:
        return bool(self._committed_versions())

    def current_path(self) -> str | None:
        versions = self._committed_versions()
        return f"{self.path}/{versions[-1]}" if versions else None

    def read(self) -> DataFrame:
        current = self.current_path()
        if current is None:
            raise FileNotFoundError(f"table {self.path} has no committed version")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(current)

    def replace(self, df: DataFrame) -> str:
        """Write `df` as the newest version and return its folder.

        The version folder name sorts after every existing one, so readers
        switch to it only once Spark has committed the write.
        """
        existing = list_dirs(self.spark, self.path)
        numbers = [int(v[2:].split("-")[0]) for v in existing if v.startswith("v=")]
        nxt = (max(numbers) + 1) if numbers else 1
        target = f"{self.path}/v={nxt:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)
        return target


def hash_bucket(key: str, buckets: int) -> Column:
    """Bucket number of a row by the hash of its key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class BucketedTable:
    """Parquet table split into numbered buckets, merged bucket by bucket.

    `bucket` gives a row's number, for example by the hash of its key or by its
    month.  Rows live under `v=<version>/_bucket=<b>/`.  A merge rewrites only the
    buckets its delta touches, as a new version holding just those
    buckets; readers take, for every bucket, its newest committed version.
    A version counts only once its commit marker `_commits/v=<version>`
    exists, created after the write finished, so a merge that fails
    part-way is never visible and readers see whole merges only.
    """

    def __init__(self, spark: SparkSession, path: str, bucket: Column, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.bucket = bucket
        self.schema = schema
        self._written: dict[int, str] = {}  # the folder this object last wrote for a bucket
        self._superseded: list[str] = []

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that `rows` fall into."""
        return {r[0] for r in rows.select(self.bucket.alias("b")).distinct().collect()}

    def _committed(self) -> list[int]:
        return sorted(int(v[2:]) for v in list_dirs(self.spark, f"{self.path}/_commits") if v.startswith("v="))

    def exists(self) -> bool:
        return bool(self._committed())

    def _buckets_in(self, version: int) -> set[int]:
        names = list_dirs(self.spark, f"{self.path}/v={version:08d}")
        return {int(n.split("=", 1)[1]) for n in names if n.startswith("_bucket=")}

    def _bucket_paths(self) -> dict[int, str]:
        """Newest committed folder of every bucket."""
        return {b: f"{self.path}/v={v:08d}/_bucket={b}" for v in self._committed() for b in self._buckets_in(v)}

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"table {self.path} has no committed version")
        return self._read_paths(sorted(self._bucket_paths().values()))

    def _next_version(self) -> int:
        written = [int(v[2:]) for v in list_dirs(self.spark, self.path) if v.startswith("v=")]
        return max([0, *written, *self._committed()]) + 1

    def _write_version(self, df: DataFrame, instead_of: set[int]) -> None:
        """Store `df` in place of all rows of the buckets `instead_of`."""
        v = self._next_version()
        cols = df.columns
        df.withColumn("_bucket", self.bucket).hint("rebalance", "_bucket").select(
            *cols, "_bucket"
        ).write.partitionBy("_bucket").parquet(f"{self.path}/v={v:08d}")
        # A bucket that lost its last row gets an empty folder, which hides its older rows.
        for b in instead_of - self._buckets_in(v):
            _make_dir(self.spark, f"{self.path}/v={v:08d}/_bucket={b}")
        _make_dir(self.spark, f"{self.path}/_commits/v={v:08d}")
        for b in self._buckets_in(v):
            if b in self._written:
                self._superseded.append(self._written[b])
            self._written[b] = f"{self.path}/v={v:08d}/_bucket={b}"

    def drop_superseded(self) -> None:
        """Remove the buckets that this object wrote and has replaced since.

        Frames that were read before the last merge can't be used afterwards.
        """
        for path in self._superseded:
            fs, hpath = _fs_path(self.spark, path)
            fs.delete(hpath, True)
        self._superseded = []

    def replace(self, df: DataFrame) -> None:
        """Write every bucket anew (a full rebuild) as one committed version."""
        self._write_version(df, set(self._bucket_paths()))

    def rewrite(self, df: DataFrame, buckets: set[int]) -> None:
        """Write `df` in place of all rows of `buckets`, the only ones it may hold rows of."""
        self._write_version(df, buckets)

    def touched_rows(self, buckets: set[int]) -> DataFrame:
        """Current rows of the given buckets only (other buckets are not read)."""
        return self._read_paths(sorted(p for b, p in self._bucket_paths().items() if b in buckets))

    def upsert(self, delta: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], key: str | None = None) -> bool:
        """Merge `delta` into the buckets it touches: `merge(old_rows, delta)`
        returns the new rows of those buckets.

        Name the `key` if a row can change its bucket: the buckets that hold the
        earlier rows of the delta's keys are then rewritten too.  Finding them reads
        the key and the columns of the bucket number, nothing else.  Only bucket
        numbers are brought to the driver.  Returns False when `delta` is empty
        and nothing was written.
        """
        touched = self.buckets_of(delta)
        if not touched:
            return False
        if key is not None:
            touched |= self.buckets_of(self.read().join(delta.select(key).distinct(), key, "left_semi"))
        self._write_version(merge(self.touched_rows(touched), delta).select(*delta.columns), touched)
        return True
