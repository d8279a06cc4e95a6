"""Newest version of every key, kept beside a RAW history from load to load.

A load compares its records with the newest stored version of their keys.
Ranking the whole history for that costs more with every load.  The kept table
holds one row per key, split into ranges of keys, so a load reads the ranges its
keys fall into and the rows that were appended since the table was last brought
up to date.

The history stays the only truth.  The table notes up to which load time it
covers the history, after its rows took effect.  If a run dies in between, the
next one folds the same rows in again, which changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from keelhouse.functions.ordering import INGESTED_AT
from keelhouse.operators.latest import latest_per_key
from keelhouse.operators.merge import high_water_filter, merge_upsert, semi_join_keys
from keelhouse.storage import AppendTable, BucketedTable, VersionedTable, stored

STATE = StructType(
    [
        StructField("covered_until", TimestampNTZType()),
        StructField("range_width", LongType()),
        StructField("buckets", LongType()),
    ]
)


class CurrentVersions:
    """Newest row per key of `history`, stored below `path`.  Rows without a key
    are left out.  History must only gain rows with later load times.

    `rows_per_range` sets how many rows a range of keys holds about; the width
    of the ranges follows from the keys present when the table is first built.
    Far-off keys share buckets with others, so there are never more than 16 times
    as many buckets as ranges were full at first (or 1024).
    """

    def __init__(self, history: AppendTable, key: str, path: str, rows_per_range: int = 1_000_000) -> None:
        self.history, self.key, self.path, self.rows_per_range = history, key, path, rows_per_range
        self.state = VersionedTable(history.spark, f"{path}/state", STATE)

    def _state(self) -> Row | None:
        return self.state.read().first() if self.state.exists() else None

    def _table(self, range_width: int, buckets: int) -> BucketedTable:
        bucket = F.pmod(F.floor(F.col(self.key) / F.lit(range_width)), F.lit(buckets))
        return BucketedTable(self.history.spark, f"{self.path}/rows", bucket, self.history.schema)

    def _uncovered(self, state: Row | None) -> DataFrame:
        return high_water_filter(self.history.read(), state and state.covered_until)

    def newest_load(self) -> dt.datetime | None:
        """Newest load time in the history, rows without a key included."""
        state = self._state()
        newest = self._uncovered(state).agg(F.max(INGESTED_AT)).first()[0]
        return newest or (state and state.covered_until)

    def catch_up(self) -> None:
        """Take in the rows that the history gained since the last call.

        Every load that is complete must be in the history by then (see
        `keelhouse.storage.finish_loads`)."""
        state = self._state()
        rows = self._uncovered(state).where(F.col(self.key).isNotNull())
        newest = stored(latest_per_key(rows, self.key), "newest")
        most = F.percentile_approx(self.key, [0.05, 0.95])
        facts = newest.agg(F.count("*").alias("rows"), F.max(INGESTED_AT).alias("until"), most.alias("most")).first()
        if not facts.rows:
            return
        if state is None:
            low, high = facts.most
            width = max(1, (high - low) * self.rows_per_range // facts.rows)
            buckets = max(1024, 16 * facts.rows // self.rows_per_range)
            self._table(width, buckets).replace(newest)
        else:
            width, buckets = state.range_width, state.buckets
            self._table(width, buckets).upsert(newest, lambda old, new: merge_upsert(old, new, self.key))
        self.state.replace(self.history.spark.createDataFrame([(facts.until, width, buckets)], STATE).coalesce(1))

    def of(self, keys: DataFrame) -> DataFrame:
        """Newest versions of `keys` (one column) as of the last `catch_up`."""
        state = self._state()
        if state is None:
            return self.history.spark.createDataFrame([], self.history.schema)
        table = self._table(state.range_width, state.buckets)
        known = keys.where(F.col(self.key).isNotNull())
        return semi_join_keys(table.touched_rows(table.buckets_of(known)), known, self.key)
