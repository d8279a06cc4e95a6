"""Keyed upsert and high-water-mark selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelhouse.functions.text import ntz_literal
from keelhouse.storage import stored


def merge_upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in `delta`, plus every delta row.

    Matching keys are replaced, new keys inserted and nothing is deleted.
    A NULL key never matches, so NULL-key delta rows are added beside any
    NULL-key target rows.  The anti join needs only the distinct delta keys.
    """
    delta_keys = delta.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(delta_keys, key, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def high_water_mark(target: DataFrame, stamp: str = "_ingestion_timestamp") -> dt.datetime | None:
    """Greatest change stamp in `target`; None when it has no rows."""
    return target.agg(F.max(stamp)).first()[0]


def high_water_filter(
    rows: DataFrame, mark: dt.datetime | None, stamp: str = "_ingestion_timestamp"
) -> DataFrame:
    """Rows changed strictly after `mark`; every row when `mark` is None.

    A row exactly at the mark is not selected.
    """
    if mark is None:
        return rows
    return rows.where(F.col(stamp) > ntz_literal(mark))


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, key: str, null_matches: bool = False
) -> DataFrame:
    """Rows of `rows` whose `key` is in `keys` (one column named `key`).

    With `null_matches`, a NULL in `keys` selects the NULL-key rows (the
    NULL key treated as one group).

    `rows` is typically a whole history and `keys` the few keys a run
    touches.  The distinct keys are stored first, so their size is known: if
    it is below the session's broadcast threshold, the history is filtered
    where it is read and never shuffled.
    """
    keys = stored(keys.select(F.col(key).alias("_semi_key")).distinct(), "keys")
    cond = (
        rows[key].eqNullSafe(F.col("_semi_key")) if null_matches else rows[key] == F.col("_semi_key")
    )
    return rows.join(keys, cond, "left_semi")
