"""Newest version per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelhouse.functions.ordering import newest_first, version_order


def latest_per_key(df: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per value of `key`: the first under a newest-first order.

    All NULL keys form one group, as in SQL `PARTITION BY`.  `order` lists
    the columns compared after the key, most significant first, all
    descending with NULL lowest; by default it is ingestion time, run id,
    the other columns in schema order and the source file.

    Spark plans `row_number() = 1` as a window group limit, which keeps
    only the top row per key inside each map task before the shuffle, so
    a key with very many versions (or the NULL key) reaches the reducer as
    at most one row per map task instead of all its versions.
    """
    order = list(order) if order is not None else version_order([c for c in df.columns if c != key])
    w = Window.partitionBy(key).orderBy(*newest_first(order))
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )

