"""Helpers shared by the jobs: workspaces and small result frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.functions.text import ntz_literal

from keelhouse.storage import VersionedTable, new_workspace


def workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables one job run stores."""
    return new_workspace(spark, label)


def store_and_read(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Store `df` as a table replaced in full, and return what was stored."""
    table = VersionedTable(spark, f"{folder}/{name}")
    table.replace(df)
    return table.read()


def up_to(df: DataFrame, cutoff: dt.datetime, column: str = "_ingestion_timestamp") -> DataFrame:
    """Rows stored at or before `cutoff` (the table as it was then)."""
    return df.where(F.col(column) <= ntz_literal(cutoff))
