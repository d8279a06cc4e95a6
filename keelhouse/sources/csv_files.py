"""Reading one feed file from storage by its header names.

This is the quick look at a single delivered file: Spark's CSV reader
with the header naming the columns and types inferred from the values.
A missing path raises `FileNotFoundError`; a file without data rows
raises `ValueError`, so an empty delivery is caught before it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelhouse.storage import path_exists


def checked_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """The file at `path` with header-named, type-inferred columns."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if df.isEmpty():
        raise ValueError(f"{path} holds no data rows")
    return df
