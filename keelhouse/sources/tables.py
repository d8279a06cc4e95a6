"""Reading the stored tables of one warehouse folder.

A warehouse folder holds one Parquet dataset per table, named
`<table>.parquet`: the four RAW histories, `ingestion_file_log`,
`landing_files` (one row per file found in the landing area, with its
bytes) and `feed_registry`.  Reads pass explicit schemas so that no
inference job runs and column types are fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelhouse.sources import schemas

_SCHEMAS = {
    **schemas.RAW_SCHEMAS,
    "ingestion_file_log": schemas.INGESTION_LOG,
    "landing_files": schemas.LANDING_FILES,
    "feed_registry": schemas.FEED_REGISTRY,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, with its declared schema when it has one."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Full stored history of one RAW table, every version and repeat."""
    if name not in schemas.RAW_SCHEMAS:
        raise KeyError(f"{name} is not a RAW table")
    return read_table(spark, tables_dir, name)
