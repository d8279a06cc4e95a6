from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from keelhouse.config import SESSION_SETTINGS

TABLES = [
    "raw_customers",
    "raw_products",
    "raw_orders",
    "raw_order_items",
    "ingestion_file_log",
    "landing_files",
    "feed_registry",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="keelhouse-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("keelhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.keelhouse.warehouse.dir", scratch + "/warehouse")
    )
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(tables_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        p = f"{tables_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql).fetchall()
    return Counter(tuple(_norm(v) for v in r) for r in res)


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    got = rows_of(df)
    want = duck_rows(tables_dir, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}"
    )
