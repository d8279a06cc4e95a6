"""Building, checking and publishing the warehouse models.

Thirteen models: four staging views, four current-version views and five
marts (customer, product and date dimensions, the sales fact and the
incrementally merged sales fact).  Views are published as SQL over the
RAW tables' storage, so they store no rows and show rows appended later
without republishing.  Marts are stored as versioned tables replaced in
full on each build, except the incremental fact, which is merged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.concurrency import run_all
from keelhouse.functions.ordering import version_order
from keelhouse.operators.latest import latest_per_key
from keelhouse.operators.quality import Check, run_checks
from keelhouse.plans import retail
from keelhouse.plans.incremental import IncrementalFact, incremental_table
from keelhouse.sources.schemas import LINEAGE_FIELDS
from keelhouse.storage import AppendTable, VersionedTable

STAGING_LAYER, INTERMEDIATE_LAYER, MARTS_LAYER = "STAGING", "INTERMEDIATE", "MARTS"
DEFAULT_SCHEMA = "ANALYTICS"
# Targets that get their own prefixed schemas; any other target uses the
# bare layer names.
PREFIXED_TARGETS = ("dev", "ci", "prod")
MART_NAMES = ["dim_customers", "dim_products", "dim_date", "fact_sales", "fact_sales_incremental"]
WAREHOUSE_STATUSES = ("completed", "pending", "cancelled")


@dataclass(frozen=True)
class Model:
    name: str
    layer: str | None
    kind: str  # view | table | incremental
    upstream: tuple[str, ...]


MODELS = [
    *[Model(m, STAGING_LAYER, "view", ()) for m in retail.STAGING],
    *[Model(m, INTERMEDIATE_LAYER, "view", (stg,)) for m, (stg, _) in retail.INTERMEDIATE.items()],
    Model("dim_customers", MARTS_LAYER, "table", ("int_customers_deduped",)),
    Model("dim_products", MARTS_LAYER, "table", ("int_products_deduped",)),
    Model("dim_date", MARTS_LAYER, "table", ("int_orders_deduped",)),
    Model("fact_sales", MARTS_LAYER, "table", ("int_order_items_deduped", "int_orders_deduped")),
    Model(
        "fact_sales_incremental", MARTS_LAYER, "incremental", ("int_order_items_deduped", "int_orders_deduped")
    ),
]


def _fact_checks(model: str) -> list[Check]:
    return [
        *[Check(model, c, "not_null") for c in ("order_item_id", "order_id", "customer_id", "product_id", "order_date")],
        Check(model, "order_item_id", "unique"),
        Check(model, "customer_id", "relationships", ("dim_customers", "customer_id")),
        Check(model, "product_id", "relationships", ("dim_products", "product_id")),
    ]


# The 31 declared warehouse checks.
WAREHOUSE_CHECKS = [
    *[Check("int_orders_deduped", c, "not_null") for c in ("order_id", "customer_id", "status")],
    Check("int_orders_deduped", "status", "accepted_values", WAREHOUSE_STATUSES),
    *[Check("dim_customers", c, "not_null") for c in ("customer_id", "email", "country")],
    Check("dim_customers", "customer_id", "unique"),
    *[Check("dim_products", c, "not_null") for c in ("product_id", "product_name", "price", "category")],
    Check("dim_products", "product_id", "unique"),
    *_fact_checks("fact_sales"),
    Check("fact_sales", None, "positive_sales"),
    Check("fact_sales", None, "sales_amount"),
    *_fact_checks("fact_sales_incremental"),
]


def schema_name(target: str, layer: str | None, default: str = DEFAULT_SCHEMA) -> str:
    """Schema of a model's layer in a deployment target.

    No layer -> the default schema; dev, ci and prod -> `DEV_`, `CI_` or
    `PROD_` plus the layer; any other target -> the bare layer.
    """
    if layer is None:
        return default
    layer = layer.strip()
    if target in PREFIXED_TARGETS:
        return f"{target.upper()}_{layer}"
    return layer


# --- SQL text of the published views ------------------------------------------


def _clean_sql(col: str, how: str) -> str:
    if how == "keep":
        return col
    if how == "trim":
        return f"trim({col}) AS {col}"
    if how == "lower_trim":
        return f"lower(trim({col})) AS {col}"
    raise ValueError(how)


def staging_sql(model: str, raw_relation: str) -> str:
    _, columns = retail.STAGING[model]
    lineage = [f.name for f in LINEAGE_FIELDS]
    cols = ", ".join([_clean_sql(c, how) for c, how in columns] + lineage)
    return f"SELECT {cols} FROM {raw_relation}"


def intermediate_sql(model: str, staging_relation: str) -> str:
    stg, key = retail.INTERMEDIATE[model]
    columns = [c for c, _ in retail.STAGING[stg][1]] + [f.name for f in LINEAGE_FIELDS]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in version_order([c for c in columns if c != key]))
    return (
        f"SELECT {', '.join(columns)} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _version_rank "
        f"FROM {staging_relation}) WHERE _version_rank = 1"
    )


def raw_relation_sql(table: AppendTable) -> str:
    """SQL relation over every storage location of a RAW table.

    The append folder is created (empty, with its schema) if missing so
    that the relation reads rows appended after it was defined.
    """
    from keelhouse.storage import path_exists

    if not path_exists(table.spark, table.append_path):
        table.spark.createDataFrame([], table.schema).write.parquet(table.append_path)
    paths = [*table.base_paths, table.append_path]
    cols = ", ".join(table.schema.fieldNames())
    return "(" + " UNION ALL ".join(f"SELECT {cols} FROM parquet.`{p}`" for p in paths) + ")"


def publish_views(spark: SparkSession, raw_tables: dict[str, AppendTable], qualify: Callable[[str], str] | None = None, temporary: bool = True) -> None:
    """Publish the eight staging and current-version views.

    `qualify` maps a model name to the (schema-qualified) name it is
    published under; temporary views when `temporary`.
    """
    qualify = qualify or (lambda m: m)
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    for model, (raw_name, _) in retail.STAGING.items():
        sql = staging_sql(model, raw_relation_sql(raw_tables[raw_name]))
        spark.sql(f"CREATE OR REPLACE {kind} {qualify(model)} AS {sql}")
    for model, (stg, _) in retail.INTERMEDIATE.items():
        spark.sql(f"CREATE OR REPLACE {kind} {qualify(model)} AS {intermediate_sql(model, qualify(stg))}")


# --- marts -----------------------------------------------------------------------


class MartStore:
    """Where a build stores its marts: one versioned table per mart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def incremental(self) -> IncrementalFact:
        return IncrementalFact(incremental_table(self.spark, f"{self.folder}/fact_sales_incremental"))


def mart_frames(current: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the four full marts from the current-version models."""
    return {
        "dim_customers": lambda: retail.dim_customers(current("int_customers_deduped")),
        "dim_products": lambda: retail.dim_products(current("int_products_deduped")),
        "dim_date": lambda: retail.dim_date(current("int_orders_deduped")),
        "fact_sales": lambda: retail.fact_sales(current("int_order_items_deduped"), current("int_orders_deduped")),
    }


def build_warehouse(spark: SparkSession, raw_tables: dict[str, AppendTable], marts: MartStore) -> DataFrame:
    """Publish the views, store the four full marts, create or merge the
    incremental fact; return (model, row_count) of every stored mart.

    Current orders and items feed three marts, so they are persisted for
    the duration of the build.
    """
    publish_views(spark, raw_tables)
    cache: dict[str, DataFrame] = {}

    def current(name: str) -> DataFrame:
        if name not in cache:
            df = spark.table(name)
            if name in ("int_orders_deduped", "int_order_items_deduped"):
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            cache[name] = df
        return cache[name]

    def store(name: str, build: Callable[[], DataFrame]) -> int:
        table = marts.table(name)
        table.replace(build())
        return table.read().count()

    def incremental() -> int:
        fact = marts.incremental()
        fact.run(raw_tables["raw_order_items"].read(), raw_tables["raw_orders"].read())
        return fact.read().count()

    for name in ("int_orders_deduped", "int_order_items_deduped"):
        current(name)
    tasks: dict[str, Callable[[], int]] = {
        name: (lambda name=name, build=build: store(name, build)) for name, build in mart_frames(current).items()
    }
    tasks["fact_sales_incremental"] = incremental
    try:
        # The marts are independent of each other, so they are written concurrently.
        counts = run_all(tasks)
    finally:
        for df in cache.values():
            df.unpersist()
    return spark.createDataFrame([(m, counts[m]) for m in MART_NAMES], "model string, row_count bigint")


def check_models(models: dict[str, DataFrame], checks: list[Check] = WAREHOUSE_CHECKS) -> DataFrame:
    """Failures per declared check over the given model frames."""
    return run_checks(checks, models)


def checked_model_frames(spark: SparkSession, marts: MartStore) -> dict[str, DataFrame]:
    """The current orders view and the four stored marts the checks read."""
    return {
        "int_orders_deduped": spark.table("int_orders_deduped"),
        "dim_customers": marts.table("dim_customers").read(),
        "dim_products": marts.table("dim_products").read(),
        "fact_sales": marts.table("fact_sales").read(),
        "fact_sales_incremental": marts.incremental().read(),
    }


def gated_build(
    spark: SparkSession,
    raw_tables: dict[str, AppendTable],
    marts: MartStore,
    incremental_builder: Callable[[IncrementalFact], None] | None = None,
) -> DataFrame:
    """Build each model, check it right after, and skip models downstream
    of a failure (they are not written).  One row per model: model,
    status (SUCCESS, FAILED or SKIPPED) and failures (NULL when skipped).
    """
    status: dict[str, str] = {}
    failures: dict[str, int | None] = {}
    frames: dict[str, DataFrame] = {}
    checks_of: dict[str, list[Check]] = {}
    for c in WAREHOUSE_CHECKS:
        checks_of.setdefault(c.model, []).append(c)

    def frame(name: str) -> DataFrame:
        if name not in frames:
            frames[name] = spark.table(name) if name.startswith(("stg_", "int_")) else marts.table(name).read()
        return frames[name]

    def from_raw(name: str) -> DataFrame:
        stg, _ = retail.INTERMEDIATE[name]
        raw_name = retail.STAGING[stg][0]
        return latest_per_key(retail.staging(stg, raw_tables[raw_name].read()), retail.INTERMEDIATE[name][1])

    def parent_frame(name: str) -> DataFrame:
        # Relationship checks read the parent as built, or as it would be
        # built when it was skipped; they add no dependency.
        if status.get(name) in ("SUCCESS", "FAILED"):
            return frame(name)
        return mart_frames(from_raw)[name]()

    builders = mart_frames(lambda n: spark.table(n))
    for model in MODELS:
        if any(status[u] in ("FAILED", "SKIPPED") for u in model.upstream):
            status[model.name], failures[model.name] = "SKIPPED", None
            continue
        if model.kind == "view":
            raw_name = retail.STAGING[model.name][0] if model.name in retail.STAGING else None
            if raw_name:
                sql = staging_sql(model.name, raw_relation_sql(raw_tables[raw_name]))
            else:
                sql = intermediate_sql(model.name, model.upstream[0])
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {model.name} AS {sql}")
        elif model.kind == "table":
            marts.table(model.name).replace(builders[model.name]())
        else:
            fact = marts.incremental()
            if incremental_builder is None:
                fact.run(raw_tables["raw_order_items"].read(), raw_tables["raw_orders"].read())
            else:
                incremental_builder(fact)
            frames[model.name] = fact.read()
        checks = checks_of.get(model.name, [])
        if not checks:
            status[model.name], failures[model.name] = "SUCCESS", 0
            continue
        inputs = {model.name: frame(model.name)}
        for c in checks:
            if c.kind == "relationships":
                inputs[c.params[0]] = parent_frame(c.params[0])
        total = run_checks(checks, inputs).agg(F.sum("failures")).first()[0] or 0
        failures[model.name] = int(total)
        status[model.name] = "FAILED" if total > 0 else "SUCCESS"
    return spark.createDataFrame(
        [(m.name, status[m.name], failures[m.name]) for m in MODELS],
        "model string, status string, failures bigint",
    )


def env_publish(
    spark: SparkSession,
    raw_tables: dict[str, AppendTable],
    folder: str,
    targets: list[str],
    default_schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Publish every model into each target's schemas over one shared RAW.

    RAW tables are registered once, as views over their storage in schema
    RAW (read in place, never copied).  Each target gets its own schemas;
    its views read only its own schemas and its marts are stored under
    its own folder.  Returns (target, model, schema_name).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS RAW LOCATION '{folder}/RAW.db'")
    for name, table in raw_tables.items():
        spark.sql(f"CREATE OR REPLACE VIEW RAW.{name} AS SELECT * FROM {raw_relation_sql(table)}")
    rows = []
    for target in targets:
        schemas = {m.name: schema_name(target, m.layer, default_schema) for m in MODELS}
        for s in sorted(set(schemas.values())):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {s} LOCATION '{folder}/{target}/{s}.db'")
        qualify = lambda m, schemas=schemas: f"{schemas[m]}.{m}"
        for model, (raw_name, _) in retail.STAGING.items():
            spark.sql(f"CREATE OR REPLACE VIEW {qualify(model)} AS {staging_sql(model, f'RAW.{raw_name}')}")
        for model, (stg, _) in retail.INTERMEDIATE.items():
            spark.sql(f"CREATE OR REPLACE VIEW {qualify(model)} AS {intermediate_sql(model, qualify(stg))}")
        marts = MartStore(spark, f"{folder}/{target}/marts")
        builders = mart_frames(lambda n, q=qualify: spark.table(q(n)))
        for name, build in builders.items():
            register_table(spark, qualify(name), marts.table(name).replace(build()))
        # Catalog tables have one location, so the published incremental
        # fact is kept as a single versioned folder.
        fact = IncrementalFact(marts.table("fact_sales_incremental"))
        fact.run(spark.table("RAW.raw_order_items"), spark.table("RAW.raw_orders"))
        register_table(spark, qualify("fact_sales_incremental"), fact.table.current_path())
        rows += [(target, m.name, schemas[m.name]) for m in MODELS]
    return spark.createDataFrame(rows, "target string, model string, schema_name string")


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Point catalog table `name` at a committed version folder.

    The switch is one catalog operation, so readers see either the old or
    the new version.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


