"""The retail star schema: staging, current versions, dimensions and facts.

Layers, all lazy DataFrames until a job stores a mart:

    raw_customers   -> stg_customers   -> int_customers_deduped   -> dim_customers
    raw_products    -> stg_products    -> int_products_deduped    -> dim_products
    raw_orders      -> stg_orders      -> int_orders_deduped      -> dim_date, facts
    raw_order_items -> stg_order_items -> int_order_items_deduped -> facts

Staging cleans text and keeps every version; the intermediate layer keeps
the newest cleaned version per business key (NULL keys form one group);
marts drop lineage.  Nothing is ever joined to the dimensions, so unknown
customers and products stay visible to the relationship checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelhouse.functions.calendar import date_attributes
from keelhouse.functions.ordering import INGESTED_AT, LINEAGE, SOURCE_FILE, version_order
from keelhouse.functions.text import trim_spaces
from keelhouse.operators.latest import latest_per_key
from keelhouse.sources.schemas import SALES_AMOUNT

# Business key of each entity.
CUSTOMER_KEY = "customer_id"
PRODUCT_KEY = "product_id"
ORDER_KEY = "order_id"
ORDER_ITEM_KEY = "order_item_id"

FACT_COLUMNS = [
    "order_item_id",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "status",
    "quantity",
    "unit_price",
    "sales_amount",
]


# --- staging: clean text, keep every version -------------------------------

# How staging cleans each column of its RAW table, in output order:
# "keep" passes the value through, "trim" strips outer U+0020 spaces,
# "lower_trim" trims then lower-cases.  Lineage columns follow unchanged.
STAGING = {
    "stg_customers": (
        "raw_customers",
        [
            ("customer_id", "keep"),
            ("first_name", "trim"),
            ("last_name", "trim"),
            ("email", "lower_trim"),
            ("country", "trim"),
            ("created_at", "keep"),
        ],
    ),
    "stg_products": (
        "raw_products",
        [("product_id", "keep"), ("product_name", "trim"), ("category", "trim"), ("price", "keep")],
    ),
    "stg_orders": (
        "raw_orders",
        [("order_id", "keep"), ("customer_id", "keep"), ("order_date", "keep"), ("status", "lower_trim")],
    ),
    "stg_order_items": (
        "raw_order_items",
        [
            ("order_item_id", "keep"),
            ("order_id", "keep"),
            ("product_id", "keep"),
            ("quantity", "keep"),
            ("unit_price", "keep"),
        ],
    ),
}

# Current-version model, the staging model it reads and its business key.
INTERMEDIATE = {
    "int_customers_deduped": ("stg_customers", "customer_id"),
    "int_products_deduped": ("stg_products", "product_id"),
    "int_orders_deduped": ("stg_orders", "order_id"),
    "int_order_items_deduped": ("stg_order_items", "order_item_id"),
}


def _clean(name: str, how: str):
    if how == "keep":
        return F.col(name)
    if how == "trim":
        return trim_spaces(name).alias(name)
    if how == "lower_trim":
        return F.lower(trim_spaces(name)).alias(name)
    raise ValueError(how)


def staging(model: str, raw: DataFrame) -> DataFrame:
    """The staging model `model` over its RAW table."""
    _, columns = STAGING[model]
    return raw.select(*[_clean(c, how) for c, how in columns], *LINEAGE)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Trim names and country; trim and lower-case email."""
    return staging("stg_customers", raw_customers)


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Trim product name and category; case stays."""
    return staging("stg_products", raw_products)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Trim and lower-case the status; misspellings stay as they are."""
    return staging("stg_orders", raw_orders)


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Order items need no cleaning; the layer passes all columns through."""
    return staging("stg_order_items", raw_order_items)


# --- intermediate: newest cleaned version per key --------------------------


def int_customers_deduped(stg: DataFrame) -> DataFrame:
    return latest_per_key(stg, CUSTOMER_KEY)


def int_products_deduped(stg: DataFrame) -> DataFrame:
    return latest_per_key(stg, PRODUCT_KEY)


def int_orders_deduped(stg: DataFrame) -> DataFrame:
    return latest_per_key(stg, ORDER_KEY)


def int_order_items_deduped(stg: DataFrame) -> DataFrame:
    return latest_per_key(stg, ORDER_ITEM_KEY)


def current_customers(raw_customers: DataFrame) -> DataFrame:
    return int_customers_deduped(stg_customers(raw_customers))


def current_products(raw_products: DataFrame) -> DataFrame:
    return int_products_deduped(stg_products(raw_products))


def current_orders(raw_orders: DataFrame) -> DataFrame:
    return int_orders_deduped(stg_orders(raw_orders))


def current_order_items(raw_order_items: DataFrame) -> DataFrame:
    return int_order_items_deduped(stg_order_items(raw_order_items))


def _sold(stg: DataFrame, key: str) -> DataFrame:
    """Newest version per key without its source file.  The file is the last
    thing versions are compared by, so those that differ in it alone give the
    same sale, and it need not be sorted and shuffled with every row."""
    rows = stg.drop(SOURCE_FILE)
    order = version_order([c for c in rows.columns if c != key])
    return latest_per_key(rows, key, [c for c in order if c != SOURCE_FILE])


def sold_items(raw_order_items: DataFrame) -> DataFrame:
    """Current order items as the sales facts need them."""
    return _sold(stg_order_items(raw_order_items), ORDER_ITEM_KEY)


def sold_orders(raw_orders: DataFrame) -> DataFrame:
    """Current orders as the sales facts need them."""
    return _sold(stg_orders(raw_orders), ORDER_KEY)


# --- marts ------------------------------------------------------------------


def drop_lineage(df: DataFrame) -> DataFrame:
    return df.drop(*LINEAGE)


def dim_customers(int_customers: DataFrame) -> DataFrame:
    """Every current customer, ordered or not, without lineage."""
    return drop_lineage(int_customers)


def dim_products(int_products: DataFrame) -> DataFrame:
    """Every current product without lineage; odd prices stay."""
    return drop_lineage(int_products)


def distinct_dates(int_orders: DataFrame) -> DataFrame:
    """Distinct order dates of current orders (NULL counted once)."""
    return int_orders.select(F.col("order_date").alias("date_day")).distinct()


def dim_date(int_orders: DataFrame) -> DataFrame:
    """One row per observed order date with its calendar attributes.

    Only observed dates appear, so gaps stay; a NULL date gives one row
    whose attributes are all NULL.
    """
    days = distinct_dates(int_orders)
    attrs = date_attributes(F.col("date_day"))
    return days.select("date_day", *[c.alias(n) for n, c in attrs.items()])


def _joined_items(int_items: DataFrame, int_orders: DataFrame) -> DataFrame:
    items = int_items.alias("i")
    orders = int_orders.alias("o")
    # Inner equi-join: NULL order ids never match and items whose order is
    # unknown are dropped.  The order side is unique per order_id.
    return items.join(orders, F.col("i.order_id") == F.col("o.order_id"), "inner")


def _fact_columns(joined: DataFrame) -> list:
    return [
        F.col("i.order_item_id").alias("order_item_id"),
        F.col("i.order_id").alias("order_id"),
        F.col("o.customer_id").alias("customer_id"),
        F.col("i.product_id").alias("product_id"),
        F.col("o.order_date").alias("order_date"),
        F.col("o.status").alias("status"),
        F.col("i.quantity").alias("quantity"),
        F.col("i.unit_price").alias("unit_price"),
        (F.col("i.quantity") * F.col("i.unit_price")).cast(SALES_AMOUNT).alias("sales_amount"),
    ]


def fact_sales(int_items: DataFrame, int_orders: DataFrame) -> DataFrame:
    """Current items joined to their current orders, with the line amount.

    Status, date and customer come from the order; quantity and price from
    the item.  `sales_amount` is the exact decimal product (NULL when
    either side is NULL).
    """
    joined = _joined_items(int_items, int_orders)
    return joined.select(*_fact_columns(joined))


def fact_sales_stamped(int_items: DataFrame, int_orders: DataFrame) -> DataFrame:
    """`fact_sales` plus its change stamp: the later of the item's and the
    order's current ingestion times, so an order change reaches its items."""
    joined = _joined_items(int_items, int_orders)
    stamp = F.greatest(F.col(f"i.{INGESTED_AT}"), F.col(f"o.{INGESTED_AT}")).alias(INGESTED_AT)
    return joined.select(*_fact_columns(joined), stamp)
