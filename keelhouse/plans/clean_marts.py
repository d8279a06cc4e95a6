"""Publishing models without the rows that fail their checks.

Rows are judged parents first: a sale counts as orphaned when its order,
customer or product is missing or was itself set aside.  The rows set aside go
to a quarantine table per model, with the reasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelhouse.operators.quality import Check, raise_on_failed_checks, row_rule, run_checks
from keelhouse.plans.warehouse import WAREHOUSE_CHECKS, MartStore
from keelhouse.storage import stored

#: Published models, parents first, and the key that names their rows.
KEYS = {"int_orders_deduped": "order_id", "dim_customers": "customer_id", "dim_products": "product_id", "fact_sales": "order_item_id"}
PARENTS = {"order_id": "int_orders_deduped", "customer_id": "dim_customers", "product_id": "dim_products"}
CHECKS = [
    *[c for c in WAREHOUSE_CHECKS if c.model in KEYS and c.kind in ("not_null", "accepted_values", "positive_sales")],
    *[Check("fact_sales", key, "relationships", (parent, key)) for key, parent in PARENTS.items()],
]


def _fails(check: Check) -> Column:
    if check.kind == "accepted_values":
        return ~F.col(check.column).isin(list(check.params))
    if check.kind == "relationships":
        return F.col(check.column).isNotNull() & F.col(f"_has_{check.column}").isNull()
    return row_rule(check)


def publish_clean(models: dict[str, DataFrame], marts: MartStore) -> DataFrame:
    """Store each model's passing rows, and the others as `quarantine_<model>`.

    Returns model, row_key, column_name and check of every failure.  Raises if
    a published model still fails a check.
    """
    published: dict[str, DataFrame] = {}
    reasons = []
    for model, key in KEYS.items():
        rows = models[model]
        checks = [c for c in CHECKS if c.model == model]
        for c in checks:
            if c.kind == "relationships":
                parent, column = c.params
                known = published[parent].select(column).distinct().withColumn(f"_has_{column}", F.lit(True))
                rows = rows.join(known, column, "left")
        failures = [
            F.when(_fails(c), F.struct(F.lit(c.column).cast("string").alias("column_name"), F.lit(c.kind).alias("check")))
            for c in checks
        ]
        judged = stored(rows.select(*models[model].columns, F.array_compact(F.array(*failures)).alias("failures")), model)
        marts.table(model).replace(judged.where(F.size("failures") == 0).drop("failures"))
        quarantine = marts.table(f"quarantine_{model}")
        quarantine.replace(judged.where(F.size("failures") > 0))
        published[model] = marts.table(model).read()
        reasons.append(quarantine.read().select(F.lit(model).alias("model"), F.col(key).alias("row_key"), F.inline("failures")))
    raise_on_failed_checks(run_checks(CHECKS, published))
    return reduce(DataFrame.union, reasons)
