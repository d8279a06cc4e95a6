"""The ordered source rules applied to incoming feed rows.

Rules run in a fixed order and the first failing one decides the
verdict.  Each rule is one aggregate over its feed's rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Exact status values a source order may carry (case and spaces count).
ACCEPTED_STATUSES = ("completed", "cancelled", "pending")


@dataclass(frozen=True)
class SourceRule:
    position: int
    feed: str
    column: str
    rule: str  # not_null | unique | positive | accepted


SOURCE_RULES = [
    SourceRule(1, "customers", "customer_id", "not_null"),
    SourceRule(2, "customers", "customer_id", "unique"),
    SourceRule(3, "customers", "email", "not_null"),
    SourceRule(4, "products", "product_id", "not_null"),
    SourceRule(5, "products", "product_id", "unique"),
    SourceRule(6, "products", "price", "positive"),
    SourceRule(7, "orders", "order_id", "not_null"),
    SourceRule(8, "orders", "order_id", "unique"),
    SourceRule(9, "orders", "customer_id", "not_null"),
    SourceRule(10, "orders", "status", "accepted"),
    SourceRule(11, "order_items", "order_id", "not_null"),
    SourceRule(12, "order_items", "order_item_id", "unique"),
    SourceRule(13, "order_items", "product_id", "not_null"),
    SourceRule(14, "order_items", "quantity", "positive"),
    SourceRule(15, "order_items", "unit_price", "positive"),
]


def _violations(rule: SourceRule, rows: DataFrame) -> DataFrame:
    c = F.col(rule.column)
    if rule.rule == "not_null":
        return rows.agg(F.count_if(c.isNull()).alias("violations"))
    if rule.rule == "positive":
        return rows.agg(F.count_if(c <= 0).alias("violations"))
    if rule.rule == "unique":
        # Rows whose value repeats; all NULLs count as one value.
        return (
            rows.groupBy(c)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))
        )
    if rule.rule == "accepted":
        return (
            rows.where(c.isNotNull() & ~c.isin(list(ACCEPTED_STATUSES)))
            .agg(F.count_distinct(c).alias("violations"))
        )
    raise ValueError(rule.rule)


def evaluate_source_rules(rules: list[SourceRule], feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: position, feed, column_name, rule, violations,
    first_failure (true only for the lowest position with violations)."""
    parts = []
    for r in rules:
        v = _violations(r, feeds[r.feed])
        parts.append(
            v.select(
                F.lit(r.position).cast("int").alias("position"),
                F.lit(r.feed).alias("feed"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.rule).alias("rule"),
                F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # The result has one row per rule, so an unpartitioned window is cheap.
    first = F.min(F.when(F.col("violations") > 0, F.col("position"))).over(Window.partitionBy())
    return out.withColumn("first_failure", F.coalesce(F.col("position") == first, F.lit(False)))


def first_failing_rule(report: DataFrame) -> SourceRule | None:
    """The rule that fails the sources, or None when all pass."""
    row = report.where("first_failure").first()
    if row is None:
        return None
    return SourceRule(row.position, row.feed, row.column_name, row.rule)


def raise_first_failure(report: DataFrame) -> None:
    """Raise `AssertionError` for the first failing source rule, if any."""
    rule = first_failing_rule(report)
    if rule is not None:
        raise AssertionError(
            f"source rule {rule.position} failed: {rule.feed}.{rule.column} {rule.rule}"
        )
