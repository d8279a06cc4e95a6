"""Declarative data-quality checks.

Every check returns its violations as a DataFrame (empty means pass);
`raise_on_failure` turns a result into an exception.  Suites evaluate many
checks of one table with as few passes as possible: all row-level rules of
a table are fused into a single aggregate, and key-based rules aggregate
per key before they shuffle, so a hot key (or the NULL key) costs one row
per map task rather than all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# --- single checks returning violating rows ---------------------------------


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is NULL (an empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str, count_nulls: bool = False) -> DataFrame:
    """Values of `column` occurring more than once, with `occurrences`.

    NULLs are ignored unless `count_nulls`, in which case all NULLs count
    as one repeated value.
    """
    src = df if count_nulls else df.where(F.col(column).isNotNull())
    return (
        src.groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values_violations(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside `accepted` (exact match), with counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def positive_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is zero or negative; NULL passes."""
    return df.where(F.col(column) <= 0)


def missing_parent_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign-key values of `child` with no equal `pk` in `parent`,
    with the number of child rows carrying each (`child_rows`).

    The child is aggregated per key first, so the anti join sees one row
    per key on each side however skewed the child is.
    """
    per_key = (
        child.where(F.col(fk).isNotNull())
        .groupBy(F.col(fk).alias("_fk"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return per_key.join(parents, F.col("_fk") == F.col("_pk"), "left_anti").withColumnRenamed("_fk", fk)


def relationship_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL `fk` matches no `pk` of `parent`.

    The missing keys are found on per-key aggregates, then the child rows
    carrying them are selected with a semi join.  Adaptive execution splits
    a skewed child partition of that join, so a hot missing key does not
    land whole in one task.
    """
    missing = missing_parent_keys(child, fk, parent, pk).select(fk)
    return child.join(missing, fk, "left_semi")


def raise_on_failure(violations: DataFrame, name: str) -> None:
    """Raise `AssertionError` when `violations` has any row."""
    if not violations.isEmpty():
        raise AssertionError(f"data-quality check failed: {name}")


def raise_on_failed_checks(report: DataFrame) -> None:
    """Raise `AssertionError` naming every check of a suite report
    (model, column_name, check, failures) with failures above 0."""
    failed = report.where(F.col("failures") > 0).collect()
    if failed:
        names = ", ".join(f"{r.model}.{r.column_name or '-'}:{r.check}={r.failures}" for r in failed)
        raise AssertionError(f"{len(failed)} warehouse checks failed: {names}")


# --- declared suites ---------------------------------------------------------


@dataclass(frozen=True)
class Check:
    """One declared check of a model.

    kind is one of not_null, unique, accepted_values, relationships,
    positive_sales, sales_amount.  `params` holds the accepted values or
    the parent (model, key) of a relationship.
    """

    model: str
    column: str | None
    kind: str
    params: tuple = field(default=())


def row_rule(check: Check) -> Column:
    """Predicate that flags one violating row, for row-level kinds."""
    if check.kind == "not_null":
        return F.col(check.column).isNull()
    if check.kind == "positive_sales":
        return (F.col("quantity") <= 0) | (F.col("unit_price") < 0)
    if check.kind == "sales_amount":
        return F.col("sales_amount") != F.col("quantity") * F.col("unit_price")
    raise ValueError(check.kind)


ROW_LEVEL = {"not_null", "positive_sales", "sales_amount"}


def run_checks(checks: Sequence[Check], models: dict[str, DataFrame]) -> DataFrame:
    """Failure count of every check as rows (model, column_name, check, failures).

    Row-level rules of one model are fused into one aggregate; each key
    rule adds one per-key aggregate.  Only the small result is returned.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    for model, model_checks in by_model.items():
        df = models[model]
        row_checks = [c for c in model_checks if c.kind in ROW_LEVEL]
        if row_checks:
            counts = df.agg(
                *[
                    F.coalesce(F.count_if(F.coalesce(row_rule(c), F.lit(False))), F.lit(0)).alias(f"c{i}")
                    for i, c in enumerate(row_checks)
                ]
            )
            stacked = ", ".join(
                f"'{c.model}', {'NULL' if c.column is None else repr(c.column)}, '{c.kind}', c{i}"
                for i, c in enumerate(row_checks)
            )
            parts.append(
                counts.selectExpr(
                    f"stack({len(row_checks)}, {stacked}) AS (model, column_name, check, failures)"
                )
            )
        for c in model_checks:
            if c.kind in ROW_LEVEL:
                continue
            if c.kind == "unique":
                failures = unique_violations(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
            elif c.kind == "accepted_values":
                failures = accepted_values_violations(df, c.column, c.params).agg(
                    F.count(F.lit(1)).alias("failures")
                )
            elif c.kind == "relationships":
                parent_model, pk = c.params
                failures = missing_parent_keys(df, c.column, models[parent_model], pk).agg(
                    F.coalesce(F.sum("child_rows"), F.lit(0)).alias("failures")
                )
            else:
                raise ValueError(f"unknown check kind {c.kind}")
            parts.append(
                failures.select(
                    F.lit(c.model).alias("model"),
                    F.lit(c.column).cast("string").alias("column_name"),
                    F.lit(c.kind).alias("check"),
                    F.col("failures").cast("bigint").alias("failures"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "model", "column_name", "check", F.col("failures").cast("bigint").alias("failures")
    )
