"""The incrementally maintained sales fact.

`fact_sales_incremental` holds `fact_sales` rows stamped with the later of
the item's and the order's current ingestion times.  The first run stores
every row; later runs merge only rows stamped strictly after the target's
high-water mark, replacing rows with the same `order_item_id` and never
deleting.  Rows of items that later moved to an unknown order stay, stale.

Incremental runs over a long history prune before ranking: an item can only
be stamped after the mark if one of its RAW versions or a RAW version of an
order that one of its versions points at was loaded after the mark.  Only those
items' versions are ranked and joined, instead of the whole history.  Finding
them takes several joins with the history, so it pays only if few rows are new.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelhouse.functions.text import ntz_literal

from keelhouse.functions.ordering import INGESTED_AT
from keelhouse.operators.merge import high_water_filter, high_water_mark, merge_upsert, semi_join_keys
from keelhouse.plans import retail
from keelhouse.sources.schemas import FACT_SALES_STAMPED
from keelhouse.storage import BucketedTable, VersionedTable


# A history is pruned before it is ranked if it has at least so many rows and
# at most this share of them is new.
PRUNED_ROWS, PRUNED_SHARE = 5_000_000, 0.1


def stamped_fact_source(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Every `fact_sales` row over the given RAW rows, with its change stamp."""
    return retail.fact_sales_stamped(retail.sold_items(raw_items), retail.sold_orders(raw_orders))


def changed_fact_rows(
    raw_items: DataFrame, raw_orders: DataFrame, mark: dt.datetime | None
) -> DataFrame:
    """Stamped fact rows with a stamp strictly after `mark` (all when None).

    Equal to `high_water_filter(stamped_fact_source(...), mark)`; of a long
    history with few new rows, only the items that can have changed are ranked.
    """
    if mark is not None:
        loads = raw_items.select(INGESTED_AT).unionByName(raw_orders.select(INGESTED_AT))
        n = loads.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col(INGESTED_AT) > ntz_literal(mark)).alias("new")).first()
        if n["all"] >= PRUNED_ROWS and n["new"] <= PRUNED_SHARE * n["all"]:
            return pruned_fact_rows(raw_items, raw_orders, mark)
    return high_water_filter(stamped_fact_source(raw_items, raw_orders), mark)


def pruned_fact_rows(raw_items: DataFrame, raw_orders: DataFrame, mark: dt.datetime) -> DataFrame:
    """`changed_fact_rows` from the versions of items that can have changed."""
    after = F.col(INGESTED_AT) > ntz_literal(mark)
    key = retail.ORDER_ITEM_KEY
    changed_orders = raw_orders.where(after).select("order_id").where(F.col("order_id").isNotNull()).distinct()
    items_of_changed_orders = semi_join_keys(raw_items, changed_orders, "order_id").select(key)
    changed_items = raw_items.where(after).select(key)
    affected = items_of_changed_orders.unionByName(changed_items).distinct()
    # NULL item keys form one group: a NULL in `affected` selects all of it.
    items = semi_join_keys(raw_items, affected, key, null_matches=True)
    current_items = retail.sold_items(items)
    order_ids = current_items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    orders = semi_join_keys(raw_orders, order_ids, "order_id")
    source = retail.fact_sales_stamped(current_items, retail.sold_orders(orders))
    return high_water_filter(source, mark)


def date_bucket(column: str, period: str) -> Column:
    """Number of a row's month (202406) or day (20240630); 0 without a date."""
    if period not in ("month", "day"):
        raise ValueError(f"period must be 'month' or 'day', not {period!r}")
    date = F.col(column)
    month = F.year(date) * 100 + F.month(date)
    return F.coalesce(month if period == "month" else month * 100 + F.dayofmonth(date), F.lit(0))


def incremental_table(spark: SparkSession, path: str, period: str = "month") -> BucketedTable:
    """Storage of an incremental fact at `path`, split by order date.

    New and changed sales mostly have recent dates, so a merge rewrites few
    periods however long the history is.  Take "day" once a month of sales is
    too much to rewrite in each run.
    """
    return BucketedTable(spark, path, date_bucket("order_date", period), FACT_SALES_STAMPED)


@dataclass
class MergeStats:
    merged_rows: int
    inserted_rows: int
    updated_rows: int
    target_rows: int


def _merge_facts(found: str) -> list[Column]:
    """Rows of a delta, how many have `found` a row to replace, and the newest stamp."""
    return [F.count(F.lit(1)).alias("merged"), F.count(found).alias("updated"), F.max(INGESTED_AT).alias("newest")]


class IncrementalFact:
    """The stored incremental fact: built in full once, merged afterwards.

    Row counts and the high-water mark are observed while each version is
    written, so a run costs one write job and no extra scans.
    """

    def __init__(self, table: VersionedTable | BucketedTable) -> None:
        self.table = table
        self._mark: dt.datetime | None = None
        self._rows: int | None = None

    def read(self) -> DataFrame:
        return self.table.read()

    def _load_state(self) -> None:
        if self._rows is None and self.table.exists():
            row = self.table.read().agg(F.count(F.lit(1)).alias("n"), F.max(INGESTED_AT).alias("m")).first()
            self._rows, self._mark = int(row["n"]), row["m"]

    def is_empty(self) -> bool:
        self._load_state()
        return not self._rows

    def mark(self) -> dt.datetime | None:
        self._load_state()
        return self._mark

    def full_refresh(self, raw_items: DataFrame, raw_orders: DataFrame) -> MergeStats:
        """Discard the target and store every stamped fact row."""
        rows = stamped_fact_source(raw_items, raw_orders).select(*FACT_SALES_STAMPED.fieldNames())
        obs = Observation()
        self.table.replace(rows.observe(obs, F.count(F.lit(1)).alias("n"), F.max(INGESTED_AT).alias("m")))
        self._rows, self._mark = int(obs.get["n"]), obs.get["m"]
        return MergeStats(self._rows, self._rows, 0, self._rows)

    def run(self, raw_items: DataFrame, raw_orders: DataFrame) -> MergeStats:
        """One scheduled run: full build when the target is missing or empty,
        else merge rows stamped after the target's high-water mark."""
        if self.is_empty():
            return self.full_refresh(raw_items, raw_orders)
        mark = self.mark()
        key = retail.ORDER_ITEM_KEY
        delta = changed_fact_rows(raw_items, raw_orders, mark).select(*FACT_SALES_STAMPED.fieldNames())
        if isinstance(self.table, BucketedTable):
            merged, updated, newest = self._merge_periods(self.table, delta)
            if not merged:
                return MergeStats(0, 0, 0, self._rows or 0)
        else:
            obs = Observation()
            target = self.table.read()
            hits = target.select(key).where(F.col(key).isNotNull()).withColumn("_hit", F.lit(True))
            flagged = delta.join(hits, key, "left").observe(obs, *_merge_facts("_hit"))
            self.table.replace(merge_upsert(target, flagged.drop("_hit"), key))
            merged, updated, newest = (obs.get[name] for name in ("merged", "updated", "newest"))
        inserted = merged - updated
        self._rows = (self._rows or 0) + inserted
        if newest is not None and (self._mark is None or newest > self._mark):
            self._mark = newest
        return MergeStats(merged, inserted, updated, self._rows)

    def _merge_periods(self, table: BucketedTable, delta: DataFrame) -> tuple[int, int, dt.datetime | None]:
        """Merge `delta` into the periods that its items are in, or were in
        before; return its rows, how many replaced one, and its newest stamp.

        One join with the keys of the target finds the earlier period of every
        item.  Its result is kept for the merge, which then looks only for the
        rows to replace; a lost block is recomputed from its unchanged inputs.
        """
        key = retail.ORDER_ITEM_KEY
        before = table.read().select(key, table.bucket.alias("_before"))
        placed = delta.join(before, key, "left").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            periods = [F.collect_set(p).alias(name) for name, p in (("now", table.bucket), ("before", F.col("_before")))]
            facts = placed.agg(*_merge_facts("_before"), *periods).first()
            touched = {*facts["now"], *facts["before"]}
            if touched:
                replaced = placed.where(F.col("_before").isNotNull()).select(key)
                kept = table.touched_rows(touched).join(replaced, key, "left_anti")
                table.rewrite(kept.unionByName(placed.drop("_before")).select(*delta.columns), touched)
        finally:
            placed.unpersist()
        return facts["merged"], facts["updated"], facts["newest"]

    def apply_delta(self, delta: DataFrame, first: bool = False) -> None:
        """Store a precomputed delta: the whole target on a first run, else a
        keyed upsert (NULL keys never match)."""
        rows = delta.select(*FACT_SALES_STAMPED.fieldNames())
        key = retail.ORDER_ITEM_KEY
        if first or not self.table.exists():
            self.table.replace(rows)
        elif isinstance(self.table, BucketedTable):
            self.table.upsert(rows, lambda old, d: merge_upsert(old, d, key), key)
        else:
            self.table.replace(merge_upsert(self.table.read(), rows, key))
        self._rows = None
