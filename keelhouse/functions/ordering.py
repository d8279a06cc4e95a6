"""Total orderings of row versions.

A business key's versions are ranked newest first: greatest ingestion
time, then greatest run id, then the remaining columns in a fixed order,
each descending with NULL ranking below every value.  Strings compare by
code point (Spark compares UTF-8 bytes, which orders the same way).
Ordering on every column makes the choice independent of partitioning;
only exact repeats tie, and they are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INGESTED_AT = "_ingestion_timestamp"
RUN_ID = "_pipeline_run_id"
SOURCE_FILE = "_source_file"
LINEAGE = (SOURCE_FILE, INGESTED_AT, RUN_ID)


def version_order(columns: Sequence[str]) -> list[str]:
    """Column names in tie-break order: time, run id, `columns`, then file."""
    rest = [c for c in columns if c not in LINEAGE]
    return [INGESTED_AT, RUN_ID, *rest, SOURCE_FILE]


def newest_first(order: Sequence[str]) -> list[Column]:
    """Sort expressions that put the newest version first."""
    return [F.col(c).desc_nulls_last() for c in order]


def oldest_first(order: Sequence[str]) -> list[Column]:
    """Sort expressions that put the oldest version first."""
    return [F.col(c).asc_nulls_first() for c in order]
