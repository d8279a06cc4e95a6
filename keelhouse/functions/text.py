"""Text cleaning and text rendering of typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only.

    Tabs, no-break spaces and inner spaces stay, so cleaning is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Spark's trim strips only U+0020 (unlike some engines' whitespace trim).
    return F.trim(c)


def render_text(col: Column | str, data_type: DataType) -> Column:
    """Render a stored typed value as the text a feed file would carry.

    Dates become ISO `yyyy-MM-dd`, decimals keep their scale (25.90 stays
    `25.90`), integers are plain digits.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, StringType):
        return c
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    # Decimals render with their declared scale, integers as plain digits.
    return c.cast("string")


def text_differs(incoming: Column, stored_text: Column) -> Column:
    """True when two texts differ, treating NULL and '' as equal.

    Never NULL itself, so it can be OR-ed across columns.
    """
    return F.coalesce(incoming, F.lit("")) != F.coalesce(stored_text, F.lit(""))


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal (no time zone), exact to the microsecond.

    Goes through ISO text so that the Python process's local time zone
    never shifts the value.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
