"""Shared plumbing of the corpus operators: row keys and Arrow text passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """64-bit key of a document row; rows that agree on id and text share it."""
    return F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("null")), F.coalesce(F.col(text), F.lit("")))


def map_text(df: DataFrame, added: str, make: Callable[[list[bytes | None]], list], text: str = "text") -> DataFrame:
    """Replace the text column by columns computed from it in Arrow batches.

    `make` gets the UTF-8 texts of a batch (None for null) and returns one
    list or Arrow array per field of the schema string `added`.
    """
    others = [c for c in df.columns if c != text]
    schema = StructType([df.schema[c] for c in others] + StructType.fromDDL(added).fields)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)
        for part in parts:
            made = make(part.column(len(others)).to_pylist())
            columns = [part.column(i) for i in range(len(others))]
            for values, field in zip(made, list(types)[len(others) :], strict=True):
                columns.append(values if isinstance(values, pa.Array) else pa.array(values, type=field.type))
            yield pa.RecordBatch.from_arrays(columns, names=types.names)

    return df.select(*others, F.col(text).cast("binary").alias(text)).mapInArrow(batches, schema)


def list_array(parts: list) -> pa.Array:
    """An Arrow array of lists from numpy arrays of 64-bit values."""
    import numpy as np

    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
