"""Appending order files one after another: only new and changed records stay."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from keelhouse.jobs import ingest
from small_tables import clean_history, write_tables


def test_each_file_sees_the_ones_before(spark):
    head = b"order_id,customer_id,order_date,status\n"
    # Made-up deliveries; the third file is malformed.
    bodies = {
        "a/orders.csv": b"815,7,2024-08-14,cancelled\n815,7,2024-08-14,returned\n900,44,2024-09-01,pending\n",
        "b/orders.csv": b"900,44,2024-09-01,pending\n815,7,2024-08-14,cancelled\n",
        "c/orders.csv": b"901,44\n",
        "d/orders.csv": b"900,44,2024-09-01,completed\n",
    }
    landed = [(p, dt.datetime(2025, 1, 1), bytearray(head + b)) for p, b in bodies.items()]
    appended = ingest.raw_append(spark, write_tables(spark, clean_history(), landing=landed))
    august, september = dt.date(2024, 8, 14), dt.date(2024, 9, 1)
    assert set(rows_of(appended)) == {
        ("a/orders.csv", 815, 7, august, "returned"),
        ("a/orders.csv", 900, 44, september, "pending"),
        ("b/orders.csv", 815, 7, august, "cancelled"),
        ("d/orders.csv", 900, 44, september, "completed"),
    }
