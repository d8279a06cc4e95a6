"""Runs that share one warehouse take in only what is new."""

from __future__ import annotations

import datetime as dt

import pytest

from keelhouse.__main__ import main
from keelhouse.jobs import ingest
from keelhouse.sources.tables import read_table
from keelhouse.storage import new_workspace
from small_tables import clean_history, write_tables

CLOCK = dt.datetime(2025, 3, 1)
CUSTOMERS = b"customer_id,first_name,last_name,email,country,created_at\n"
ORDERS = b"order_id,customer_id,order_date,status\n"
ITEMS = b"order_item_id,order_id,product_id,quantity,unit_price\n"
# Made-up deliveries; the second order file is malformed.
FILES = [
    ("incoming/a/customers.csv", dt.datetime(2025, 1, 5, 3), CUSTOMERS + b"91,Ana,Lund,ana@post.example,Norway,2025-01-01\n"),
    ("incoming/a/orders.csv", dt.datetime(2025, 1, 5, 11, 59), ORDERS + b"901,91,2025-01-01,completed\n"),
    ("incoming/b/orders.csv", dt.datetime(2025, 1, 5, 12), ORDERS + b"902,91\n"),
    ("incoming/b/order_items.csv", dt.datetime(2025, 1, 5, 23), ITEMS + b"71,901,612,2,10.00\n"),
    ("incoming/c/order_items.csv", dt.datetime(2025, 1, 8), ITEMS + b"71,901,612,3,10.00\n72,901,630,1,5.00\n"),
    ("incoming/c/notes.txt", dt.datetime(2025, 1, 9), b"not a feed"),
]


def _tables(spark, files=FILES):
    return write_tables(spark, clean_history(), landing=[(p, t, bytearray(b)) for p, t, b in files])


@pytest.mark.parametrize("broken", [False, True])
def test_command_fails_with_a_stage(spark, broken, capsys):
    tables, folder = _tables(spark, FILES if broken else FILES[:2]), new_workspace(spark, "t-command")
    assert main(["run", "--tables", tables, "--warehouse", folder]) == int(broken)
    assert ("FAILED" in capsys.readouterr().out) == broken
    assert main(["ingest", "--tables", tables, "--warehouse", folder]) == int(broken)
    assert read_table(spark, tables, "landing_files").count() == (len(FILES) if broken else 2)
