"""Landing-area jobs against plain-Python equivalents (csv, hashlib)."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from brute_ingest import TYPES, latest_versions, parse, read_rows, registered, render, typed_file
from conftest import rows_of
from keelhouse.jobs import ingest

WHICH = ["sf001", "odd"]


def _clean_rows(tables_dir: str, file_name: str):
    cols = {
        "customers.csv": ["customer_id", "first_name", "last_name", "email", "country", "created_at"],
        "products.csv": ["product_id", "product_name", "category", "price"],
        "orders.csv": ["order_id", "customer_id", "order_date", "status"],
        "order_items.csv": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    }[file_name]
    rows = []
    for f, reg in registered(tables_dir):
        if reg["file_name"] == file_name:
            _, typed = typed_file(f["content"], file_name)
            rows += [dict(zip(cols, t)) for t in typed or []]
    return rows


@pytest.mark.parametrize("which", WHICH)
def test_detect_changes_and_row_changed(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    raw = read_rows(f"{tables_dir}/raw_customers.parquet")
    cols = ["customer_id", "first_name", "last_name", "email", "country", "created_at"]
    latest = latest_versions(raw, "customer_id", cols)
    want = Counter()
    for f, reg in registered(tables_dir):
        if reg["file_name"] != "customers.csv":
            continue
        records, typed = typed_file(f["content"], "customers.csv")
        for i, (text, vals) in enumerate(zip(records, typed or []), start=1):
            prev = latest.get(vals[0]) if vals[0] is not None else None
            if prev is None:
                want[(f["path"], i, vals[0], "new")] += 1
            elif any((text[j] or "") != render(prev[cols[j]]) for j in range(1, len(cols))):
                want[(f["path"], i, vals[0], "changed")] += 1
    assert rows_of(ingest.detect_changes(spark, tables_dir)) == want

    raw = read_rows(f"{tables_dir}/raw_products.parquet")
    pcols = ["product_id", "product_name", "category", "price"]
    latest = latest_versions(raw, "product_id", pcols)
    want = Counter()
    for f, reg in registered(tables_dir):
        if reg["file_name"] != "products.csv":
            continue
        for i, text in enumerate(parse(f["content"]), start=1):
            if len(text) != 4 or text[0] is None:
                continue
            try:
                key = int(text[0]) if TYPES["products.csv"][0] == "bigint" and text[0].lstrip("+-").isdigit() else None
            except ValueError:
                key = None
            if key is None or key not in latest:
                continue
            prev = latest[key]
            changed = any((text[j] or "") != render(prev[pcols[j]]) for j in range(1, 4))
            want[(f["path"], i, key, changed)] += 1
    assert rows_of(ingest.row_changed(spark, tables_dir)) == want
