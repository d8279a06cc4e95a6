"""A plain-Python loader used as the brute-force expectation in tests.

It walks landing files one by one with the csv module and hashlib and
keeps the latest version of every key in a dict: slow, obvious, and
independent of the Spark implementation.
"""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import re
from decimal import Decimal

import pyarrow.parquet as pq

TYPES = {
    "customers.csv": ["bigint", "string", "string", "string", "string", "date"],
    "products.csv": ["bigint", "string", "string", "decimal"],
    "orders.csv": ["bigint", "bigint", "date", "string"],
    "order_items.csv": ["bigint", "bigint", "bigint", "bigint", "decimal"],
}


class CastError(Exception):
    pass


def cast(text, kind):
    if text is None or kind == "string":
        return text
    if kind == "bigint":
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            raise CastError(text)
        v = int(text)
        if not -(2**63) <= v < 2**63:
            raise CastError(text)
        return v
    if kind == "decimal":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})", text):
            raise CastError(text)
        v = Decimal(text).quantize(Decimal("0.01"))
        if abs(v) >= Decimal("100000000"):
            raise CastError(text)
        return v
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            raise CastError(text)
        try:
            return dt.date.fromisoformat(text)
        except ValueError as e:
            raise CastError(text) from e
    raise ValueError(kind)


def render(v):
    if v is None:
        return ""
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def parse(content: bytes):
    rows = list(csv.reader(io.StringIO(content.decode("utf-8"), newline="")))
    rows = [r for r in rows if r != []]
    return [[None if f == "" else f for f in r] for r in rows[1:]]


def order_key(row, cols):
    """Newest-first ordering key of a stored row (larger is newer)."""
    def part(v):
        return (v is not None, v if v is not None else 0)
    return tuple(part(row[c]) for c in cols)


def read_rows(path):
    return pq.read_table(path).to_pylist()


def latest_versions(rows, key, cols):
    best = {}
    for r in rows:
        k = r[key]
        if k is None:
            continue
        order = ["_ingestion_timestamp", "_pipeline_run_id", *cols[1:], "_source_file"]
        if k not in best or order_key(r, order) > order_key(best[k], order):
            best[k] = r
    return best


def simulate(tables_dir: str, stop_on_failure: bool = True, arrival_order: bool = False):
    """Expected (path -> (status, rows_loaded)) and appended rows per table."""
    registry = {r["file_name"]: r for r in read_rows(f"{tables_dir}/feed_registry.parquet")}
    log = read_rows(f"{tables_dir}/ingestion_file_log.parquet")
    success = {(r["file_hash"], r["target_table"]) for r in log if r["status"] == "SUCCESS"}
    files = [f for f in read_rows(f"{tables_dir}/landing_files.parquet") if f["path"].rsplit("/", 1)[-1] in registry]
    if arrival_order:
        files.sort(key=lambda f: (f["modified_at"], f["path"]))
    else:
        files.sort(key=lambda f: (f["path"].rsplit("/", 1)[0], registry[f["path"].rsplit("/", 1)[-1]]["load_order"], f["path"]))
    state = {}
    result = {}
    appended = {}
    stopped = False
    for tick, f in enumerate(files):
        name = f["path"].rsplit("/", 1)[-1]
        reg = registry[name]
        table = reg["target_table"]
        cols = list(reg["columns"])
        h = hashlib.sha256(f["content"]).hexdigest()
        if stopped:
            result[f["path"]] = ("NOT_RUN", None)
            continue
        if (h, table) in success:
            result[f["path"]] = ("SKIPPED", None)
            continue
        records = parse(f["content"])
        try:
            typed = []
            for r in records:
                if len(r) != len(cols):
                    raise CastError("count")
                typed.append([cast(t, k) for t, k in zip(r, TYPES[name])])
        except CastError:
            result[f["path"]] = ("FAILED", 0)
            stopped = stop_on_failure
            continue
        if table not in state:
            raw = read_rows(f"{tables_dir}/{table.lower()}.parquet")
            state[table] = {k: [v[c] for c in cols] for k, v in latest_versions(raw, cols[0], cols).items()}
        latest = state[table]
        out = []
        for text, vals in zip(records, typed):
            k = vals[0]
            prev = latest.get(k) if k is not None else None
            if prev is None or any((text[i] or "") != render(prev[i]) for i in range(1, len(cols))):
                out.append(vals)
        newest = {}
        for vals in out:
            k = vals[0]
            if k is None:
                continue
            ok = tuple((v is not None, v if v is not None else 0) for v in vals[1:])
            if k not in newest or ok > newest[k][0]:
                newest[k] = (ok, vals)
        for k, (_, vals) in newest.items():
            latest[k] = vals
        appended.setdefault(table, []).extend(tuple(v) for v in out)
        result[f["path"]] = ("SUCCESS", len(out))
        success.add((h, table))
    return result, appended


def registered(tables_dir: str):
    """Registered landing files with their registry rows."""
    registry = {r["file_name"]: r for r in read_rows(f"{tables_dir}/feed_registry.parquet")}
    out = []
    for f in read_rows(f"{tables_dir}/landing_files.parquet"):
        name = f["path"].rsplit("/", 1)[-1]
        if name in registry:
            out.append((f, registry[name]))
    return out


def typed_file(content: bytes, file_name: str):
    """(records, typed rows) of a file, or (records, None) when it fails."""
    records = parse(content)
    try:
        typed = []
        for r in records:
            if len(r) != len(TYPES[file_name]):
                raise CastError("count")
            typed.append([cast(t, k) for t, k in zip(r, TYPES[file_name])])
        return records, typed
    except CastError:
        return records, None
