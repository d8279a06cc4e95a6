"""WARC archives with an index, read back by byte ranges.

Writing makes one compressed record per page and, with it, one index row:
archive, offset, length, URL and digest.  Reading starts from the index: the
selected rows are sorted by place, neighbouring ranges are fetched together,
and nothing else of an archive is read.  A page whose payload another page
has already stored becomes a `revisit` record that refers to it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelhouse.storage import stored

LEAST_SHARED = 100  # bytes; smaller payloads are always stored
ARCHIVE_BYTES = 1 << 30
TASK_BYTES = 128 << 20  # archived bytes that one task reads, at most about
GAP_BYTES, READ_BYTES = 64 << 10, 16 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "page_id bigint, url string, payload_digest string, record_type string, archive string, offset bigint, length bigint"


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The Arrow file system of a Hadoop-style URI, and the path in it."""
    if uri.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), uri
    return pyarrow.fs.FileSystem.from_uri(arrow_uri(uri))


def arrow_uri(uri: str) -> str:
    """A Hadoop-style URI as Arrow spells it."""
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", uri))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; without a payload of its own if it refers to another page."""
    revisit = refers_to is not None
    block = _HTTP if revisit else _HTTP + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", "", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({"WARC-Refers-To": name(refers_to), "WARC-Profile": _PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write every page (page_id, url, html) and return the stored index.

    Of pages with equal payloads of at least LEAST_SHARED bytes, those with
    the smallest page_id are responses, the others revisits.  A page without
    an id is always a response.  A null html is an empty payload.  A task
    writes its own archives; if it is run again, the index names only those
    of the run that succeeded.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    stores = (
        known.where((F.length("payload") >= LEAST_SHARED) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where("first_id < last_id")
    )
    refers_to = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))
    records = known.join(stores, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)
        out, name, at = None, "", 0
        for part in parts:
            rows = []
            for page_id, url, payload, digest, first in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                data = gzip.compress(record(page_id, url, payload, digest, first, date), compresslevel=1, mtime=0)
                out.write(data)
                rows.append((page_id, url, digest, "response" if first is None else "revisit", name, at, len(data)))
                at += len(data)
            if rows:
                kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
                names = [c.split()[0] for c in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
        if out is not None:
            out.close()

    return stored(records.mapInArrow(write, INDEX), "warc_index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that the rows of `index` name.

    Returns page_id, record_type, refers_to, payload_digest and payload, all
    taken from the archives.  A revisit has no payload of its own: null.
    Fails if a payload does not have the digest its record states.
    """
    columns = "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload binary"
    number = lambda name: int(name[10:-1]) if name and name[10:-1] else None

    def batches(rows: list[dict]) -> Iterator[list[dict]]:
        """Neighbours in one archive whose ranges are read together."""
        group: list[dict] = []
        for row in rows:
            if group:
                last = group[-1]["offset"] + group[-1]["length"]
                near = row["archive"] == group[0]["archive"] and row["offset"] - last <= GAP_BYTES
                if not near or row["offset"] + row["length"] - group[0]["offset"] > READ_BYTES:
                    yield group
                    group = []
            group.append(row)
        if group:
            yield group

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        opened, name = None, None
        for part in parts:
            for group in batches(part.to_pylist()):
                if group[0]["archive"] != name:
                    name = group[0]["archive"]
                    opened = files.open_input_file(f"{base}/{name}")
                start = group[0]["offset"]
                data = opened.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
                found = []
                for row in group:
                    at = row["offset"] - start
                    headers, payload = parse_record(zlib.decompress(data[at : at + row["length"]], wbits=31))
                    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name} at {row['offset']}: the payload does not have its digest")
                    found.append((number(headers["WARC-Record-ID"]), kind, number(headers.get("WARC-Refers-To")), digest, payload if kind == "response" else None))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary())
                names = [c.split()[0] for c in columns.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)], names=names)

    # Spark knows the size of the index only, so the number of tasks follows from that of the records.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    ordered = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, columns)

