"""The landing area: feed files waiting to be loaded.

The landing area is a DataFrame with one row per file: `path`,
`modified_at` and `content` (the file's bytes).  `read_landing_dir`
builds it from a folder with Spark's `binaryFile` source; a stored table
of the same shape works the same way.

Files are routed to feeds by their exact file name, fingerprinted with
SHA-256 and split into records following RFC 4180 (comma separator,
double-quote quoting, `""` for a quote inside a quoted field, LF or CRLF
record ends), all with built-in Spark expressions.  Records keep their
actual field count so short and long rows stay visible; typing against a
feed's columns happens in `typed_records`.  A file is decoded and split
by one task (it is one row), after which its records are spread across
the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelhouse.functions.parsing import field_ok, parse_field

# One record: quoted chunks (which may hold commas, quotes written as ""
# and line breaks) or runs of other characters, up to a line end.  A carriage
# return without a line feed is an ordinary character.
RECORD_PATTERN = r'((?:"(?:[^"]++|"")*+"|[^"\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)'
# One field after its leading comma: a quoted field or a run up to a comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def read_landing_dir(spark: SparkSession, folder: str) -> DataFrame:
    """The files under `folder` (recursively) as a landing-area DataFrame."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")
    )


def file_name_of(path: Column) -> Column:
    """Last segment of a path, after the final '/'."""
    return F.substring_index(path, "/", -1)


def directory_of(path: Column) -> Column:
    """Everything before the final '/' of a path."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def registered_files(landing: DataFrame, registry: DataFrame) -> DataFrame:
    """Landing files whose name equals a registered feed file name exactly.

    Case and extension count; other files are ignored, as are registered
    names without a file.  The registry holds one row per feed, so it is
    broadcast.  Adds file_name, target_table, key_column, columns and
    load_order.
    """
    reg = registry.select("file_name", "target_table", "key_column", "columns", "load_order")
    return landing.withColumn("file_name", file_name_of(F.col("path"))).join(
        F.broadcast(reg), "file_name", "inner"
    )


def with_fingerprint(files: DataFrame) -> DataFrame:
    """Adds `file_hash`: lower-case hex SHA-256 of the exact file bytes."""
    return files.withColumn("file_hash", F.sha2(F.col("content"), 256))


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def split_records(files: DataFrame) -> DataFrame:
    """One row per data record of every file: path, row_number, fields.

    The first non-empty record (the header) is dropped whatever its
    names; blank lines are skipped.  `row_number` counts data records from
    1.  Fields are unchanged text; an empty or `""` field is NULL.  A file
    with an unterminated quote or invalid UTF-8 is flagged `malformed` on all
    its rows (one row without values if it has no data records), and so is a
    record with text after a closing quote.  Zero-byte and header-only files
    give no rows.  Files are spread over the session's cores before they are
    split, however small they are.
    """
    files = files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")
    raw = F.col("content").cast("string")
    text = F.make_valid_utf8(raw)
    valid = F.is_valid_utf8(raw)
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), lambda r: r != "")
    # Per-file values are computed before the explode so that they are
    # evaluated once per file, not once per record.
    malformed = ~valid | ((F.length(text) - F.length(F.regexp_replace(text, '"', ""))) % 2 == 1)
    per_file = files.select("path", malformed.alias("malformed"), records.alias("records")).withColumn(
        "records", F.when(F.col("malformed") & (F.size("records") < 2), F.array(F.lit(""), F.lit(""))).otherwise(F.col("records"))
    )
    exploded = per_file.select(
        "path", "malformed", F.posexplode("records").alias("row_number", "record")
    ).where(F.col("row_number") > 0)
    # A leading comma makes every field match start with a comma, so an
    # empty first field is never a zero-length match.
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(FIELD_PATTERN), 1)
    return exploded.select("path", "row_number", "record", "malformed", raw_fields.alias("raw")).select(
        "path",
        F.col("row_number").cast("bigint").alias("row_number"),
        F.transform("raw", _unquote).alias("fields"),
        # What the fields leave out of a record would otherwise be lost.
        (F.col("malformed") | (F.array_join("raw", ",") != F.col("record"))).alias("malformed"),
    )


def typed_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Bind fields by position to `schema` and convert them strictly.

    Adds the typed columns plus `record_ok`: false when the record's field
    count differs from the schema's, its file is malformed, or a non-NULL
    field fails to convert.  `fields` is kept for text comparisons.
    """
    n = len(schema.fields)
    typed = []
    oks = [F.size("fields") == n, ~F.col("malformed")]
    for i, f in enumerate(schema.fields):
        text = F.col("fields")[i]
        value = parse_field(F.when(F.size("fields") > i, text), f.dataType)
        typed.append(value.alias(f.name))
        oks.append(field_ok(F.when(F.size("fields") > i, text), value))
    ok = oks[0]
    for c in oks[1:]:
        ok = ok & c
    return records.select("*", *typed, ok.alias("record_ok"))


def file_summary(typed: DataFrame, schema: StructType) -> DataFrame:
    """Per path: number of data records and the first problem as text
    (NULL when every record converts)."""
    n = len(schema.fields)
    problem = F.when(
        F.col("malformed"), F.format_string("row %d: broken quoting or invalid UTF-8", F.col("row_number"))
    ).when(
        F.size("fields") != n,
        F.format_string("row %d: expected %d fields, found %d", F.col("row_number"), F.lit(n), F.size("fields")),
    ).otherwise(F.format_string("row %d: value does not convert to the column type", F.col("row_number")))
    first_bad = F.min(F.when(~F.col("record_ok"), F.struct(F.col("row_number").alias("r"), problem.alias("p"))))
    return typed.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        first_bad.getField("p").alias("error_message"),
    )
