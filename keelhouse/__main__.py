"""Command line: load, build and check a lasting warehouse.

    spark-submit keelhouse/__main__.py run --tables /data/tables --warehouse /data/warehouse

The command ends with status 1 when a stage fails, so that a scheduler can stop.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from keelhouse.config import build_session
from keelhouse.jobs import ingest, warehouse
from keelhouse.operators.lineage import pipeline_run_id


def run(spark: SparkSession, command: str, tables: str, folder: str, clock: dt.datetime) -> bool:
    """Run one command, print its report, and tell whether all went well."""
    if command == "ingest":
        report, bad = ingest.ingest_run(spark, tables, pipeline_run_id(clock), clock, folder), "status in ('FAILED', 'NOT_RUN')"
    elif command == "build":
        report, bad = warehouse.build_warehouse(spark, tables, folder), "false"
    elif command == "check":
        report, bad = warehouse.check_stored_marts(spark, tables, folder), "failures > 0"
    else:
        report, bad = warehouse.end_to_end_run(spark, tables, folder, pipeline_run_id(clock), clock), "status <> 'SUCCESS'"
    report = report.persist()
    report.show(1000, truncate=False)
    return report.where(bad).isEmpty()


def main(arguments: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keelhouse", description="Load, build and check a lasting warehouse.")
    parser.add_argument("command", choices=["ingest", "build", "check", "run"], help="one stage, or `run` for all three")
    parser.add_argument("--tables", required=True, help="folder with landing_files, feed_registry and the given history")
    parser.add_argument("--warehouse", required=True, help="folder that keeps appended history, log and marts")
    options = parser.parse_args(arguments)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return 0 if run(build_session(), options.command, options.tables, options.warehouse, now) else 1


def command() -> None:
    sys.exit(main())


if __name__ == "__main__":
    command()
