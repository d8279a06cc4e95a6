"""Independent SQL statements of what some jobs return.

Each `sql/<job>.sql` file states, for DuckDB over the stored tables
registered as views under their table names, the rows the job of the same
name returns.  Tests run both and compare the rows; the Spark job, not
this SQL, is what runs in production.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str | None:
    """The SQL text for job `name`, or None when it has none."""
    f = resources.files("keelhouse.jobs").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def all_sql_statements() -> dict[str, str]:
    folder = resources.files("keelhouse.jobs").joinpath("sql")
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
