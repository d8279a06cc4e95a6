"""Runnable jobs: one function per named query, taking (spark, tables_dir).

`tables_dir` is a folder holding the stored tables as `<name>.parquet`
(see `keelhouse.sources.tables`).  Each job returns a DataFrame; jobs
that must store tables (loads, marts, merges) write them into a fresh
workspace under the session's shared scratch folder and never modify the
input folder.
"""
