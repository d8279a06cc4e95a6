"""keelhouse: an incremental retail warehouse built on PySpark.

Recurring CSV feeds land as files; keelhouse skips files it has already
loaded, appends only new and changed rows to append-only RAW history
tables, derives the current version of every business key, builds the
customer, product and date dimensions plus full and incrementally merged
sales facts, and runs declarative data-quality checks.  Every step is a
DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
