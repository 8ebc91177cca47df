"""Jobs: one function per query, taking ``(spark, raw_dir)`` and returning a DataFrame.

Beside many jobs sits a DuckDB statement (``*_SQL``) stating independently what the job
returns over the same raw tables registered as views; the test suite compares the two.
"""
