"""Predefined queries: each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the tables as `<name>.parquet`. Queries that write output use a new scratch
folder and return the data read back from it. Where a query has a plain SQL equivalent, it is
defined alongside as a `*_SQL` constant in DuckDB's dialect, and the tests compare the two results.
"""
