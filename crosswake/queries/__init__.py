"""Named queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

A query that runs a job creates a temporary warehouse in the session's shared scratch folder and
returns the job's output. To persist the tables, call the job in `plans` or `streaming` directly.

The `*_SQL` constant next to each query is a reference implementation in plain DuckDB SQL, not
designed to scale. The tests validate each query against its reference SQL.
"""
