"""Jobs over a data root: each ``run_*`` function takes (spark, root) and returns a DataFrame.

A job reads the stored tables under ``root`` with declared schemas, composes the operators and
returns the result lazily, except where writing a table is part of the job (snapshots, sinks,
streams), which then happens before the result is returned. Beside each job module lives
reference SQL (DuckDB dialect) that states the same result over views named like the tables.
"""
