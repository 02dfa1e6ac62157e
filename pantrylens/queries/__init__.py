"""Predefined queries over a data directory, each a function of (spark, data_dir).

A data directory contains the catalogue and its logs as named Parquet tables. Queries treat it as
read-only: a query that runs a job creates a working directory under `spark.checkpoint.dir` and
returns the job's output. The `*_sql` modules provide equivalent DuckDB SQL for the tests.
"""
