"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query that wraps a job runs that job to the end of its input in a fresh scratch directory and
returns the job's output. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
