"""Batch jobs.

Every job is called as ``job(spark, inputs, **options)`` and returns a DataFrame. ``inputs`` is a directory containing
each table as ``<name>.parquet`` or ``<name>.csv``, or a mapping from table names to paths or DataFrames. Jobs that
write output accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

A job module's companion ``*_sql`` module defines equivalent DuckDB queries that the tests use as a reference.
"""
