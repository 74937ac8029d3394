"""Structured Streaming jobs that incrementally update stored results as input files arrive.

Each job monitors one table in the data directory for new Parquet files. By default it processes all available files,
stops, and returns the stored results. Restarting with the same ``output_dir`` processes only new files,
with exactly-once semantics: the stream's checkpoint is kept in that directory alongside the results,
and each micro-batch is written idempotently under its batch ID.
"""
