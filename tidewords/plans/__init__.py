"""Batch jobs. Each job is a function ``job(spark, data_dir) -> DataFrame``
that reads the input tables from ``data_dir`` and returns its result; jobs that
keep a table (sketch, filter, index, entity table) write it under a fresh
workspace in the session's checkpoint folder and return what they read back."""
