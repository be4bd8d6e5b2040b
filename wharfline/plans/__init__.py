"""Batch jobs, organized into one package per domain.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
write also take ``output_dir``. A ``.sql`` file next to a job holds the equivalent DuckDB query.
"""
