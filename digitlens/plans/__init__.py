"""Batch jobs and reports.

A job is a function that takes ``(spark, data_dir)`` and reads the tables in that directory. Jobs
that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module lists its jobs in ``JOBS``, which the CLI exposes.

Each ``*_sql`` module holds DuckDB reference queries used to test the corresponding job module.
"""
