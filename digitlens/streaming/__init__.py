"""Structured Streaming jobs that incrementally update stored tables as rows arrive.

Each job is a ``StreamJob`` that can be started on any stream. A companion function that takes
``(spark, data_dir)`` replays an input table through the job and returns the final table.
"""
