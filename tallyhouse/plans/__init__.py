"""Batch jobs and reports, one module per subject area.

Functions that take ``(spark, data_dir)`` read the tables in that directory without modifying them. For jobs that write
data, the function runs the job on a working copy and returns the persisted output. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
