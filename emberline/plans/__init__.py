"""Predefined queries over a telemetry archive. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to a scratch directory and return that output. Each query module's
``*_sql`` counterpart defines the DuckDB reference queries that the tests compare against.
"""
