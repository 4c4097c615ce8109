"""Predefined jobs that run against a data directory.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
a ``warehouse``, which defaults to a new database in the shared scratch directory.

Each ``*_sql`` module reimplements the corresponding job module in plain DuckDB SQL, which the
tests use as an independent reference.
"""
