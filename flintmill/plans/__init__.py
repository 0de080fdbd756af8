"""Jobs and queries for each domain, built from the operators.

In each domain, ``queries`` contains functions that take ``(spark, data_dir)`` and read a directory of Parquet
tables. ``sql`` reimplements the deterministic ones in DuckDB SQL as an independent reference for tests.
"""
