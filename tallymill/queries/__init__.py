"""Predefined reports over a directory of Parquet datasets, each a function of (spark, data_dir).

Each report module has a ``*_sql`` counterpart with equivalent DuckDB reference queries for the tests.
"""
