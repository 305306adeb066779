"""Predefined queries that take ``(spark, data_dir)`` and read a directory of Parquet tables.

Each query reads its tables, composes library functions and returns a DataFrame. Queries that write
data use a new warehouse under the shared scratch directory. A query module's ``*_sql`` counterpart
holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
