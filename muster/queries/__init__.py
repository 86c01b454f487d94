"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that run a full job write to a new scratch directory and return the written output. Where
a query can be expressed in SQL, the matching ``*_sql`` module provides the DuckDB equivalent.
"""
