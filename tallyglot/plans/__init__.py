"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write
files take an optional ``output_dir``, which defaults to a new scratch directory. Where the result
can be expressed in plain SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent,
and the tests check that both return the same result.
"""
