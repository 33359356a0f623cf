"""Predefined queries over a directory of input tables: `query(spark, data_dir)` returns a DataFrame.

Queries that write tables take a warehouse `location`, which defaults to a new scratch directory.
Queries that can be expressed in SQL have a DuckDB reference implementation alongside them. It shares
no code with the Spark version, and the tests compare the two.
"""
