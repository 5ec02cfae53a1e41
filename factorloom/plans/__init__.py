"""Predefined queries over a folder of input tables, each a function of ``(spark, folder)``.

Queries connect input tables to operators and jobs. Those that persist data write to a scratch lake under the
cluster's checkpoint directory and return the data read back from it. Where a query can be expressed in SQL, the
matching ``*_sql`` module provides an independent DuckDB reference implementation, and the tests compare the results.
"""
