"""Predefined queries over a directory of passenger tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write files
use a new subdirectory of the session's shared directory. The ``*_sql`` modules define equivalent
queries in DuckDB SQL, and the tests compare the results.
"""
