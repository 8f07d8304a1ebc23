"""Predefined queries that run the library against a directory of input tables.

Every named query takes ``(spark, data_dir)`` and returns a DataFrame. Reports read the raw lines
directly; jobs that write tables use a new warehouse in the shared directory.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function provides an
independent DuckDB implementation over views named after the input tables. Tests compare the two.
"""
