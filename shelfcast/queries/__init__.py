"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new scratch directory; the jobs in ``shelfcast.plans`` take explicit paths.
Queries expressible in SQL have an adjacent ``*_SQL`` constant with the DuckDB equivalent, and tests compare the two.
"""
