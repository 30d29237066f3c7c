"""Predefined queries over a folder of Parquet tables, each a function taking ``(spark, data_dir)``.

Queries that can be expressed in plain SQL have a DuckDB equivalent in an adjacent ``*_SQL`` constant, and the tests
compare the two results. Queries that write output use a new scratch folder on shared storage.
"""
