"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write tables also accept ``output``, which defaults to a new folder under
``spark.checkpoint.dir``. Each ``*_sql`` module is an independent DuckDB SQL reference implementation of
the corresponding query module, which the tests use to verify its results.
"""
