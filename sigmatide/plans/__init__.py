"""Batch jobs. Each takes a SparkSession and the market data directory, and returns its result as a DataFrame.

Jobs that write tables also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries used to validate the results.
"""
