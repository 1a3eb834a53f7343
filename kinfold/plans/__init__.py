"""Batch jobs. Each takes a SparkSession and a directory of input tables and returns its result.

Jobs that write files also accept ``output_dir``, which defaults to a new subdirectory of the shared
directory. The ``*_sql`` module next to a job module holds the equivalent DuckDB queries used by the tests.
"""
