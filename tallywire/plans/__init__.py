"""Predefined jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write output accept ``root``, the directory for their tables and checkpoints, which defaults to a
scratch directory. Each ``*_sql`` module contains the DuckDB reference queries that the tests use to verify
the corresponding job module.
"""
