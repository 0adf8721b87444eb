"""Parquet storage that exposes only committed data to readers."""
