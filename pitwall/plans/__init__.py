"""Batch queries, organized into one package per domain.

Each query has a DataFrame transform and a ``(spark, data_dir)`` entry point that reads the input tables
from a data directory. The ``.sql`` file of the same name is its reference implementation.
"""
