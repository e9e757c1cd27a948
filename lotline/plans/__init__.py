"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Each ``_sql`` module reimplements its sibling module's jobs in DuckDB SQL; the tests compare the results.
"""
