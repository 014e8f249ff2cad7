"""Predefined queries, each taking a SparkSession and a directory of Parquet tables.

Each module has a companion ``*_sql`` module with the equivalent DuckDB reference queries.
"""
