"""Sinks that write job results to plain Parquet directories, readable by any Parquet reader."""
