"""Batch operators. Each takes one or more DataFrames and returns a DataFrame."""
