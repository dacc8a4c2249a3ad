"""Batch jobs, grouped by subject area. Each takes a SparkSession and a data directory and returns a DataFrame."""
