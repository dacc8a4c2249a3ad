"""Data sources and sinks: message feeds, Parquet tables and SQL databases."""
