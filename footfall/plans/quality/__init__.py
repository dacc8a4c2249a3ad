"""Data quality checks for the star schema and its source feed."""
