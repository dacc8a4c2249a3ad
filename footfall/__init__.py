"""Web-shop traffic analytics on Spark: load visitor events into a star schema and report on them."""

__version__ = "0.1.0"
