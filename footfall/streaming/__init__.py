"""Structured Streaming jobs. Each has ``start(stream, options)`` to run it and ``read()`` for its result."""
