"""Approximate aggregations using mergeable sketches, for cases where exact results need a large shuffle."""
