"""Models trained on traffic data. Each is fitted on event counts pre-aggregated in Spark."""
